"""Reading exports and CSV folders from files made up for the tests."""

from __future__ import annotations

import gzip
import os

import pytest

from lakeprep.operators import reshape

PREAMBLE = ['"Data Source","Open Indicators Portal",', "", '"Last Updated Date","2025-01-06",', ""]
HEADER = '"Country Name","Country Code","Indicator Name","Indicator Code","2010","2011",'


def _write(path, lines, crlf=False, bom=False, gz=False):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    end = "\r\n" if crlf else "\n"
    text = ("﻿" if bom else "") + end.join(lines) + end
    if gz:
        with gzip.open(path, "wt", encoding="utf-8", newline="") as fh:
            fh.write(text)
    else:
        with open(path, "w", encoding="utf-8", newline="") as fh:
            fh.write(text)


def test_stage_files_from_disk(spark, scratch_dir):
    import datetime as dt

    from lakeprep.plans import lake

    src = f"{scratch_dir}/incoming"
    _write(f"{src}/x/a.csv", PREAMBLE + [HEADER, '"A","AAA","P","X",1,2,'])
    manifest = spark.createDataFrame(
        [(1, "a.csv", "population_data/", "pop_", dt.datetime(2025, 1, 1)),
         (2, "b.csv", "population_data", None, dt.datetime(2025, 1, 1)),
         (3, "a.csv", "../elsewhere", None, dt.datetime(2026, 1, 1))],
        "entry_id bigint, file_name string, dataset string, table_prefix string, listed_at timestamp_ntz",
    )
    report = {r["file_name"]: (r["dataset"], r["status"], r["n_lines"])
              for r in lake.stage_files(spark, manifest, src, f"{scratch_dir}/lake").collect()}
    assert report == {"a.csv": ("population_data", "staged", 6), "b.csv": ("population_data", "missing", None)}
    with open(f"{scratch_dir}/lake/datasets/population_data/a.csv", encoding="utf-8") as fh:
        assert fh.read().splitlines()[4] == HEADER
