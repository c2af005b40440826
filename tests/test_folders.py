"""Folders of source files, and rows that the stored tables lack, all made up for the tests."""

from __future__ import annotations

import datetime as dt
import gzip
import hashlib
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from lakeprep.operators import reference_sql as R
from lakeprep.operators import reshape
from lakeprep.plans import checks, current_values, lake
from tests.compare import assert_same_rows

PREAMBLE = ['"Data Source","Open Indicators Portal",', "", '"Last Updated Date","2025-01-06",', ""]


def _put(path: str, data: str | bytes) -> bytes:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    raw = data.encode() if isinstance(data, str) else data
    stored = gzip.compress(raw) if path.endswith(".gz") and raw else raw
    with open(path, "wb") as out:
        out.write(stored)
    return stored


def test_source_files_are_staged_byte_for_byte(spark, scratch_dir):
    source, target = f"{scratch_dir}/in", f"{scratch_dir}/lake"
    stored = {p: _put(f"{source}/{p}", d) for p, d in {"x/a+b%20.csv": "é\r\n", "x/z.csv.gz": "zip", "e.csv": b""}.items()}
    entries = [(1, "x/a+b%20.csv", "d/"), (2, "x/a+b%20.csv", "d"), (3, "x/z.csv.gz", "d"), (4, "e.csv", "d"), (5, "E.csv", "d"),
               (6, "../in/e.csv", "d"), (7, "e.csv", "/d"), (8, "e.csv", None), (9, None, "d"), (10, "x", "d")]
    manifest = spark.createDataFrame(entries, "entry_id long, path string, dataset string")
    for _ in range(2):
        report = {r["entry_id"]: r for r in lake.stage_source_files(spark, manifest, source, target).collect()}
        assert [report[k]["status"] for k in range(1, 11)] == ["staged"] * 3 + ["empty", "missing"] + ["refused"] * 4 + ["missing"]
        for entry, path, _dataset in entries[:4]:
            row = report[entry]
            assert row["target"] == f"datasets/d/{path}" and row["sha256"] == hashlib.sha256(stored[path]).hexdigest()
            with open(f"{target}/{row['target']}", "rb") as copy:
                assert copy.read() == stored[path] and row["n_bytes"] == len(stored[path])
        assert sum(len(files) for _, _, files in os.walk(f"{target}/datasets")) == 3


def test_of_two_files_with_one_target_the_last_listed_is_staged(spark, scratch_dir):
    source, target = f"{scratch_dir}/in", f"{scratch_dir}/lake"
    _put(f"{source}/c", "first"), _put(f"{source}/b/c", "second")
    entries = [(1, "b/c", "a", 2), (2, "c", "a/b", 1), (3, "c", "a", 1)]
    manifest = spark.createDataFrame(entries, "entry_id long, path string, dataset string, listed_at int")
    report = lake.stage_source_files(spark, manifest, source, target).orderBy("entry_id").collect()
    assert [(r["entry_id"], r["target"], r["n_bytes"]) for r in report] == [
        (1, "datasets/a/b/c", 6), (2, "datasets/a/b/c", 6), (3, "datasets/a/c", 5)
    ]


@pytest.fixture()
def made_up_tables(scratch_dir):
    """Two female population values without and one with a total, a file delivered twice alike, one changed, one unlisted."""
    years = ",".join(str(y) for y in range(2010, 2025))
    lines, listed = [], dt.datetime(2025, 1, 1)

    def deliver(dataset, name, day, *values):
        body = [f"{code},{code},{','.join([str(v)] * 15)}" for code, v in values]
        for no, text in enumerate([*PREAMBLE, f"Country Name,Country Code,{years}", *body], 1):
            lines.append((len(lines), dataset, name, no, text, listed + dt.timedelta(days=day)))

    deliver("population_data", "p.csv", 1, ("AAA", 10), ("BBB", 0))
    deliver("population_data", "p.csv", 3, ("AAA", 10), ("BBB", 0))
    deliver("female_population_data", "f.csv", 2, ("AAA", 4), ("BBB", 1), ("CCC", 5))
    deliver("female_population_data", "f.csv", 4, ("AAA", 6))
    deliver("gdp_data", "unlisted.csv", 2, ("AAA", 1))
    manifest = [(1, "p.csv", "population_data", None, listed), (2, "f.csv", "female_population_data/", None, listed)]
    kinds = [
        ("export_lines", lines, ["line_id", "dataset", "file_name", "line_no", "text", "received_at"]),
        ("file_manifest", manifest, ["entry_id", "file_name", "dataset", "table_prefix", "listed_at"]),
    ]
    for name, rows, columns in kinds:
        types = {"line_no": pa.int32(), "line_id": pa.int64(), "entry_id": pa.int64()}
        schema = pa.schema([(c, pa.timestamp("us") if c.endswith("_at") else types.get(c, pa.string())) for c in columns])
        pq.write_table(pa.Table.from_pylist([dict(zip(columns, r)) for r in rows], schema), f"{scratch_dir}/{name}.parquet")
    return scratch_dir


@pytest.mark.parametrize("job,sql,n", [
    (checks.redelivered_files, R.REDELIVERED_FILES_SQL, 2),
    (checks.unlisted_export_files, R.UNLISTED_EXPORT_FILES_SQL, 1),
    (current_values.female_population_share, R.FEMALE_POPULATION_SHARE_SQL, 15),
], ids=["redelivered", "unlisted", "female_share"])
def test_jobs_with_rows_to_find(spark, made_up_tables, job, sql, n):
    assert assert_same_rows(job(spark, made_up_tables), sql, made_up_tables) >= n


def test_integers_stay_exact(spark):
    big = 9007199254740993
    mixed = spark.createDataFrame([("a", 1, big, "..")], "id string, `2010` int, `2011` bigint, `2012` string")
    assert [r["value"] for r in reshape.to_long(mixed.drop("2012"), ["id"]).collect()] == [1, big]
    assert [r["value"] for r in reshape.to_long(mixed, ["id"]).collect()] == [1, big, None]
    wide = spark.createDataFrame([("A", "AAA", str(big), "..", "1.5", "2e3")], "n string, c string, `2010` string, `2011` string, `2012` string, `2013` string")
    long = reshape.clean_wide(wide, ["n", "c"], start=2010, stop=2014, value_type="bigint")
    assert [r["value"] for r in long.orderBy("year").collect()] == [big, None, None, 2000]
