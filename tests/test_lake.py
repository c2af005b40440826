"""Jobs with side effects: CSV, catalog, saved queries, database, pages, staging."""

from __future__ import annotations

import datetime as dt
import hashlib
import os

import pytest
from pyspark.sql import functions as F

from lakeprep.operators import pages as page_ops
from lakeprep.plans import lake
from lakeprep.plans import queries as query_jobs
from lakeprep.sinks.versioned import current_version, new_version_path, write_versioned
from tests.conftest import tables_dir

T0 = dt.datetime(2025, 5, 1, 12, 0, 0)


def test_versioned_output_ignores_uncommitted(spark, scratch_dir):
    root = f"{scratch_dir}/v"
    first = write_versioned(spark, root, lambda p: spark.range(3).write.parquet(p))
    spark.range(5).write.parquet(new_version_path(root))  # a run that stopped before its commit
    assert current_version(spark, root) == first
    second = write_versioned(spark, root, lambda p: spark.range(7).write.parquet(p))
    assert current_version(spark, root) == second
    assert spark.read.parquet(current_version(spark, root)).count() == 7


def _clean_rows(spark, n_pop, n_gdp):
    rows = [("population_data", "f1", 6 + i, "N", f"C{i:02d}", 2010, float(i)) for i in range(n_pop)]
    rows += [("gdp_data", "f2", 6 + i, "N", f"C{i:02d}", 2010, None) for i in range(n_gdp)]
    return spark.createDataFrame(rows, "dataset string, file_name string, line_no int, country_name string, "
                                       "country_code string, year int, value double")


def _manifest(spark):
    rows = [(1, "f1", "population_data/", "pop_", T0), (2, "f1b", "population_data", "aaa_", T0),
            (3, "f2", "gdp_data", None, T0)]
    return spark.createDataFrame(rows, "entry_id bigint, file_name string, dataset string, table_prefix string, "
                                       "listed_at timestamp_ntz")


def _pages(spark):
    rows = [
        (1, "site/", "a b.html", None, b"<p>one</p>", T0),
        (2, "site/", "a b.html", "text/html", b"<p>two</p>", T0 - dt.timedelta(days=1)),
        (3, "site/", "../up.html", "text/html", b"x", T0),
        (4, "site/", None, "text/html", b"x", T0),
        (5, "", "empty.html", "text/html", b"", T0),
        (6, "site/", "gone.html", "text/html", None, T0),
        (7, "site/", "ü.html", "text/html; charset=utf-8", "<p>é</p>".encode(), T0),
    ]
    return spark.createDataFrame(rows, "doc_id bigint, folder string, file_name string, content_type string, "
                                       "content binary, updated_at timestamp_ntz")


def test_address_pages(spark):
    got = {r["doc_id"]: r for r in page_ops.address_pages(_pages(spark)).collect()}
    assert got[1]["url"] == "https://pages.example.org/site/a%20b.html" and got[1]["content_type"] == "text/html"
    assert got[4]["key"] is None and got[4]["url"] is None
    assert got[7]["url"].endswith("site/%C3%BC.html")


def test_publish_writes_newest_version_and_is_idempotent(spark, scratch_dir):
    store = f"{scratch_dir}/store"
    for _ in range(2):
        report = {r["doc_id"]: r for r in lake.publish(spark, _pages(spark), store, f"{scratch_dir}/reports").collect()}
    assert [report[i]["status"] for i in range(1, 8)] == [
        "published", "superseded", "rejected", "rejected", "published", "rejected", "published"]
    with open(f"{store}/site/a b.html", "rb") as fh:
        assert fh.read() == b"<p>one</p>"
    assert os.path.getsize(f"{store}/empty.html") == 0 and report[5]["n_bytes"] == 0
    assert not os.path.exists(f"{scratch_dir}/up.html") and not os.path.exists(f"{store}/site/gone.html")
    files = sorted(os.path.relpath(os.path.join(d, f), store) for d, _, fs in os.walk(store) for f in fs)
    assert files == ["empty.html", "site/a b.html", "site/ü.html"]


def test_stage_exports_writes_lines_in_order_and_reruns_cleanly(spark, scratch_dir):
    folder = tables_dir("sf0.001")
    lake_dir = f"{scratch_dir}/lake"
    first = sorted(map(tuple, lake.stage_exports(spark, folder, lake_dir).collect()), key=str)
    listing = sorted(os.path.join(d, f) for d, _, fs in os.walk(f"{lake_dir}/datasets") for f in fs)
    digests = {p: hashlib.sha256(open(p, "rb").read()).hexdigest() for p in listing}
    second = sorted(map(tuple, lake.stage_exports(spark, folder, lake_dir).collect()), key=str)
    assert first == second
    assert {p: hashlib.sha256(open(p, "rb").read()).hexdigest() for p in listing} == digests
    staged = [r for r in first if r[2] == "staged"]
    assert len(listing) == len(staged)
    lines = spark.read.parquet(f"{folder}/export_lines.parquet")
    name, dataset = staged[0][0], staged[0][1]
    first_delivery = lines.where(F.col("file_name") == name).agg(F.min("received_at")).first()[0]
    expected = [r["text"] for r in lines.where((F.col("file_name") == name) & (F.col("received_at") == first_delivery))
                .orderBy("line_no").collect()]
    with open(f"{lake_dir}/datasets/{dataset}/{name}", encoding="utf-8") as fh:
        assert fh.read() == "".join(t + "\n" for t in expected)


def test_refresh_starts_anew_after_a_complete_run_and_resumes_a_stopped_one(spark, scratch_dir, monkeypatch):
    source, tables = tables_dir("sf0.001"), f"{scratch_dir}/tables"
    for name in ("export_lines", "file_manifest"):
        spark.read.parquet(f"{source}/{name}.parquet").write.parquet(f"{tables}/{name}.parquet")
    queries = spark.read.parquet(f"{source}/saved_queries.parquet")
    queries.where("query_id <= 3").write.parquet(f"{tables}/saved_queries.parquet")
    first = lake.lake_refresh(spark, tables, f"{scratch_dir}/lake").collect()

    queries.where("query_id > 3").write.mode("append").parquet(f"{tables}/saved_queries.parquet")

    def stop(*args):
        raise RuntimeError("stopped")

    with monkeypatch.context() as stopped:
        stopped.setattr(lake.query_jobs, "run_saved_queries", stop)
        with pytest.raises(RuntimeError):
            lake.lake_refresh(spark, tables, f"{scratch_dir}/lake")
    monkeypatch.setattr(lake, "stage", stop)
    second = lake.lake_refresh(spark, tables, f"{scratch_dir}/lake").collect()
    assert len(second) > len(first) > 0
