"""Wide-to-long reshaping, on small tables made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lakeprep.operators import releases, reshape

T0 = dt.datetime(2025, 1, 10, 8, 0, 0)


def _wide(spark):
    rows = [
        ("Aland, Rep.", "AAA", "GDP", 1.0, None, 3.0),
        ("Bora", "BBB", "GDP", None, None, None),
        ("Country Name", "Country Code", "Indicator Name", None, None, None),
        ("Footnote text", None, None, None, None, None),
        ("Bora", "BBB", "GDP", 5.0, 6.0, 7.0),
    ]
    return spark.createDataFrame(rows, "`Country Name` string, `Country Code` string, `Indicator Name` string, "
                                       "`2009` double, `2010` double, `2011` double")


def test_drop_metadata_keeps_valid_ids_with_null_measures(spark):
    out = reshape.drop_metadata(_wide(spark), ["Country Name", "Country Code"], ["Indicator Name"])
    assert out.columns == ["Country Name", "Country Code", "2009", "2010", "2011"]
    assert sorted(r["Country Code"] for r in out.collect()) == ["AAA", "BBB", "BBB"]


def test_select_years_half_open_and_missing_year(spark):
    df = _wide(spark)
    assert reshape.select_years(df, ["Country Code"], 2010, 2012).columns == ["Country Code", "2010", "2011"]
    with pytest.raises(KeyError):
        reshape.select_years(df, ["Country Code"], 2010, 2013)


def test_to_long_keeps_nulls_and_pivots_back(spark):
    wide = reshape.select_years(reshape.drop_metadata(_wide(spark), ["Country Name", "Country Code"], ["Indicator Name"]),
                                ["Country Name", "Country Code"], 2009, 2012)
    long = reshape.to_long(wide, ["Country Name", "Country Code"], "Year", "value")
    assert long.count() == wide.count() * 3
    assert long.where(F.col("value").isNull()).count() == 4
    back = long.groupBy("Country Name", "Country Code").pivot("Year", ["2009", "2010", "2011"]).agg(F.sum("value"))
    assert sorted(map(tuple, back.collect()), key=str) == sorted(
        map(tuple, wide.groupBy("Country Name", "Country Code").agg(*[F.sum(c).alias(c) for c in ["2009", "2010", "2011"]]).collect()),
        key=str,
    )


def test_to_long_empty_input(spark):
    empty = _wide(spark).limit(0).drop("Indicator Name")
    assert reshape.to_long(empty, ["Country Name", "Country Code"]).count() == 0


def test_clean_wide_cells(spark):
    df = spark.createDataFrame([("N", "C", "..", "2.1E13", "12.0", "12.7")], "n string, c string, `2010` string, "
                               "`2011` string, `2012` string, `2013` string")
    out = reshape.clean_wide(df, ["n", "c"], "v", 2010, 2014, "bigint")
    got = {r["year"]: r["v"] for r in out.collect()}
    assert got == {2010: None, 2011: 21_000_000_000_000, 2012: 12, 2013: None}
    assert dict(out.dtypes) == {"country_name": "string", "country_code": "string", "year": "int", "v": "bigint"}


def _export(name, release, years, body, received=T0, bom=False, crlf=False, dataset="population_data"):
    """Lines of one made-up export file."""
    end = "\r" if crlf else ""
    header = ",".join(['"Country Name"', '"Country Code"', '"Indicator Name"', '"Indicator Code"',
                       *[f'"{y}"' for y in years]]) + ","
    texts = [("﻿" if bom else "") + '"Data Source","Open Indicators Portal",', "",
             f'"Last Updated Date","{release}",', "", header, *body]
    return [(dataset, name, i + 1, t + end, received) for i, t in enumerate(texts)]


def _lines(spark, rows):
    data = [(i, d, f, n, t, r) for i, (d, f, n, t, r) in enumerate(rows)]
    return spark.createDataFrame(
        data, "line_id bigint, dataset string, file_name string, line_no int, text string, received_at timestamp_ntz"
    )


def test_clean_exports_dirty_file(spark):
    years = [2010, 2011]
    body = [
        '"Aland, Rep.","AAA","Pop","PX",1.0,"2"',
        '"Aland, Rep.","AAA","Pop","PX",1.0,"2"',
        "",
        '"Country Name","Country Code","Indicator Name","Indicator Code","2010","2011",',
        '"Bora","  ","Pop","PX",3,4',
        '"Cé ","ccc","Pop","PX",..,1.5E+02',
        '"Note: made up for the test"',
    ]
    rows = _export("f1.csv", "2025-01-01", years, body, bom=True, crlf=True)
    rows += _export("f2.csv", "2025-01-01", [2010], ['"D","DDD","Pop","PX",9'])
    lines = _lines(spark, rows)
    out, rejected = reshape.clean_exports(lines, 2010, 2012)
    got = sorted((r["line_no"], r["country_code"], r["year"], r["value"]) for r in out.collect())
    assert got == [(6, "AAA", 2010, 1.0), (6, "AAA", 2011, 2.0), (7, "AAA", 2010, 1.0), (7, "AAA", 2011, 2.0),
                   (11, "ccc", 2010, None), (11, "ccc", 2011, 150.0)]
    assert [r["country_name"] for r in out.where("line_no = 11").collect()] == ["Cé ", "Cé "]
    assert [(r["file_name"], r["reason"]) for r in rejected.collect()] == [("f2.csv", "header lacks years 2011")]


def test_clean_exports_redelivery_counts_once(spark):
    rows = _export("f.csv", "2025-01-01", [2010], ['"A","AAA","P","X",1'])
    rows += _export("f.csv", "2025-01-01", [2010], ['"A","AAA","P","X",1'], received=T0 + dt.timedelta(days=3))
    out, _ = reshape.clean_exports(_lines(spark, rows), 2010, 2011)
    assert out.count() == 1


def test_latest_values_order_independent(spark):
    a = _export("a.csv", "2025-01-01", [2010], ['"A","AAA","P","X",1'])
    b = _export("b.csv", "2025-06-01", [2010], ['"A","AAA","P","X",2'], received=T0 - dt.timedelta(days=30))
    c = _export("c.csv", "2025-03-01", [2010], ['"A","AAA","P","X",3', '"A","AAA","P","X",4'],
                received=T0 + dt.timedelta(days=90))
    rows_all, _ = reshape.clean_exports(_lines(spark, a + b + c), 2010, 2011)
    latest = releases.latest_values(rows_all).collect()
    assert [(r["value"], r["file_name"]) for r in latest] == [(2.0, "b.csv")]
    # Merge file by file in another order, re-applying one file: same result.
    state = None
    for part in (c, a, b, c):
        rows, _ = reshape.clean_exports(_lines(spark, part), 2010, 2011)
        cand = releases.merge_candidates(rows.where("value IS NOT NULL"))
        state = cand if state is None else releases.merge_candidates(state.unionByName(cand))
    assert [(r["value"], r["file_name"]) for r in state.collect()] == [(2.0, "b.csv")]
    revisions = releases.value_revisions(rows_all).first()
    assert (revisions["n_files"], revisions["first_value"], revisions["latest_value"]) == (3, 1.0, 2.0)
    assert (revisions["min_value"], revisions["max_value"]) == (1.0, 4.0)


def test_upsert_into_current_values_table(spark, scratch_dir):
    a = _export("a.csv", "2025-01-01", [2010, 2011], ['"A","AAA","P","X",1,5'])
    b = _export("b.csv", "2025-06-01", [2010, 2011], ['"A","AAA","P","X",2,'])
    table = f"{scratch_dir}/current"

    def upsert(rows):
        clean, _ = reshape.clean_exports(_lines(spark, rows), 2010, 2012)
        version = releases.upsert_current_values(spark, clean, table)
        return sorted(tuple(r) for r in releases.read_current_values(spark, version).collect())

    expected = [("population_data", "AAA", 2010, 2.0, "A", "b.csv"), ("population_data", "AAA", 2011, 5.0, "A", "a.csv")]
    assert upsert(b) == [("population_data", "AAA", 2010, 2.0, "A", "b.csv")]
    assert upsert(a) == expected  # an older release fills a gap but replaces nothing
    assert upsert(a + b) == expected  # re-applying merged files changes nothing


def test_clean_exports_reads_only_the_earliest_delivery(spark):
    # Made-up deliveries of one name whose contents differ: only the earliest one is read.
    first = _export("f.csv", "2025-01-01", [2010], ['"A","AAA","P","X",1'])
    later = [_export("f.csv", "2025-02-01", [2010], ['"B","BBB","P","X",2'], received=T0 + dt.timedelta(days=d))
             for d in range(1, 6)]
    out, rejected = reshape.clean_exports(_lines(spark, first + [r for rows in later for r in rows]), 2010, 2011)
    assert [(r["country_code"], r["value"]) for r in out.collect()] == [("AAA", 1.0)]
    assert rejected.count() == 0
    # An earliest delivery cut before its header is rejected, though later copies have one.
    cut = _export("g.csv", "2025-01-01", [2010], [])[:3]
    full = _export("g.csv", "2025-01-01", [2010], ['"C","CCC","P","X",3'], received=T0 + dt.timedelta(days=1))
    out, rejected = reshape.clean_exports(_lines(spark, cut + full), 2010, 2011)
    assert out.count() == 0
    assert [(r["file_name"], r["reason"]) for r in rejected.collect()] == [("g.csv", "no header line")]


def test_no_filter_searches_the_text_of_lines(spark):
    lines = spark.createDataFrame([], "dataset string, file_name string, line_no int, text string, received_at timestamp_ntz")
    rows, _ = reshape.clean_exports(lines)
    plan = rows._jdf.queryExecution().sparkPlan().toString().lower()
    filters = [line for line in plan.splitlines() if "filter (" in line]
    assert filters and not [f for f in filters if "regexp" in f or "rlike" in f]
