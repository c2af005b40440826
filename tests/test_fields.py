"""Line parsing and URL expressions against plain-Python statements of the rules."""

from __future__ import annotations

import csv
import io
import urllib.parse

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lakeprep.functions.fields import parse_number, second_field_raw, split_fields, strip_line, unquote


def _python_fields(line: str) -> list[str]:
    return next(csv.reader(io.StringIO(line), doublequote=True, strict=False))


def test_split_fields_quoting(spark):
    lines = [
        '"X, Rep.","ABC","Pop",,12,..,"1.2E+05",',
        '"a ""quoted"" name","Q Q",1',
        ",lead,,",
        "",
        '"Éé ","trail ",',
    ]
    df = spark.createDataFrame([(x,) for x in lines], "t string")
    got = [r["f"] for r in df.select(split_fields(F.col("t")).alias("f")).collect()]
    assert got[0] == ["X, Rep.", "ABC", "Pop", "", "12", "..", "1.2E+05", ""]
    assert got[1] == ['a "quoted" name', "Q Q", "1"]
    assert got[2] == ["", "lead", "", ""]
    assert got[3] == [""]
    assert got[4] == ["Éé ", "trail ", ""]


def test_a_long_quoted_field_is_one_field(spark):
    cell = "a" * 200_000 + '""' + "b" * 200_000
    rows = spark.createDataFrame([(f'"{cell}","ABC",1',)], "t string").select(
        split_fields(F.col("t")).alias("f"), second_field_raw(F.col("t")).alias("s")
    )
    row = rows.first()
    assert row["f"] == [cell.replace('""', '"'), "ABC", "1"] and row["s"] == '"ABC"'


def test_an_unclosed_quote_ends_at_the_last_quote_that_can_close(spark):
    rows = [('"a""',), ('"a""b,c',), ('"a"x,2',), ('"a,b',)]
    got = [r[0] for r in spark.createDataFrame(rows, "t string").select(split_fields(F.col("t"))).collect()]
    assert got == [["a"], ["a", "c"], ["a", "2"], ['"a', "b"]]


field_text = st.text(alphabet=st.sampled_from(list('ab ,"éX1.')), max_size=8)


@settings(max_examples=60, deadline=None)
@given(st.lists(field_text, min_size=1, max_size=6))
def test_split_matches_csv_writer_round_trip(spark, values):
    buf = io.StringIO()
    csv.writer(buf, quoting=csv.QUOTE_MINIMAL, lineterminator="").writerow(values)
    line = buf.getvalue()
    row = spark.createDataFrame([(line,)], "t string").select(
        split_fields(F.col("t")).alias("f"), unquote(second_field_raw(F.col("t"))).alias("s")
    ).first()
    assert row["f"] == _python_fields(line) or (values == [""] and row["f"] == [""])
    expected_second = row["f"][1] if len(row["f"]) > 1 else ""
    assert row["s"] == expected_second


def test_strip_line_removes_one_cr_and_bom(spark):
    rows = [("﻿abc\r",), ("abc\r\r",), ("a﻿b",), ("\r",)]
    got = [r[0] for r in spark.createDataFrame(rows, "t string").select(strip_line(F.col("t"))).collect()]
    assert got == ["abc", "abc\r", "a﻿b", ""]


def test_parse_number(spark):
    cells = ["12", "12.0", "-3.5", "1.234560E+05", "2.1E13", "..", "", "1d", "abc", " 1", ".5", "+7"]
    df = spark.createDataFrame([(c,) for c in cells], "c string")
    got = [r[0] for r in df.select(parse_number(F.col("c"))).collect()]
    assert got == [12.0, 12.0, -3.5, 123456.0, 2.1e13, None, None, None, None, None, 0.5, 7.0]
