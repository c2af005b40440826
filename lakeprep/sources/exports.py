"""The structure of export files stored one row per line.

An export file is every ``export_lines`` row with one ``file_name``.  A
delivery is the set of lines with one file name and one ``received_at``; a
file delivered more than once is read from its earliest delivery.  Lines 1-4
are a preamble (line 3 carries the release date), line 5 is the header and
the later lines are the body.

Everything here is a DataFrame plan.  Lines of each file's earliest
delivery reach that delivery's facts (release date, header) through one
window over the delivery, so the text is read once and shuffled once; a
delivery holds a few hundred lines, so no window group is hot.  The
per-file table (``export_files``) comes from grouped aggregations with
map-side partial aggregation, for the reports that are one row per file.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeprep.functions.fields import (
    BOM,
    YEAR_PATTERN,
    field,
    is_blank,
    second_field_raw,
    split_fields,
    strip_line,
    unquote,
)

HEADER_LINE = 5
RELEASE_LINE = 3
EXPECTED_ID_COLUMNS = ("Country Name", "Country Code", "Indicator Name", "Indicator Code")


def release_date(line3_fields: Column) -> Column:
    """Second field of line 3 as a YYYY-MM-DD date, null when it is not one."""
    text = field(line3_fields, 2)
    return F.when(text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(text, "yyyy-MM-dd"))


def export_files(lines: DataFrame) -> DataFrame:
    """One row per distinct file name, describing its earliest delivery.

    Columns: file_name, dataset, received_at (the earliest delivery, which is
    the one read), release_date, has_bom, header (line 5 without its final
    carriage return) and header_fields (its unquoted fields).
    """
    firsts = lines.groupBy("file_name").agg(
        F.min("received_at").alias("received_at"),
        F.min("dataset").alias("dataset"),
    )
    heads = (
        lines.where(F.col("line_no").isin(1, RELEASE_LINE, HEADER_LINE))
        .groupBy("file_name", "received_at")
        .agg(
            F.max(F.when(F.col("line_no") == 1, F.col("text"))).alias("_line1"),
            F.max(F.when(F.col("line_no") == RELEASE_LINE, F.col("text"))).alias("_line3"),
            F.max(F.when(F.col("line_no") == HEADER_LINE, F.col("text"))).alias("_line5"),
        )
    )
    files = firsts.join(heads, ["file_name", "received_at"], "left")
    header = strip_line(F.col("_line5"))
    return files.select(
        "file_name",
        "dataset",
        "received_at",
        release_date(split_fields(strip_line(F.col("_line3")))).alias("release_date"),
        F.coalesce(F.col("_line1").startswith(BOM), F.lit(False)).alias("has_bom"),
        header.alias("header"),
        F.when(header.isNotNull(), split_fields(header)).alias("header_fields"),
    )


def all_year_columns(header_fields: Column) -> Column:
    """array<struct<pos int, year int>> of every four-digit header field."""
    indexed = F.transform(
        F.sequence(F.lit(1), F.size(header_fields)),
        lambda i: F.struct(i.alias("pos"), F.element_at(header_fields, i).alias("label")),
    )
    years = F.filter(indexed, lambda s: s["label"].rlike(YEAR_PATTERN))
    return F.transform(years, lambda s: F.struct(s["pos"].alias("pos"), s["label"].cast("int").alias("year")))


FileFacts = Mapping[str, Callable[[Column], Column]]


def classified_lines(lines: DataFrame, facts: FileFacts | None = None) -> DataFrame:
    """Lines after the header of each file's read delivery, classified.

    Columns: file_name, received_at (the read delivery), dataset, line_no,
    text, line (text without final carriage return or leading byte-order
    mark), header, release_date, reason, and one column per entry of
    ``facts``: a function of the header's fields (array<string>), computed
    once per file.  reason is null for a body line, else "blank",
    "repeated_header" or "no_country_code" (first match wins).

    The text is scanned once.  A semi-join keeps the earliest delivery of
    each file (its per-file side is a map-side aggregation of two narrow
    columns), and one window over each delivery gives every line that
    delivery's preamble and header, parsed only on their own lines.  The
    window is partitioned like the join, so the lines are shuffled once,
    and each group is one delivery of one file: a few hundred lines, however
    often a file is delivered again.
    """
    facts = dict(facts or {})
    by_delivery = Window.partitionBy("file_name", "received_at")
    line_no = F.col("line_no")
    stripped = strip_line(F.col("text"))
    header_fields = split_fields(F.col("line"))
    header = F.struct(F.col("line").alias("header"), *[fn(header_fields).alias(name) for name, fn in facts.items()])
    ids = ["file_name", "received_at", "dataset", "line_no", "text"]
    firsts = lines.groupBy("file_name").agg(F.min("received_at").alias("received_at"))
    read = lines.select(*ids).join(firsts, ["file_name", "received_at"], "left_semi")
    release = release_date(header_fields)
    # The text is searched before the window: a filter above it would repeat each
    # search wherever the line or its code is named.
    searched = read.select(*ids, stripped.alias("line")).select("*", second_field_raw(F.col("line")).alias("_code"))
    annotated = searched.select(
        *ids,
        "line",
        is_blank(unquote(F.col("_code"))).alias("_no_code"),
        F.min(F.when(line_no == HEADER_LINE, header)).over(by_delivery).alias("_h"),
        F.min(F.when(line_no == RELEASE_LINE, release)).over(by_delivery).alias("release_date"),
    )
    with_line = annotated.where(line_no > HEADER_LINE).select(
        *ids,
        "line",
        "_no_code",
        F.col("_h")["header"].alias("header"),
        "release_date",
        *[F.col("_h")[name].alias(name) for name in facts],
    )
    reason = (
        F.when(F.col("line") == "", F.lit("blank"))
        .when(F.col("line").eqNullSafe(F.col("header")), F.lit("repeated_header"))
        .when(F.col("_no_code"), F.lit("no_country_code"))
    )
    return with_line.select("*", reason.alias("reason")).drop("_no_code")


def body_lines(lines: DataFrame, facts: FileFacts | None = None) -> DataFrame:
    """Country lines of each file's read delivery, with parsed fields.

    Columns: file_name, received_at, dataset, line_no, line, release_date,
    fields, country_name, country_code, plus one column per entry of
    ``facts`` (see ``classified_lines``).
    """
    classified = classified_lines(lines, facts)
    kept = [c for c in classified.columns if c not in ("reason", "header", "text")]
    parsed = classified.where(F.col("reason").isNull()).select(*kept, split_fields(F.col("line")).alias("fields"))
    fields = F.col("fields")
    return parsed.select("*", field(fields, 1).alias("country_name"), field(fields, 2).alias("country_code"))
