"""Wide-to-long reshaping of indicator exports.

The cleaning recipe is: skip the preamble, drop metadata columns and stray
rows, keep a half-open range of year columns, unpivot to one row per country
and year, and type the values.  ``drop_metadata``, ``select_years``,
``to_long`` and ``clean_wide`` do this for a wide DataFrame (one column per
year); ``clean_exports`` does it for export files stored one row per line,
where each file carries its own header.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeprep.functions.fields import BLANK_PATTERN, field, is_blank, parse_number, split_fields, strip_line
from lakeprep.sources.exports import HEADER_LINE, all_year_columns, body_lines, export_files

DEFAULT_START = 2010
DEFAULT_STOP = 2025
# Holds every bigint and ten decimal places.
EXACT = "decimal(38,10)"
CLEAN_COLUMNS = ("dataset", "file_name", "line_no", "country_name", "country_code", "year", "value")


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def drop_metadata(df: DataFrame, id_cols: Sequence[str], drop_cols: Sequence[str] = ()) -> DataFrame:
    """Remove metadata columns and stray text rows.

    A stray row has a null or blank id, or repeats the header (its ids equal
    the id column names).  The unnamed column a trailing comma makes (named
    ``_c<n>`` by Spark's CSV reader) is dropped too.  Rows whose ids are valid
    and whose measures are all null are kept.
    """
    unnamed = [c for c in df.columns if c.startswith("_c") and c[2:].isdigit()]
    out = df.drop(*drop_cols, *unnamed)
    keep = F.lit(True)
    for c in id_cols:
        keep = keep & F.col(_q(c)).isNotNull() & ~F.col(_q(c)).cast("string").rlike(BLANK_PATTERN)
    header_again = F.lit(True)
    for c in id_cols:
        header_again = header_again & (F.col(_q(c)).cast("string") == F.lit(c))
    return out.where(keep & ~header_again)


def select_years(df: DataFrame, id_cols: Sequence[str], start: int = DEFAULT_START, stop: int = DEFAULT_STOP) -> DataFrame:
    """Keep the id columns and the year columns ``start`` to ``stop - 1``.

    A missing year column is an error.  Names are always backquoted, since a
    bare ``2001`` in an expression is the number, not the column.
    """
    years = [str(y) for y in range(start, stop)]
    missing = [y for y in years if y not in df.columns]
    if missing:
        raise KeyError(f"year columns not found: {missing}")
    return df.select(*[F.col(_q(c)) for c in id_cols], *[F.col(_q(y)) for y in years])


def to_long(df: DataFrame, id_cols: Sequence[str], var_name: str = "Year", value_name: str = "value") -> DataFrame:
    """Unpivot every non-id column into rows; nulls are kept.

    Output rows = input rows x value columns.  Columns of different numeric
    types get their widest common type.  Text beside numbers is read as
    numbers, what is none becoming null: as double beside a floating-point
    column, else as ``EXACT``, which keeps every bigint.
    """
    values = [c for c in df.columns if c not in id_cols]
    if not values:
        raise ValueError("no value columns to unpivot")
    types = {t for c, t in df.dtypes if c in values}
    if len(types) > 1 and "string" in types:
        common = "double" if types & {"double", "float"} else EXACT
        df = df.select(*[F.col(_q(c)) for c in id_cols], *[F.col(_q(c)).try_cast(common).alias(c) for c in values])
    return df.unpivot([_q(c) for c in id_cols], [_q(c) for c in values], var_name, value_name)


def clean_wide(
    df: DataFrame,
    id_cols: Sequence[str],
    value_name: str = "value",
    start: int = DEFAULT_START,
    stop: int = DEFAULT_STOP,
    value_type: str = "double",
    drop_cols: Sequence[str] = (),
) -> DataFrame:
    """A wide indicator table as a typed long one, in a single plan.

    Returns ``(*id_cols renamed, year INT, <value_name>)`` where the first two
    ids are renamed to ``country_name`` and ``country_code``.  A cell that does
    not parse becomes null.  Integer and decimal types are exact; an integer
    type keeps only whole numbers.
    """
    cleaned = drop_metadata(df, id_cols, drop_cols)
    years = select_years(cleaned, id_cols, start, stop)
    whole = value_type in ("bigint", "long", "int", "integer")
    parsed_type = EXACT if whole else value_type if value_type.startswith("decimal") else "double"
    typed = years.select(
        *[F.col(_q(c)) for c in id_cols],
        *[parse_number(F.col(_q(str(y))).cast("string"), parsed_type).alias(str(y)) for y in range(start, stop)],
    )
    long = to_long(typed, id_cols, "year", value_name)
    value = F.col(value_name)
    if whole:
        value = F.when(value == F.floor(value), value.try_cast(value_type))
    else:
        value = value.cast(value_type)
    renames = dict(zip(id_cols[:2], ("country_name", "country_code")))
    return long.withColumn("year", F.col("year").cast("int")).withColumn(value_name, value).withColumnsRenamed(renames)


def clean_exports(
    lines: DataFrame, start: int = DEFAULT_START, stop: int = DEFAULT_STOP, files: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """Clean every export file stored in ``lines``.

    Returns ``(rows, rejected)``.  ``rows`` has the seven public columns plus
    ``release_date`` and ``first_received_at`` of the row's file, which the
    release-merging operators order by.  ``rejected`` lists each file whose
    header lacks a year of the range, with the reason.  ``files`` may pass
    in ``export_files(lines)`` already computed (say, persisted); it is
    used for the rejected list, while the rows take their file's facts
    through the window in ``body_lines``.

    Each file's header positions of the years are one array column,
    computed once per file on its header line.  Body lines take their year
    cells by position and one ``unpivot`` (an Expand, no shuffle) makes the
    long rows.
    """
    if stop <= start:
        raise ValueError("stop must be greater than start")
    years = list(range(start, stop))
    files = export_files(lines) if files is None else files
    labels = F.array(*[F.lit(str(y)) for y in years])

    def positions(header_fields):
        return F.transform(labels, lambda y: F.coalesce(F.array_position(header_fields, y), F.lit(0)).cast("int"))

    files_p = files.select("file_name", "dataset", "header", positions(F.col("header_fields")).alias("_pos"))
    complete = F.coalesce(F.array_min("_pos") > 0, F.lit(False))
    missing = F.array_join(
        F.filter(F.arrays_zip(labels.alias("y"), F.col("_pos").alias("p")), lambda s: s["p"] == 0)["y"], ","
    )
    rejected = files_p.where(~complete).select(
        "file_name",
        "dataset",
        F.when(F.col("header").isNull(), F.lit("no header line"))
        .otherwise(F.concat(F.lit("header lacks years "), missing))
        .alias("reason"),
    )
    body = body_lines(lines, {"_pos": positions}).where(complete)
    wide = body.select(
        "dataset",
        "file_name",
        "line_no",
        "country_name",
        "country_code",
        "release_date",
        F.col("received_at").alias("first_received_at"),
        *[field(F.col("fields"), F.element_at("_pos", i + 1)).alias(str(y)) for i, y in enumerate(years)],
    )
    ids = ["dataset", "file_name", "line_no", "country_name", "country_code", "release_date", "first_received_at"]
    long = to_long(wide, ids, "year", "cell")
    rows = long.select(
        "dataset",
        "file_name",
        "line_no",
        "country_name",
        "country_code",
        F.col("year").cast("int").alias("year"),
        parse_number(F.col("cell")).alias("value"),
        "release_date",
        "first_received_at",
    )
    return rows, rejected


def unpivot_all_years(lines: DataFrame) -> DataFrame:
    """One row per body line and year column of its file, no range, no rejection."""
    body = body_lines(lines, {"year_cols": all_year_columns})
    cells = F.transform(
        F.col("year_cols"),
        lambda s: F.struct(s["year"].alias("year"), field(F.col("fields"), s["pos"]).alias("cell")),
    )
    exploded = body.select("dataset", "file_name", "line_no", "country_name", "country_code", F.inline(cells))
    return exploded.select(
        "dataset", "file_name", "line_no", "country_name", "country_code", "year",
        parse_number(F.col("cell")).alias("value"),
    )


def clean_bulk_lines(
    lines: DataFrame, header: Sequence[str], indicator_meta: DataFrame, start: int = DEFAULT_START, stop: int = DEFAULT_STOP
) -> tuple[DataFrame, DataFrame]:
    """Clean the lines (line_no, text) of one export file that holds many indicators.

    ``header`` has the labels of its header line, and body lines follow
    after that line.  Returns ``(rows, set_aside)``: rows has line_no,
    dataset, country_name, country_code, year and value, with the dataset of
    the line's indicator; set_aside has line_no, text and reason of all other
    lines below the header that are not blank.
    """
    at = {label: len(header) - k for k, label in enumerate(reversed(header))}
    missing = [c for c in ("Country Name", "Country Code", "Indicator Code", *map(str, range(start, stop))) if c not in at]
    if missing:
        raise ValueError(f"the header lacks {missing}")
    line = strip_line(F.col("text"))
    body = lines.where((F.col("line_no") > HEADER_LINE) & (line != "")).withColumn("_fields", split_fields(line))
    labels = {"country_name": "Country Name", "country_code": "Country Code", "indicator_code": "Indicator Code"}
    named = body.select("line_no", "text", "_fields", *[field(F.col("_fields"), at[label]).alias(name) for name, label in labels.items()])
    joined = named.join(indicator_meta.select("indicator_code", "dataset"), "indicator_code", "left")
    reason = (
        F.when(F.col("_fields") == F.array(*map(F.lit, header)), "repeated header")
        .when(is_blank(F.col("country_code")), "no country code")
        .when(F.col("dataset").isNull(), "unknown indicator")
    )
    cells = F.array(*[F.struct(F.lit(y).alias("year"), field(F.col("_fields"), at[str(y)]).alias("cell")) for y in range(start, stop)])
    rows = joined.where(reason.isNull()).select("line_no", "dataset", "country_name", "country_code", F.inline(cells))
    set_aside = joined.where(reason.isNotNull()).select("line_no", "text", reason.alias("reason"))
    return rows.withColumn("value", parse_number(F.col("cell"))).drop("cell"), set_aside
