"""Merging releases: one current value per dataset, country and year.

Every export release revises recent years, so the same key appears in many
files.  The winning row comes from the file with the latest release date,
then the latest first delivery, then the greatest file name; within a file
the greatest line number.  The choice is a ``max`` over a struct whose
leading fields are that order, computed by a grouped aggregation: partial
aggregation collapses each key map-side, so a key holding a large share of
all rows never reaches one task whole, and the result does not depend on
the order files arrive in.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeprep.sinks.versioned import current_version, write_versioned

KEY = ("dataset", "country_code", "year")
ORDER_FIELDS = ("release_date", "first_received_at", "file_name", "line_no")
LATEST_COLUMNS = ("dataset", "country_code", "year", "value", "country_name", "file_name")


def _ranked_struct() -> F.Column:
    return F.struct(*[F.col(c) for c in ORDER_FIELDS], F.col("value"), F.col("country_name"))


def merge_candidates(rows: DataFrame, **more: Column) -> DataFrame:
    """Reduce candidate rows to the winner per key, keeping the order fields.

    ``more`` names further aggregates over a key's candidates.

    ``rows`` carries the key, the order fields, value and country_name.  The
    output has the same columns, so it can be merged again with newer rows:
    merging is associative, commutative and idempotent.
    """
    best = rows.groupBy(*KEY).agg(F.max(_ranked_struct()).alias("w"), *[c.alias(name) for name, c in more.items()])
    return best.select(*KEY, *[F.col("w")[c].alias(c) for c in (*ORDER_FIELDS, "value", "country_name")], *more)


def latest_values(clean_rows: DataFrame) -> DataFrame:
    """Current values from cleaned rows (rows with a null value never win)."""
    merged = merge_candidates(clean_rows.where(F.col("value").isNotNull()))
    return merged.select(*LATEST_COLUMNS)


def candidates(clean_rows: DataFrame) -> DataFrame:
    """Cleaned rows with a value, as merge candidates (key, order fields, value, name)."""
    rows = clean_rows.where(F.col("value").isNotNull())
    return rows.select(*KEY, *ORDER_FIELDS, "value", "country_name")


def upsert_current_values(spark: SparkSession, clean_rows: DataFrame, table_root: str) -> str:
    """Merge cleaned rows into the persistent current-values table.

    The table under ``table_root`` keeps each key's winning row together
    with its order fields, so the next merge can compare against it.  The
    new version is the merge of the stored table with the new candidates,
    written to a fresh committed folder; re-applying files that are already
    merged, or applying files in any order, gives the same table.  Returns
    the committed version folder.
    """
    merged = candidates(clean_rows)
    previous = current_version(spark, table_root)
    if previous is not None:
        merged = spark.read.parquet(previous).select(*KEY, *ORDER_FIELDS, "value", "country_name").unionByName(merged)
    table = merge_candidates(merged)
    return write_versioned(spark, table_root, lambda p: table.write.parquet(p))


def read_current_values(spark: SparkSession, version: str) -> DataFrame:
    return spark.read.parquet(version).select(*LATEST_COLUMNS)


def value_revisions(clean_rows: DataFrame) -> DataFrame:
    """How each key's value moved between the releases that carry it."""
    rows = clean_rows.where(F.col("value").isNotNull())
    ranked = _ranked_struct()
    grouped = rows.groupBy(*KEY).agg(
        F.count_distinct("file_name").alias("n_files"),
        F.min(ranked).alias("first"),
        F.max(ranked).alias("last"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )
    return grouped.where(F.col("n_files") >= 2).select(
        *KEY,
        "n_files",
        F.col("first")["value"].alias("first_value"),
        F.col("last")["value"].alias("latest_value"),
        "min_value",
        "max_value",
    )


def value_history(clean_rows: DataFrame) -> DataFrame:
    """Each key's current value over time, with the period in which it was current.

    A file counts from its first delivery on.  A row starts when the key's
    value appears or becomes another number, and ends when the next one
    starts (valid_to null: still current).  Candidates are reduced to one per
    key and arrival time before the windows, whose groups hold one key.
    """
    arrivals = clean_rows.where(F.col("value").isNotNull()).groupBy(*KEY, F.col("first_received_at").alias("valid_from")).agg(
        F.max(_ranked_struct()).alias("_best")
    )
    in_time = Window.partitionBy(*KEY).orderBy("valid_from")
    current = arrivals.withColumn("_best", F.max("_best").over(in_time)).select(
        *KEY, "valid_from", F.col("_best")["value"].alias("value"), F.col("_best")["file_name"].alias("file_name")
    )
    changed = current.withColumn("_before", F.lag("value").over(in_time)).where(~F.col("value").eqNullSafe(F.col("_before")))
    return changed.select(*KEY, "valid_from", F.lead("valid_from").over(in_time).alias("valid_to"), "value", "file_name")
