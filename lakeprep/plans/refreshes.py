"""Current values kept up to date from new files only.

Each refresh is a committed version folder with three parts:

* ``values``: the current value of every key, with the order fields that the
  next merge compares, and ``before``, the key's value before this refresh;
* ``files``: every file merged so far, so that none is merged twice;
* ``report``: what each refresh so far changed, per dataset.

File names and arrival times are read first.  Only if there are new files are
lines read, and only those that arrived in the time that the new files span.
All new files are cleaned in one pass, also those of several months, and each
month's refresh merges its own share.  A refresh that is stopped leaves no
version, so the next run takes the same files again and merges them once.
"""

from __future__ import annotations

import datetime as dt
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeprep.operators import releases, reshape
from lakeprep.session import source_lake, together
from lakeprep.sinks.retention import MonthlyVersions
from lakeprep.sinks.versioned import current_version, path_exists, remove_made, write_versioned
from lakeprep.sources.tables import export_lines

VALUES = (
    "dataset string, country_code string, year int, release_date date, first_received_at timestamp_ntz, file_name string, "
    "line_no int, value double, country_name string, before double"
)
FILES = "file_name string, dataset string, rejected boolean, month date"
REPORT = "month date, dataset string, new_files bigint, rejected_files bigint, added bigint, changed bigint, n_values bigint"


def _part(spark: SparkSession, version: str | None, name: str, schema: str) -> DataFrame:
    """A part of a version; empty where there is no version yet."""
    return spark.read.schema(schema).parquet(f"{version}/{name}") if version else spark.createDataFrame([], schema)


def clean_new_files(spark: SparkSession, lines: DataFrame, root: str) -> str | None:
    """Clean the files of ``lines`` that no refresh under ``root`` has merged, in a new version under ``root``-new.

    It holds ``values`` and ``files``, both with the month in which the file
    arrived.  Without new files no text is read and nothing is written.
    """
    merged = _part(spark, current_version(spark, root), "files", FILES)
    arrived = lines.groupBy("file_name").agg(F.min("received_at").alias("received_at"), F.min("dataset").alias("dataset"))
    # Kept for the steps below: one row per new file, found by reading the whole table's names and times.
    arrived = arrived.join(merged, "file_name", "left_anti").persist()
    try:
        first, last = arrived.agg(F.min("received_at"), F.max("received_at")).first()
        return None if first is None else _clean(spark, lines, arrived, first, last, root)
    finally:
        arrived.unpersist()


def _clean(spark: SparkSession, lines: DataFrame, arrived: DataFrame, first: dt.datetime, last: dt.datetime, root: str) -> str:
    span = lines.where(F.col("received_at").between(F.lit(first), F.lit(last)))
    rows, rejected = reshape.clean_exports(span.join(arrived, ["file_name", "received_at"], "left_semi"))
    refused = rejected.select("file_name", F.lit(True).alias("rejected"))
    files = arrived.join(refused, "file_name", "left").select(
        "file_name", "dataset", F.coalesce("rejected", F.lit(False)).alias("rejected"), F.trunc("received_at", "month").alias("month")
    )

    found = releases.candidates(rows).withColumn("month", F.trunc("first_received_at", "month")).hint("rebalance", "month")

    def write(path: str) -> None:
        together(
            spark,
            lambda: found.write.partitionBy("month").parquet(f"{path}/values"),
            lambda: files.coalesce(1).write.parquet(f"{path}/files"),
        )

    return write_versioned(spark, f"{root}-new", write)


def refresh(spark: SparkSession, new: str, month: dt.date, root: str, versions: MonthlyVersions | None = None) -> str:
    """Merge the files of ``new`` that arrived in ``month`` into the newest version under ``root``; returns the next one.

    With ``versions``, it becomes the version of its month.
    """
    previous = current_version(spark, root)
    arrived = F.col("month") == F.lit(month)
    held = _part(spark, previous, "values", VALUES).withColumn("before", F.col("value"))
    # Only this month's folder is listed; there is none if all its files were rejected.
    folder = f"{new}/values/month={month.isoformat()}"
    incoming = _part(spark, new if path_exists(spark, folder) else None, f"values/month={month.isoformat()}", VALUES)
    taken = _part(spark, new, "files", FILES).where(arrived)

    def write_values(path: str) -> None:
        releases.merge_candidates(held.unionByName(incoming), before=F.max("before")).write.parquet(f"{path}/values")
        values = _part(spark, path, "values", VALUES).groupBy("dataset").agg(
            F.count_if(F.col("before").isNull()).alias("added"),
            F.count_if(F.col("before") != F.col("value")).alias("changed"),
            F.count(F.lit(1)).alias("n_values"),
        )
        counts = taken.groupBy("dataset").agg(F.count(F.lit(1)).alias("new_files"), F.count_if("rejected").alias("rejected_files"))
        report = counts.join(values, "dataset", "left").na.fill(0).select(F.lit(month).alias("month"), *_columns(REPORT)[1:])
        _part(spark, previous, "report", REPORT).unionByName(report).coalesce(1).write.parquet(f"{path}/report")

    def write(path: str) -> None:
        merged = _part(spark, previous, "files", FILES).unionByName(taken).coalesce(1)
        together(spark, lambda: write_values(path), lambda: merged.write.parquet(f"{path}/files"))
        if versions:
            versions.publish(month, path)

    return write_versioned(spark, root, write)


def _columns(schema: str) -> list[str]:
    return [column.split()[0] for column in schema.split(", ")]


def refresh_by_month(spark: SparkSession, lines: DataFrame, root: str, versions: MonthlyVersions | None = None) -> str | None:
    """One refresh for each calendar month in which new files arrived, oldest first; returns the newest version."""
    new = clean_new_files(spark, lines, root)
    if new is not None:
        for month in _part(spark, new, "files", FILES).select("month").distinct().orderBy("month").collect():
            refresh(spark, new, month[0], root, versions)
            if versions:
                versions.clean()
        remove_made(spark, new)
    return current_version(spark, root)


def refresh_new_deliveries(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Refresh the current values month by month, and report what each refresh so far changed."""
    version = refresh_by_month(spark, export_lines(spark, tables_dir), root or f"{source_lake(spark, tables_dir)}/refreshes")
    return _part(spark, version, "report", REPORT)


def keep_monthly_versions(spark: SparkSession, tables_dir: str, keep: int = 12, root: str | None = None) -> DataFrame:
    """Publish the current values of every month with new files, and keep the newest ``keep`` versions.

    Returns each published month (version), whether it can still be opened
    (kept), and how many values and source files its version holds.
    """
    root = root or f"{source_lake(spark, tables_dir)}/monthly_versions"
    versions = MonthlyVersions(spark, root, keep)
    refresh_by_month(spark, export_lines(spark, tables_dir), root, versions)
    with ExitStack() as readers:
        held = spark.createDataFrame([], f"{VALUES}, version date")
        kept = list(versions.kept())
        for month in kept:
            held = held.unionByName(_part(spark, readers.enter_context(versions.open(month)), "values", VALUES).withColumn("version", F.lit(month)))
        counts = held.groupBy("version").agg(F.count(F.lit(1)).alias("n_values"), F.count_distinct("file_name").alias("n_files"))
        months = spark.createDataFrame([(m, m in kept) for m in versions.months()], "version date, kept boolean")
        report = months.join(counts, "version", "left").select(
            "version", "kept", *(F.when(F.col("kept"), F.coalesce(n, F.lit(0))).alias(n) for n in ("n_values", "n_files"))
        )
        # Stored while the versions are held open.
        stored = write_versioned(spark, f"{root}-report", lambda p: report.coalesce(1).write.parquet(p))
    return spark.read.parquet(stored)
