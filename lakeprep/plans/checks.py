"""Jobs that check raw export files and the manifest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakeprep.operators import checks
from lakeprep.session import source_lake
from lakeprep.sinks.versioned import write_versioned
from lakeprep.sources.tables import export_lines, read_table


def export_header_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Release date, year span and header layout of each export file."""
    return checks.header_check(export_lines(spark, tables_dir))


def _side_table(spark: SparkSession, df: DataFrame, out: str) -> DataFrame:
    version = write_versioned(spark, out, lambda p: df.write.parquet(p))
    return spark.read.parquet(version)


def stray_export_lines(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Quarantine non-country lines after each header into a side table."""
    stray = checks.stray_lines(export_lines(spark, tables_dir))
    return _side_table(spark, stray, out or f"{source_lake(spark, tables_dir)}/quarantine/stray_lines")


def unknown_country_lines(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Set aside body lines with a country code that is not known."""
    unknown = checks.unknown_country_lines(export_lines(spark, tables_dir), read_table(spark, tables_dir, "country_meta"))
    target = out or f"{source_lake(spark, tables_dir)}/quarantine/unknown_country_lines"
    return _side_table(spark, unknown, target)


def repeated_body_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.repeated_body_lines(export_lines(spark, tables_dir))


def approx_distinct_countries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.approx_distinct_countries(export_lines(spark, tables_dir))


def late_export_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.late_files(export_lines(spark, tables_dir))


def redelivered_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.redelivered_files(export_lines(spark, tables_dir))


def unlisted_export_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.unlisted_files(export_lines(spark, tables_dir), read_table(spark, tables_dir, "file_manifest"))


def delivery_volume_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.delivery_volume_by_month(export_lines(spark, tables_dir))


def check_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per manifest entry: delivered, length and number of deliveries."""
    return checks.check_manifest(read_table(spark, tables_dir, "file_manifest"), export_lines(spark, tables_dir))


def dataset_releases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Releases per dataset: files, countries covered and arrival window."""
    return checks.dataset_releases(export_lines(spark, tables_dir))
