"""Running saved SQL against the catalog, and previewing tables.

The SQL texts are a handful of saved statements, so they are read on the
driver and submitted one after another; each result is computed and stored
by Spark, and its row count is observed while it is written, so every query
runs exactly once.
"""

from __future__ import annotations

import re

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType
from lakeprep.sinks.versioned import mark_committed, new_version_path

REPORT_SCHEMA = "query_id bigint, query_name string, status string, row_count bigint, error string, location string"


def preview(spark: SparkSession, table: str, n: int = 10, order_by=None) -> DataFrame:
    """All columns of at most ``n`` rows of ``table``, ordered if asked."""
    df = spark.table(table)
    if order_by:
        df = df.orderBy(*order_by)
    return df.limit(n)


def preview_order():
    """Order of the indicator table preview: code, year, value (nulls first), name."""
    return [
        F.col("country_code").asc(),
        F.col("year").asc(),
        F.col("value").asc_nulls_first(),
        F.col("country_name").asc(),
    ]


def _first_line(message: str) -> str:
    return message.strip().splitlines()[0] if message.strip() else message
