"""Static pages: object keys, URLs and which version of a key to publish."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeprep.functions.urls import (
    DEFAULT_BASE_URL,
    DEFAULT_CONTENT_TYPE,
    object_key,
    public_url,
    unsafe_key,
)


def address_pages(pages: DataFrame, base_url: str = DEFAULT_BASE_URL) -> DataFrame:
    """Each page row with its object key, content type and public URL."""
    key = object_key(F.col("folder"), F.col("file_name"))
    return pages.select(
        "doc_id",
        key.alias("key"),
        F.coalesce(F.col("content_type"), F.lit(DEFAULT_CONTENT_TYPE)).alias("content_type"),
        public_url(key, base_url).alias("url"),
    )


def publish_plan(pages: DataFrame, base_url: str = DEFAULT_BASE_URL) -> DataFrame:
    """Status of every page row: rejected, published or superseded.

    The newest row of each key (updated_at, then doc_id) is published.  The
    winner per key comes from a grouped max, which aggregates map-side, and
    joins back on the key.
    """
    addressed = pages.select(
        "doc_id",
        "updated_at",
        "content",
        object_key(F.col("folder"), F.col("file_name")).alias("key"),
        F.coalesce(F.col("content_type"), F.lit(DEFAULT_CONTENT_TYPE)).alias("content_type"),
    )
    rejected = unsafe_key(F.col("key")) | F.col("content").isNull()
    candidates = addressed.withColumn("_rejected", rejected)
    winners = (
        candidates.where(~F.col("_rejected"))
        .groupBy("key")
        .agg(F.max(F.struct("updated_at", "doc_id"))["doc_id"].alias("_winner"))
    )
    joined = candidates.join(winners, "key", "left")
    status = (
        F.when(F.col("_rejected"), F.lit("rejected"))
        .when(F.col("doc_id") == F.col("_winner"), F.lit("published"))
        .otherwise(F.lit("superseded"))
    )
    return joined.select(
        "doc_id",
        "key",
        "content_type",
        status.alias("status"),
        F.length("content").cast("bigint").alias("n_bytes"),
        F.when(status == "published", public_url(F.col("key"), base_url)).alias("url"),
        "content",
    )
