"""Dataset folders that follow a changing manifest.

A sync copies new and changed files, takes away those that the manifest no
longer routes there, and leaves the others untouched.  Its report, stored
below ``<root>/_sync``, is also the index of the files that belong to the
folders: readers use ``files``.

Only files that the same object has written are removed from storage.  What
an earlier run wrote leaves the index, and its owner can remove it: such
files are reported as "removed" and still found by ``left_over``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeprep.operators import staging
from lakeprep.sinks.objects import copy_objects, list_objects, object_digests, remove_objects
from lakeprep.sinks.versioned import current_version, write_versioned

INDEX_SCHEMA = "target string, change string, n_bytes bigint, sha256 string, written_by string"


class DatasetFolders:
    """The folders under ``<root>/datasets``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._run = uuid.uuid4().hex

    def _index(self) -> DataFrame:
        version = current_version(self.spark, f"{self.root}/_sync")
        if version is None:
            return self.spark.createDataFrame([], INDEX_SCHEMA)
        return self.spark.read.schema(INDEX_SCHEMA).parquet(version).where("change <> 'removed'")

    def files(self) -> DataFrame:
        """target, n_bytes and sha256 of every file that belongs to the folders."""
        return self._index().select("target", "n_bytes", "sha256")

    def left_over(self) -> DataFrame:
        """Files in the folders that don't belong to them: key (as target) and n_bytes."""
        there = list_objects(self.spark, f"{self.root}/datasets").withColumn("key", F.concat(F.lit("datasets/"), "key"))
        return there.join(self._index().select(F.col("target").alias("key")), "key", "left_anti")

    def sync(self, manifest: DataFrame, source: str) -> DataFrame:
        """Make the folders hold what ``manifest`` routes there from folder ``source``.

        ``manifest`` is as for ``lake.stage_source_files``.  Returns one row per
        target that has a file before or after: change ("added", "removed",
        "replaced" where the bytes differ, or "kept"), and the length and
        SHA-256 of the file now stored, null if removed.

        What is copied depends on the bytes in the folder, not on the index, so
        a sync that was stopped can simply be run again.
        """
        spark, root = self.spark, self.root
        wanted = staging.last_listed(staging.source_routes(manifest, list_objects(spark, source)))
        held = self._index().select("target", F.col("sha256").alias("before"), "written_by")
        # Stored once: the folders change while the plan is used.
        planned = wanted.join(held, "target", "full")
        plan = spark.read.parquet(write_versioned(spark, f"{root}/_plans", lambda p: planned.write.parquet(p)))

        mine = plan.where(F.col("source").isNull() & (F.col("written_by") == self._run))
        remove_objects(mine.select(F.col("target").alias("key")), root)

        stored = object_digests(spark, root, plan.where("source IS NOT NULL AND before IS NOT NULL").select(F.col("target").alias("key")))
        alike = plan.select("target", "source", "size").join(stored.withColumnRenamed("key", "target"), "target").where("size = n_bytes")
        alike = alike.select("target", "source", "n_bytes", "sha256")
        offered = object_digests(spark, source, alike.select(F.col("source").alias("key")).distinct())
        same = alike.join(offered.select(F.col("key").alias("source"), "sha256"), ["source", "sha256"]).select("target", "n_bytes", "sha256")
        same = spark.read.parquet(write_versioned(spark, f"{root}/_same", lambda p: same.write.parquet(p)))

        changed = plan.where("source IS NOT NULL").join(same, "target", "left_anti")
        copied = copy_objects(changed, source, root).select("target", "n_bytes", "sha256", F.lit(self._run).alias("_writer"))
        now = copied.unionByName(same.withColumn("_writer", F.lit(None).cast("string")))
        change = (
            F.when(F.col("sha256").isNull(), "removed").when(F.col("before").isNull(), "added")
            .when(F.col("before") != F.col("sha256"), "replaced").otherwise("kept")
        )
        report = plan.select("target", "before", "written_by").join(now, "target", "left").select(
            "target", change.alias("change"), "n_bytes", "sha256", F.coalesce("_writer", "written_by").alias("written_by")
        )
        version = write_versioned(spark, f"{root}/_sync", lambda p: report.write.parquet(p))
        return spark.read.schema(INDEX_SCHEMA).parquet(version).drop("written_by")
