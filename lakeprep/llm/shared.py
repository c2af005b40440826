"""Helpers the operators share: saved intermediate results, positions, linked groups."""

from __future__ import annotations

import tempfile
import uuid
import zipfile
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakeprep.session import checkpoint_dir

PACKAGE = Path(__file__).resolve().parent.parent
_shipped: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Send this package to the workers, once per application, so that tasks can call its functions."""
    context = spark.sparkContext
    if context.applicationId not in _shipped and PACKAGE.is_dir():
        archive = Path(tempfile.mkdtemp(prefix="package-")) / f"{PACKAGE.name}.zip"
        with zipfile.ZipFile(archive, "w") as out:
            for path in sorted(PACKAGE.rglob("*.py")):
                out.write(path, path.relative_to(PACKAGE.parent))
        context.addPyFile(str(archive))
        _shipped.add(context.applicationId)


def in_batches(df: DataFrame, function: Callable, schema: str | StructType) -> DataFrame:
    """``df.mapInArrow`` for a function of this package."""
    ship_package(df.sparkSession)
    return df.mapInArrow(function, schema)


def shared_folder(spark: SparkSession) -> str:
    """The folder that the whole cluster sees for intermediate results.

    The session's checkpoint folder; where none is set, one beside the SQL
    warehouse becomes the checkpoint folder.
    """
    if not spark.sparkContext.getCheckpointDir():
        base = checkpoint_dir(spark) or spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/checkpoints"
        spark.sparkContext.setCheckpointDir(base)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def saved(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept as a table in the shared folder, so a lost executor costs no recomputation.

    Plans over it start from its true size; a checkpoint would keep the
    estimate, which multiplies with every join of a loop.
    """
    path = f"{shared_folder(df.sparkSession)}/saved-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def prefix_sums(df: DataFrame, group: str, key: str, value: Column, name: str, per_bucket: int = 50_000) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the rows of the same ``group`` that come before.

    The order is a hash of ``key``, which should hardly repeat.  A group may
    hold most rows, so the hash splits it into buckets; each bucket starts
    from the sum of the earlier ones.
    """
    n_buckets = max(1, -(-df.count() // per_bucket))
    rows = df.withColumns({"_bucket": F.pmod(F.xxhash64(key), F.lit(n_buckets)).cast("int"), "_value": value.cast("long")})
    sums = rows.groupBy(F.col(group).alias("_group"), F.col("_bucket").alias("_of")).agg(F.sum("_value").alias("_sum"))
    before = Window.partitionBy("_group").orderBy("_of").rowsBetween(Window.unboundedPreceding, -1)
    bases = sums.select("_group", "_of", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_base"))
    inside = Window.partitionBy(group, "_bucket").orderBy(key).rowsBetween(Window.unboundedPreceding, -1)
    return (
        rows.withColumn("_inside", F.coalesce(F.sum("_value").over(inside), F.lit(0)))
        .join(bases, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_bucket") == F.col("_of")))
        .withColumn(name, (F.col("_inside") + F.col("_base")).cast("long"))
        .drop("_bucket", "_value", "_group", "_of", "_base", "_inside")
    )


def linked_groups(links: DataFrame) -> DataFrame:
    """Connected components of ``links`` (a, b: long), as (node, component).

    The component is its smallest node.  Each round, every node takes the
    smallest label around it; links then connect labels instead of nodes and
    those inside one label vanish, so the links at least halve and a few
    rounds suffice even for long chains.
    """
    links = saved(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    labels = saved(links.select(F.explode(F.array("a", "b")).alias("node")).distinct().withColumn("component", F.col("node")))
    while not links.isEmpty():
        both = links.union(links.select("b", "a"))
        around = both.groupBy(F.col("a").alias("old")).agg(F.min("b").alias("new"))
        step = around.select("old", F.least("old", "new").alias("new"))
        jump = step.select(F.col("old").alias("new"), F.col("new").alias("next"))
        step = saved(step.join(jump, "new").select("old", F.col("next").alias("new")))
        labels = saved(
            labels.join(step, labels.component == step.old, "left")
            .select("node", F.coalesce("new", "component").alias("component"))
        )
        ends = links.join(step, links.a == step.old).select(F.col("new").alias("a"), "b")
        ends = ends.join(step, ends.b == step.old).select("a", F.col("new").alias("b"))
        links = saved(ends.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    return labels
