"""Clean export files as their lines stream in.

Lines arrive in ``received_at`` order, and all lines of one delivery share
its ``received_at``, so a delivery is complete once a later ``received_at``
has been seen: that time is the watermark.  Each micro-batch (through
``foreachBatch``) adds its lines to the held-back lines of incomplete
deliveries, cleans the deliveries that are now complete with the batch
cleaning plan, and holds back the rest.  A file name already cleaned is
never cleaned again, so a redelivery adds nothing.  Late files are kept:
completeness depends on arrival order, not on release dates.

State lives in plain folders under ``state_root``.  A batch writes
everything into a fresh folder and then a commit record naming it; a batch
replayed after a crash finds its record and does nothing, and a batch that
crashed before its record is simply redone in a new folder.  Together with
the stream's own checkpoint this neither loses nor repeats rows.

Each commit record carries the whole current state as folder lists, so a
batch reads only the newest record.  Growing state (done file names, current
values) lies in key buckets: a batch reads the buckets that its files touch,
adds what is new to them, and rewrites a bucket only once that bucket has
``COMPACT_EVERY`` folders.  Current values are bucketed by dataset, as a file
belongs to one dataset but holds all its countries and years.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterable

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakeprep.operators import releases, reshape
from lakeprep.session import together
from lakeprep.sinks.versioned import hadoop_fs, path_exists, read_text_file, write_text_file

LINE_SCHEMA = "line_id bigint, dataset string, file_name string, line_no int, text string, received_at timestamp_ntz"
DONE_SCHEMA = "file_name string"
LINE_COLUMNS = ("line_id", "dataset", "file_name", "line_no", "text", "received_at")

# Buckets of growing state (a stored state keeps its number), and the folders a bucket may have before they
# are folded into one.
BUCKETS = 16
COMPACT_EVERY = 16


def _commit_names(spark: SparkSession, state_root: str) -> list[str]:
    fs, path = hadoop_fs(spark, f"{state_root}/commits")
    if not fs.exists(path):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(path) if s.getPath().getName().endswith(".json"))


def last_commit(spark: SparkSession, state_root: str) -> dict | None:
    """The newest commit record of ``state_root``, or None."""
    names = _commit_names(spark, state_root)
    return json.loads(read_text_file(spark, f"{state_root}/commits/{names[-1]}")) if names else None


def bucket_of(column: str) -> Column:
    return F.pmod(F.hash(column), F.lit(BUCKETS))


def read_buckets(spark: SparkSession, state: dict[str, list[str]], schema: StructType | str, buckets: Iterable[int] | None = None) -> DataFrame:
    """The rows of the given buckets, or of all."""
    chosen = state if buckets is None else [str(b) for b in buckets if str(b) in state]
    paths = [path for bucket in chosen for path in state[bucket]]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def add_to_buckets(
    spark: SparkSession, state: dict[str, list[str]], delta: DataFrame, column: str, folder: str, fold: Callable[[DataFrame], DataFrame]
) -> dict[str, list[str]]:
    """Store ``delta`` under ``folder`` and return the state's new folder lists by bucket of ``column``.

    A bucket is the union of its folders.  Only buckets with new rows change:
    each gets one more folder or, at ``COMPACT_EVERY``, one folder with the
    ``fold`` of them all.  ``fold`` must be idempotent, so the state means
    the same either way.
    """

    def write(rows: DataFrame, path: str) -> dict[str, str]:
        # Rebalancing splits the rows of a large bucket over several tasks.
        rows.withColumn("_bucket", bucket_of(column)).hint("rebalance", "_bucket").write.partitionBy("_bucket").parquet(path)
        fs, written = hadoop_fs(spark, path)
        names = [s.getPath().getName() for s in fs.listStatus(written) if s.isDirectory()]
        return {name.removeprefix("_bucket="): f"{path}/{name}" for name in names if name.startswith("_bucket=")}

    new = {bucket: [*state.get(bucket, []), path] for bucket, path in write(delta, folder).items()}
    full = {bucket: paths for bucket, paths in new.items() if len(paths) >= COMPACT_EVERY}
    if full:
        folded = write(fold(read_buckets(spark, full, delta.schema)), f"{folder}-folded")
        new |= {bucket: [path] for bucket, path in folded.items()}
    return state | new


class CompletedFiles:
    """``foreachBatch`` handler that hands each completed file to ``on_files``.

    ``on_files(lines, folder, last)`` receives the lines of newly completed
    deliveries (read back from storage), a fresh folder to write into and
    the newest earlier commit record (None at first); it returns entries to
    store in this batch's commit record.
    """

    def __init__(self, spark: SparkSession, state_root: str, on_files: Callable[[DataFrame, str, dict | None], dict]):
        self.spark = spark
        self.root = state_root.rstrip("/")
        self.on_files = on_files

    def _empty_lines(self) -> DataFrame:
        return self.spark.createDataFrame([], LINE_SCHEMA)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        spark = self.spark
        last = last_commit(spark, self.root)
        seen = last.get("last_stream_batch") if last else None
        if seen is not None and batch_id <= seen:
            return  # a replayed batch that was committed before a crash
        seq = last["seq"] + 1 if last else 0
        folder = f"{self.root}/batches/{seq:012d}-{uuid.uuid4().hex[:8]}"
        held = spark.read.parquet(last["held"]) if last else self._empty_lines()
        done = last["done"] if last else {}
        # Cached for the batch: its lineage (the batch's source files and the
        # committed held lines) stays readable, so lost blocks are recomputed.
        lines = batch.select(*LINE_COLUMNS).unionByName(held).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            watermark, touched = lines.agg(F.max("received_at"), F.collect_set(bucket_of("file_name"))).first()
            if watermark is None:
                complete, waiting = lines.limit(0), lines
            else:
                complete = lines.where(F.col("received_at") < F.lit(watermark))
                waiting = lines.where(F.col("received_at") >= F.lit(watermark))
            # Adaptive execution broadcasts the done names while they are few.
            fresh = complete.join(read_buckets(spark, done, DONE_SCHEMA, touched), "file_name", "left_anti")
            fresh = fresh.persist(StorageLevel.MEMORY_AND_DISK)
            new_done = fresh.select("file_name").distinct()
            extra, done, _ = together(
                spark,
                lambda: self.on_files(fresh, folder, last),
                lambda: add_to_buckets(spark, done, new_done, "file_name", f"{folder}/done", lambda d: d.distinct()),
                lambda: waiting.write.parquet(f"{folder}/held"),
            )
            fresh.unpersist()
        finally:
            lines.unpersist()
        record = {"seq": seq, "last_stream_batch": batch_id, "folder": folder, "held": f"{folder}/held", "done": done, **extra}
        write_text_file(spark, f"{self.root}/commits/{seq:012d}.json", json.dumps(record))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        self.process(batch, batch_id)


def held_lines(spark: SparkSession, state_root: str) -> DataFrame:
    """Lines of deliveries still held back, of files not cleaned yet.

    Reading them commits nothing: lines that arrive later complete the same
    deliveries.
    """
    last = last_commit(spark, state_root.rstrip("/"))
    if last is None:
        return spark.createDataFrame([], LINE_SCHEMA)
    held = spark.read.parquet(last["held"])
    touched = held.agg(F.collect_set(bucket_of("file_name"))).first()[0]
    return held.join(read_buckets(spark, last["done"], DONE_SCHEMA, touched), "file_name", "left_anti").select(*LINE_COLUMNS)


def run_stream(
    spark: SparkSession,
    lines_stream: DataFrame,
    handler: CompletedFiles,
    checkpoint: str,
) -> None:
    """Run the stream over all available input; deliveries that may go on stay held back."""
    query = (
        lines_stream.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def parquet_line_stream(spark: SparkSession, source_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Export lines arriving as Parquet files in ``source_dir``, oldest first."""
    return spark.readStream.schema(LINE_SCHEMA).option("maxFilesPerTrigger", str(files_per_batch)).parquet(source_dir)


# -- cleaning as files complete -------------------------------------------------

def _write_clean(lines: DataFrame, folder: str, last: dict | None) -> dict:
    rows, rejected = reshape.clean_exports(lines)
    together(
        lines.sparkSession,
        lambda: rows.select(*reshape.CLEAN_COLUMNS).write.parquet(f"{folder}/rows"),
        lambda: rejected.write.parquet(f"{folder}/rejected"),
    )
    return {"rows": f"{folder}/rows", "rejected": f"{folder}/rejected"}


def clean_handler(spark: SparkSession, state_root: str) -> CompletedFiles:
    return CompletedFiles(spark, state_root, _write_clean)


def cleaned_rows(spark: SparkSession, state_root: str) -> DataFrame:
    """The long table so far: rows of every committed batch."""
    records = f"{state_root}/commits"
    # All records are read in one job.
    found = spark.read.schema("rows string").json(records).where("rows IS NOT NULL").collect() if path_exists(spark, records) else []
    paths = [record.rows for record in found]
    if not paths:
        return spark.createDataFrame([], "dataset string, file_name string, line_no int, country_name string, "
                                         "country_code string, year int, value double")
    return spark.read.parquet(*paths).select(*reshape.CLEAN_COLUMNS)


def stream_clean(spark: SparkSession, lines_stream: DataFrame, state_root: str, flush: bool = True) -> DataFrame:
    """Clean a stream of export lines into the long table and return it.

    With ``flush`` the result also has the rows of deliveries held back so
    far; a later run cleans them again once they are complete.
    """
    run_stream(spark, lines_stream, clean_handler(spark, state_root), f"{state_root}/_checkpoint")
    rows = cleaned_rows(spark, state_root)
    if not flush:
        return rows
    held, _ = reshape.clean_exports(held_lines(spark, state_root))
    return rows.unionByName(held.select(*reshape.CLEAN_COLUMNS))


# -- current values as files complete --------------------------------------------

def _upsert(lines: DataFrame, folder: str, last: dict | None) -> dict:
    spark = lines.sparkSession
    rows, _ = reshape.clean_exports(lines)
    delta = releases.merge_candidates(rows.where(F.col("value").isNotNull()))
    state = last["state"] if last else {}
    return {"state": add_to_buckets(spark, state, delta, "dataset", f"{folder}/state", releases.merge_candidates)}


def _held_values(spark: SparkSession, state_root: str) -> DataFrame | None:
    last = last_commit(spark, state_root)
    paths = [path for folders in last["state"].values() for path in folders] if last else []
    return spark.read.parquet(*paths) if paths else None


def latest_handler(spark: SparkSession, state_root: str) -> CompletedFiles:
    return CompletedFiles(spark, state_root, _upsert)


def current_values(spark: SparkSession, state_root: str) -> DataFrame:
    """The current-values table: one row per dataset, country and year."""
    held = _held_values(spark, state_root)
    if held is None:
        return spark.createDataFrame([], "dataset string, country_code string, year int, value double, "
                                         "country_name string, file_name string")
    return releases.merge_candidates(held).select(*releases.LATEST_COLUMNS)


def stream_latest(spark: SparkSession, lines_stream: DataFrame, state_root: str, flush: bool = True) -> DataFrame:
    """Keep current values up to date from a stream of export lines.

    With ``flush`` the result also counts deliveries held back so far.
    """
    run_stream(spark, lines_stream, latest_handler(spark, state_root), f"{state_root}/_checkpoint")
    if not flush:
        return current_values(spark, state_root)
    held, _ = reshape.clean_exports(held_lines(spark, state_root))
    new = releases.merge_candidates(held.where(F.col("value").isNotNull()))
    stored = _held_values(spark, state_root)
    return releases.merge_candidates(new if stored is None else stored.unionByName(new)).select(*releases.LATEST_COLUMNS)
