"""Writing objects and staged files from executors.

Spark's writers produce part files, but publishing a page or staging an
export file needs one object at an exact key.  These writers run inside
``mapInArrow`` tasks and write through ``pyarrow.fs``, which reaches local
disks, HDFS and S3-compatible stores alike.  A retried task writes the same
bytes to the same keys again, so retries and reruns are idempotent.
"""

from __future__ import annotations

import hashlib
import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

from lakeprep.sinks.versioned import hadoop_fs

# Ship this module's functions with the tasks, so executors need no
# installed copy of the package to run the writers.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

OBJECT_REPORT_SCHEMA = "key string, n_bytes bigint, written boolean, error string"
FILE_REPORT_SCHEMA = "key string, n_lines bigint, n_bytes bigint"
CHUNK = 1 << 20


def qualified(spark: SparkSession, root: str) -> str:
    """``root`` with the file system that Spark resolves it on."""
    filesystem, path = hadoop_fs(spark, root)
    return filesystem.makeQualified(path).toString()


def filesystem_for(root: str):
    """``(filesystem, base_path)`` for a root folder given as a path or URI."""
    from pyarrow import fs as pafs

    if root.startswith("file:") and not root.startswith("file://"):
        root = root[len("file:"):]
    if "://" not in root:
        return pafs.LocalFileSystem(), root.rstrip("/")
    filesystem, base = pafs.FileSystem.from_uri(root)
    return filesystem, base.rstrip("/")


def _ensure_parent(filesystem, path: str) -> None:
    parent = path.rsplit("/", 1)[0]
    if parent:
        filesystem.create_dir(parent, recursive=True)


def write_objects(df: DataFrame, root: str) -> DataFrame:
    """Write each row's ``content`` to ``<root>/<key>`` with its content type.

    ``df`` has key, content (binary) and content_type.  Returns one report
    row per input row; a row whose write fails reports the error instead of
    failing the job.
    """
    root = qualified(df.sparkSession, root)

    def _write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base = filesystem_for(root)
        for batch in batches:
            keys, sizes, oks, errors = [], [], [], []
            cols = batch.to_pydict()
            for key, content, content_type in zip(cols["key"], cols["content"], cols["content_type"]):
                path = f"{base}/{key}"
                data = content or b""
                try:
                    _ensure_parent(filesystem, path)
                    with filesystem.open_output_stream(path, compression=None, metadata={"Content-Type": content_type}) as out:
                        out.write(data)
                    keys.append(key), sizes.append(len(data)), oks.append(True), errors.append(None)
                except (OSError, ValueError) as exc:
                    keys.append(key), sizes.append(None), oks.append(False), errors.append(str(exc))
            yield pa.RecordBatch.from_pydict(
                {"key": keys, "n_bytes": sizes, "written": oks, "error": errors},
                schema=pa.schema(
                    [("key", pa.string()), ("n_bytes", pa.int64()), ("written", pa.bool_()), ("error", pa.string())]
                ),
            )

    return df.select("key", "content", "content_type").mapInArrow(_write, OBJECT_REPORT_SCHEMA)


def write_line_files(lines: DataFrame, root: str) -> DataFrame:
    """Write text files from lines: ``<root>/<key>`` holds its lines in order.

    ``lines`` has key, line_no and text.  Lines are hash-partitioned by key
    and sorted within partitions, so each task streams its files one after
    another and holds no file in memory.  Returns key, n_lines, n_bytes.
    """
    root = qualified(lines.sparkSession, root)
    ordered = lines.select("key", "line_no", "text").repartition("key").sortWithinPartitions("key", "line_no")
    schema = pa.schema([("key", pa.string()), ("n_lines", pa.int64()), ("n_bytes", pa.int64())])

    def _write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base = filesystem_for(root)
        done = {"key": [], "n_lines": [], "n_bytes": []}
        state = {"key": None, "out": None, "lines": 0, "bytes": 0}

        def close() -> None:
            if state["out"] is not None:
                state["out"].close()
                done["key"].append(state["key"])
                done["n_lines"].append(state["lines"])
                done["n_bytes"].append(state["bytes"])
            state.update(key=None, out=None, lines=0, bytes=0)

        for batch in batches:
            cols = batch.to_pydict()
            for key, text in zip(cols["key"], cols["text"]):
                if key != state["key"]:
                    close()
                    path = f"{base}/{key}"
                    _ensure_parent(filesystem, path)
                    state.update(key=key, out=filesystem.open_output_stream(path))
                data = (text + "\n").encode("utf-8")
                state["out"].write(data)
                state["lines"] += 1
                state["bytes"] += len(data)
            if done["key"]:
                yield pa.RecordBatch.from_pydict(done, schema=schema)
                done = {"key": [], "n_lines": [], "n_bytes": []}
        close()
        if done["key"]:
            yield pa.RecordBatch.from_pydict(done, schema=schema)

    return ordered.mapInArrow(_write, FILE_REPORT_SCHEMA)


def list_objects(spark: SparkSession, root: str) -> DataFrame:
    """Every file under ``root``: key (its path below ``root``) and n_bytes.

    The folders right under ``root`` are listed by different tasks.
    """
    root = qualified(spark, root)

    def listing(recursive: bool):
        def _list(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            from pyarrow import fs as pafs

            filesystem, base = filesystem_for(root)
            for batch in batches:
                for folder in batch.column(0).to_pylist():
                    selector = pafs.FileSelector(f"{base}/{folder}".rstrip("/"), allow_not_found=True, recursive=recursive)
                    found = [i for i in filesystem.get_file_info(selector) if i.is_file or not recursive]
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array([i.path[len(base) + 1 :] for i in found], pa.string()),
                            pa.array([i.size if i.is_file else None for i in found], pa.int64()),
                        ],
                        ["key", "n_bytes"],
                    )

        return _list

    schema = "key string, n_bytes bigint"
    top = spark.createDataFrame([("",)], "key string").mapInArrow(listing(False), schema)
    folders = top.where("n_bytes IS NULL").select("key").repartition(spark.sparkContext.defaultParallelism)
    return top.where("n_bytes IS NOT NULL").unionByName(folders.mapInArrow(listing(True), schema))


def _digest(filesystem, path: str) -> tuple[int, str]:
    """Length and SHA-256 of a stored file, read in chunks."""
    n_bytes, digest = 0, hashlib.sha256()
    with filesystem.open_input_stream(path, compression=None) as stored:
        while chunk := stored.read(CHUNK):
            n_bytes += len(chunk)
            digest.update(chunk)
    return n_bytes, digest.hexdigest()


def object_digests(spark: SparkSession, root: str, keys: DataFrame | None = None) -> DataFrame:
    """key, n_bytes and sha256 (lower-case hex) of files under ``root``, from their stored bytes.

    ``keys`` names the files in its column key; without it, all are read.
    Both facts are null for a key that is no file.
    """
    keys = (list_objects(spark, root) if keys is None else keys).select("key").repartition(spark.sparkContext.defaultParallelism)
    root = qualified(spark, root)

    def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base = filesystem_for(root)
        for batch in batches:
            rows = []
            for key in batch.column(0).to_pylist():
                path = f"{base}/{key}"
                n_bytes, digest = _digest(filesystem, path) if filesystem.get_file_info(path).is_file else (None, None)
                rows.append({"key": key, "n_bytes": n_bytes, "sha256": digest})
            yield pa.RecordBatch.from_pylist(rows, pa.schema([("key", pa.string()), ("n_bytes", pa.int64()), ("sha256", pa.string())]))

    return keys.mapInArrow(_read, "key string, n_bytes bigint, sha256 string")


def remove_objects(keys: DataFrame, root: str) -> int:
    """Remove the files ``<root>/<key>``, which the caller must have written itself; returns how many were there."""
    root = qualified(keys.sparkSession, root)

    def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base = filesystem_for(root)
        for batch in batches:
            there = [k for k in batch.column(0).to_pylist() if filesystem.get_file_info(f"{base}/{k}").is_file]
            for key in there:
                filesystem.delete_file(f"{base}/{key}")
            yield pa.RecordBatch.from_pydict({"key": there}, schema=pa.schema([("key", pa.string())]))

    return keys.select("key").mapInArrow(_remove, "key string").count()


def copy_objects(pairs: DataFrame, source_root: str, target_root: str) -> DataFrame:
    """Copy files byte for byte: ``pairs`` has source and target, paths below the two roots.

    Returns source, target, and n_bytes and sha256 of the copy as read back;
    both are null where the source is no file.
    """
    spark = pairs.sparkSession
    source_root, target_root = qualified(spark, source_root), qualified(spark, target_root)
    schema = pa.schema([("source", pa.string()), ("target", pa.string()), ("n_bytes", pa.int64()), ("sha256", pa.string())])

    def _copy(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sources, source_base = filesystem_for(source_root)
        targets, target_base = filesystem_for(target_root)
        for batch in batches:
            rows = []
            for source, target in zip(*[c.to_pylist() for c in batch.columns]):
                n_bytes = digest = None
                if sources.get_file_info(f"{source_base}/{source}").is_file:
                    path = f"{target_base}/{target}"
                    _ensure_parent(targets, path)
                    with (
                        sources.open_input_stream(f"{source_base}/{source}", compression=None) as read,
                        targets.open_output_stream(path, compression=None) as out,
                    ):
                        while chunk := read.read(CHUNK):
                            out.write(chunk)
                    n_bytes, digest = _digest(targets, path)
                rows.append({"source": source, "target": target, "n_bytes": n_bytes, "sha256": digest})
            yield pa.RecordBatch.from_pylist(rows, schema)

    spread = pairs.select("source", "target").repartition(spark.sparkContext.defaultParallelism)
    return spread.mapInArrow(_copy, "source string, target string, n_bytes bigint, sha256 string")
