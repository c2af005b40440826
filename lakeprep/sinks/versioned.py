"""Versioned output folders with a commit marker.

A job writes each run into a fresh ``v=<utc time>-<id>`` folder under its
output root and marks it committed only after every file is written.
Readers take the newest committed version.  A run stopped half-way leaves an
uncommitted folder that no reader sees, so a rerun replaces the output
without ever duplicating it, and nothing has to be deleted.

``remove_made`` frees storage, but only under version folders that this
process named itself; folders of other runs are left to their owner.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession

COMMIT_MARKER = "_COMMITTED"

# Version folders that this process named; nobody else can have made them.
_made: set[str] = set()


def hadoop_fs(spark: SparkSession, path: str):
    """The cluster's Hadoop file system for ``path``, and the path as a Hadoop Path."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark._jsparkSession.sessionState().newHadoopConf()
    return hpath.getFileSystem(conf), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = hadoop_fs(spark, path)
    return bool(fs.exists(hpath))


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Create a small file through the cluster's file system."""
    fs, hpath = hadoop_fs(spark, path)
    stream = fs.create(hpath, True)
    try:
        stream.write(bytearray(text.encode("utf-8")))
    finally:
        stream.close()


def read_text_file(spark: SparkSession, path: str) -> str | None:
    fs, hpath = hadoop_fs(spark, path)
    if not fs.exists(hpath):
        return None
    jvm = spark.sparkContext._jvm
    stream = fs.open(hpath)
    try:
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def new_version_path(root: str) -> str:
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    path = f"{root.rstrip('/')}/v={stamp}-{uuid.uuid4().hex[:8]}"
    _made.add(path)
    return path


def made_here(path: str) -> bool:
    """Whether ``path`` is, or lies in, a version folder that this process named."""
    inside = ".." not in path.split("/")
    return inside and any(path == made or path.startswith(f"{made}/") for made in _made)


def remove_made(spark: SparkSession, path: str) -> bool:
    """Remove a file or folder that this process made; anything else stays and gives False."""
    if not made_here(path):
        return False
    fs, hpath = hadoop_fs(spark, path)
    fs.delete(hpath, True)
    return True


def mark_committed(spark: SparkSession, version_path: str) -> None:
    write_text_file(spark, f"{version_path}/{COMMIT_MARKER}", "")


def current_version(spark: SparkSession, root: str) -> str | None:
    """The newest committed version folder under ``root``, or None."""
    fs, hpath = hadoop_fs(spark, root)
    if not fs.exists(hpath):
        return None
    names = sorted(
        (s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory()),
        reverse=True,
    )
    for name in names:
        if name.startswith("v=") and path_exists(spark, f"{root.rstrip('/')}/{name}/{COMMIT_MARKER}"):
            return f"{root.rstrip('/')}/{name}"
    return None


def write_versioned(spark: SparkSession, root: str, write: Callable[[str], None]) -> str:
    """Run ``write(path)`` into a new version folder, then commit it."""
    path = new_version_path(root)
    write(path)
    mark_committed(spark, path)
    return path
