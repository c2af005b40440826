"""Monthly versions of a table, of which only the newest stay.

Versions are committed version folders under one root.  An empty marker file
``_published/month=<first day>/<version>`` makes one the version of its
month.  The newest months are kept; no other version can be opened.

A reader announces itself with a marker file and then checks that its version
is still kept.  An older version is given up first and removed only if no
reader is announced, so either the reader is refused or its files stay.

Only versions made by this process are removed.  What an earlier run left
can't be opened any more and is named by ``left_over``, for its owner to
remove.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from lakeprep.sinks.versioned import COMMIT_MARKER, current_version, hadoop_fs, path_exists, remove_made, write_text_file


class MonthlyVersions:
    def __init__(self, spark: SparkSession, root: str, keep: int = 12):
        if keep < 1:
            raise ValueError("at least one version must be kept")
        self.spark, self.root, self.keep = spark, root.rstrip("/"), keep

    def _names(self, folder: str) -> list[str]:
        fs, path = hadoop_fs(self.spark, folder)
        return sorted(s.getPath().getName() for s in fs.listStatus(path)) if fs.exists(path) else []

    def _committed(self, name: str) -> bool:
        return path_exists(self.spark, f"{self.root}/{name}/{COMMIT_MARKER}")

    def publish(self, month: dt.date, version: str) -> None:
        """Make folder ``version`` the one of ``month`` from its commit on; a later one replaces it."""
        write_text_file(self.spark, f"{self.root}/_published/month={month.isoformat()}/{version.rsplit('/', 1)[-1]}", "")

    def months(self) -> list[dt.date]:
        """Every month that was ever published, oldest first."""
        return [dt.date.fromisoformat(name.removeprefix("month=")) for name in self._names(f"{self.root}/_published")]

    def kept(self) -> dict[dt.date, str]:
        """The version folder of every month that can be opened."""
        found: dict[dt.date, str] = {}
        for month in reversed(self.months()):
            if len(found) == self.keep:
                break
            names = reversed(self._names(f"{self.root}/_published/month={month.isoformat()}"))
            name = next((n for n in names if self._committed(n)), None)
            if name:
                found[month] = f"{self.root}/{name}"
        return dict(sorted(found.items()))

    @contextmanager
    def open(self, month: dt.date) -> Iterator[str]:
        """The version folder of ``month``, whose files stay until the ``with`` block ends."""
        version = self.kept().get(month)
        if version is None:
            raise LookupError(f"no version is kept for {month}")
        reader = f"{self.root}/_readers/{version.rsplit('/', 1)[-1]}/{uuid.uuid4().hex}"
        write_text_file(self.spark, reader, "")
        try:
            if version not in self.kept().values():
                raise LookupError(f"the version of {month} was just given up")
            yield version
        finally:
            fs, path = hadoop_fs(self.spark, reader)
            fs.delete(path, False)
            self.clean()

    def left_over(self) -> list[str]:
        """Committed versions that no month needs and nobody reads."""
        # The newest version is what the next one builds on, whatever its month.
        needed = {*self.kept().values(), current_version(self.spark, self.root)}
        versions = [f"{self.root}/{n}" for n in self._names(self.root) if n.startswith("v=") and self._committed(n)]
        return [v for v in versions if v not in needed and not self._names(f"{self.root}/_readers/{v.rsplit('/', 1)[-1]}")]

    def clean(self) -> None:
        """Remove the files of versions that this process made and nobody needs any more."""
        for version in self.left_over():
            remove_made(self.spark, version)
