"""Session set-up and the shared folders jobs write to."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

LAKE_DIR_CONF = "spark.lakeprep.lakeDir"


def build_session(master: str | None = None, app_name: str = "lakeprep", **conf: str) -> SparkSession:
    """A session with the settings these jobs are planned for.

    Adaptive query execution re-plans joins at run time from measured sizes
    (broadcast only when the built side really is small, split skewed
    partitions) and coalesces small shuffle partitions.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    settings.update(conf)
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def together(spark: SparkSession, *steps: Callable) -> list:
    """Run independent steps at once and return their results in order; all have ended when one's error is raised.

    Small jobs leave most cores idle, and planning one leaves all of them
    idle.  The steps' jobs belong to the caller's job group.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        running = [pool.submit(inheritable_thread_target(spark)(step)) for step in steps]
    return [step.result() for step in running]


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared folder the cluster names for checkpoints, if any."""
    found = spark.sparkContext.getCheckpointDir()
    if found:
        return found
    return spark.conf.get("spark.checkpoint.dir", None) or None


def lake_root(spark: SparkSession) -> str:
    """Root folder of the lake's own outputs.

    ``spark.lakeprep.lakeDir`` when set; else a folder under the session's
    checkpoint folder; else one under the SQL warehouse folder.  All three
    are shared storage on a cluster.
    """
    configured = spark.conf.get(LAKE_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    base = checkpoint_dir(spark)
    if base:
        return base.rstrip("/") + "/lakeprep-lake"
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/lakeprep-lake"


def source_lake(spark: SparkSession, tables_dir: str) -> str:
    """The lake folder of one input source: lake root plus a stable source id.

    Jobs fed from different input folders keep their state apart (staged
    files, the current-values table, cleaned outputs), so one source never
    merges into another's.  The id is the folder's last name and a short
    hash of its full path.
    """
    source = tables_dir.rstrip("/")
    name = re.sub(r"[^A-Za-z0-9_.-]", "_", source.rsplit("/", 1)[-1]) or "source"
    digest = hashlib.sha1(source.encode("utf-8")).hexdigest()[:10]
    return f"{lake_root(spark)}/source={name}-{digest}"
