"""Session construction and the shared work folder.

Jobs that publish snapshots, exports or quarantined rows write them under the
folder that the cluster names in ``spark.checkpoint.dir`` (a shared file system
visible to every executor).  Each write goes to a fresh sub-folder, so a job
never overwrites one of its own inputs.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def build_session(
    master: str | None = None,
    app_name: str = "tessera",
    shuffle_partitions: int | None = None,
    checkpoint_dir: str | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with adaptive execution switched on.

    ``checkpoint_dir`` is applied only when the cluster has not already named
    one in ``spark.checkpoint.dir``.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        # compress reliable checkpoints, and delete them once nothing references them
        "spark.checkpoint.compress": "true",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    if checkpoint_dir and not shared_dir(spark):
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def shuffle_partitions(spark: SparkSession) -> int:
    """The configured number of shuffle partitions, or the default
    parallelism where the setting is not a number."""
    value = spark.conf.get("spark.sql.shuffle.partitions", None)
    try:
        return max(1, int(value))
    except (TypeError, ValueError):
        return spark.sparkContext.defaultParallelism


def partitions_for(rows: DataFrame, each: int = 500_000) -> int:
    """Number of partitions that gives every task about ``each`` rows, however
    many there are, so that a task's memory does not grow with the table.  Counts ``rows``."""
    return max(rows.sparkSession.sparkContext.defaultParallelism, -(-rows.count() // each))


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Change one setting for the jobs that run meanwhile."""
    before = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def shared_dir(spark: SparkSession) -> str | None:
    """The cluster's shared checkpoint folder, or ``None`` when none is set."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    return spark.conf.get("spark.checkpoint.dir", None) or None


def ensure_shared_dir(spark: SparkSession) -> str:
    """The shared folder; a single-machine session (``local`` master) without
    one gets a private temporary folder.  A cluster session must name one."""
    base = shared_dir(spark)
    if base:
        return base
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs that write snapshots need a "
            "shared folder visible to all executors"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tessera-"))
    return shared_dir(spark)


def workspace(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` under the shared folder."""
    base = ensure_shared_dir(spark)
    return f"{base.rstrip('/')}/tessera/{job}/{uuid.uuid4().hex}"
