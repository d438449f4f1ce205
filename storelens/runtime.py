"""Session settings and shared storage locations.

Jobs write their tables and streaming checkpoints under the shared folder the
cluster names in ``spark.checkpoint.dir``; a machine-local temporary folder
would vanish with the executor that wrote it. The folder is read from the
session and never chosen here.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

REPORTING_TIME_ZONE = "UTC"


def use_reporting_time_zone(spark: SparkSession) -> SparkSession:
    """Business dates and hours are UTC; pin the session zone accordingly."""
    spark.conf.set("spark.sql.session.timeZone", REPORTING_TIME_ZONE)
    return spark


def bound_task_size(spark: SparkSession) -> SparkSession:
    """Let a larger input give more tasks, not larger ones.

    A task's memory grows with what it reads, so files are read in smaller parts.
    Spark merges small partitions after a shuffle, so there are many at first. It splits
    only those of joins, such as that of a frequent name, if they are far larger than
    others: here from 16 MB and twice the usual size on. Joins whose smaller side has
    small partitions look rows up in them and need not sort the larger side.

    Every task also holds whole what is broadcast. Before a join runs, Spark knows only
    the size of files, which hold many times their size in rows: up to 1 MB of them are
    broadcast, or 10 MB of rows once measured. What the session sets stays.
    """
    partitions = max(200, int(spark.conf.get("spark.sql.shuffle.partitions")))
    settings = {"files.maxPartitionBytes": "32m", "adaptive.coalescePartitions.initialPartitionNum": str(partitions),
                "adaptive.advisoryPartitionSizeInBytes": "16m", "adaptive.maxShuffledHashJoinLocalMapThreshold": "16m",
                "adaptive.skewJoin.skewedPartitionThresholdInBytes": "16m", "adaptive.skewJoin.skewedPartitionFactor": "2"}
    if spark.conf.get("spark.sql.autoBroadcastJoinThreshold", None) is None:
        settings |= {"autoBroadcastJoinThreshold": "1m", "adaptive.autoBroadcastJoinThreshold": "10m"}
    for name, value in settings.items():
        if spark.conf.get(f"spark.sql.{name}", None) is None:
            spark.conf.set(f"spark.sql.{name}", value)
    return spark


@contextmanager
def with_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Use Spark SQL ``settings`` for a while. What the session sets stays."""
    new = {name: value for name, value in settings.items() if spark.conf.get(name, None) is None}
    for name, value in new.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in new:
            spark.conf.unset(name)


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as configured on the session.

    Without one, a folder in the warehouse serves, which a cluster shares too.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    return (root or f"{spark.conf.get('spark.sql.warehouse.dir')}/checkpoints").rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared root."""
    return f"{shared_root(spark)}/storelens/{job}/{uuid.uuid4().hex}"


def ensure_spark_checkpoint_dir(spark: SparkSession) -> None:
    """Point ``DataFrame.checkpoint`` at the shared root if it has no folder yet."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{shared_root(spark)}/storelens/lineage")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there; other failures to look are raised."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hadoop_path)
