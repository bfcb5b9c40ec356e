"""Session helpers: recommended settings and the shared working folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings a job of this package relies on or benefits from.  ANSI mode stays
# on (the Spark default); the code uses try_cast wherever input can be dirty.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "gridpulse",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs that write tables or stream checkpoints keep them below this folder,
    which every executor can reach.  The setting is read from the session.  On
    a cluster it must be configured; only a local-mode session without one
    gets a fresh folder of its own (a single machine is then the whole cluster).
    """
    sc = spark.sparkContext
    path = sc.getCheckpointDir()
    if path:
        return path
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        return configured
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="gridpulse-"))
    return sc.getCheckpointDir()


def run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder below the shared folder for one run of one job."""
    return os.path.join(shared_dir(spark), f"{purpose}-{uuid.uuid4().hex[:12]}")


def materialize(spark: SparkSession, df):
    """Write ``df`` once to the shared checkpoint folder and read it from there.

    For an intermediate that several branches of one query use: each branch
    then scans the written result instead of recomputing its whole lineage.
    The checkpoint is reliable (it survives the loss of executors), unlike a
    cache.
    """
    shared_dir(spark)
    return df.checkpoint(eager=True)
