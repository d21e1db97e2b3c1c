"""Session settings and the shared folder that jobs write into.

Jobs that publish tables or keep streaming checkpoints need a folder every
executor can reach. That folder is the cluster's ``spark.checkpoint.dir``;
each run takes a fresh sub-folder of it, so reruns never collide.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_session(app_name: str = "trendlake", master: str | None = None) -> SparkSession:
    """Session with the settings the jobs are written for.

    Adaptive execution re-plans joins and shuffle sizes at run time, and
    rebalancing splits skewed output partitions before files are written.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    return (
        builder.config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled", "true")
        .config("spark.sql.parquet.compression.codec", "snappy")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )


def shared_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    On a local master with nothing configured, a fresh local folder is made
    and registered, which is what tests need; a cluster must configure it.
    """
    sc = spark.sparkContext
    configured = sc.getCheckpointDir() or spark.conf.get(_CHECKPOINT_KEY, None)
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {_CHECKPOINT_KEY} to a folder that every executor can reach"
        )
    folder = tempfile.mkdtemp(prefix="trendlake-")
    sc.setCheckpointDir(folder)
    return folder


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/trendlake/{job}-{uuid.uuid4().hex[:12]}"


def run_id(path: str) -> str:
    """Short identifier of a run folder, usable in catalog names."""
    return path.rstrip("/").rsplit("-", 1)[-1]
