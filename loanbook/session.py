"""Spark session settings and the shared folder for written tables.

The settings keep every transform on Spark's adaptive planner: AQE re-plans
joins from runtime sizes (a side is broadcast only when its measured shuffle
output is under ``spark.sql.adaptive.autoBroadcastJoinThreshold``), splits
skewed join partitions and coalesces small shuffle partitions.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Runtime-checked broadcast bound: AQE converts a join to a broadcast join only
# when the measured size of one side is below this.
BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": str(BROADCAST_LIMIT_BYTES),
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "loanbook", master: str | None = None,
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are written for."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the cluster's shared checkpoint folder.

    The folder comes from ``spark.checkpoint.dir``. Only when the session has
    none and runs in one process is a private folder created and set.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rsplit("/", 1)[0] if _is_spark_subdir(current) else current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that the whole cluster shares")
        configured = tempfile.mkdtemp(prefix="loanbook-ckpt-")
    sc.setCheckpointDir(configured)
    return configured


def _is_spark_subdir(path: str) -> bool:
    # setCheckpointDir appends a random UUID folder to the configured directory.
    tail = path.rstrip("/").rsplit("/", 1)[-1]
    try:
        uuid.UUID(tail)
        return True
    except ValueError:
        return False


def shared_dir(spark: SparkSession, *parts: str) -> str:
    """A path inside the shared checkpoint folder."""
    root = ensure_checkpoint_dir(spark).rstrip("/")
    return "/".join([root, *parts])


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder under the shared folder for one run of ``job``."""
    return shared_dir(spark, "loanbook-runs", f"{job}-{uuid.uuid4().hex[:12]}")


__all__ = ["build_session", "ensure_checkpoint_dir", "shared_dir", "run_folder",
           "BROADCAST_LIMIT_BYTES", "DEFAULT_CONF"]

