"""Session construction and shared output folders.

Jobs that persist tables write them below a shared folder.  On a cluster that
folder is the one the cluster names in ``spark.checkpoint.dir``; a local
session created by :func:`local_session` gets a fresh folder under the system
temporary directory only when no such setting exists.
"""

from __future__ import annotations

import os
import tempfile
import time
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def local_session(master: str = "local[8]", shuffle_partitions: int = 8, app: str = "lumenfold") -> SparkSession:
    """A session for single-machine use and tests, with the library's defaults."""
    builder = SparkSession.builder.master(master).appName(app)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder; only a session on one machine gets a temporary one if none is configured."""
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not configured:
        if not spark.sparkContext.master.split("[")[0] == "local":
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        configured = tempfile.mkdtemp(prefix="lumenfold-ckpt-")
        spark.conf.set("spark.checkpoint.dir", configured)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(configured)
    return configured


def shared_dir(spark: SparkSession) -> str:
    """The shared folder under which jobs write their tables."""
    return ensure_checkpoint_dir(spark).rstrip("/")


def new_output_dir(spark: SparkSession, name: str, base: str | None = None) -> str:
    """A fresh, never-before-used folder for one run of a job.

    Each run writes into its own folder, so a rerun never appends to an earlier
    run's output and nothing that already exists is ever overwritten.
    """
    root = (base or f"{shared_dir(spark)}/lumenfold-output").rstrip("/")
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    path = f"{root}/{name}-{stamp}-{uuid.uuid4().hex[:10]}"
    if "://" not in path or path.startswith("file:"):
        local = path[len("file:"):] if path.startswith("file:") else path
        os.makedirs(os.path.dirname(local), exist_ok=True)
    return path
