"""Session helpers: building a local session and finding the shared work folder.

Jobs that write intermediate tables or cut lineage do so under the folder the
cluster names in ``spark.checkpoint.dir`` (a shared file system on a cluster).
A local session without one gets a fresh local folder; on a cluster, where
executors would each write to their own disk, the setting is required.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "shopflow") -> SparkSession:
    """A local session with AQE on, the UI off and UTC as session time zone."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        # Local runs read few, large files: cheaper file opens give more splits.
        .config("spark.sql.files.openCostInBytes", str(1024 * 1024))
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written intermediate tables.

    Read from the running context or the ``spark.checkpoint.dir`` setting; when
    neither names one, a local session gets a fresh folder and any other fails.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get(CHECKPOINT_CONF, None)
    if not configured:
        try:
            configured = spark.conf.get(CHECKPOINT_CONF)
        except Exception:
            configured = None
    if not configured:
        if not re.fullmatch(r"local(\[[^\]]*\])?", sc.master):
            raise ValueError(f"{CHECKPOINT_CONF} must name a folder that all executors share")
        configured = tempfile.mkdtemp(prefix="shopflow-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the shared folder for one job run."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/shopflow-{purpose}-{uuid.uuid4().hex[:12]}"
