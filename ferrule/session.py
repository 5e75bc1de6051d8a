"""Session helpers: a tuned local session and a shared scratch area for jobs.

Jobs that must materialise data (iterative graph rounds, global positions, stream
checkpoints, written outputs) write under the folder the cluster names in
``spark.checkpoint.dir``.  On a cluster that folder must be shared storage, so the
helpers only invent a local folder when the session runs in local mode and no
folder is configured (tests, laptops).
"""

from __future__ import annotations

import tempfile
import uuid
from contextlib import contextmanager

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def local_session(cores: int | str = "*", app: str = "ferrule", shuffle_partitions: int = 8,
                  extra: dict | None = None) -> SparkSession:
    """Build (or reuse) a local session with the settings the jobs expect."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.driver.memory", "16g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, creating a private one only in local mode."""
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(root)
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; a cluster run needs a shared folder for "
            "checkpoints and intermediate tables")
    root = tempfile.mkdtemp(prefix="ferrule-checkpoints-")
    # the setting itself cannot change at run time; the context's folder can
    spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh, unused path under the checkpoint folder for one job run."""
    root = checkpoint_root(spark)
    return f"{root}/{label}-{uuid.uuid4().hex[:12]}"


def fresh_name(prefix: str) -> str:
    """A unique SQL identifier (catalog table or view) for one run."""
    return f"{prefix}_{uuid.uuid4().hex[:10]}"


@contextmanager
def session_setting(spark: SparkSession, key: str, value: str):
    """Set an option of the session inside a ``with`` block, then put back what was there."""
    before = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)


def persist_adaptive(df, level=None):
    """Persist a DataFrame whose cached plan may still be resized by the adaptive planner.

    By default Spark caches a plan with adaptive partition coalescing switched off, so a
    small round state produced by a wide shuffle stays at the full shuffle-partition
    count and every later use of it pays one task per empty partition.  Allowing the
    cached plan to change its output partitioning is decided when the plan is cached.
    """
    from pyspark import StorageLevel

    with session_setting(df.sparkSession, "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning", "true"):
        return df.persist(level or StorageLevel.MEMORY_AND_DISK)
