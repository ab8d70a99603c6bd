"""Session helpers: shared work folder, skew-aware settings, broadcast bounds."""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest row count we allow to be broadcast on the strength of a parameter
# alone (for example the k of a top-k cut).  Anything larger is left to the
# planner, which broadcasts only after measuring the real size at runtime.
MAX_BROADCAST_ROWS = 100_000

# Settings for a session built by this package's command line: adaptive
# execution re-plans at each shuffle, splits skewed join partitions and
# coalesces small ones.  Sessions handed in by a caller keep their own.
SCALE_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64MB",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128MB",
    "spark.sql.files.maxPartitionBytes": "128MB",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "wikistale", master: str | None = None) -> SparkSession:
    """A session with :data:`SCALE_SETTINGS` (cluster settings given at submit time win)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in SCALE_SETTINGS.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints (``spark.checkpoint.dir``).

    Read from the running session.  Spark checkpoints a job's data in a
    per-application sub-folder of it; this returns the configured folder
    itself, which stays the same across applications.  When the session
    names none, the session's warehouse folder (shared storage on a cluster)
    gets a ``_checkpoints`` sub-folder, registered as the checkpoint folder
    so ``DataFrame.checkpoint`` works.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path and spark.sparkContext.getCheckpointDir():
        # Set on the context at runtime: drop the per-application sub-folder.
        path = spark.sparkContext.getCheckpointDir().rstrip("/").rsplit("/", 1)[0]
    if not path:
        path = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_checkpoints"
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def work_root(spark: SparkSession) -> str:
    """Folder under the shared checkpoint location where this package keeps tables and stream state.

    Stable across applications, so published tables and stream progress
    survive a restart of the job.
    """
    return f"{checkpoint_dir(spark)}/wikistale"


def new_run_id() -> str:
    """A unique, time-ordered identifier for one run of a job."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{stamp}-{uuid.uuid4().hex[:8]}"


def bounded_broadcast(df: DataFrame, max_rows: int) -> DataFrame:
    """Broadcast ``df`` only when its row count is bounded by ``max_rows``.

    ``max_rows`` must be a proven upper bound (such as a top-k parameter);
    when it exceeds :data:`MAX_BROADCAST_ROWS` the planner decides instead.
    """
    return F.broadcast(df) if max_rows <= MAX_BROADCAST_ROWS else df


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Write ``df`` to the checkpoint folder and continue from the written copy.

    The rows are cached while they are written, so the plan runs once
    rather than once to count and again to write; the cache is released
    afterwards and the lineage is cut at the written files.
    """
    checkpoint_dir(df.sparkSession)
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    written = cached.checkpoint(eager=True)
    cached.unpersist()
    return written
