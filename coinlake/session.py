"""Session helpers: building a session and choosing where jobs keep their state.

Jobs that write tables, stream checkpoints or cut lineage need a folder that every executor
can reach. The cluster names it in ``spark.checkpoint.dir``; coinlake reads that setting and
never falls back to a machine-local folder on a cluster. Only a local-mode session without the
setting gets a fresh temporary folder, which is what tests and laptops use.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str | None = None, app_name: str = "coinlake",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create or reuse a session configured for coinlake jobs.

    AQE stays on so shuffle partitions coalesce and skewed joins split at run time; the session
    zone is UTC because every stored time is a UTC wall-clock value without a zone.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """Return the shared folder for job state, from ``spark.checkpoint.dir``.

    A local-mode session without the setting gets a new temporary folder, registered as its
    checkpoint folder. A cluster session without it is a configuration error.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_CONF} to a folder shared by all executors before running coinlake jobs")
    root = tempfile.mkdtemp(prefix="coinlake-")
    # The setting itself cannot change at run time; the context's checkpoint folder can, and
    # later calls find it there.
    spark.sparkContext.setCheckpointDir(root)
    return root


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder under the shared root for one job run."""
    return f"{shared_root(spark)}/coinlake/{label}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure ``DataFrame.checkpoint`` has a shared folder to write to."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{shared_root(spark)}/rdd-checkpoints")
