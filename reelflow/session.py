"""Spark session helpers and the shared work folder.

Jobs that write (tables, checkpoints, quarantines) put their output under the
folder named by ``spark.checkpoint.dir``.  On a cluster that setting points at
shared storage every executor can reach; tests set it to a scratch folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def build_session(master: str | None = None, app_name: str = "reelflow",
                  shuffle_partitions: int | None = None, extra: dict | None = None,
                  checkpoint_dir: str | None = None) -> SparkSession:
    """Create (or reuse) a session configured for these jobs.

    All days in this library are UTC days, so the session runs in UTC.  AQE is
    on so that small rollup sides are broadcast at run time (never by a fixed
    hint) and skewed shuffle partitions are split.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
        # Checkpoints pin intermediate results only for the job that made them.
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        "spark.ui.enabled": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    if checkpoint_dir:
        conf[CHECKPOINT_DIR_KEY] = checkpoint_dir
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide work folder (``spark.checkpoint.dir``).

    When it is unset, a local-mode session (one machine, as in tests) gets a
    fresh scratch folder; any other session raises, because writing jobs must
    not fall back to a folder that only one machine can see.
    """
    path = spark.conf.get(CHECKPOINT_DIR_KEY, None) or spark.sparkContext.getCheckpointDir()
    if not path:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_DIR_KEY} is not set; point it at shared storage before running jobs that write")
        # The setting cannot change at run time; the context's checkpoint folder can.
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="reelflow-"))
        path = spark.sparkContext.getCheckpointDir()
    return path.rstrip("/")


def enable_checkpoints(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint()`` write under the shared work folder."""
    root = shared_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{root}/rdd-checkpoints")
    return root


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared work folder."""
    return f"{shared_dir(spark)}/{job}-{uuid.uuid4().hex[:12]}"
