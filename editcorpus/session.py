"""Spark session settings for edit-corpus jobs.

On a cluster the session and its settings come from the platform; the
settings below are those of local sessions.  ``spark.checkpoint.dir`` is read
from the session; only a local session may leave it unset and gets a folder
of its own.
"""

from __future__ import annotations

import os
import tempfile
import zipfile

from pyspark.sql import SparkSession

ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = "4m"

# Settings the jobs rely on: adaptive execution (coalescing and skew-join
# splitting), Arrow for the Python steps, and a bounded Arrow batch so a
# task's Python memory stays small even with 100,000-character texts.
JOB_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Rows are small in bytes but costly in CPU (line diffs), so do not
    # let coalescing merge a stage into fewer tasks than cores.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "1024",
    ARROW_BATCH_BYTES: BATCH_BYTES,
    "spark.sql.session.timeZone": "UTC",
    # Let Spark delete the checkpoint files of datasets no longer referenced
    # (histogram value counts, ranked keys, training texts before sorting).
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def local_session(app: str = "editcorpus", cores: int = 8, shuffle_partitions: int = 8) -> SparkSession:
    """A ``local[cores]`` session for tests and single-machine runs."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "16g")
    )
    for k, v in JOB_CONF.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    ship_package(spark)
    return spark


def bound_python_batches(spark: SparkSession) -> None:
    """Hand Python steps ``BATCH_BYTES`` of rows at a time unless the session chose a size.

    Spark's own bound is 64 MB, which a worker holds several times over: the
    rows, their results and a copy of either.
    """
    if spark.conf.get(ARROW_BATCH_BYTES, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES, BATCH_BYTES)


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on the executors' Python workers.

    On a cluster the package is normally installed on every node; for
    sessions started without it this zips the package once per context
    and adds it with ``addPyFile``.
    """
    sc = spark.sparkContext
    if sc.getLocalProperty("editcorpus.shipped") == "1" or getattr(sc, "_editcorpus_shipped", False):
        return
    pkg = os.path.dirname(os.path.abspath(__file__))
    target = os.path.join(tempfile.mkdtemp(prefix="editcorpus-pkg-"), "editcorpus.zip")
    with zipfile.ZipFile(target, "w") as zf:
        for root, _, files in os.walk(pkg):
            for f in files:
                if f.endswith(".py") or f.endswith(".sql"):
                    full = os.path.join(root, f)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg)))
    sc.addPyFile(target)
    sc._editcorpus_shipped = True


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder; a local session without one gets a scratch folder."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return spark.sparkContext.getCheckpointDir()
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that all nodes share")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="editcorpus-ckpt-"))
    return spark.sparkContext.getCheckpointDir()
