"""Where jobs put what they write when the caller names no folder.

Jobs that write (decoded tables, quarantines, CSV extracts, stream sinks and checkpoints)
default to a fresh folder under the shared folder the cluster names in
``spark.checkpoint.dir``: on a cluster every executor and a restarted driver must see the
same files. Only a local-mode session without that setting, whose tasks all run on one
machine, gets a fresh temporary folder instead; a cluster session without it is an error.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder: ``spark.checkpoint.dir``, or the context's checkpoint dir."""
    configured = spark.conf.get(CHECKPOINT_DIR_CONF, None)
    if configured:
        return configured
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    if spark.sparkContext.master.startswith("local"):
        # One machine runs every task, so a folder of its own is shared by all of them.
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="linecodex-"))
        return spark.sparkContext.getCheckpointDir()
    raise RuntimeError(
        f"set {CHECKPOINT_DIR_CONF} to a folder every executor can reach, or pass an output path"
    )


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint()`` write under the shared folder; returns that folder."""
    root = shared_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def new_output_dir(spark: SparkSession, job: str) -> str:
    """A fresh, not yet existing folder for one run of ``job`` under the shared folder."""
    return os.path.join(shared_dir(spark), "linecodex", f"{job}-{uuid.uuid4().hex[:12]}")


def materialize(df: DataFrame) -> DataFrame:
    """``df`` computed once and stored by a reliable checkpoint in the shared folder.

    Kept in memory or on disk only while the checkpoint is written, so the plan runs once
    (a bare eager checkpoint would run it twice: once to count, once to write).
    """
    ensure_checkpoint_dir(df.sparkSession)
    held = df.persist(StorageLevel.MEMORY_AND_DISK)
    stored = held.checkpoint(eager=True)
    held.unpersist()
    return stored
