"""Session helpers: the shared work folder for checkpoints and streaming state."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints, streaming state and intermediate tables.

    It is the cluster's ``spark.checkpoint.dir``.  When that is unset and the
    session runs in local mode (tests, a laptop), a fresh scratch folder is
    made and registered as the checkpoint directory.  On a cluster an unset
    setting is an error: a machine-local folder would not survive the loss
    of an executor.
    """
    configured = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if configured:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(configured)
        return configured
    if not _is_local(spark):
        raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder shared by the whole cluster")
    folder = tempfile.mkdtemp(prefix="footpath-")
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def new_work_folder(spark: SparkSession, name: str) -> str:
    """A new, unique sub-folder of the work folder for one run of one job."""
    base = work_dir(spark)
    return os.path.join(base, f"{name}-{uuid.uuid4().hex[:12]}")
