"""Where jobs keep intermediate tables, checkpoints and job output.

A cluster names a shared folder in ``spark.checkpoint.dir``; every job that needs a
scratch folder takes a new subfolder of it, so runs never share or overwrite files.
A local session without that setting gets a folder of its own; on a cluster it is an error.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def work_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set up locally only when none is named."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    local = tempfile.mkdtemp(prefix="mimeaccord-")
    spark.sparkContext.setCheckpointDir(local)
    return local


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, not yet existing folder under :func:`work_root` for one run of a job."""
    return f"{work_root(spark)}/mimeaccord/{label}-{uuid.uuid4().hex}"


def stored(frame: DataFrame, label: str) -> DataFrame:
    """``frame`` written to a new work folder and read back, so that later steps don't compute it again."""
    path = new_work_dir(frame.sparkSession, label)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
