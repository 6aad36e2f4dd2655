"""The folder that all machines of a cluster share, and tables kept there while a job runs."""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """``spark.checkpoint.dir``, else the session's checkpoint folder.

    A session on one machine that has neither gets a temporary folder.  On a cluster such a folder
    would be invisible to the other machines, so there the missing setting is an error.
    """
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not folder:
        if not context.master.startswith("local[") and context.master != "local":
            raise ValueError("set spark.checkpoint.dir to a folder that all machines of the cluster share")
        folder = tempfile.mkdtemp(prefix="clinstar-")
        spark.conf.set("spark.checkpoint.dir", folder)
    if not context.getCheckpointDir():
        context.setCheckpointDir(folder)
    return folder.rstrip("/")


def keep(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared folder, so that later steps and lost executors reread it."""
    shared_folder(df.sparkSession)
    return df.checkpoint()
