"""Shared storage of intermediate results."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """A folder that the driver and all executors see: in `spark.checkpoint.dir` if set, else, on a
    single machine only, a temporary one."""
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if folder is None:
            if not context.master.startswith("local"):
                raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
            folder = tempfile.mkdtemp(prefix="starload-checkpoint-")
        context.setCheckpointDir(folder)
    return context.getCheckpointDir()


def saved(frame: DataFrame) -> DataFrame:
    """The frame computed once and read back from a table in the shared folder, so that neither a
    second use nor the loss of an executor computes it again."""
    spark = frame.sparkSession
    path = f"{shared_folder(spark)}/{uuid.uuid4().hex}"
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)
