"""Shared pieces of the streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from starload.sources.parts import read_or_empty


def file_stream(spark: SparkSession, path: str, schema: T.StructType, base_path: str | None = None, max_files: int | None = None) -> DataFrame:
    """A stream of the Parquet files under ``path`` (a folder or a glob), new files picked
    up as they appear."""
    reader = spark.readStream.schema(schema)
    if base_path is not None:
        reader = reader.option("basePath", base_path)
    if max_files is not None:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


def write_epoch(df: DataFrame, root: str, epoch_id: int) -> None:
    """Store one micro-batch's result as partition ``epoch=<epoch_id>`` of ``root``."""
    (
        df.withColumn("epoch", F.lit(epoch_id).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("epoch")
        .parquet(root)
    )


def with_epoch(schema: T.StructType) -> T.StructType:
    return T.StructType([*schema.fields, T.StructField("epoch", T.LongType())])


def run_available(stream: DataFrame, handler, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start ``stream`` with ``handler(df, epoch_id)`` per micro-batch, checkpointed in
    ``checkpoint``. With ``available_now``, process what is there, then stop."""
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


class EpochTable:
    """A table written one partition per micro-batch, compacted from time to time.

    Micro-batches write ``<root>/epochs/epoch=<id>``. ``compact`` writes the combined rows
    of every epoch seen so far as ``<root>/compacted/upto=<last epoch>``; readers take the
    newest compaction plus the epochs after it, so their cost stays bounded however long the
    stream runs. Nothing is deleted: older epochs and compactions stay for a retention
    policy to remove. ``combine`` reduces rows that carry an ``epoch`` column (for example
    summing counts per cell, keeping the latest epoch) and must return the same columns.
    """

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, combine=None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.combine = combine or (lambda df: df)

    @property
    def epochs_path(self) -> str:
        return f"{self.root}/epochs"

    @property
    def compacted_path(self) -> str:
        return f"{self.root}/compacted"

    def write(self, df: DataFrame, epoch_id: int) -> None:
        write_epoch(df.select(*self.schema.fieldNames()), self.epochs_path, epoch_id)

    def current(self, before: int | None = None) -> DataFrame:
        """Rows of the newest compaction and of the epochs after it (and before ``before``),
        each with its ``epoch``, not yet combined. A row merged by a compaction carries its
        latest epoch, so ``before`` is exact for tables whose ``combine`` keeps rows apart."""
        compacted = read_or_empty(
            self.spark, self.compacted_path, T.StructType([*with_epoch(self.schema).fields, T.StructField("upto", T.LongType())])
        )
        upto = compacted.agg(F.max("upto")).first()[0]
        epochs = read_or_empty(self.spark, self.epochs_path, with_epoch(self.schema))
        if upto is None:
            rows = epochs
        else:
            base = compacted.where(F.col("upto") == upto).drop("upto")
            rows = base.unionByName(epochs.where(F.col("epoch") > upto))
        if before is not None:
            rows = rows.where(F.col("epoch") < before)
        return rows

    def read(self) -> DataFrame:
        """The combined table, without the epoch column."""
        return self.combine(self.current()).select(*self.schema.fieldNames())

    def compact(self) -> None:
        """Write the combined rows seen so far as a new compaction."""
        rows = self.current()
        upto = rows.agg(F.max("epoch")).first()[0]
        if upto is None:
            return
        combined = self.combine(rows).withColumn("upto", F.lit(upto).cast("bigint"))
        (
            combined.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("upto")
            .parquet(self.compacted_path)
        )
