"""Loading each newly landed batch once, as uploads are listed.

The upload list is read as a stream. Each micro-batch logs the uploads that cannot be loaded as failed,
and loads every batch that it lists, and no earlier micro-batch loaded, from the first upload that can.
It then records for each batch how many uploads it saw, how many failed and which one was loaded. So a
good upload always loads, whatever came before it, and a batch listed again loads once. The stream's
checkpoint records which uploads were seen; a micro-batch cut short runs again, replaces its records
and, loads being idempotent, leaves the same tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from starload import schemas
from starload.plans.loads import Loader, first_runs, header_problem
from starload.sources.warehouse import Warehouse
from starload.streaming.common import EpochTable, file_stream, run_available

ACCOUNT = T.StructType(
    [
        T.StructField("batch_id", T.StringType()),
        T.StructField("uploads", T.LongType()),
        T.StructField("failed", T.LongType()),
        T.StructField("loaded_run", T.StringType()),
    ]
)


def account_table(wh: Warehouse) -> EpochTable:
    def combine(rows: DataFrame) -> DataFrame:
        sums = [F.sum(x).alias(x) for x in ("uploads", "failed")]
        return rows.groupBy("batch_id").agg(*sums, F.max("loaded_run").alias("loaded_run"), F.max("epoch").alias("epoch"))

    return EpochTable(wh.spark, wh.path("upload_account"), ACCOUNT, combine)


def start_new_batch_loads(
    loader: Loader, source: str, checkpoint: str, base_path: str | None = None, max_files: int | None = None
) -> StreamingQuery:
    spark: SparkSession = loader.spark
    account = account_table(loader.wh)

    def handle(df: DataFrame, epoch_id: int) -> None:
        loaded = account.current(before=epoch_id).where("loaded_run is not null").select("batch_id")
        unusable = header_problem(F.col("header")).isNotNull()
        good = loader.wh.kept(first_runs(df.where(~unusable)).join(loaded, "batch_id", "left_anti"), "first-uploads")
        loader.load(good.unionByName(df.where(unusable).select(good.columns)))
        seen = df.groupBy("batch_id").agg(F.count("*").alias("uploads"), F.count_if(unusable).alias("failed"))
        account.write(seen.join(good.select("batch_id", F.col("run_id").alias("loaded_run")), "batch_id", "left"), epoch_id)

    uploads = file_stream(spark, source, schemas.UPLOADS, base_path, max_files)
    return run_available(uploads, handle, checkpoint)


def upload_account(wh: Warehouse) -> DataFrame:
    """Per batch that the stream saw: its uploads, how many of them failed, whether one was loaded, and
    the trips that it brought to the fact."""
    trips = wh.counted_cells().groupBy("batch_id").agg(F.sum("trips").alias("trips"))
    return account_table(wh).read().join(trips, "batch_id", "left").select(
        "batch_id", "uploads", "failed", F.col("loaded_run").isNotNull().alias("loaded"), F.coalesce("trips", F.lit(0)).cast("long").alias("trips")
    )
