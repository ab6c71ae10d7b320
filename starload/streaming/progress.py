"""Live status of every load step, updated as status rows arrive in any order.

Each micro-batch stores its usable rows, then recomputes the progress of only the
(run, step) pairs it touched, from all rows stored so far for them, and stores those
progress rows as its epoch. The live status is each pair's row from its latest epoch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from starload import schemas
from starload.operators import loadlog
from starload.streaming.common import EpochTable, file_stream, run_available

PROGRESS = T.StructType(
    [
        T.StructField("hashid", T.StringType()),
        T.StructField("step", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("started", T.TimestampNTZType()),
        T.StructField("ended", T.TimestampNTZType()),
        T.StructField("seconds", T.DoubleType()),
    ]
)


def _latest_per_step(rows: DataFrame) -> DataFrame:
    latest = rows.groupBy("hashid", "step").agg(
        F.max_by(F.struct(*PROGRESS.fieldNames(), "epoch"), "epoch").alias("_p")
    )
    return latest.select(*[F.col(f"_p.{c}").alias(c) for c in [*PROGRESS.fieldNames(), "epoch"]])


def rows_table(spark: SparkSession, out: str) -> EpochTable:
    return EpochTable(spark, f"{out}/rows", schemas.LOAD_LOG)


def progress_table(spark: SparkSession, out: str) -> EpochTable:
    return EpochTable(spark, f"{out}/progress", PROGRESS, _latest_per_step)


def start_load_progress(
    spark: SparkSession, source: str, out: str, checkpoint: str, base_path: str | None = None, max_files: int | None = None
) -> StreamingQuery:
    stored_rows, progress = rows_table(spark, out), progress_table(spark, out)

    def handle(df: DataFrame, epoch_id: int) -> None:
        rows = loadlog.usable_rows(df)
        stored_rows.write(rows, epoch_id)
        touched = rows.select("hashid", "step").distinct()
        relevant = stored_rows.current(before=epoch_id + 1).join(touched, ["hashid", "step"], "left_semi").drop("epoch")
        progress.write(loadlog.load_progress(relevant).drop("last_comments"), epoch_id)

    log = file_stream(spark, source, schemas.LOAD_LOG, base_path, max_files)
    return run_available(log, handle, checkpoint)


def load_progress(spark: SparkSession, out: str) -> DataFrame:
    """The live status: each (run, step) as of the latest epoch that touched it."""
    return progress_table(spark, out).read()
