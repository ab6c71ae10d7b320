"""The region dimension grown as trip lines arrive, batches in ascending batch_id.

Each micro-batch keeps the members whose keys no earlier epoch stored, labelled by the
first batch of the micro-batch holding them, and stores them as its epoch. A stored member
is never rewritten, so its label never changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from starload import schemas
from starload.operators.star import first_batch_members
from starload.streaming.common import EpochTable, file_stream, run_available


def members_table(spark: SparkSession, out: str, key: str = "cdregion") -> EpochTable:
    schema = schemas.REGION_DIM if key == "cdregion" else schemas.SOURCE_DIM
    return EpochTable(spark, out, schema)


def start_dimension_members(
    spark: SparkSession,
    source: str,
    out: str,
    checkpoint: str,
    label: str = "region",
    key: str = "cdregion",
    base_path: str | None = None,
    max_files: int | None = None,
) -> StreamingQuery:
    table = members_table(spark, out, key)

    def handle(df: DataFrame, epoch_id: int) -> None:
        stored = table.current(before=epoch_id)
        new = first_batch_members(df, label, key).select(key, label)
        table.write(new.join(stored.select(key), key, "left_anti"), epoch_id)

    lines = file_stream(spark, source, schemas.TRIP_LINES, base_path, max_files)
    return run_available(lines, handle, checkpoint)


def dimension_members(spark: SparkSession, out: str, key: str = "cdregion") -> DataFrame:
    return members_table(spark, out, key).read()
