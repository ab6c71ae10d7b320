"""Hourly trip counts kept up to date as trip lines arrive.

Each micro-batch is reduced to its own hourly cells (a partial aggregate, so its output is
one row per cell, however many lines it held) and stored as an epoch. The counts are the sum
over epochs; late lines simply add to old hours, as no watermark drops anything.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starload import schemas
from starload.operators.star import fact_counts
from starload.streaming.common import EpochTable, file_stream, run_available


def _sum_cells(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*schemas.FACT_KEYS).agg(
        F.sum("count_trips").cast("bigint").alias("count_trips"), F.max("epoch").alias("epoch")
    )


def counts_table(spark: SparkSession, out: str) -> EpochTable:
    """The stored counts; ``counts_table(...).compact()`` folds the epochs seen so far."""
    return EpochTable(spark, out, schemas.FACT, _sum_cells)


def start_hourly_counts(
    spark: SparkSession, source: str, out: str, checkpoint: str, base_path: str | None = None, max_files: int | None = None
) -> StreamingQuery:
    """Stream trip lines from ``source`` into per-epoch hourly cells under ``out``."""
    table = counts_table(spark, out)
    lines = file_stream(spark, source, schemas.TRIP_LINES, base_path, max_files)
    return run_available(lines, lambda df, eid: table.write(fact_counts(df), eid), checkpoint)


def hourly_counts(spark: SparkSession, out: str) -> DataFrame:
    """The counts so far: every epoch's cells summed per cell, nulls equal."""
    return counts_table(spark, out).read()
