"""Status rows for the load log, built as DataFrames of runs so that one write records a
step for any number of runs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starload.schemas import LOAD_LOG


def status_rows(runs: DataFrame, step: str, state: str, comments: Column | str | None = None) -> DataFrame:
    """One log row per run: its id, the wall-clock time of the write, step, state, comments."""
    if comments is None:
        text = F.lit(None).cast("string")
    elif isinstance(comments, str):
        text = F.lit(comments)
    else:
        text = comments
    return runs.select(
        F.col("run_id").alias("hashid"),
        F.localtimestamp().alias("datetime"),
        text.alias("comments"),
        F.lit(step).alias("step"),
        F.lit(state).alias("state"),
    ).select(*LOAD_LOG.fieldNames())
