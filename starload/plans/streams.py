"""Streaming jobs over a folder of input tables: each input table is read as a file stream,
processed to the end of what is available, and the job's result table returned."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starload.plans.loads import Loader, new_warehouse
from starload.plans.sql_fragments import NEW_CELLS_CTE, first_members_cte
from starload.session import new_work_dir
from starload.sources.tables import read_input, table_glob
from starload.streaming import batches, hourly, members, progress


def _finish(query) -> None:
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise RuntimeError(f"stream {query.name or query.id} failed") from err


def stream_hourly_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Hourly cells per region and datasource key, kept as trip lines stream in."""
    work = new_work_dir(spark, "stream-hourly")
    _finish(hourly.start_hourly_counts(spark, table_glob(tables, "trip_lines"), f"{work}/out", f"{work}/checkpoint", base_path=tables))
    return hourly.hourly_counts(spark, f"{work}/out")


def stream_dimension_members(spark: SparkSession, tables: str) -> DataFrame:
    """The region dimension grown from an empty start as trip lines stream in."""
    work = new_work_dir(spark, "stream-members")
    _finish(members.start_dimension_members(spark, table_glob(tables, "trip_lines"), f"{work}/out", f"{work}/checkpoint", base_path=tables))
    return members.dimension_members(spark, f"{work}/out")


def stream_load_progress(spark: SparkSession, tables: str) -> DataFrame:
    """Live status of every load step as the status log streams in."""
    work = new_work_dir(spark, "stream-progress")
    _finish(progress.start_load_progress(spark, table_glob(tables, "load_status"), f"{work}/out", f"{work}/checkpoint", base_path=tables))
    return progress.load_progress(spark, f"{work}/out")


def load_new_batches(spark: SparkSession, tables: str) -> DataFrame:
    """Load every batch the upload list names, as the list streams in; returns the fact."""
    wh = new_warehouse(spark, tables)
    loader = Loader(wh, read_input(spark, tables, "trip_lines"))
    _finish(batches.start_new_batch_loads(loader, table_glob(tables, "trip_uploads"), wh.path("checkpoints", "new_batches"), base_path=tables))
    return wh.fact()


STREAM_HOURLY_COUNTS_SQL = f"WITH {NEW_CELLS_CTE} SELECT * FROM new_cells"

STREAM_DIMENSION_MEMBERS_SQL = f"""
WITH empty_dim AS (SELECT CAST(NULL AS VARCHAR) AS cdregion, CAST(NULL AS VARCHAR) AS region WHERE false),
{first_members_cte('members', 'region', 'cdregion', 'empty_dim')}
SELECT cdregion, region FROM members"""
