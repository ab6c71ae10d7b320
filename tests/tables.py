"""Small input-table folders built from rows written in a test."""

from __future__ import annotations

import datetime as dt
import tempfile

from starload import schemas

REGION_DIM, SOURCE_DIM, FACT = schemas.REGION_DIM, schemas.SOURCE_DIM, schemas.FACT


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def make_tables(spark, batches: dict[str, list[tuple]], header: str = "region,datasource,datetime",
                uploads: list[tuple] | None = None, log: list[tuple] | None = None,
                regions=(), sources=(), fact=()) -> str:
    """A folder of input tables. ``batches`` maps batch_id to (region, datasource, datetime)
    lines; each batch gets one upload run named after it."""
    folder = tempfile.mkdtemp(prefix="starload-tables-")
    lines = [(b, r, None, None, t, d, None) for b, rows in batches.items() for (r, d, t) in rows]
    spark.createDataFrame(lines, schemas.TRIP_LINES).write.parquet(f"{folder}/trip_lines.parquet")
    if uploads is None:
        uploads = [
            (f"run_{b}", b, ts("2024-02-01 00:00:00"), ts("2024-02-01 00:00:00") + dt.timedelta(minutes=i), f"landing/{b}", header, 1)
            for i, b in enumerate(sorted(batches))
        ]
    spark.createDataFrame(uploads, schemas.UPLOADS).write.parquet(f"{folder}/trip_uploads.parquet")
    spark.createDataFrame(log or [], schemas.LOAD_LOG).write.parquet(f"{folder}/load_status.parquet")
    spark.createDataFrame(list(regions), REGION_DIM).write.parquet(f"{folder}/region_dim_prior.parquet")
    spark.createDataFrame(list(sources), SOURCE_DIM).write.parquet(f"{folder}/source_dim_prior.parquet")
    spark.createDataFrame(list(fact), FACT).write.parquet(f"{folder}/trip_cells_prior.parquet")
    return folder
