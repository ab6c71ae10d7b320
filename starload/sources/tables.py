"""Reading input tables from a folder of Parquet tables.

Each table is ``<folder>/<name>.parquet`` (a file or a directory of part files). Reads
select only the declared columns, so Parquet column pruning and filter pushdown apply.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starload import schemas


DECLARED: dict[str, T.StructType] = {
    "trip_lines": schemas.TRIP_LINES,
    "trip_uploads": schemas.UPLOADS,
    "load_status": schemas.LOAD_LOG,
    "region_dim_prior": schemas.REGION_DIM,
    "source_dim_prior": schemas.SOURCE_DIM,
    "trip_cells_prior": schemas.FACT,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def table_glob(folder: str, name: str) -> str:
    """A glob naming exactly one table, usable as a file-stream source path."""
    return f"{folder.rstrip('/')}/{name}.parque[t]"


def read_input(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``name`` of ``folder`` with its declared column names, order and types.

    Columns a file lacks (``notes`` in some layouts) come back as null.
    """
    df = spark.read.parquet(table_path(folder, name))
    schema = DECLARED.get(name)
    if schema is None:
        return df
    present = set(df.columns)
    return df.select(
        *[
            (F.col(f.name) if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in schema.fields
        ]
    )
