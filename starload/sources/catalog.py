"""Naming the star schema for SQL users: session views and typed catalog tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starload import schemas


def register_views(tables: dict[str, DataFrame]) -> None:
    """Register each DataFrame as a temporary view under its name, replacing any earlier
    definition of that name."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)


def save_serving(
    spark: SparkSession,
    database: str,
    location: str,
    regions: DataFrame,
    sources: DataFrame,
    fact: DataFrame,
    buckets: int = 16,
) -> None:
    """Publish the star as three typed catalog tables in ``database`` (created at
    ``location`` if absent), each replacing any earlier copy. The fact is bucketed by
    ``cdregion`` and sorted by both keys, so joins and aggregates on the region key read it
    without a shuffle."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{location}'")
    regions.select(*[regions[f.name].cast(f.dataType) for f in schemas.REGION_DIM.fields]).write.mode(
        "overwrite"
    ).saveAsTable(f"{database}.dimregions")
    sources.select(*[sources[f.name].cast(f.dataType) for f in schemas.SOURCE_DIM.fields]).write.mode(
        "overwrite"
    ).saveAsTable(f"{database}.dimdatasources")
    typed = fact.select(*[fact[f.name].cast(f.dataType) for f in schemas.FACT.fields])
    (
        typed.write.mode("overwrite")
        .bucketBy(buckets, "cdregion")
        .sortBy("cdregion", "cddatasource")
        .saveAsTable(f"{database}.facttrips")
    )
