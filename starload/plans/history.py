"""How the star schema grew, batch by batch, computed without replaying the loads.

Loading batches one at a time in ascending order adds, at each batch, its lines to the trip
total, and the cells and members whose first batch it is. So each cell's and member's first
batch is found once (an aggregate), counted per batch, and turned into running totals over
days of batches and then over the batches of each day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starload.operators.star import fact_counts, first_batch_members
from starload.plans.sql_fragments import thour, ukey
from starload.sources.tables import read_input

# Batch ids are the landing time, yyyyMMdd_HHmmss; their first 8 characters name the day.
BUCKET_PREFIX = 8


def growth_by_batch(lines: DataFrame, batches: DataFrame) -> DataFrame:
    """Per batch of ``batches``: trips, cells, regions and datasources after loading every
    batch up to it onto empty tables. Batches without lines repeat the previous values."""
    lines = lines.join(batches.select("batch_id"), "batch_id", "left_semi")
    new_trips = lines.groupBy("batch_id").agg(F.count(F.lit(1)).alias("d_trips"))
    first_cell = fact_counts(lines, by=["batch_id"]).groupBy("cdregion", "cddatasource", "datetime").agg(
        F.min("batch_id").alias("batch_id")
    )
    new_cells = first_cell.groupBy("batch_id").agg(F.count(F.lit(1)).alias("d_cells"))
    new_regions = (
        first_batch_members(lines, "region", "cdregion").groupBy("batch_id").agg(F.count(F.lit(1)).alias("d_regions"))
    )
    new_sources = (
        first_batch_members(lines, "datasource", "cddatasource")
        .groupBy("batch_id")
        .agg(F.count(F.lit(1)).alias("d_datasources"))
    )
    per_batch = batches.select("batch_id").distinct()
    for part in (new_trips, new_cells, new_regions, new_sources):
        per_batch = per_batch.join(part, "batch_id", "left")
    measures = ("trips", "cells", "regions", "datasources")
    per_batch = per_batch.select(
        "batch_id", F.substring("batch_id", 1, BUCKET_PREFIX).alias("_bucket"),
        *[F.coalesce(F.col(f"d_{m}"), F.lit(0)).alias(f"d_{m}") for m in measures],
    )
    # Running totals in two levels, so that no window holds every batch: a prefix of the
    # batch id orders buckets the same way the ids are ordered, so totals of earlier buckets
    # plus the running totals inside a bucket give the running totals over all batches.
    bucket_sums = per_batch.groupBy("_bucket").agg(*[F.sum(f"d_{m}").alias(f"b_{m}") for m in measures])
    earlier = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = bucket_sums.select(
        "_bucket", *[F.coalesce(F.sum(f"b_{m}").over(earlier), F.lit(0)).alias(f"o_{m}") for m in measures]
    )
    inside = Window.partitionBy("_bucket").orderBy("batch_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = per_batch.select(
        "batch_id", "_bucket", *[F.sum(f"d_{m}").over(inside).alias(f"r_{m}") for m in measures]
    )
    return running.join(offsets, "_bucket").select(
        "batch_id", *[(F.col(f"r_{m}") + F.col(f"o_{m}")).cast("bigint").alias(m) for m in measures]
    )


def fact_growth_by_batch(spark: SparkSession, tables: str) -> DataFrame:
    """Star schema size after each uploaded batch, applied in ascending order from empty."""
    return growth_by_batch(read_input(spark, tables, "trip_lines"), read_input(spark, tables, "trip_uploads"))


FACT_GROWTH_BY_BATCH_SQL = f"""
WITH listed AS (SELECT * FROM trip_lines WHERE batch_id IN (SELECT batch_id FROM trip_uploads)),
cells AS (
  SELECT {ukey('region')} AS r, {ukey('datasource')} AS d, {thour('datetime')} AS h, min(batch_id) AS b
  FROM listed GROUP BY ALL),
regions AS (SELECT min(batch_id) AS b FROM listed WHERE region <> '' GROUP BY {ukey('region')}),
sources AS (SELECT min(batch_id) AS b FROM listed WHERE datasource <> '' GROUP BY {ukey('datasource')}),
per AS (
  SELECT u.batch_id,
         (SELECT count(*) FROM trip_lines t WHERE t.batch_id = u.batch_id) AS d_trips,
         (SELECT count(*) FROM cells c WHERE c.b = u.batch_id) AS d_cells,
         (SELECT count(*) FROM regions x WHERE x.b = u.batch_id) AS d_regions,
         (SELECT count(*) FROM sources x WHERE x.b = u.batch_id) AS d_sources
  FROM (SELECT DISTINCT batch_id FROM trip_uploads) u)
SELECT batch_id,
       CAST(sum(d_trips) OVER w AS BIGINT) AS trips, CAST(sum(d_cells) OVER w AS BIGINT) AS cells,
       CAST(sum(d_regions) OVER w AS BIGINT) AS regions, CAST(sum(d_sources) OVER w AS BIGINT) AS datasources
FROM per WINDOW w AS (ORDER BY batch_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"""
