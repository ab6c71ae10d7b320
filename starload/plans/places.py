"""Jobs on the raw coordinates of trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starload.operators import distances, flows, places, repairs
from starload.operators.merge import merge_additive
from starload.operators.star import attach_labels
from starload.plans.sql_fragments import STAR_CTES, thour, ttime, ukey
from starload.plans.star import current_regions
from starload.schemas import FACT_KEYS
from starload.session import new_work_dir
from starload.sources.tables import read_input
from starload.sources.warehouse import Warehouse


def origin_destination_flows(spark: SparkSession, tables: str, size: str = "0.1") -> DataFrame:
    """Trips by map cell of the start, map cell of the end and hour of the day."""
    return flows.origin_destination_flows(read_input(spark, tables, "trip_lines"), size)


def visited_places(spark: SparkSession, tables: str, size: str = "0.02", least: int = 5) -> DataFrame:
    """The places that most trips end in, as connected busy map cells."""
    return places.visited_places(places.busy_cells(read_input(spark, tables, "trip_lines"), size, least))


def trip_distances_by_region(spark: SparkSession, tables: str) -> DataFrame:
    """Mean, median and longest trip distance per region, with the region's label."""
    lines = read_input(spark, tables, "trip_lines")
    found = distances.trip_distances(lines)
    path = new_work_dir(spark, "distances")
    found.write.parquet(path)
    summary = distances.distance_summary(spark.read.schema(found.schema).parquet(path))
    labelled = attach_labels(summary, current_regions(spark, tables, lines), "cdregion", "region")
    return labelled.select("cdregion", "region", "trips", "avg_km", "median_km", "max_km")


def recover_missing_regions(spark: SparkSession, tables: str, size: str = "0.1") -> DataFrame:
    """Store a fact in which trips that came without a region count for the region of the trips that
    start around them, so that regional reports include them. The landed lines stay as they are."""
    counts = repairs.counts_with_recovered_regions(read_input(spark, tables, "trip_lines"), size)
    fact = merge_additive(read_input(spark, tables, "trip_cells_prior"), counts, FACT_KEYS, ["count_trips"])
    return Warehouse(spark, new_work_dir(spark, "recovered")).adopt(fact=fact).fact()


def _degrees(point: str, axis: int, limit: int) -> str:
    number = f"TRY_CAST(regexp_extract({point}, '^POINT \\((-?[0-9]+(?:\\.[0-9]+)?) (-?[0-9]+(?:\\.[0-9]+)?)\\)$', {axis}) AS DECIMAL(38,9))"
    return f"(CASE WHEN regexp_full_match({point}, {_POINT}) AND abs({number}) <= {limit} THEN {number} END)"


def _cell(point: str, axis: int, limit: int, step: int = 100000000) -> str:
    """A map cell, by default of 0.1 degrees, in whole numbers of 1e-9 degrees."""
    return f"CAST(floor(CAST({_degrees(point, axis, limit)} * 1000000000 AS BIGINT) / {step}) AS INTEGER)"


_POINT = "'POINT \\(-?[0-9]+(\\.[0-9]+)? -?[0-9]+(\\.[0-9]+)?\\)'"

ORIGIN_DESTINATION_FLOWS_SQL = f"""
SELECT * FROM (
  SELECT {_cell('start_point', 1, 180)} AS start_x, {_cell('start_point', 2, 90)} AS start_y,
         {_cell('end_point', 1, 180)} AS end_x, {_cell('end_point', 2, 90)} AS end_y,
         CAST(hour({ttime('datetime')}) AS INTEGER) AS hour_of_day, count(*) AS trips
  FROM (SELECT * FROM trip_lines WHERE regexp_full_match(start_point, {_POINT}) AND regexp_full_match(end_point, {_POINT}))
  GROUP BY ALL)
WHERE start_x IS NOT NULL AND start_y IS NOT NULL AND end_x IS NOT NULL AND end_y IS NOT NULL AND hour_of_day IS NOT NULL"""


# Only a place's smallest cell has no smaller neighbour in it for sure, so links are followed from such cells.
VISITED_PLACES_SQL = f"""
WITH RECURSIVE busy AS (
  SELECT * FROM (
    SELECT {_cell('end_point', 1, 180, 20000000)} AS x, {_cell('end_point', 2, 90, 20000000)} AS y, count(*) AS trips
    FROM trip_lines GROUP BY ALL)
  WHERE x IS NOT NULL AND y IS NOT NULL AND trips >= 5),
reached AS (
  SELECT x AS root_x, y AS root_y, x, y FROM busy b
  WHERE NOT EXISTS (SELECT 1 FROM busy o WHERE (o.x = b.x - 1 AND o.y = b.y) OR (o.x = b.x AND o.y = b.y - 1))
  UNION
  SELECT root_x, root_y, b.x, b.y FROM reached r JOIN busy b ON abs(b.x - r.x) + abs(b.y - r.y) = 1),
placed AS (SELECT x, y, min((root_x, root_y)) AS place FROM reached GROUP BY x, y)
SELECT arg_min(x, (-trips, x, y)) AS x, arg_min(y, (-trips, x, y)) AS y, count(*) AS cells, CAST(sum(trips) AS BIGINT) AS trips
FROM placed JOIN busy USING (x, y) GROUP BY place"""

TRIP_DISTANCES_BY_REGION_SQL = f"""
WITH {STAR_CTES},
points AS (
  SELECT {ukey('region')} AS cdregion,
         radians(CAST({_degrees('start_point', 1, 180)} AS DOUBLE)) AS x1, radians(CAST({_degrees('start_point', 2, 90)} AS DOUBLE)) AS y1,
         radians(CAST({_degrees('end_point', 1, 180)} AS DOUBLE)) AS x2, radians(CAST({_degrees('end_point', 2, 90)} AS DOUBLE)) AS y2
  FROM trip_lines),
distances AS (
  SELECT cdregion, 2 * 6371 * asin(least(1, sqrt(sin((y2 - y1) / 2) ** 2 + cos(y1) * cos(y2) * sin((x2 - x1) / 2) ** 2))) AS km
  FROM points WHERE x1 + y1 + x2 + y2 IS NOT NULL)
SELECT d.cdregion, R.region, count(*) AS trips, avg(km) AS avg_km, median(km) AS median_km, max(km) AS max_km
FROM distances d LEFT JOIN R ON R.cdregion = d.cdregion GROUP BY ALL"""

RECOVER_MISSING_REGIONS_SQL = f"""
WITH placed AS (
  SELECT {ukey('region')} AS k, {ukey('datasource')} AS cddatasource, {thour('datetime')} AS datetime,
         {_cell('start_point', 1, 180)} AS x, {_cell('start_point', 2, 90)} AS y
  FROM trip_lines),
votes AS (SELECT x, y, k, count(*) AS n FROM placed WHERE x IS NOT NULL AND y IS NOT NULL AND k IS NOT NULL GROUP BY ALL),
around AS (SELECT x, y, arg_min(k, (-n, k)) AS near FROM votes GROUP BY x, y)
SELECT cdregion, cddatasource, datetime, CAST(sum(n) AS BIGINT) AS count_trips
FROM (SELECT cdregion, cddatasource, datetime, count_trips AS n FROM trip_cells_prior
      UNION ALL SELECT coalesce(k, near), cddatasource, datetime, 1 FROM placed LEFT JOIN around USING (x, y))
GROUP BY ALL"""
