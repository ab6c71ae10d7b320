"""Data checks over landed trip lines and uploads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starload.operators import quality
from starload.plans.sql_fragments import thour, ttime, ukey
from starload.sources.tables import read_input


def batch_quality_report(spark: SparkSession, tables: str) -> DataFrame:
    """Validation counts per uploaded batch."""
    return quality.batch_quality(read_input(spark, tables, "trip_lines"), read_input(spark, tables, "trip_uploads"))


def batch_trip_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Lines against fact trips per batch."""
    return quality.batch_trip_totals(read_input(spark, tables, "trip_lines"))


def late_trips_by_batch(spark: SparkSession, tables: str, lateness_hours: int = 24) -> DataFrame:
    """Late and ahead-of-upload trips per batch."""
    return quality.late_trips(
        read_input(spark, tables, "trip_lines"), read_input(spark, tables, "trip_uploads"), lateness_hours
    )


def touched_months_per_batch(spark: SparkSession, tables: str) -> DataFrame:
    """Calendar months each batch's trips fall in."""
    return quality.touched_months(read_input(spark, tables, "trip_lines"))


def header_drift_by_batch(spark: SparkSession, tables: str) -> DataFrame:
    """Headers that reorder, add or lack standard columns."""
    return quality.header_drift(read_input(spark, tables, "trip_uploads"))


def label_spelling_variants(spark: SparkSession, tables: str) -> DataFrame:
    """Region keys arriving under several spellings."""
    return quality.spelling_variants(read_input(spark, tables, "trip_lines"))


def region_first_batch(spark: SparkSession, tables: str) -> DataFrame:
    """First batch and label of each region key."""
    return quality.region_first_batch(read_input(spark, tables, "trip_lines"))


def approx_top_locations(spark: SparkSession, tables: str, k: int = 10) -> DataFrame:
    """Busiest region keys by lines, in one scan."""
    return quality.top_locations_by_lines(read_input(spark, tables, "trip_lines"), k)


def approx_distinct_regions_per_source(spark: SparkSession, tables: str) -> DataFrame:
    """Estimated distinct regions per datasource key."""
    return quality.approx_regions_per_source(read_input(spark, tables, "trip_lines"))


_POINT = "'POINT \\(-?[0-9]+(\\.[0-9]+)? -?[0-9]+(\\.[0-9]+)?\\)'"

BATCH_QUALITY_REPORT_SQL = f"""
WITH stats AS (
  SELECT batch_id, count(*) AS lines,
         count(*) FILTER (WHERE coalesce(region, '') = '') AS no_region,
         count(*) FILTER (WHERE coalesce(datasource, '') = '') AS no_datasource,
         count(*) FILTER (WHERE {ttime('datetime')} IS NULL) AS bad_time,
         count(*) FILTER (WHERE NOT (coalesce(regexp_full_match(start_point, {_POINT}), false)
                                 AND coalesce(regexp_full_match(end_point, {_POINT}), false))) AS bad_point
  FROM trip_lines GROUP BY batch_id),
uniq AS (SELECT batch_id, count(*) AS n FROM (SELECT DISTINCT * FROM trip_lines) GROUP BY batch_id),
batches AS (SELECT batch_id, bool_and(header IS NULL) AS file_missing FROM trip_uploads GROUP BY batch_id)
SELECT b.batch_id, b.file_missing, coalesce(s.lines, 0) AS lines, coalesce(s.no_region, 0) AS no_region,
       coalesce(s.no_datasource, 0) AS no_datasource, coalesce(s.bad_time, 0) AS bad_time,
       coalesce(s.bad_point, 0) AS bad_point, coalesce(s.lines - u.n, 0) AS repeated_lines
FROM batches b LEFT JOIN stats s USING (batch_id) LEFT JOIN uniq u USING (batch_id)"""

BATCH_TRIP_TOTALS_SQL = f"""
WITH cells AS (
  SELECT batch_id, {ukey('region')} AS r, {ukey('datasource')} AS d, {thour('datetime')} AS h, count(*) AS n
  FROM trip_lines GROUP BY ALL)
SELECT batch_id, CAST(sum(n) AS BIGINT) AS lines, CAST(sum(n) AS BIGINT) AS fact_trips, count(*) AS cells, true AS balanced
FROM cells GROUP BY batch_id"""

LATE_TRIPS_BY_BATCH_SQL = f"""
WITH landed AS (SELECT batch_id, min(landed_at) AS landed_at FROM trip_uploads GROUP BY batch_id),
t AS (SELECT l.batch_id, {ttime('l.datetime')} AS t, landed.landed_at FROM trip_lines l LEFT JOIN landed USING (batch_id))
SELECT batch_id, count(t) AS timed, count(*) FILTER (WHERE t < landed_at - INTERVAL 24 HOUR) AS late,
       count(*) FILTER (WHERE t > landed_at) AS ahead, min(t) AS oldest
FROM t GROUP BY batch_id"""

TOUCHED_MONTHS_PER_BATCH_SQL = f"""
SELECT batch_id, strftime({thour('datetime')}, '%Y-%m') AS month, count(*) AS trips FROM trip_lines GROUP BY ALL"""

HEADER_DRIFT_BY_BATCH_SQL = """
WITH h AS (SELECT DISTINCT batch_id, header, string_split(header, ',') AS names FROM trip_uploads WHERE header IS NOT NULL),
std AS (SELECT ['region', 'start_point', 'end_point', 'datetime', 'datasource'] AS s)
SELECT batch_id, header, CAST(len(names) AS INTEGER) AS n_columns,
       (len(list_filter(s, lambda x: NOT list_contains(names, x))) = 0
        AND list_filter(names, lambda x: list_contains(s, x)) <> s) AS reordered,
       list_filter(names, lambda x: NOT list_contains(s, x)) AS extra,
       list_filter(s, lambda x: NOT list_contains(names, x)) AS missing
FROM h, std"""

LABEL_SPELLING_VARIANTS_SQL = f"""
WITH sp AS (SELECT region, count(*) AS n FROM trip_lines WHERE region <> '' GROUP BY region)
SELECT {ukey('region')} AS cdregion, list_sort(list(region)) AS spellings, CAST(sum(n) AS BIGINT) AS lines
FROM sp GROUP BY 1 HAVING count(*) > 1"""

REGION_FIRST_BATCH_SQL = f"""
WITH p AS (SELECT DISTINCT batch_id, region, {ukey('region')} AS k FROM trip_lines WHERE region <> ''),
f AS (SELECT k, min(batch_id) AS b, count(DISTINCT batch_id) AS batches FROM p GROUP BY k)
SELECT f.k AS cdregion, f.b AS first_batch_id, min(p.region) AS region, f.batches
FROM f JOIN p ON p.k = f.k AND p.batch_id = f.b GROUP BY f.k, f.b, f.batches"""
