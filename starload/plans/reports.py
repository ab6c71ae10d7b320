"""Reports over the current star schema: the prior tables plus every landed batch.

Given a ``Warehouse`` in place of a tables folder, a report reads its stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.operators import outages, reports
from starload.operators.merge import merge_insert_only
from starload.operators.star import keyed_cells
from starload.plans.loads import new_warehouse
from starload.plans.sql_fragments import STAR_CTES, added_to_prior, cells_cte, thour, ukey, ulower
from starload.plans.star import counted_lines, current_star, new_members
from starload.sources.tables import read_input
from starload.sources.warehouse import Warehouse


def weekly_avg_trips(spark: SparkSession, tables: str | Warehouse) -> DataFrame:
    """Mean trips per non-empty hourly cell, per region and week."""
    s = current_star(spark, tables)
    return reports.weekly_average(s.fact, s.regions)


def weekly_avg_trips_integer(spark: SparkSession, tables: str | Warehouse) -> DataFrame:
    """The weekly average truncated to a whole number."""
    s = current_star(spark, tables)
    return reports.weekly_average(s.fact, s.regions, integer=True)


_WEEKLY = f"""
WITH {STAR_CTES}
SELECT R.region, CAST(date_trunc('week', F.datetime) AS DATE) AS week_start_date, {{value}} AS weekly_avg_trips
FROM F LEFT JOIN R ON F.cdregion = R.cdregion
GROUP BY ALL ORDER BY 1 NULLS LAST, 2 NULLS LAST"""

WEEKLY_AVG_TRIPS_SQL = _WEEKLY.replace("{value}", "CAST(avg(F.count_trips) AS DOUBLE)")
WEEKLY_AVG_TRIPS_INTEGER_SQL = _WEEKLY.replace("{value}", "CAST(sum(F.count_trips) // count(*) AS BIGINT)")


def cells_per_region(spark: SparkSession, tables: str | Warehouse) -> DataFrame:
    """Fact cells per region key, with the region's label."""
    s = current_star(spark, tables)
    return reports.cells_per_region(s.fact, s.regions)


CELLS_PER_REGION_SQL = f"""
WITH {STAR_CTES}
SELECT F.cdregion, R.region, count(*) AS row_count
FROM F LEFT JOIN R ON F.cdregion = R.cdregion GROUP BY ALL"""


def group_average(spark: SparkSession, tables: str | Warehouse) -> DataFrame:
    """Cells and mean trips per cell for each datasource key."""
    return reports.cell_average(current_star(spark, tables).fact, "cddatasource")


GROUP_AVERAGE_SQL = f"""
WITH {STAR_CTES}
SELECT cddatasource, count(*) AS cells, CAST(avg(count_trips) AS DOUBLE) AS avg_trips,
       CAST(floor(avg(count_trips)) AS BIGINT) AS avg_trips_floor
FROM F GROUP BY ALL"""


def last_seen(spark: SparkSession, tables: str | Warehouse) -> DataFrame:
    """Latest hour with trips per datasource key."""
    return reports.last_seen(current_star(spark, tables).fact, "cddatasource")


LAST_SEEN_SQL = f"WITH {STAR_CTES} SELECT cddatasource, max(datetime) AS datetime FROM F GROUP BY ALL"


def ordered_report(spark: SparkSession, tables: str | Warehouse) -> DataFrame:
    """The labelled fact sorted by region, datasource and hour, nulls last."""
    s = current_star(spark, tables)
    labeled = reports.labeled_fact(s.fact, s.regions, s.sources)
    return reports.ordered(labeled.select("region", "datasource", "datetime", "count_trips"), ["region", "datasource", "datetime"])


ORDERED_REPORT_SQL = f"""
WITH {STAR_CTES}
SELECT R.region, S.datasource, F.datetime, F.count_trips
FROM F LEFT JOIN R ON F.cdregion = R.cdregion LEFT JOIN S ON F.cddatasource = S.cddatasource
ORDER BY 1 NULLS LAST, 2 NULLS LAST, 3 NULLS LAST"""


def labeled_fact(spark: SparkSession, tables: str | Warehouse) -> DataFrame:
    """The fact with both labels attached in place of the keys."""
    s = current_star(spark, tables)
    return reports.labeled_fact(s.fact, s.regions, s.sources)


LABELED_FACT_SQL = f"""
WITH {STAR_CTES}
SELECT F.cdregion, F.cddatasource, R.region, S.datasource, F.datetime, F.count_trips
FROM F LEFT JOIN R ON F.cdregion = R.cdregion LEFT JOIN S ON F.cddatasource = S.cddatasource"""


def top_k_regions(spark: SparkSession, tables: str | Warehouse, k: int = 2) -> DataFrame:
    """The ``k`` region keys with the most fact cells."""
    s = current_star(spark, tables)
    top = reports.top_regions(s.fact, s.regions, k, rank_by="cells")
    return top.select("cdregion", "region", F.col("score").alias("row_count"))


TOP_K_REGIONS_SQL = f"""
WITH {STAR_CTES}
SELECT F.cdregion, R.region, count(*) AS row_count
FROM F JOIN R ON F.cdregion = R.cdregion GROUP BY ALL
ORDER BY row_count DESC, region, cdregion LIMIT 2"""


def latest_row(spark: SparkSession, tables: str | Warehouse) -> DataFrame:
    """The fact row with the newest hour."""
    fact = current_star(spark, tables).fact
    return reports.latest_row(fact, "datetime", ["cdregion", "cddatasource"])


LATEST_ROW_SQL = f"""
WITH {STAR_CTES}
SELECT * FROM F ORDER BY datetime DESC NULLS LAST, cdregion NULLS LAST, cddatasource NULLS LAST LIMIT 1"""


def latest_datasource(spark: SparkSession, tables: str | Warehouse) -> DataFrame:
    """Within the two regions with the most cells, the source seen in the latest hour."""
    s = current_star(spark, tables)
    return reports.latest_source(s.fact, s.regions, s.sources, k=2, rank_by="cells")


def latest_datasource_by_trips(spark: SparkSession, tables: str | Warehouse) -> DataFrame:
    """As ``latest_datasource``, with regions ranked by trips."""
    s = current_star(spark, tables)
    return reports.latest_source(s.fact, s.regions, s.sources, k=2, rank_by="trips")


_LATEST = f"""
WITH {STAR_CTES},
top AS (
  SELECT F.cdregion, R.region, {{score}} AS score FROM F JOIN R ON F.cdregion = R.cdregion
  GROUP BY ALL ORDER BY score DESC, region, cdregion LIMIT 2),
seen AS (
  SELECT S.datasource, max(F.datetime) AS datetime
  FROM F LEFT JOIN S ON F.cddatasource = S.cddatasource
  WHERE F.cdregion IN (SELECT cdregion FROM top) AND F.datetime IS NOT NULL GROUP BY ALL)
SELECT datasource, datetime FROM seen ORDER BY datetime DESC, datasource NULLS LAST LIMIT 1"""

LATEST_DATASOURCE_SQL = _LATEST.replace("{score}", "count(*)")
LATEST_DATASOURCE_BY_TRIPS_SQL = _LATEST.replace("{score}", "sum(F.count_trips)")


def regions_any_source(spark: SparkSession, tables: str | Warehouse) -> DataFrame:
    """Every region in the fact: the source test sits in an outer join and filters nothing."""
    s = current_star(spark, tables)
    return reports.regions_any_source(s.fact, s.regions, s.sources)


REGIONS_ANY_SOURCE_SQL = f"""
WITH {STAR_CTES}
SELECT region FROM R WHERE cdregion IN (SELECT cdregion FROM F)
UNION
SELECT NULL FROM F WHERE cdregion IS NULL OR cdregion NOT IN (SELECT cdregion FROM R)"""


def regions_for_source(spark: SparkSession, tables: str | Warehouse, name: str = "cheap_mobile") -> DataFrame:
    """Regions where the named datasource has appeared."""
    s = current_star(spark, tables)
    return reports.regions_for_source(s.fact, s.regions, s.sources, name)


REGIONS_FOR_SOURCE_SQL = f"""
WITH {STAR_CTES}
SELECT DISTINCT R.region
FROM F JOIN S ON F.cddatasource = S.cddatasource AND {ulower('S.datasource')} = 'cheap_mobile'
LEFT JOIN R ON F.cdregion = R.cdregion"""


def top_locations(spark: SparkSession, tables: str | Warehouse, k: int = 2) -> DataFrame:
    """The ``k`` regions with the most trips."""
    s = current_star(spark, tables)
    return reports.top_locations(s.fact, s.regions, k)


TOP_LOCATIONS_SQL = f"""
WITH {STAR_CTES}
SELECT R.region, CAST(sum(F.count_trips) AS BIGINT) AS trips
FROM F JOIN R ON F.cdregion = R.cdregion GROUP BY F.cdregion, R.region
ORDER BY trips DESC, R.region, F.cdregion LIMIT 2"""


def region_week_trip_totals(spark: SparkSession, tables: str | Warehouse) -> DataFrame:
    """Trips and non-empty cells per region and week."""
    s = current_star(spark, tables)
    return reports.weekly_trips(s.fact, s.regions)


REGION_WEEK_TRIP_TOTALS_SQL = f"""
WITH {STAR_CTES}
SELECT R.region, CAST(date_trunc('week', F.datetime) AS DATE) AS week_start_date,
       CAST(sum(F.count_trips) AS BIGINT) AS trips, count(*) AS cells
FROM F LEFT JOIN R ON F.cdregion = R.cdregion GROUP BY ALL"""


def hourly_profile_by_region(spark: SparkSession, tables: str | Warehouse) -> DataFrame:
    """Trips per hour of the day in each region, over all dates."""
    s = current_star(spark, tables)
    return reports.hourly_profile(s.fact, s.regions)


HOURLY_PROFILE_BY_REGION_SQL = f"""
WITH {STAR_CTES}
SELECT F.cdregion, R.region, CAST(hour(F.datetime) AS INTEGER) AS hour_of_day, CAST(sum(F.count_trips) AS BIGINT) AS trips
FROM F LEFT JOIN R ON F.cdregion = R.cdregion GROUP BY ALL"""


def datasource_share_by_region(spark: SparkSession, tables: str | Warehouse) -> DataFrame:
    """Each datasource's trips per region and its share of the region's trips."""
    s = current_star(spark, tables)
    return reports.source_share(s.fact, s.regions, s.sources)


DATASOURCE_SHARE_BY_REGION_SQL = f"""
WITH {STAR_CTES},
pairs AS (SELECT cdregion, cddatasource, sum(count_trips) AS trips FROM F GROUP BY ALL),
totals AS (SELECT cdregion, sum(trips) AS t FROM pairs GROUP BY ALL)
SELECT p.cdregion, p.cddatasource, R.region, S.datasource, CAST(p.trips AS BIGINT) AS trips,
       CAST(p.trips AS DOUBLE) / CAST(t.t AS DOUBLE) AS share
FROM pairs p JOIN totals t ON p.cdregion IS NOT DISTINCT FROM t.cdregion
LEFT JOIN R ON p.cdregion = R.cdregion LEFT JOIN S ON p.cddatasource = S.cddatasource"""


def fact_partition_sizes(spark: SparkSession, tables: str | Warehouse) -> DataFrame:
    """Cells and trips per month of the current fact."""
    return reports.month_sizes(current_star(spark, tables).fact)


FACT_PARTITION_SIZES_SQL = f"""
WITH {STAR_CTES}
SELECT strftime(datetime, '%Y-%m') AS month, count(*) AS cells, CAST(sum(count_trips) AS BIGINT) AS trips
FROM F GROUP BY ALL"""


def datasource_outages(spark: SparkSession, tables: str | Warehouse) -> DataFrame:
    """Stretches of hours in which a datasource delivered no trips, the sign of a broken feed."""
    s = current_star(spark, tables)
    return outages.datasource_outages(s.fact, s.sources)


DATASOURCE_OUTAGES_SQL = f"""
WITH {STAR_CTES},
latest AS (SELECT date_trunc('hour', max(datetime)) AS t FROM F),
spans AS (SELECT cddatasource, date_trunc('hour', min(datetime)) AS since FROM F WHERE cddatasource IS NOT NULL AND datetime IS NOT NULL GROUP BY ALL),
every AS (SELECT cddatasource, unnest(generate_series(since, (SELECT t FROM latest), INTERVAL 1 HOUR)) AS h FROM spans),
silent AS (
  SELECT * FROM every e WHERE NOT EXISTS (SELECT 1 FROM F WHERE F.cddatasource = e.cddatasource AND date_trunc('hour', F.datetime) = e.h)),
marked AS (SELECT *, h - INTERVAL 1 HOUR * row_number() OVER (PARTITION BY cddatasource ORDER BY h) AS stretch FROM silent),
found AS (SELECT cddatasource, min(h) AS a, max(h) AS b, count(*) AS n FROM marked GROUP BY cddatasource, stretch)
SELECT found.cddatasource, S.datasource, a AS silent_from, b AS silent_until, n AS hours, b = (SELECT t FROM latest) AS ongoing
FROM found LEFT JOIN S ON found.cddatasource = S.cddatasource"""


def report_stored_warehouse(spark: SparkSession, tables: str, source: str = "cheap_mobile") -> DataFrame:
    """Three reports over the prior tables as a warehouse stores them, in one table: the weekly
    averages, the latest datasource, and the regions where ``source`` appeared."""
    wh = new_warehouse(spark, tables)
    found = {
        "weekly_avg_trips": weekly_avg_trips(spark, wh),
        "latest_datasource": latest_datasource(spark, wh),
        "regions_for_source": regions_for_source(spark, wh, source),
    }
    kinds = {"region": "string", "week_start_date": "date", "weekly_avg_trips": "double", "datasource": "string", "datetime": "timestamp_ntz"}
    rows = [
        frame.select(F.lit(name).alias("report"), *[(F.col(x) if x in frame.columns else F.lit(None)).cast(kind).alias(x) for x, kind in kinds.items()])
        for name, frame in found.items()
    ]
    return rows[0].union(rows[1]).union(rows[2])


def _on_prior(sql: str) -> str:
    """A report's SQL over the prior tables alone."""
    stored = """F AS (SELECT * FROM trip_cells_prior), R AS (SELECT * FROM region_dim_prior), S AS (SELECT * FROM source_dim_prior)"""
    return sql.replace(STAR_CTES, stored)


REPORT_STORED_WAREHOUSE_SQL = f"""
SELECT 'weekly_avg_trips' AS report, region, week_start_date, weekly_avg_trips, NULL::VARCHAR AS datasource, NULL::TIMESTAMP AS datetime
FROM ({_on_prior(WEEKLY_AVG_TRIPS_SQL)})
UNION ALL SELECT 'latest_datasource', NULL, NULL, NULL, datasource, datetime FROM ({_on_prior(LATEST_DATASOURCE_SQL)})
UNION ALL SELECT 'regions_for_source', region, NULL, NULL, NULL, NULL FROM ({_on_prior(REGIONS_FOR_SOURCE_SQL)})"""


def weekly_report_revisions(spark: SparkSession, tables: str) -> DataFrame:
    """How far each week's average moved after the week had ended, because trips arrived late."""
    cells = counted_lines(spark, tables)
    regions = merge_insert_only(
        read_input(spark, tables, "region_dim_prior"), new_members(cells, "region", "cdregion"), ["cdregion"]
    )
    by_batch = keyed_cells(cells, "batch_id")
    landed = read_input(spark, tables, "trip_uploads").select("batch_id", "landed_at")
    return reports.weekly_revisions(read_input(spark, tables, "trip_cells_prior"), by_batch, landed, regions)


_TIMELY = f"""({thour('datetime')} IS NULL OR EXISTS (
  SELECT 1 FROM trip_uploads u WHERE u.batch_id = trip_lines.batch_id
  AND u.landed_at < date_trunc('week', {thour('trip_lines.datetime')}) + INTERVAL 7 DAY))"""

WEEKLY_REPORT_REVISIONS_SQL = f"""
WITH {STAR_CTES},
{cells_cte('timely_cells', _TIMELY)},
P AS ({added_to_prior('timely_cells')}),
weeks_first AS (
  SELECT R.region, CAST(date_trunc('week', P.datetime) AS DATE) AS week, avg(P.count_trips) AS value FROM P LEFT JOIN R ON P.cdregion = R.cdregion GROUP BY ALL),
weeks_final AS (
  SELECT R.region, CAST(date_trunc('week', F.datetime) AS DATE) AS week, avg(F.count_trips) AS value FROM F LEFT JOIN R ON F.cdregion = R.cdregion GROUP BY ALL),
late AS (
  SELECT R.region, CAST(date_trunc('week', l.t) AS DATE) AS week, count(*) AS n
  FROM (SELECT {ukey('region')} AS k, {thour('datetime')} AS t FROM trip_lines WHERE NOT {_TIMELY}) l LEFT JOIN R ON l.k = R.cdregion GROUP BY ALL)
SELECT b.region, b.week AS week_start_date, a.value AS first_avg, b.value AS final_avg, coalesce(late.n, 0) AS late_trips
FROM weeks_final b
LEFT JOIN weeks_first a ON a.region IS NOT DISTINCT FROM b.region AND a.week = b.week
LEFT JOIN late ON late.region IS NOT DISTINCT FROM b.region AND late.week = b.week
WHERE b.week IS NOT NULL"""
