"""Jobs that store and publish data: the raw layer, the quarantine, SQL views and the
serving catalog tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starload import schemas
from starload.operators import quality, repairs
from starload.plans.loads import Loader, first_runs, new_warehouse, with_unlisted
from starload.plans.sql_fragments import STAR_CTES, ttime, ulower
from starload.plans.star import current_star
from starload.session import new_work_dir
from starload.sources import catalog
from starload.sources.parts import PartTable
from starload.sources.tables import read_input
from starload.sources.warehouse import Warehouse

QUARANTINED = T.StructType([*schemas.TRIP_LINES.fields, T.StructField("reason", T.StringType())])


def raw_batch_write(spark: SparkSession, tables: str) -> DataFrame:
    """Store every batch's lines, then store the largest batch again; the store read back
    must hold every line once."""
    lines = read_input(spark, tables, "trip_lines")
    store = PartTable(spark, new_work_dir(spark, "raw"), schemas.TRIP_LINES, "batch_id")
    store.write(lines, lines.select(F.col("batch_id").alias("part")))
    largest = lines.groupBy("batch_id").count().orderBy(F.desc("count"), "batch_id").first()
    if largest is not None:
        again = lines.where(F.col("batch_id") == largest.batch_id)
        store.write(again, again.select(F.col("batch_id").alias("part")))
    return store.current()


def raw_batch_scan(spark: SparkSession, tables: str, batch_id: str | None = None) -> DataFrame:
    """Store all batches, each in its own folder, then read one of them by its id, or all."""
    lines = read_input(spark, tables, "trip_lines")
    store = PartTable(spark, new_work_dir(spark, "raw"), schemas.TRIP_LINES, "batch_id")
    store.write(lines, lines.select(F.col("batch_id").alias("part")))
    return store.current(None if batch_id is None else [batch_id])


def quarantine_bad_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Split lines into loadable rows, which are loaded onto the prior tables, and a quarantine
    stored by batch in the same warehouse; returns the stored quarantine."""
    lines = read_input(spark, tables, "trip_lines")
    good, bad = quality.split_bad_rows(lines)
    wh = new_warehouse(spark, tables)
    quarantine = PartTable(spark, wh.path("quarantine"), QUARANTINED, "batch_id")
    quarantine.write(bad, lines.select(F.col("batch_id").alias("part")))
    Loader(wh, good).load(first_runs(with_unlisted(lines, read_input(spark, tables, "trip_uploads"))))
    return quarantine.current()


def loadable_rows(spark: SparkSession, tables: str) -> DataFrame:
    """The lines that pass every check, unchanged."""
    good, _ = quality.split_bad_rows(read_input(spark, tables, "trip_lines"))
    return good


def sql_views(spark: SparkSession, tables: str) -> DataFrame:
    """Register the star schema and the raw lines as SQL views and count each through SQL."""
    s = current_star(spark, tables)
    names = {
        "facttrips": s.fact,
        "dimregions": s.regions,
        "dimdatasources": s.sources,
        "vw_trips": read_input(spark, tables, "trip_lines"),
    }
    catalog.register_views(names)
    return spark.sql(
        " UNION ALL ".join(f"SELECT '{n}' AS view, count(*) AS rows FROM {n}" for n in names)
    )


def serving_tables(spark: SparkSession, tables: str, database: str = "starload_serving") -> DataFrame:
    """Publish the current star as catalog tables and read the serving fact back."""
    s = current_star(spark, tables)
    location = new_work_dir(spark, "serving")
    catalog.save_serving(spark, database, location, s.regions, s.sources, s.fact)
    return spark.table(f"{database}.facttrips")


RAW_BATCH_WRITE_SQL = "SELECT batch_id, region, start_point, end_point, datetime, datasource, notes FROM trip_lines"
RAW_BATCH_SCAN_SQL = RAW_BATCH_WRITE_SQL

QUARANTINE_BAD_ROWS_SQL = f"""
SELECT * FROM (
  SELECT batch_id, region, start_point, end_point, datetime, datasource, notes,
         CASE WHEN {ttime('datetime')} IS NULL THEN 'bad_time'
              WHEN coalesce(region, '') = '' THEN 'no_region'
              WHEN coalesce(datasource, '') = '' THEN 'no_datasource' END AS reason
  FROM trip_lines)
WHERE reason IS NOT NULL"""

SQL_VIEWS_SQL = f"""
WITH {STAR_CTES}
SELECT 'facttrips' AS view, count(*) AS rows FROM F
UNION ALL SELECT 'dimregions', count(*) FROM R
UNION ALL SELECT 'dimdatasources', count(*) FROM S
UNION ALL SELECT 'vw_trips', count(*) FROM trip_lines"""

LOADABLE_ROWS_SQL = f"""
SELECT * FROM trip_lines
WHERE {ttime('datetime')} IS NOT NULL AND coalesce(region, '') <> '' AND coalesce(datasource, '') <> ''"""


def merge_duplicate_regions(spark: SparkSession, tables: str) -> DataFrame:
    """Repair a star schema that stores one region as several members, such as ``Oslo`` and
    ``oslo ``: a new warehouse gets one member for each and all trips under its key. Returns its fact."""
    s = current_star(spark, tables)
    repaired = Warehouse(spark, new_work_dir(spark, "repaired")).adopt(
        regions=repairs.merged_regions(s.regions),
        sources=s.sources,
        fact=repairs.merge_duplicate_regions(s.fact, s.regions),
    )
    return repaired.fact()


MERGE_DUPLICATE_REGIONS_SQL = f"""
WITH {STAR_CTES},
M AS (SELECT cdregion, trim(region, ' ') AS plain FROM R)
SELECT CASE WHEN M.cdregion IS NULL THEN F.cdregion WHEN plain <> '' THEN sha256({ulower('plain')}) END AS cdregion,
       cddatasource, datetime, CAST(sum(count_trips) AS BIGINT) AS count_trips
FROM F LEFT JOIN M ON F.cdregion = M.cdregion GROUP BY ALL"""
