"""The current star schema, derived from the input tables, and the star-schema jobs.

``current_star`` states the result of loading every batch of ``trip_lines`` in ascending
batch_id onto the prior tables as one declarative plan: the fact is the prior fact plus the
trip counts of all lines (an additive merge is order-free), and each new dimension member
takes its label from the first batch holding its key. No intermediate result is collected
or written; Catalyst plans each report from the scan onwards.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.functions import blank_to_null, fold_case, hour_of_text, label_equals, surrogate_key, week_start
from starload.operators import merge, star
from starload.plans.sql_fragments import NEW_CELLS_CTE, STAR_CTES, thour, ttime, ukey, ulower
from starload.schemas import FACT_KEYS
from starload.session import new_work_dir
from starload.sources.tables import read_input
from starload.sources.warehouse import Warehouse


@dataclass(frozen=True)
class StarSchema:
    fact: DataFrame
    regions: DataFrame
    sources: DataFrame


def new_members(lines: DataFrame, label: str, key: str) -> DataFrame:
    """Members of ``lines`` labelled by the first batch holding each key: ``(key, label)``."""
    return star.first_batch_members(lines, label, key).select(key, label)


def counted_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Lines per batch, label texts and clock hour, written to the shared folder. The fact and both
    dimensions follow from this small table, so a report reads the lines once, however many of the
    three it uses."""
    cells = star.hourly_counts(read_input(spark, tables, "trip_lines"), by=["batch_id"])
    path = new_work_dir(spark, "counted-lines")
    cells.write.parquet(path)
    return spark.read.schema(cells.schema).parquet(path)


def current_regions(spark: SparkSession, tables: str, lines: DataFrame) -> DataFrame:
    """The region dimension after every batch of ``lines`` is loaded onto the prior one. ``lines`` may be
    trip lines or counts of them that keep ``batch_id`` and ``region``."""
    prior = read_input(spark, tables, "region_dim_prior")
    return merge.merge_insert_only(prior, new_members(lines, "region", "cdregion"), ["cdregion"])


def current_star(spark: SparkSession, tables: str | Warehouse) -> StarSchema:
    """The star schema after every landed batch is loaded onto the prior tables, or as a
    warehouse stores it."""
    if isinstance(tables, Warehouse):
        return StarSchema(tables.fact(), tables.regions(), tables.sources())
    cells = counted_lines(spark, tables)
    prior_fact = read_input(spark, tables, "trip_cells_prior")
    fact = merge.merge_additive(prior_fact, star.keyed_cells(cells), FACT_KEYS, ["count_trips"])
    regions = current_regions(spark, tables, cells)
    sources = merge.merge_insert_only(
        read_input(spark, tables, "source_dim_prior"),
        new_members(cells, "datasource", "cddatasource"),
        ["cddatasource"],
    )
    return StarSchema(fact, regions, sources)


def rebuilt_fact(spark: SparkSession, tables: str) -> DataFrame:
    """Trip counts of all lines per region key, datasource key and hour, with no prior."""
    return star.fact_counts(read_input(spark, tables, "trip_lines"))


# --- jobs -----------------------------------------------------------------------------


def dimension_members(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct region labels with their surrogate keys, one member per key."""
    return star.dimension_members(read_input(spark, tables, "trip_lines"), "region", "cdregion")


DIMENSION_MEMBERS_SQL = f"""
SELECT {ukey('region')} AS cdregion, min(region) AS region
FROM trip_lines WHERE region <> '' GROUP BY 1"""


def hourly_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Lines per region text, datasource text and clock hour."""
    return star.hourly_counts(read_input(spark, tables, "trip_lines"))


HOURLY_COUNTS_SQL = f"""
SELECT nullif(region, '') AS region, nullif(datasource, '') AS datasource,
       {thour('datetime')} AS hour, count(*) AS trips
FROM trip_lines GROUP BY ALL"""


def distinct_regions(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct region values, compared exactly, empty text counted as null."""
    lines = read_input(spark, tables, "trip_lines")
    return lines.select(blank_to_null("region").alias("region")).distinct()


DISTINCT_REGIONS_SQL = "SELECT DISTINCT nullif(region, '') AS region FROM trip_lines"


def merge_insert_only(spark: SparkSession, tables: str) -> DataFrame:
    """Unseen region members of all lines added to the prior region dimension."""
    source = star.dimension_members(read_input(spark, tables, "trip_lines"), "region", "cdregion")
    return merge.merge_insert_only(read_input(spark, tables, "region_dim_prior"), source, ["cdregion"])


MERGE_INSERT_ONLY_SQL = f"""
WITH src AS ({DIMENSION_MEMBERS_SQL})
SELECT cdregion, region FROM region_dim_prior
UNION ALL
SELECT cdregion, region FROM src WHERE cdregion NOT IN (SELECT cdregion FROM region_dim_prior)"""


def merge_additive(spark: SparkSession, tables: str) -> DataFrame:
    """The counts of all lines added into the prior fact."""
    prior = read_input(spark, tables, "trip_cells_prior")
    return merge.merge_additive(prior, rebuilt_fact(spark, tables), FACT_KEYS, ["count_trips"])


FACT_TRIPS_SQL = f"""
WITH {STAR_CTES}
SELECT cdregion, cddatasource, datetime, count_trips FROM F"""

MERGE_ADDITIVE_SQL = FACT_TRIPS_SQL


def key_match(spark: SparkSession, tables: str) -> DataFrame:
    """Prior cells paired with new cells sharing all three key parts, nulls matching."""
    prior = read_input(spark, tables, "trip_cells_prior")
    return merge.match_cells(prior, rebuilt_fact(spark, tables), FACT_KEYS, "count_trips", "prior_trips", "new_trips")


KEY_MATCH_SQL = f"""
WITH {NEW_CELLS_CTE}
SELECT p.cdregion, p.cddatasource, p.datetime, p.count_trips AS prior_trips, n.count_trips AS new_trips
FROM trip_cells_prior p JOIN new_cells n
  ON p.cdregion IS NOT DISTINCT FROM n.cdregion AND p.cddatasource IS NOT DISTINCT FROM n.cddatasource
 AND p.datetime IS NOT DISTINCT FROM n.datetime"""


def key_lookup(spark: SparkSession, tables: str) -> DataFrame:
    """Each trip line with the key of the prior region member matching it ignoring case."""
    lines = read_input(spark, tables, "trip_lines").select("batch_id", "region")
    dim = read_input(spark, tables, "region_dim_prior")
    return star.key_lookup(lines, dim, "region", "region", "cdregion").select("batch_id", "region", "cdregion")


KEY_LOOKUP_SQL = f"""
SELECT l.batch_id, l.region, d.cdregion
FROM trip_lines l LEFT JOIN region_dim_prior d
  ON l.region <> '' AND {ulower('l.region')} = {ulower('d.region')}"""


def label_equals_query(spark: SparkSession, tables: str, name: str = "cheap_mobile") -> DataFrame:
    """Trip lines whose datasource equals ``name`` ignoring case, columns unchanged."""
    lines = read_input(spark, tables, "trip_lines")
    return lines.where(label_equals("datasource", name))


LABEL_EQUALS_SQL = f"SELECT * FROM trip_lines WHERE {ulower('datasource')} = 'cheap_mobile'"


def fold_case_query(spark: SparkSession, tables: str) -> DataFrame:
    """Each distinct non-null region spelling with its folded form."""
    lines = read_input(spark, tables, "trip_lines")
    return lines.select("region").where(F.col("region").isNotNull()).distinct().select(
        "region", fold_case("region").alias("folded")
    )


FOLD_CASE_SQL = f"SELECT DISTINCT region, {ulower('region')} AS folded FROM trip_lines WHERE region IS NOT NULL"


def surrogate_key_query(spark: SparkSession, tables: str) -> DataFrame:
    """The surrogate key of each distinct region and datasource label."""
    lines = read_input(spark, tables, "trip_lines")

    def labels(kind: str):
        return (
            lines.select(F.lit(kind).alias("kind"), blank_to_null(kind).alias("label"))
            .where(F.col("label").isNotNull())
            .distinct()
        )

    both = labels("region").unionByName(labels("datasource"))
    return both.select("kind", "label", surrogate_key("label").alias("key"))


SURROGATE_KEY_SQL = f"""
SELECT DISTINCT 'region' AS kind, region AS label, {ukey('region')} AS key FROM trip_lines WHERE region <> ''
UNION ALL
SELECT DISTINCT 'datasource', datasource, {ukey('datasource')} FROM trip_lines WHERE datasource <> ''"""


def hour_bucket_query(spark: SparkSession, tables: str) -> DataFrame:
    """Each distinct trip time text, null once, with its clock hour."""
    lines = read_input(spark, tables, "trip_lines")
    return lines.select("datetime").distinct().select("datetime", hour_of_text("datetime").alias("hour"))


HOUR_BUCKET_SQL = f"SELECT DISTINCT datetime, {thour('datetime')} AS hour FROM trip_lines"


def week_start_query(spark: SparkSession, tables: str) -> DataFrame:
    """Each distinct trip hour with the Monday starting its week."""
    lines = read_input(spark, tables, "trip_lines")
    hours = lines.select(hour_of_text("datetime").alias("hour")).where(F.col("hour").isNotNull()).distinct()
    return hours.select("hour", week_start("hour").alias("week_start_date"))


WEEK_START_SQL = f"""
SELECT DISTINCT {thour('datetime')} AS hour,
       CAST(date_trunc('week', {thour('datetime')}) AS DATE) AS week_start_date
FROM trip_lines WHERE {thour('datetime')} IS NOT NULL"""


def project_trips(spark: SparkSession, tables: str) -> DataFrame:
    """Trip lines reduced to region, datasource and typed trip time."""
    return star.project_trips(read_input(spark, tables, "trip_lines"))


PROJECT_TRIPS_SQL = f"""
SELECT nullif(region, '') AS region, nullif(datasource, '') AS datasource,
       {ttime('datetime')} AS datetime
FROM trip_lines"""


def table_scan(spark: SparkSession, tables: str) -> DataFrame:
    """The prior fact with its declared schema."""
    return read_input(spark, tables, "trip_cells_prior")


TABLE_SCAN_SQL = "SELECT cdregion, cddatasource, datetime, CAST(count_trips AS BIGINT) AS count_trips FROM trip_cells_prior"


def star_join(spark: SparkSession, tables: str) -> DataFrame:
    """Every fact row with its region label, or null."""
    s = current_star(spark, tables)
    return star.attach_labels(s.fact, s.regions, "cdregion", "region").select(
        "cdregion", "region", "datetime", "count_trips", "cddatasource"
    )


STAR_JOIN_SQL = f"""
WITH {STAR_CTES}
SELECT F.cdregion, R.region, F.datetime, F.count_trips, F.cddatasource
FROM F LEFT JOIN R ON F.cdregion = R.cdregion"""


def conditional_left_join(spark: SparkSession, tables: str, name: str = "cheap_mobile") -> DataFrame:
    """Every fact row; the datasource label only where it equals ``name`` ignoring case."""
    s = current_star(spark, tables)
    return star.attach_labels(
        s.fact, s.sources, "cddatasource", "datasource", when=label_equals("datasource", name)
    ).select("cdregion", "cddatasource", "datetime", "count_trips", "datasource")


CONDITIONAL_LEFT_JOIN_SQL = f"""
WITH {STAR_CTES}
SELECT F.cdregion, F.cddatasource, F.datetime, F.count_trips, S.datasource
FROM F LEFT JOIN S ON F.cddatasource = S.cddatasource AND {ulower('S.datasource')} = 'cheap_mobile'"""


def restrict_to_keys(spark: SparkSession, tables: str) -> DataFrame:
    """Fact rows whose region key is a prior region member's key."""
    s = current_star(spark, tables)
    return star.restrict_to_keys(s.fact, read_input(spark, tables, "region_dim_prior"), "cdregion")


RESTRICT_TO_KEYS_SQL = f"""
WITH {STAR_CTES}
SELECT * FROM F WHERE cdregion IN (SELECT cdregion FROM region_dim_prior)"""


def fact_from_tables(spark: SparkSession, tables: str) -> DataFrame:
    """The fact after all lines are added to the prior fact."""
    return current_star(spark, tables).fact


def regions_from_tables(spark: SparkSession, tables: str) -> DataFrame:
    return current_star(spark, tables).regions


def sources_from_tables(spark: SparkSession, tables: str) -> DataFrame:
    return current_star(spark, tables).sources


DIM_REGIONS_SQL = f"WITH {STAR_CTES} SELECT cdregion, region FROM R"
DIM_DATASOURCES_SQL = f"WITH {STAR_CTES} SELECT cddatasource, datasource FROM S"
