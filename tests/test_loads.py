"""Load jobs write a real warehouse in the shared folder; their tables must equal the
SQL restatement of the star schema, and replays or reruns must change nothing."""

import pytest
from pyspark.sql import functions as F

from starload.plans import loads, star
from tests.compare import assert_same, rows_of


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_fact_trips_matches_sql_restatement(spark, request, which):
    folder = request.getfixturevalue(which)
    assert_same(loads.fact_trips(spark, folder), folder, star.FACT_TRIPS_SQL)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_dimensions_match_sql_restatement(spark, request, which):
    folder = request.getfixturevalue(which)
    assert_same(loads.dim_regions(spark, folder), folder, star.DIM_REGIONS_SQL)
    assert_same(loads.dim_datasources(spark, folder), folder, star.DIM_DATASOURCES_SQL)


def test_replay_changes_nothing(spark, sf001):
    assert_same(loads.replay_batch_load(spark, sf001), sf001, star.FACT_TRIPS_SQL)


def test_rebuild_equals_counts_of_all_lines(spark, odd):
    expected = sorted(rows_of(star.rebuilt_fact(spark, odd)), key=str)
    assert sorted(rows_of(loads.rebuild_from_raw(spark, odd)), key=str) == expected


def test_ingest_keeps_every_line(spark, odd):
    raw = loads.ingest_raw(spark, odd)
    lines = spark.read.parquet(f"{odd}/trip_lines.parquet")
    assert raw.count() == lines.count()
    assert raw.schema["datetime"].dataType.typeName() == "timestamp_ntz"


def test_load_log_has_start_and_end_rows(spark, sf001):
    log = loads.load_log(spark, sf001)
    uploads = spark.read.parquet(f"{sf001}/trip_uploads.parquet")
    missing = uploads.where(F.col("header").isNull()).count()
    per_state = {(r.step, r.state): r["count"] for r in log.groupBy("step", "state").count().collect()}
    runs = uploads.count()
    assert per_state[("raw", "started")] == runs
    assert per_state.get(("raw", "failed"), 0) == missing
    assert per_state[("facttrips", "succeeded")] == runs - missing
    assert log.where((F.col("state") == "failed") & (F.coalesce(F.col("comments"), F.lit("")) == "")).count() == 0
