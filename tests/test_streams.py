"""Streaming jobs must end where the batch jobs do."""

from starload.operators.star import first_batch_members
from starload.plans import loads, log, star, streams
from starload.sources.tables import read_input
from tests.compare import assert_same, rows_of


def test_stream_hourly_counts_equals_rebuild(spark, odd):
    got = sorted(rows_of(streams.stream_hourly_counts(spark, odd)), key=str)
    assert got == sorted(rows_of(star.rebuilt_fact(spark, odd)), key=str)


def test_stream_members_equals_dimension_from_empty(spark, odd):
    expected = first_batch_members(read_input(spark, odd, "trip_lines"), "region", "cdregion").select("cdregion", "region")
    assert sorted(rows_of(streams.stream_dimension_members(spark, odd)), key=str) == sorted(rows_of(expected), key=str)


def test_stream_load_progress_equals_batch(spark, odd):
    assert_same(streams.stream_load_progress(spark, odd), odd, log.LOAD_PROGRESS_SQL)


def test_load_new_batches_equals_fact(spark, sf001):
    assert_same(streams.load_new_batches(spark, sf001), sf001, star.FACT_TRIPS_SQL)


def test_concurrent_loads_equal_fact(spark, sf001):
    assert_same(loads.load_batches_concurrently(spark, sf001), sf001, star.FACT_TRIPS_SQL)
