"""Batches without a usable upload row. Rows are made up for the tests."""

import pytest
from pyspark.sql import functions as F

from starload.functions.times import TRIP_TIME_PATTERN
from starload.plans import loads


@pytest.fixture
def tables(spark, sf001, tmp_path):
    """The prior tables, three lines of two batches, and uploads of which one has no file."""
    for name in ("region_dim_prior", "source_dim_prior", "trip_cells_prior"):
        spark.read.parquet(f"{sf001}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    lines = [(b, "North", None, None, "2024-01-01 10:00:00", "app", None) for b in ("a", "a", "b")]
    columns = "batch_id string, region string, start_point string, end_point string, datetime string, datasource string, notes string"
    spark.createDataFrame(lines, columns).write.parquet(f"{tmp_path}/trip_lines.parquet")
    listed = spark.read.parquet(f"{sf001}/trip_uploads.parquet").where("header is not null").limit(1)
    first = listed.withColumns({"batch_id": F.lit("b"), "run_id": F.lit("1"), "header": F.lit(None).cast("string")})
    second = listed.withColumns({"batch_id": F.lit("b"), "run_id": F.lit("2"), "triggered_at": F.col("triggered_at") + F.expr("interval 1 day")})
    lost = listed.withColumns({"batch_id": F.lit("c"), "run_id": F.lit("3"), "header": F.lit(None).cast("string")})
    first.union(second.select(first.columns)).union(lost.select(first.columns)).write.parquet(f"{tmp_path}/trip_uploads.parquet")
    return str(tmp_path)


def test_lines_of_unlisted_batches_are_loaded(spark, tables):
    assert loads.fact_trips(spark, tables).agg(F.sum("count_trips")).first()[0] == 3


def test_a_first_upload_without_a_file_gives_way_to_the_next(spark, tables):
    uploads = spark.read.parquet(f"{tables}/trip_uploads.parquet")
    assert {x.batch_id: x.run_id for x in loads.first_runs(uploads).collect()} == {"b": "2", "c": "3"}
    assert loads.load_batch(spark, tables, "b").agg(F.sum("count_trips")).first()[0] == 1


def test_loading_a_batch_without_a_file_fails(spark, tables):
    with pytest.raises(loads.LoadFailed):
        loads.load_batch(spark, tables, "c")


def test_a_line_break_behind_a_time_is_not_a_time(spark):
    found = spark.createDataFrame([("2024-01-01 10:00:00",), ("2024-01-01 10:00:00\n",)], "t string")
    assert [x[0] for x in found.select(F.col("t").rlike(TRIP_TIME_PATTERN)).collect()] == [True, False]
