"""How tables stored by part are written. Rows are made up for the tests."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starload.operators.star import dimension_members, first_batch_members, hourly_counts
from starload.sources import parts
from starload.sources.parts import PartTable, distinct_by_part, record_rows

SCHEMA = T.StructType([T.StructField("batch_id", T.StringType()), T.StructField("n", T.LongType())])


@pytest.fixture
def rows(spark):
    return spark.range(0, 6000, 1, 8).select((F.col("id") % 6).cast("string").alias("batch_id"), F.col("id").alias("n"))


def test_a_part_is_not_spread_over_all_tasks(spark, rows, tmp_path):
    table = PartTable(spark, str(tmp_path / "raw"), SCHEMA, "batch_id")
    table.write(rows, rows.select(F.col("batch_id").alias("part")).distinct())
    assert len(list(Path(tmp_path, "raw").rglob("*.parquet"))) == 6
    assert table.current().exceptAll(rows).isEmpty() and table.current().count() == 6000


def test_a_part_is_recorded_once_however_often_it_is_named(spark, rows, tmp_path):
    table = PartTable(spark, str(tmp_path / "raw"), SCHEMA, "batch_id")
    table.write(rows, rows.select(F.col("batch_id").alias("part")))
    assert table.records().count() == 6


def test_the_task_that_records_parts_does_not_tell_them_apart(rows, capsys):
    found = record_rows(rows.select(F.col("batch_id").alias("part")))
    found.explain()
    plan = capsys.readouterr().out
    assert "Coalesce" not in plan and plan.index("Exchange") < plan.index("HashAggregate")
    assert found.rdd.getNumPartitions() == 1 and found.count() == 6


def test_typed_lines_are_counted_in_one_go(spark, capsys):
    row = "'a' AS batch_id, 'North' AS region, 'app' AS datasource, TIMESTAMP_NTZ'2024-01-05 10:{}:00' AS datetime"
    lines = spark.sql(f"SELECT {row.format('05')} UNION ALL SELECT {row.format('55')}")
    counts = hourly_counts(lines, by=["batch_id"])
    counts.explain("simple")
    assert capsys.readouterr().out.count("HashAggregate") == 2
    assert [(x.hour.minute, x.trips) for x in counts.collect()] == [(0, 2)]


def test_only_distinct_labels_are_hashed_for_members(spark, capsys):
    cells = spark.range(100).selectExpr("'a' AS batch_id", "if(id % 2 = 0, 'North', 'north') AS region")
    for members in (first_batch_members(cells, "region", "cdregion"), dimension_members(cells, "region", "cdregion")):
        members.explain("simple")
        # the labels are told apart, in two steps, before the key of any is made
        assert capsys.readouterr().out.count("HashAggregate") == 2
        assert [x.region for x in members.collect()] == ["North"]


def test_repeated_rows_are_left_out_on_the_way_to_their_part(spark, rows, tmp_path, monkeypatch, capsys):
    monkeypatch.setattr(parts, "ROWS_TOGETHER", 400)
    twice = rows.unionByName(rows).unionByName(spark.createDataFrame([(None, 1), (None, 1), ("0", None), ("0", None)], SCHEMA))
    found = distinct_by_part(twice, "batch_id")
    found.explain("simple")
    # one shuffle moves the rows, the other counts them
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 2
    assert found.count() == 6002 and found.exceptAll(twice.distinct()).isEmpty()
    table = PartTable(spark, str(tmp_path / "raw"), SCHEMA, "batch_id")
    load = table.stage(found.where("batch_id is not null"), dealt=True)
    assert table.of_loads([load]).count() == 6001
    # each part of 2,000 rows, repeated ones included, lies in up to 5 pieces
    assert len(list(Path(tmp_path, "raw").rglob("*.parquet"))) <= 6 * 6
