"""Throughput of load steps and trips per hour of the day. Rows are made up for the tests."""

from starload.operators.reports import hourly_profile
from starload.plans.log import load_throughput_by_step
from starload.schemas import FAILED, STARTED, SUCCEEDED
from tests.tables import FACT, REGION_DIM, make_tables, ts


def test_throughput_counts_the_lines_of_each_run(spark):
    line = ("North", "app", "2024-01-05 10:00:00")
    rows = [("run_a", 0, "raw", STARTED), ("run_a", 4, "raw", SUCCEEDED), ("run_a", 5, "dimregions", STARTED)]
    rows += [("run_a", 5, "dimregions", SUCCEEDED), ("run_b", 0, "raw", STARTED), ("run_b", 2, "raw", FAILED)]
    rows += [("unknown", 0, "raw", STARTED), ("unknown", 2, "raw", SUCCEEDED)]
    values = {"hashid": 0, "step": 2, "state": 3}
    log = []
    for row in rows:
        time = ts(f"2024-02-01 00:00:{row[1]:02d}")
        given = {name: row[at] for name, at in values.items()} | {"datetime": time}
        log.append(given)
    tables = make_tables(spark, {"a": [line, line], "b": [line]}, log=log)
    found = {(r.hashid, r.step): (r.batch_id, r.lines, r.seconds, r.lines_per_second) for r in load_throughput_by_step(spark, tables).collect()}
    assert found == {("run_a", "raw"): ("a", 2, 4.0, 0.5), ("run_a", "dimregions"): ("a", 2, 0.0, None)}


def test_hours_of_all_dates_are_added(spark):
    cells = [("n", "s", ts("2024-01-05 10:00:00"), 2), ("n", "t", ts("2024-01-06 10:00:00"), 3), (None, "s", None, 1)]
    columns = ("cdregion", "cddatasource", "datetime", "count_trips")
    fact = spark.createDataFrame([dict(zip(columns, cell)) for cell in cells], FACT)
    regions = spark.createDataFrame([{"cdregion": "n", "region": "North"}], REGION_DIM)
    found = {tuple(row) for row in hourly_profile(fact, regions).collect()}
    assert found == {("n", "North", 10, 5), (None, None, None, 1)}
