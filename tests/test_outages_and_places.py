"""Outages, merged regions and journeys, on rows made up for the tests."""

import hashlib

from starload import schemas
from starload.operators import flows, outages, repairs
from tests.tables import ts


def key(label):
    return hashlib.sha256(label.encode()).hexdigest()


def test_outages_are_unbroken_and_end_with_the_fact(spark):
    hours = [("gps", 0), ("gps", 1), ("gps", 4), ("gps", 6), ("app", 2), (None, 9), ("app", 3)]
    fact = spark.createDataFrame([("r", s, ts(f"2024-03-10 {h:02}:00:00"), 1) for s, h in hours] + [("x", "gps", None, 5)], schemas.FACT)
    sources = spark.createDataFrame([("gps", "GPS")], schemas.SOURCE_DIM)
    found = sorted((x.cddatasource, x.datasource, x.silent_from.hour, x.silent_until.hour, x.hours, x.ongoing) for x in outages.datasource_outages(fact, sources).collect())
    assert found == [("app", None, 4, 9, 6, True), ("gps", "GPS", 2, 3, 2, False), ("gps", "GPS", 5, 5, 1, False), ("gps", "GPS", 7, 9, 3, True)]


def test_regions_that_differ_in_case_or_outer_spaces_become_one(spark):
    labels = ["Oslo", " oslo", "New York", "NewYork", "  "]
    regions = spark.createDataFrame([(key(x.lower()), x) for x in labels], schemas.REGION_DIM)
    hour = ts("2024-01-01 10:00:00")
    keys = [*(key(x.lower()) for x in labels), None, "unknown"]
    fact = spark.createDataFrame([(k, "s", hour, n + 1) for n, k in enumerate(keys)], schemas.FACT)
    repaired, members = repairs.merge_duplicate_regions(fact, regions), repairs.merged_regions(regions)
    expected = {key("oslo"): 3, key("new york"): 3, key("newyork"): 4, None: 5 + 6, "unknown": 7}
    assert {x.cdregion: x.count_trips for x in repaired.collect()} == expected
    assert {x.cdregion for x in members.collect()} == {key("oslo"), key("new york"), key("newyork")}
    again = repairs.merge_duplicate_regions(repaired, members)
    assert {x.cdregion: x.count_trips for x in again.collect()} == expected


def test_map_cells_are_exact(spark):
    numbers = {"0.3": 3, "-0.05": -1, "-0.1": -1, "0": 0, "-0": 0, "180": 1800, "-180.0": -1800, "000000000000000000000000012.34": 123}
    numbers |= {"0.0" + "9" * 60: 0, "-0.1" + "0" * 40 + "1": -2, "0.1" + "0" * 60: 1}
    rows = [(None, None, f"POINT ({x} 0.25)", "POINT (0.15 -90)", "2024-01-01 07:59:59", None, None) for x in numbers]
    bad = ["POINT (180.1 0)", "POINT (0 90.5)", "POINT (1  2)", "POINT (.5 1)", "POINT (1 2)\n", "POINT EMPTY", None, f"POINT ({'9' * 50} 0)"]
    rows += [(None, None, x, "POINT (0 0)", "2024-01-01 07:00:00", None, None) for x in bad]
    rows += [(None, None, "POINT (0 0)", "POINT (0 0)", "oops", None, None)]
    found = flows.origin_destination_flows(spark.createDataFrame(rows, schemas.TRIP_LINES)).collect()
    counts = {x: list(numbers.values()).count(x) for x in numbers.values()}
    assert {x.start_x: x.trips for x in found} == counts
    assert {tuple(x)[1:5] for x in found} == {(2, 1, -900, 7)}
