"""Recovered regions, distances, busy places, revised averages, old status rows and published changes,
on rows made up for the tests."""

import hashlib

import pytest

from starload import schemas
from starload.operators import distances, loadlog, places, repairs, reports
from starload.session import new_work_dir
from starload.sources.published import PublishedFact
from tests.tables import ts

HOUR = ts("2024-01-03 10:00:00")


def key(label):
    return hashlib.sha256(label.encode()).hexdigest()


def line(region=None, start=None, end=None, time="2024-01-03 10:20:00"):
    return (None, region, start, end, time, None, None)


def test_trips_without_region_take_the_commonest_one_around(spark):
    rows = [line("Oslo", "POINT (1.01 2)"), line("oslo", "POINT (1.02 2)"), line("Bergen", "POINT (1.03 2)")]
    rows += [line("B", "POINT (5 5)"), line("A", "POINT (5 5)")]
    rows += [line(None, "POINT (1.09 2.01)"), line("", "POINT (1 2)", time="oops"), line(None, "POINT (5 5)")]
    rows += [line(None, "POINT (9 9)"), line(None, "POINT EMPTY"), line(None)]
    found = repairs.counts_with_recovered_regions(spark.createDataFrame(rows, schemas.TRIP_LINES))
    counts = {}
    for x in found.collect():
        counts[x.cdregion, x.datetime] = counts.get((x.cdregion, x.datetime), 0) + x.count_trips
    tied = min("ab", key=key)
    expected = {(key("oslo"), HOUR): 3, (key("oslo"), None): 1, (key("bergen"), HOUR): 1, (None, HOUR): 3}
    expected |= {(key(x), HOUR): 1 + (x == tied) for x in "ab"}
    assert counts == expected


def test_distances_have_an_exact_median(spark):
    degree = 6371 * 3.141592653589793 / 180
    rows = [line("a", "POINT (0 0)", f"POINT (0 {x})") for x in (1, 2, 2, 50)] + [line("b", f"POINT ({x} 0)", "POINT (0 0)") for x in (3, 3, 9)]
    rows += [line(None, "POINT (0 0)", "POINT (180 0)", None), line("b", "POINT (0 0)"), line("c", None, "POINT (0 0)")]
    lines = spark.createDataFrame(rows, schemas.TRIP_LINES)
    found = {x.cdregion: x[1:] for x in distances.distance_summary(distances.trip_distances(lines)).collect()}
    expected = {key("a"): (4, 13.75, 2, 50), key("b"): (3, 5, 3, 9), None: (1, 180, 180, 180)}
    assert found == {k: pytest.approx((n, *(x * degree for x in rest))) for k, (n, *rest) in expected.items()}


def test_places_follow_shared_sides_however_far(spark):
    snake = [(x, 0, 5) for x in range(-40, 40)] + [(39, y, 6) for y in range(1, 30)] + [(x, 29, 7) for x in range(38, -5, -1)]
    corner, alone = [(-41, 1, 9)], [(100, 100, 5)]
    cells = spark.createDataFrame(snake + corner + alone, "x int, y int, trips long")
    found = {tuple(x) for x in places.visited_places(cells).collect()}
    assert found == {(-4, 29, len(snake), sum(x[2] for x in snake)), (-41, 1, 1, 9), (100, 100, 1, 5)}


def test_links_of_any_shape_lead_to_their_smallest_node(spark):
    ring = [(n, (n + 7) % 50) for n in range(50)]
    star = [(100, n) for n in range(101, 140)]
    found = places.connected(spark.createDataFrame(ring + star + [(5, 5)], "a long, b long"))
    roots = [tuple(x) for x in found.collect()]
    assert sorted(roots) == [(n, 0) for n in range(50)] + [(n, 100) for n in range(100, 140)]
    assert places.connected(spark.createDataFrame([], "a long, b long")).isEmpty()


def test_late_trips_move_a_weeks_average(spark):
    later = ts("2024-01-03 11:00:00")
    cells = [("in_time", "r", "s", HOUR, 2), ("late", "r", "s", HOUR, 4), ("late", "r", "s", later, 1), ("unlisted", "q", "s", HOUR, 3), ("late", "r", "s", None, 8)]
    cells = spark.createDataFrame(cells, "batch_id string, cdregion string, cddatasource string, datetime timestamp_ntz, count_trips long")
    landed = [("in_time", ts("2024-01-07 23:59:59")), ("in_time", ts("2024-02-01 00:00:00")), ("late", ts("2024-01-08 00:00:00"))]
    landed = spark.createDataFrame(landed, "batch_id string, landed_at timestamp_ntz")
    prior = spark.createDataFrame([("r", "s", HOUR, 10)], schemas.FACT)
    regions = spark.createDataFrame([("r", "R"), ("q", "Q")], schemas.REGION_DIM)
    found = reports.weekly_revisions(prior, cells, landed, regions).collect()
    assert {(x.region, str(x.week_start_date), x.first_avg, x.final_avg, x.late_trips) for x in found} == {
        ("R", "2024-01-01", 12.0, 8.5, 5),
        ("Q", "2024-01-01", None, 3.0, 3),
    }


def test_old_status_rows_tell_their_step_and_state(spark):
    texts = {
        "raw failed: no file\nat line 2": ("raw", "failed"),
        "facttrips succeeded": ("facttrips", "succeeded"),
        "facttrips succeeded\n": (None, None),
        "raw failed badly": (None, None),
        "Raw started": (None, None),
        "Running Fact Layer": ("facttrips", "started"),
        "Fact Layer runs successfully!": ("facttrips", "succeeded"),
        "Error when trying to read\na file": ("raw", "failed"),
        "": (None, None),
        None: (None, None),
    }
    rows = [("h", HOUR, text, None, None) for text in texts] + [("new", HOUR, "raw failed", "raw", None), ("new", HOUR, "raw failed", "facttrips", "started")]
    upgraded = loadlog.upgrade_status_rows(spark.createDataFrame(rows, schemas.LOAD_LOG))
    found = upgraded.collect()
    assert {x.comments: (x.step, x.state) for x in found if x.hashid == "h"} == texts
    assert sorted((x.step, x.state) for x in found if x.hashid == "new") == [("facttrips", "started"), ("raw", None)]
    assert loadlog.upgrade_status_rows(upgraded).collect() == found


def test_publishing_sends_changed_cells_only(spark):
    def fact(*cells):
        return spark.createDataFrame([(r, None, HOUR, n) for r, n in cells], schemas.FACT)

    copy = PublishedFact(spark, new_work_dir(spark, "published"))
    assert {x.change for x in copy.publish(fact(("a", 1), ("b", 2), (None, 3))).collect()} == {"insert"}
    new = fact(("a", 1), (None, 5), ("c", 4))
    sent = {(x.cdregion, x.change, x.old_trips, x.new_trips) for x in copy.publish(new).collect()}
    assert sent == {("b", "delete", 2, None), (None, "update", 3, 5), ("c", "insert", None, 4)}
    assert sorted(map(str, copy.fact().collect())) == sorted(map(str, new.collect()))
    assert copy.publish(new).isEmpty()
