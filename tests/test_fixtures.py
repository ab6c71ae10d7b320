"""Hand-made batches with known results: clean loads, mixed case and nulls, awkward times,
and a status log. All labels and run ids are made up for these tests."""

import hashlib

import pytest
from pyspark.sql import functions as F

from starload.plans import loads, log, reports, star
from starload.sources.tables import read_input
from tests.tables import make_tables, ts

# Two clean batches: a repeated line, late lines, new members, hour, week and year edges.
BATCH_A1 = [
    ("Oslo", "cheap_mobile", "2024-01-01 09:05:00"),
    ("Oslo", "cheap_mobile", "2024-01-01 09:55:00"),
    ("Oslo", "fleet_gps", "2024-01-07 23:59:59"),
    ("Lima", "fleet_gps", "2024-01-02 09:10:00"),
    ("Lima", "taxi_meter", "2024-01-03 10:00:00"),
    ("Pune", "taxi_meter", "2024-01-09 08:01:00"),
    ("Pune", "taxi_meter", "2024-01-09 08:01:00"),
    ("Pune", "taxi_meter", "2024-01-09 08:03:00"),
]
BATCH_A2 = [
    ("Oslo", "cheap_mobile", "2024-01-01 09:00:00"),
    ("Oslo", "cheap_mobile", "2024-01-01 09:30:00"),
    ("Oslo", "fleet_gps", "2024-01-08 00:00:00"),
    ("Pune", "taxi_meter", "2024-01-09 08:59:59"),
    ("Kyiv", "bike_dock", "2023-12-31 12:00:00"),
]

OSLO_KEY = "8e016391c88c77d6773deab343b91f53bb64bfbc9ca18101844cb84c3d01e561"


@pytest.fixture(scope="module")
def clean(spark):
    return make_tables(spark, {"b001": BATCH_A1, "b002": BATCH_A2})


def labeled(spark, folder, fact):
    s = star.current_star(spark, folder)
    out = fact.join(s.regions, "cdregion", "left").join(s.sources, "cddatasource", "left")
    return sorted((r.region, r.datasource, r.datetime, r.count_trips) for r in out.collect())


def test_known_key():
    assert hashlib.sha256("oslo".encode()).hexdigest() == OSLO_KEY


def test_clean_fact(spark, clean):
    expected = sorted(
        [
            ("Kyiv", "bike_dock", ts("2023-12-31 12:00:00"), 1),
            ("Lima", "fleet_gps", ts("2024-01-02 09:00:00"), 1),
            ("Lima", "taxi_meter", ts("2024-01-03 10:00:00"), 1),
            ("Oslo", "cheap_mobile", ts("2024-01-01 09:00:00"), 4),
            ("Oslo", "fleet_gps", ts("2024-01-07 23:00:00"), 1),
            ("Oslo", "fleet_gps", ts("2024-01-08 00:00:00"), 1),
            ("Pune", "taxi_meter", ts("2024-01-09 08:00:00"), 4),
        ]
    )
    assert labeled(spark, clean, star.fact_from_tables(spark, clean)) == expected
    assert labeled(spark, clean, loads.fact_trips(spark, clean)) == expected


def test_clean_reports(spark, clean):
    weekly = [tuple(r) for r in reports.weekly_avg_trips(spark, clean).collect()]
    assert [(r, str(w), a) for r, w, a in weekly] == [
        ("Kyiv", "2023-12-25", 1.0),
        ("Lima", "2024-01-01", 1.0),
        ("Oslo", "2024-01-01", 2.5),
        ("Oslo", "2024-01-08", 1.0),
        ("Pune", "2024-01-08", 4.0),
    ]
    integer = [r.weekly_avg_trips for r in reports.weekly_avg_trips_integer(spark, clean).collect()]
    assert integer == [1, 1, 2, 1, 4]
    assert [tuple(r) for r in reports.latest_datasource(spark, clean).collect()] == [("fleet_gps", ts("2024-01-08 00:00:00"))]
    assert [tuple(r) for r in reports.latest_datasource_by_trips(spark, clean).collect()] == [
        ("taxi_meter", ts("2024-01-09 08:00:00"))
    ]
    assert sorted(r.region for r in reports.regions_any_source(spark, clean).collect()) == ["Kyiv", "Lima", "Oslo", "Pune"]
    assert [r.region for r in reports.regions_for_source(spark, clean).collect()] == ["Oslo"]
    assert [r.region for r in reports.regions_for_source(spark, clean, "CHEAP_MOBILE").collect()] == ["Oslo"]
    assert reports.regions_for_source(spark, clean, "nothing_like_it").count() == 0
    assert [tuple(r) for r in reports.top_locations(spark, clean).collect()] == [("Oslo", 6), ("Pune", 4)]


def test_clean_dimensions_and_replay(spark, clean):
    assert star.regions_from_tables(spark, clean).count() == 4
    assert star.sources_from_tables(spark, clean).count() == 4
    replayed = loads.replay_batch_load(spark, clean)
    assert replayed.agg(F.sum("count_trips")).first()[0] == 13


def test_rerunning_one_batch_changes_nothing(spark, clean):
    first = sorted(tuple(r) for r in loads.load_batch(spark, clean, "b002").collect())
    folder_twice = make_tables(
        spark,
        {"b001": BATCH_A1, "b002": BATCH_A2},
        uploads=[
            ("run_1", "b002", ts("2024-02-01 00:00:00"), ts("2024-02-01 00:00:00"), "landing/b002", "region,datasource,datetime", 1),
            ("run_2", "b002", ts("2024-02-01 00:00:00"), ts("2024-02-01 01:00:00"), "landing/b002", "region,datasource,datetime", 1),
        ],
    )
    twice = sorted(tuple(r) for r in loads.load_batch(spark, folder_twice, "b002").collect())
    assert first == twice
    assert sum(r[3] for r in first) == 5


# Mixed case and null labels across two batches.
BATCH_B1 = [
    ("Oslo", "fleet_gps", "2024-01-01 09:05:00"),
    ("OSLO", "fleet_gps", "2024-01-01 09:10:00"),
    ("", "fleet_gps", "2024-01-01 09:15:00"),
]
BATCH_B2 = [
    ("oslo", "fleet_gps", "2024-01-01 09:20:00"),
    (None, "fleet_gps", "2024-01-01 09:25:00"),
]


def test_mixed_case_and_nulls(spark):
    folder = make_tables(spark, {"b101": BATCH_B1, "b102": BATCH_B2})
    for fact, regions in [
        (star.fact_from_tables(spark, folder), star.regions_from_tables(spark, folder)),
        (loads.fact_trips(spark, folder), loads.dim_regions(spark, folder)),
    ]:
        assert [tuple(r) for r in regions.collect()] == [(OSLO_KEY, "OSLO")]
        cells = {r.cdregion: r.count_trips for r in fact.collect()}
        assert cells == {OSLO_KEY: 3, None: 2}


# Awkward values: a kept leading zero, an untrimmed label, unreadable and impossible times,
# and a wall-clock time that does not exist in New York (the tests run in that zone).
BATCH_C = [
    ("007", "fleet_gps", "2024-03-10 02:30:00"),
    (" Oslo", "fleet_gps", "2024-01-01 10:00:00"),
    ("Oslo", "fleet_gps", "oops"),
    ("Oslo", "fleet_gps", "2024-02-30 10:00:00"),
    ("Oslo", "fleet_gps", "2024-01-01 10:60:00"),
    ("Oslo", "fleet_gps", ""),
    ("ΣΤΑΘΜΟΣ", "fleet_gps", "2024-01-01 10:00:00"),
    ("İzmira", "fleet_gps", "2024-01-01 10:00:00"),
]


def test_awkward_values(spark):
    folder = make_tables(spark, {"007": BATCH_C})
    hours = {r.datetime: r.hour for r in star.hour_bucket_query(spark, folder).collect()}
    assert hours["2024-03-10 02:30:00"] == ts("2024-03-10 02:00:00")
    assert hours["oops"] is None and hours["2024-02-30 10:00:00"] is None
    assert hours["2024-01-01 10:60:00"] is None and hours[""] is None
    members = {r.region for r in star.dimension_members(spark, folder).collect()}
    assert members == {"007", " Oslo", "Oslo", "ΣΤΑΘΜΟΣ", "İzmira"}
    folded = {r.region: r.folded for r in star.fold_case_query(spark, folder).collect()}
    assert folded["ΣΤΑΘΜΟΣ"] == "σταθμος" and folded["İzmira"] == "i̇zmira"
    raw = loads.ingest_raw(spark, folder)
    assert {r.batch_id for r in raw.collect()} == {"007"}
    fact = loads.fact_trips(spark, folder)
    assert fact.agg(F.sum("count_trips")).first()[0] == len(BATCH_C)
    null_hour = fact.where(F.col("datetime").isNull()).agg(F.sum("count_trips")).first()[0]
    assert null_hour == 4


def test_missing_file_and_missing_column_fail_and_are_logged(spark):
    folder = make_tables(
        spark,
        {"b1": [("Oslo", "fleet_gps", "2024-01-01 10:00:00")], "b3": [("Lima", "fleet_gps", "2024-01-01 10:00:00")]},
        uploads=[
            ("r1", "b1", ts("2024-02-01 00:00:00"), ts("2024-02-01 00:00:00"), "landing/b1", "region,datasource,datetime", 1),
            ("r2", "b2", ts("2024-02-01 00:00:00"), ts("2024-02-01 00:01:00"), "landing/b2", None, None),
            ("r3", "b3", ts("2024-02-01 00:00:00"), ts("2024-02-01 00:02:00"), "landing/b3", "region,datetime", 1),
        ],
    )
    rows = loads.load_log(spark, folder)
    failed = {(r.hashid, r.step): r.comments for r in rows.where(F.col("state") == "failed").collect()}
    assert set(failed) == {("r2", "raw"), ("r3", "raw")}
    assert "not found" in failed[("r2", "raw")] and "datasource" in failed[("r3", "raw")]
    assert rows.where((F.col("hashid") != "r1") & (F.col("step") != "raw")).count() == 0
    # the lines of b3 are there, though its only listed upload is unusable
    assert loads.fact_trips(spark, folder).agg(F.sum("count_trips")).first()[0] == 2


def test_header_only_batch_loads_as_empty(spark):
    folder = make_tables(
        spark,
        {"b1": [("Oslo", "fleet_gps", "2024-01-01 10:00:00")]},
        uploads=[
            ("r1", "b1", ts("2024-02-01 00:00:00"), ts("2024-02-01 00:00:00"), "landing/b1", "region,datasource,datetime", 1),
            ("r2", "b2", ts("2024-02-01 00:00:00"), ts("2024-02-01 00:01:00"), "landing/b2", "region,datasource,datetime", 1),
        ],
    )
    rows = loads.load_log(spark, folder)
    assert rows.where(F.col("state") == "failed").count() == 0
    assert rows.where((F.col("hashid") == "r2") & (F.col("state") == "succeeded")).count() == 4


# A status log with a retried step, a failure and a step still running.
LOG_D = [
    ("r1", ts("2024-02-01 10:00:00"), None, "raw", "started"),
    ("r1", ts("2024-02-01 10:00:40"), None, "raw", "succeeded"),
    ("r1", ts("2024-02-01 10:01:00"), None, "dimregions", "started"),
    ("r2", ts("2024-02-01 11:00:00"), None, "raw", "started"),
    ("r2", ts("2024-02-01 11:00:05"), "input not found", "raw", "failed"),
    ("r3", ts("2024-02-01 12:00:00"), None, "raw", "started"),
    ("r3", ts("2024-02-01 12:00:05"), "input not found", "raw", "failed"),
    ("r3", ts("2024-02-01 12:01:00"), None, "raw", "started"),
    ("r3", ts("2024-02-01 12:01:30"), None, "raw", "succeeded"),
    ("r3", ts("2024-02-01 12:01:30"), None, "raw", "succeeded"),
    ("r4", ts("2024-02-01 13:00:00"), "raw succeeded", None, None),
]


def test_load_progress(spark):
    folder = make_tables(spark, {"b1": []}, log=LOG_D)
    got = {(r.hashid, r.step): (r.state, r.seconds) for r in log.load_progress(spark, folder).collect()}
    assert got == {
        ("r1", "raw"): ("succeeded", 40.0),
        ("r1", "dimregions"): ("started", None),
        ("r2", "raw"): ("failed", 5.0),
        ("r3", "raw"): ("succeeded", 30.0),
    }
    assert [(r.hashid, r.step) for r in log.incomplete_runs(spark, folder).collect()] == [("r1", "dimregions")]
    assert [(r.hashid, r.comments) for r in log.failed_steps(spark, folder).collect()] == [("r2", "input not found")]
    summary = log.step_duration_summary(spark, folder).collect()
    assert [(r.step, r.attempts, r.avg_seconds, r.min_seconds, r.max_seconds) for r in summary] == [("raw", 2, 35.0, 30.0, 40.0)]


def test_a_step_over_a_clock_change_keeps_its_length(spark):
    """Clocks in New York, the zone of the tests, went forward at 02:00."""
    rows = [("r1", ts("2024-03-10 01:30:00"), None, "raw", "started"), ("r1", ts("2024-03-10 03:30:00.5"), None, "raw", "succeeded")]
    folder = make_tables(spark, {"b1": []}, log=rows)
    assert [x.seconds for x in log.load_progress(spark, folder).collect()] == [7200.5]


def test_inputs_keep_declared_types(spark, clean):
    assert read_input(spark, clean, "trip_cells_prior").schema.simpleString() == (
        "struct<cdregion:string,cddatasource:string,datetime:timestamp_ntz,count_trips:bigint>"
    )


def test_strict_load_of_a_missing_file_raises_and_changes_nothing(spark):
    from starload.plans.loads import LoadFailed, Loader, new_warehouse

    folder = make_tables(
        spark,
        {"b1": [("Oslo", "fleet_gps", "2024-01-01 10:00:00")]},
        uploads=[("r9", "b9", ts("2024-02-01 00:00:00"), ts("2024-02-01 00:00:00"), "landing/b9", None, None)],
    )
    wh = new_warehouse(spark, folder)
    with pytest.raises(LoadFailed):
        Loader(wh, read_input(spark, folder, "trip_lines")).load(read_input(spark, folder, "trip_uploads"), strict=True)
    assert wh.fact().count() == 0
    assert {(r.step, r.state) for r in wh.log().collect()} == {("raw", "started"), ("raw", "failed")}


def test_serving_tables_are_bucketed(spark, clean):
    from starload.plans import storage

    served = storage.serving_tables(spark, clean, database="fixture_serving")
    assert served.count() == 7
    described = {r.col_name: r.data_type for r in spark.sql("DESCRIBE TABLE EXTENDED fixture_serving.facttrips").collect()}
    assert "cdregion" in described.get("Bucket Columns", "")
    assert "cddatasource" in described.get("Sort Columns", "")
    assert spark.table("fixture_serving.dimregions").count() == 4


def test_publish_hooks_see_each_fact_step_and_every_status_row(spark, clean):
    from starload.plans.loads import Loader, first_runs, new_warehouse

    published, logged = [], []
    wh = new_warehouse(spark, clean)
    loader = Loader(
        wh,
        read_input(spark, clean, "trip_lines"),
        publish=lambda w: published.append(w.fact().count()),
        log_sink=lambda rows: logged.append(rows.count()),
    )
    loader.load(first_runs(read_input(spark, clean, "trip_uploads")))
    assert published == [7]
    assert sum(logged) == wh.log().count() == 2 * 4 * 2


def test_replays_leave_dimensions_unchanged(spark, clean):
    from starload.plans.loads import Loader, first_runs, later_runs, new_warehouse

    uploads = read_input(spark, clean, "trip_uploads")
    replays = uploads.withColumn("run_id", F.concat(F.col("run_id"), F.lit("_again")))
    wh = new_warehouse(spark, clean)
    loader = Loader(wh, read_input(spark, clean, "trip_lines"))
    loader.load(first_runs(uploads))
    before = [sorted(tuple(r) for r in t.collect()) for t in (wh.regions(), wh.sources(), wh.fact())]
    loader.load(replays)
    after = [sorted(tuple(r) for r in t.collect()) for t in (wh.regions(), wh.sources(), wh.fact())]
    assert before == after
    assert later_runs(uploads.unionByName(replays)).count() == replays.count()


def test_resume_finishes_a_crashed_load_without_double_counting(spark, clean):
    from starload.operators.status import status_rows
    from starload.plans.loads import Loader, first_runs, new_warehouse, resume

    uploads = read_input(spark, clean, "trip_uploads")
    runs = first_runs(uploads)
    wh = new_warehouse(spark, clean)
    loader = Loader(wh, read_input(spark, clean, "trip_lines"))
    loader.load(runs.where(F.col("batch_id") == "b001"))
    # b002 crashed in its fact step: its copy and its members are stored, its trips not added.
    crashed = runs.where(F.col("batch_id") == "b002")
    loader.load(crashed, to_step="dimdatasources")
    wh.append_log(status_rows(crashed, "facttrips", "started"))
    assert wh.fact().agg(F.sum("count_trips")).first()[0] == len(BATCH_A1)
    resume(loader, uploads)
    assert labeled(spark, clean, wh.fact()) == labeled(spark, clean, star.fact_from_tables(spark, clean))
    resume(loader, uploads)
    assert wh.fact().agg(F.sum("count_trips")).first()[0] == len(BATCH_A1) + len(BATCH_A2)


def test_rankings_break_ties_by_label_then_key(spark):
    # Three regions with two cells and two trips each; labels decide the order.
    folder = make_tables(
        spark,
        {
            "b1": [
                ("Pune", "fleet_gps", "2024-01-01 10:00:00"),
                ("Pune", "fleet_gps", "2024-01-01 11:00:00"),
                ("Lima", "fleet_gps", "2024-01-01 10:00:00"),
                ("Lima", "fleet_gps", "2024-01-01 12:00:00"),
                ("Kyiv", "taxi_meter", "2024-01-01 09:00:00"),
                ("Kyiv", "taxi_meter", "2024-01-01 13:00:00"),
            ]
        },
    )
    assert [r.region for r in reports.top_k_regions(spark, folder).collect()] == ["Kyiv", "Lima"]
    assert [tuple(r) for r in reports.top_locations(spark, folder).collect()] == [("Kyiv", 2), ("Lima", 2)]
    assert [tuple(r) for r in reports.latest_datasource(spark, folder).collect()] == [("taxi_meter", ts("2024-01-01 13:00:00"))]
    latest = reports.latest_row(spark, folder).collect()
    assert len(latest) == 1 and latest[0].datetime == ts("2024-01-01 13:00:00")
