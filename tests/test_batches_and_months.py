"""What a load reads and writes, and how it deals with bad uploads. Lines are made up."""

import pytest
from pyspark.sql import functions as F

from starload import schemas
from starload.plans import files, history, loads, storage
from starload.plans.loads import Loader, first_runs, with_unlisted
from starload.session import new_work_dir
from starload.sources.parts import PartTable
from starload.sources.tables import read_input
from starload.sources.warehouse import Warehouse
from starload.streaming.batches import start_new_batch_loads, upload_account
from tests.tables import make_tables, ts

GOOD, BAD = "region,datasource,datetime", "region,datetime"
JANUARY, FEBRUARY = "2024-01-05 10:00:00", "2024-02-05 10:00:00"


def upload(run, batch, minute, header):
    return (run, batch, ts("2024-03-01 00:00:00"), ts(f"2024-03-01 00:{minute:02}:00"), f"landing/{run}", header, 1)


@pytest.fixture
def tables(spark):
    """b1 first has a bad upload, b2 has only a bad one, b3 is in no list, b4 has no lines."""
    return make_tables(
        spark,
        {"b1": [("Oslo", "gps", JANUARY)], "b2": [("Lima", "gps", JANUARY)] * 2, "b3": [("Pune", "app", FEBRUARY)] * 3},
        uploads=[upload("r1", "b1", 1, BAD), upload("r2", "b1", 2, GOOD), upload("r3", "b2", 3, BAD), upload("r4", "b4", 4, None)],
    )


def trips(fact):
    return fact.agg(F.sum("count_trips")).first()[0]


def test_every_trip_counts_once_whatever_its_uploads(spark, tables):
    for job in (loads.fact_trips, loads.replay_batch_load, loads.rebuild_from_raw):
        assert trips(job(spark, tables)) == 6
    assert trips(loads.load_batch(spark, tables, "b1")) == 1


def test_growth_counts_the_cells_of_listed_batches_only(spark, tables):
    found = {x.batch_id: (x.trips, x.cells, x.regions) for x in history.fact_growth_by_batch(spark, tables).collect()}
    assert found == {"b1": (1, 1, 1), "b2": (3, 2, 2), "b4": (3, 2, 2)}


def test_a_streamed_batch_loads_from_its_first_good_upload(spark, tables, tmp_path):
    wh = Warehouse(spark, new_work_dir(spark, "account")).adopt()
    loader = Loader(wh, read_input(spark, tables, "trip_lines"))
    uploads, source = read_input(spark, tables, "trip_uploads"), str(tmp_path / "uploads")
    for part in ("run_id = 'r1'", "run_id in ('r3', 'r4')", "run_id = 'r2'", "run_id = 'r2'"):
        uploads.where(part).coalesce(1).write.mode("append").parquet(source)
        start_new_batch_loads(loader, source, str(tmp_path / "checkpoint")).awaitTermination()
    found = {x.batch_id: (x.uploads, x.failed, x.loaded, x.trips) for x in upload_account(wh).collect()}
    assert found == {"b1": (3, 1, True, 1), "b2": (1, 1, False, 0), "b4": (1, 1, False, 0)}
    assert {x.hashid for x in wh.log().where("state = 'failed'").collect()} == {"r1", "r3", "r4"}


def test_a_load_reads_the_lines_twice(spark, tables):
    """Once for the batch ids and once for the lines."""
    rows = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            rows.add(batch.num_rows)
            yield batch

    lines = read_input(spark, tables, "trip_lines").mapInArrow(counted, schemas.TRIP_LINES)
    wh = Warehouse(spark, new_work_dir(spark, "reads")).adopt()
    Loader(wh, lines).load(with_unlisted(lines, read_input(spark, tables, "trip_uploads")))
    assert trips(wh.fact()) == 6 and rows.value == 2 * 6


def test_a_load_writes_only_the_months_that_it_changes(spark, tables):
    wh = Warehouse(spark, new_work_dir(spark, "months")).adopt()
    lines = read_input(spark, tables, "trip_lines")
    runs = first_runs(with_unlisted(lines, read_input(spark, tables, "trip_uploads")))
    loader = Loader(wh, lines)
    loader.load(runs.where("batch_id = 'b3'"))
    before = {x.part: x.load for x in wh.months.newest().collect()}
    loader.load(runs.where("batch_id = 'b1'"))
    after = {x.part: x.load for x in wh.months.newest().collect()}
    assert after["2024-02"] == before["2024-02"] and set(after) == {"2024-01", "2024-02"}
    loader.load(runs.where("batch_id != 'b2'"))
    assert {x.part: x.load for x in wh.months.newest().collect()} == after
    assert trips(wh.fact()) == 4


def test_reading_or_replacing_a_part_opens_only_its_files(spark, tmp_path):
    table = PartTable(spark, str(tmp_path / "parts"), schemas.TRIP_LINES, "batch_id")
    rows = [(batch, str(i), None, None, None, None, None) for batch in ("007", "b/1") for i in range(3)]
    lines = spark.createDataFrame(rows, schemas.TRIP_LINES)
    table.write(lines, lines.select(F.col("batch_id").alias("part")))
    snapshot = table.current()
    again = lines.where("batch_id = '007'").limit(1)
    table.write(again, again.select(F.col("batch_id").alias("part")))
    assert table.current(["007"]).count() == 1 and table.current(["b/1"]).count() == 3
    opened = [x for x in table.current(["007"]).inputFiles() if "/parts/" in x]
    assert len(opened) == 1 and "batch_id=007" in opened[0] and snapshot.count() == 6


def test_good_lines_are_loaded_and_bad_ones_set_aside(spark):
    folder = make_tables(spark, {"b1": [("Oslo", "gps", JANUARY), ("Oslo", None, JANUARY), ("Oslo", "gps", "oops"), ("", "", JANUARY)]})
    found = storage.quarantine_bad_rows(spark, folder)
    assert sorted(x.reason for x in found.collect()) == ["bad_time", "no_datasource", "no_region"]


def test_content_uploaded_again_is_skipped(spark):
    lines = [("Oslo", "gps", JANUARY), ("Lima", "", JANUARY), ("Lima", None, JANUARY)]
    batches = {"b1": lines, "b2": lines[::-1], "b3": [*lines, lines[0]], "b4": lines[:2] + lines[:1]}
    folder = make_tables(spark, batches, uploads=[upload("r1", "b1", 5, GOOD), upload("r2", "b2", 1, GOOD), upload("r3", "b3", 1, GOOD), upload("r4", "b4", 1, None), upload("r5", "b1", 9, GOOD), upload("r6", "b9", 9, GOOD)])
    found = {x.run_id: (x.original_run_id, x.lines) for x in files.skip_resubmitted_files(spark, folder).collect()}
    assert found == {"r1": ("r2", 3), "r2": ("r2", 3), "r3": ("r3", 4), "r4": ("r4", 3), "r5": ("r2", 3)}


def test_what_each_batch_brought(spark):
    key = "0" * 64
    folder = make_tables(
        spark,
        {"b1": [("Oslo", "gps", JANUARY)] * 2, "b2": [("oslo", "gps", JANUARY), ("Lima", "app", JANUARY), (None, None, "oops")]},
        fact=[(None, None, None, 4), (key, None, ts(JANUARY), 1)],
    )
    wh = loads.new_warehouse(spark, folder)
    lines = read_input(spark, folder, "trip_lines")
    runs = first_runs(read_input(spark, folder, "trip_uploads"))
    for batch in ("b2", "b1"):
        Loader(wh, lines).load(runs.where(F.col("batch_id") == batch))
    found = sorted(tuple(x) for x in files.brought_by_batch(wh).collect())
    assert found == [("b1", 2, 1, 0, 1, 1), ("b2", 3, 1, 2, 1, 1)]
