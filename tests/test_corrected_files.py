"""A batch loaded again with a corrected file: only the new copy counts. Lines are made up."""

import pytest

from starload import schemas
from starload.plans.loads import Loader
from starload.session import new_work_dir
from starload.sources.warehouse import Warehouse

JANUARY, FEBRUARY = "2024-01-05 10:00:00", "2024-02-05 10:00:00"


def lines(spark, *rows):
    """Lines given as (batch_id, region, datetime)."""
    return spark.createDataFrame([(b, r, None, None, t, "app", None) for b, r, t in rows], schemas.TRIP_LINES)


def runs(spark, *batches):
    return spark.createDataFrame([(f"run-{b}", b, "region,datasource,datetime") for b in batches], "run_id string, batch_id string, header string")


@pytest.fixture
def warehouse(spark):
    """Batch a has a line in January and one in February, batch b one in January."""
    found = Warehouse(spark, new_work_dir(spark, "corrected")).adopt()
    first = lines(spark, ("a", "North", JANUARY), ("a", "North", FEBRUARY), ("b", "South", JANUARY))
    Loader(found, first).load(runs(spark, "a", "b"))
    return found


def trips(warehouse):
    return sorted((r.datetime.month, r.count_trips) for r in warehouse.fact().collect())


def test_a_corrected_file_replaces_all_months_of_its_batch(spark, warehouse):
    assert trips(warehouse) == [(1, 1), (1, 1), (2, 1)]
    Loader(warehouse, lines(spark, ("a", "North", FEBRUARY))).load(runs(spark, "a"))
    assert trips(warehouse) == [(1, 1), (2, 1)]
    assert warehouse.raw().count() == 2


def test_a_file_without_lines_empties_its_batch(spark, warehouse):
    Loader(warehouse, lines(spark)).load(runs(spark, "a"))
    assert trips(warehouse) == [(1, 1)]
    assert [r.batch_id for r in warehouse.raw().collect()] == ["b"]


def test_a_load_cut_short_changes_nothing_until_it_is_run_again(spark, warehouse):
    corrected = Loader(warehouse, lines(spark, ("a", "North", FEBRUARY)))
    corrected.load(runs(spark, "a"), to_step="dimregions")
    assert trips(warehouse) == [(1, 1), (1, 1), (2, 1)]
    corrected.load(runs(spark, "a"), from_step="dimdatasources")
    assert trips(warehouse) == [(1, 1), (2, 1)]
