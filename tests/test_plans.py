"""Physical plans: scans read only the needed columns and partitions, aggregates combine on
the map side, dimensions are broadcast, and no Python runs in the query path."""

import contextlib
import io

from starload.plans import checks, reports, star
from starload.schemas import TRIP_LINES
from starload.sources.parts import PartTable
from starload.sources.tables import read_input

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_reports_stay_in_the_jvm(spark, sf001):
    for job in (reports.weekly_avg_trips, reports.latest_datasource, reports.regions_for_source, checks.batch_quality_report):
        plan = plan_of(job(spark, sf001))
        assert not any(node in plan for node in PYTHON_NODES), job.__name__


def test_trip_scan_reads_only_used_columns(spark, sf001):
    plan = plan_of(reports.weekly_avg_trips(spark, sf001))
    scans = [line for line in plan.splitlines() if line.startswith("ReadSchema") and "datasource:string" in line]
    assert scans and all("notes" not in s and "start_point" not in s for s in scans)


def test_fact_counts_combine_before_the_shuffle(spark, sf001):
    plan = plan_of(star.rebuilt_fact(spark, sf001))
    assert "partial_count" in plan and "partial_sum" in plan


def test_dimensions_are_broadcast(spark, sf001):
    assert "BroadcastHashJoin" in plan_of(reports.labeled_fact(spark, sf001))


def test_batch_scan_prunes_partitions(spark, sf001, tmp_path):
    lines = read_input(spark, sf001, "trip_lines")
    store = PartTable(spark, str(tmp_path / "raw"), TRIP_LINES, "batch_id")
    store.write(lines, lines.select(lines.batch_id.alias("part")))
    one = lines.select("batch_id").first()["batch_id"]
    plan = plan_of(store.current([one]))
    assert "PartitionFilters" in plan and one in plan
    assert store.current([one]).count() == lines.where(lines.batch_id == one).count()
    assert store.current(["no_such_batch"]).count() == 0
