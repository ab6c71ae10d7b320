"""Properties of the star schema over generated batches: the fact counts every line once,
keys and cells are unique, and the result does not depend on how lines are split into
batches, on load order, or on replays. Labels and times are generated for the test."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starload.operators import merge, star
from starload.schemas import FACT, FACT_KEYS, TRIP_LINES
from starload.plans import loads
from tests.tables import make_tables

LABELS = st.sampled_from(["Oslo", "OSLO", "oslo", " Oslo", "Lima", "ΣΤΑΘΜΟΣ", "σταθμος", "İzmira", "", None])
SOURCES = st.sampled_from(["fleet_gps", "FLEET_GPS", "cheap_mobile", "", None])
TIMES = st.one_of(
    st.datetimes(min_value=dt.datetime(2023, 12, 30), max_value=dt.datetime(2024, 1, 3)).map(
        lambda t: t.strftime("%Y-%m-%d %H:%M:%S")
    ),
    st.sampled_from(["oops", "", "2024-02-30 10:00:00", "2024-01-01 10:61:00", None]),
)
LINES = st.lists(st.tuples(LABELS, SOURCES, TIMES), min_size=0, max_size=40)
SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


def _frame(spark, rows, batch="b1"):
    return spark.createDataFrame([(batch, r, None, None, t, d, None) for r, d, t in rows], TRIP_LINES)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


@SETTINGS
@given(lines=LINES, cut=st.integers(min_value=0, max_value=40))
def test_split_invariance(spark, lines, cut):
    whole = star.fact_counts(_frame(spark, lines))
    first, second = star.fact_counts(_frame(spark, lines[:cut])), star.fact_counts(_frame(spark, lines[cut:]))
    merged = merge.merge_additive(first, second, FACT_KEYS, ["count_trips"])
    reversed_order = merge.merge_additive(second, first, FACT_KEYS, ["count_trips"])
    assert _rows(whole) == _rows(merged) == _rows(reversed_order)
    assert sum(r[3] for r in _rows(whole)) == len(lines)
    assert whole.groupBy(*FACT_KEYS).count().where(F.col("count") > 1).count() == 0


@SETTINGS
@given(lines=LINES)
def test_members_are_unique_and_merge_is_idempotent(spark, lines):
    members = star.dimension_members(_frame(spark, lines), "region", "cdregion")
    keys = [r.cdregion for r in members.collect()]
    assert len(keys) == len(set(keys)) and None not in keys
    once = merge.merge_insert_only(spark.createDataFrame([], members.schema), members, ["cdregion"])
    twice = merge.merge_insert_only(once, members, ["cdregion"])
    assert _rows(once) == _rows(twice)


@settings(max_examples=3, deadline=None, suppress_health_check=list(HealthCheck))
@given(a=LINES, b=LINES)
def test_incremental_load_equals_rebuild(spark, a, b):
    folder = make_tables(spark, {"b1": a, "b2": b})
    loaded = loads.replay_batch_load(spark, folder)
    rebuilt = loads.rebuild_from_raw(spark, folder)
    assert _rows(loaded) == _rows(rebuilt)
    assert loaded.agg(F.coalesce(F.sum("count_trips"), F.lit(0))).first()[0] == len(a) + len(b)
    assert loaded.schema == FACT
