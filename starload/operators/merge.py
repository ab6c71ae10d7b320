"""Incremental merges, expressed as DataFrame set operations (no table format needed)."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.functions import key_match
from starload.schemas import FACT_KEYS


def merge_insert_only(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Target rows unchanged, plus source rows whose key the target lacks. Never updates or
    deletes; merging the same source again adds nothing. Keys compare null-safely."""
    src = source.select(*target.columns)
    new = src.join(target.select(*keys), key_match(src, target, keys), "left_anti")
    return target.unionByName(new)


def merge_additive(
    target: DataFrame, source: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Cells matching on every key are summed, new cells are inserted, untouched cells stay.

    Grouping treats nulls as equal, so null keys merge like any other value. The result has
    one row per key; each measure's total is the sum of both inputs' totals.
    """
    cols = [*keys, *measures]
    both = target.select(*cols).unionByName(source.select(*cols))
    return both.groupBy(*keys).agg(*[F.sum(m).cast("bigint").alias(m) for m in measures])


def match_cells(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    measure: str,
    target_name: str,
    source_name: str,
) -> DataFrame:
    """Pairs of target and source cells that share every key part, nulls matching nulls."""
    t = target.select(*keys, F.col(measure).alias(target_name)).alias("t")
    s = source.select(*keys, F.col(measure).alias(source_name)).alias("s")
    cond = key_match(t, s, keys)
    return t.join(s, cond, "inner").select(
        *[F.col(f"t.{k}").alias(k) for k in keys], F.col(target_name), F.col(source_name)
    )


def changed_cells(old: DataFrame, new: DataFrame) -> DataFrame:
    """The fact cells in which ``new`` differs from ``old``: whether to insert, update or delete each, and
    its trips in both (null where it is absent). Nulls in keys are equal; equal cells give no row."""
    absent = F.lit(None).cast("bigint")
    sides = old.select(*FACT_KEYS, F.col("count_trips").alias("old_trips"), absent.alias("new_trips")).unionByName(
        new.select(*FACT_KEYS, absent.alias("old_trips"), F.col("count_trips").alias("new_trips"))
    )
    cells = sides.groupBy(*FACT_KEYS).agg(F.sum("old_trips").alias("old_trips"), F.sum("new_trips").alias("new_trips"))
    change = F.when(F.col("old_trips").isNull(), "insert").when(F.col("new_trips").isNull(), "delete").otherwise("update")
    return cells.where(~F.col("old_trips").eqNullSafe(F.col("new_trips"))).select(*FACT_KEYS, change.alias("change"), "old_trips", "new_trips")
