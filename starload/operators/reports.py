"""Reports over the star schema: cell counts, averages, latest sources, region lists and
top-k rankings.

Every ranking breaks ties explicitly and sorts nulls last, so results do not depend on the
physical plan. Top-k uses ``orderBy(...).limit(k)``, which Spark runs as a per-partition
top-k followed by a merge of k rows per task (``TakeOrderedAndProject``), never a full sort.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starload.functions import label_equals, month_text, week_start
from starload.operators.star import attach_labels, restrict_to_keys
from starload.schemas import FACT_KEYS


def cells_per_region(fact: DataFrame, regions: DataFrame) -> DataFrame:
    """Fact rows (cells, not trips) per region key, null key as one group, with its label."""
    counts = fact.groupBy("cdregion").agg(F.count(F.lit(1)).alias("row_count"))
    return attach_labels(counts, regions, "cdregion", "region").select("cdregion", "region", "row_count")


def group_average(
    df: DataFrame, keys: Sequence[str | Column], measure: str, name: str = "avg", integer: bool = False
) -> DataFrame:
    """Mean of ``measure`` per group. With ``integer`` the mean is truncated to a whole number,
    as ``sum div count`` (the form an integer-average SQL dialect returns)."""
    if integer:
        value = F.expr(f"sum({measure}) div count({measure})")
    else:
        value = F.avg(measure).cast("double")
    return df.groupBy(*keys).agg(value.alias(name))


def cell_average(fact: DataFrame, key: str) -> DataFrame:
    """Cells, mean trips per cell, and its floor, per key (null as one group)."""
    return fact.groupBy(key).agg(
        F.count(F.lit(1)).alias("cells"),
        F.avg("count_trips").cast("double").alias("avg_trips"),
        F.floor(F.avg("count_trips")).cast("bigint").alias("avg_trips_floor"),
    )


def last_seen(df: DataFrame, key: str, time: str = "datetime") -> DataFrame:
    """Latest non-null ``time`` per key; null when every time of the key is null."""
    return df.groupBy(key).agg(F.max(time).alias(time))


def distinct_labels(df: DataFrame, col: str) -> DataFrame:
    """Distinct values of ``col``, null counted as one value."""
    return df.select(col).distinct()


def top_k(df: DataFrame, by: str, k: int, ties: Sequence[str]) -> DataFrame:
    """The ``k`` rows with the largest ``by``, ties broken by ``ties`` ascending, nulls last."""
    order = [F.col(by).desc_nulls_last(), *[F.col(t).asc_nulls_last() for t in ties]]
    return df.orderBy(*order).limit(k)


def latest_row(df: DataFrame, time: str, ties: Sequence[str]) -> DataFrame:
    """The one row with the newest non-null ``time`` (a null time only if all are null)."""
    return top_k(df, time, 1, ties)


def ordered(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Ascending multi-column sort, nulls last."""
    return df.orderBy(*[F.col(c).asc_nulls_last() for c in cols])


def labeled_fact(fact: DataFrame, regions: DataFrame, sources: DataFrame) -> DataFrame:
    """The fact with both labels attached; one row per fact row."""
    f = attach_labels(fact, regions, "cdregion", "region")
    f = attach_labels(f, sources, "cddatasource", "datasource")
    return f.select("cdregion", "cddatasource", "region", "datasource", "datetime", "count_trips")


def weekly_average(fact: DataFrame, regions: DataFrame, integer: bool = False) -> DataFrame:
    """Mean ``count_trips`` over the non-empty cells of each region and week (Monday start),
    ordered by region then week, nulls last. Empty cells do not exist, so they never lower an
    average; ``integer`` truncates the mean."""
    labeled = attach_labels(fact, regions, "cdregion", "region").select(
        "region", week_start("datetime").alias("week_start_date"), "count_trips"
    )
    avg = group_average(labeled, ["region", "week_start_date"], "count_trips", "weekly_avg_trips", integer)
    return ordered(avg, ["region", "week_start_date"])


def region_ranking(fact: DataFrame, regions: DataFrame, rank_by: str = "cells") -> DataFrame:
    """Per region key of the dimension: ``score`` = its fact cells (``rank_by="cells"``) or its
    trips (``"trips"``). Null and unmatched keys are not ranked."""
    if rank_by == "cells":
        score = F.count(F.lit(1))
    elif rank_by == "trips":
        score = F.sum("count_trips")
    else:
        raise ValueError(f"rank_by must be 'cells' or 'trips', not {rank_by!r}")
    per_key = fact.where(F.col("cdregion").isNotNull()).groupBy("cdregion").agg(score.alias("score"))
    return per_key.join(regions.select("cdregion", "region"), "cdregion", "inner")


def top_regions(fact: DataFrame, regions: DataFrame, k: int = 2, rank_by: str = "cells") -> DataFrame:
    """The ``k`` busiest regions ``(cdregion, region, score)``, ties by label then key."""
    return top_k(region_ranking(fact, regions, rank_by), "score", k, ["region", "cdregion"])


def latest_source(
    fact: DataFrame, regions: DataFrame, sources: DataFrame, k: int = 2, rank_by: str = "cells"
) -> DataFrame:
    """Within the ``k`` busiest regions, the datasource label seen in the latest hour, with
    that hour. Ties on the hour go to the smallest label, a null label last."""
    top = top_regions(fact, regions, k, rank_by)
    within = restrict_to_keys(fact, top, "cdregion")
    labeled = attach_labels(within, sources, "cddatasource", "datasource")
    seen = last_seen(labeled.where(F.col("datetime").isNotNull()), "datasource")
    return latest_row(seen, "datetime", ["datasource"]).select("datasource", "datetime")


def regions_any_source(fact: DataFrame, regions: DataFrame, sources: DataFrame, name: str = "cheap_mobile") -> DataFrame:
    """Every region label present in the fact, null once if any row has no region.

    The source test sits inside an outer join, so it only decides whether a datasource label
    is attached and never removes a fact row; Catalyst drops that join as it feeds no output.
    """
    labeled = attach_labels(fact, regions, "cdregion", "region")
    labeled = attach_labels(labeled, sources, "cddatasource", "datasource", when=label_equals("datasource", name))
    return distinct_labels(labeled, "region")


def regions_for_source(fact: DataFrame, regions: DataFrame, sources: DataFrame, name: str = "cheap_mobile") -> DataFrame:
    """Region labels of fact rows whose datasource label equals ``name`` ignoring case."""
    matching = sources.where(label_equals("datasource", name)).select("cddatasource")
    kept = restrict_to_keys(fact, matching, "cddatasource")
    return distinct_labels(attach_labels(kept, regions, "cdregion", "region"), "region")


def top_locations(fact: DataFrame, regions: DataFrame, k: int = 2) -> DataFrame:
    """The ``k`` regions with the most trips, ``(region, trips)``, trips descending."""
    top = top_regions(fact, regions, k, rank_by="trips")
    return top.select("region", F.col("score").cast("bigint").alias("trips"))


def weekly_trips(fact: DataFrame, regions: DataFrame) -> DataFrame:
    """Trips (summed, not averaged over cells) and non-empty cells per region and week."""
    labeled = attach_labels(fact, regions, "cdregion", "region").select(
        "region", week_start("datetime").alias("week_start_date"), "count_trips"
    )
    return labeled.groupBy("region", "week_start_date").agg(
        F.sum("count_trips").cast("bigint").alias("trips"), F.count(F.lit(1)).alias("cells")
    )


def source_share(fact: DataFrame, regions: DataFrame, sources: DataFrame) -> DataFrame:
    """Each datasource's trips in each region and its share of the region's trips.

    Trips are summed per key pair first; the region totals come from a second aggregate
    over those few rows, joined back on the region key, so no window holds a whole region.
    """
    pairs = fact.groupBy("cdregion", "cddatasource").agg(F.sum("count_trips").alias("trips"))
    totals = pairs.groupBy("cdregion").agg(F.sum("trips").alias("_region_trips"))
    shared = pairs.join(totals, pairs["cdregion"].eqNullSafe(totals["cdregion"])).drop(totals["cdregion"])
    labeled = attach_labels(attach_labels(shared, regions, "cdregion", "region"), sources, "cddatasource", "datasource")
    return labeled.select(
        "cdregion",
        "cddatasource",
        "region",
        "datasource",
        F.col("trips").cast("bigint").alias("trips"),
        (F.col("trips") / F.col("_region_trips")).cast("double").alias("share"),
    )


def month_sizes(fact: DataFrame) -> DataFrame:
    """Cells and trips per calendar month of the fact (``yyyy-MM``, null for unreadable
    times): the size of each stored fact partition, for sizing compaction and buckets."""
    return fact.groupBy(month_text("datetime").alias("month")).agg(
        F.count(F.lit(1)).alias("cells"), F.sum("count_trips").cast("bigint").alias("trips")
    )


def hourly_profile(fact: DataFrame, regions: DataFrame) -> DataFrame:
    """Trips per region key and hour of the day (0 to 23), with the region's label."""
    trips = fact.groupBy("cdregion", F.hour("datetime").alias("hour_of_day")).agg(F.sum("count_trips").alias("trips"))
    return trips.join(regions, "cdregion", "left").select("cdregion", "region", "hour_of_day", "trips")


def weekly_revisions(prior: DataFrame, cells: DataFrame, landed: DataFrame, regions: DataFrame) -> DataFrame:
    """How late trips moved each weekly average: ``first_avg`` counts what had landed when the week
    ended, ``final_avg`` everything, and ``late_trips`` are the trips between the two.

    ``cells`` are hourly counts by ``batch_id`` and region and datasource key, and ``landed`` tells when a
    batch landed (batch_id, landed_at). Trips of a batch that never landed are late; the ``prior`` fact is
    on time. A cell with late trips only doesn't count for the first average. Both averages come from
    one aggregate, so the fact is built once.
    """
    first = landed.groupBy("batch_id").agg(F.min("landed_at").alias("landed_at"))
    ended = F.date_add(week_start("datetime"), 7).cast("timestamp_ntz")
    timely = F.col("datetime").isNull() | F.coalesce(F.col("landed_at") < ended, F.lit(False))
    late = F.when(timely, 0).otherwise(F.col("count_trips")).alias("late")
    loaded = cells.join(first, "batch_id", "left").select(*FACT_KEYS, "count_trips", late)
    both = prior.select(*FACT_KEYS, "count_trips", F.lit(0).cast("bigint").alias("late")).unionByName(loaded)
    fact = both.groupBy(*FACT_KEYS).agg(F.sum("count_trips").alias("trips"), F.sum("late").alias("late"))
    on_time = F.col("trips") - F.col("late")
    return (
        attach_labels(fact, regions, "cdregion", "region")
        .groupBy("region", week_start("datetime").alias("week_start_date"))
        .agg(
            F.avg(F.when(on_time > 0, on_time)).alias("first_avg"),
            F.avg("trips").alias("final_avg"),
            F.sum("late").alias("late_trips"),
        )
        .where("week_start_date is not null")
    )
