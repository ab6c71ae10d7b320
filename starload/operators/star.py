"""Star-schema building blocks: projection of trip lines, dimension members, hourly counts
and the joins between the fact and its dimensions.

Keys depend only on labels, so the fact never joins trip lines to a dimension: lines are
first counted per label text and hour (a map-side partial aggregate that shrinks each task's
output to one row per distinct label pair and hour), and only those groups are hashed.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starload.functions import blank_to_null, fold_case, hour_bucket, hour_of_prefix, hour_prefix, surrogate_key, trip_time


def _time(df: DataFrame, time: str) -> Column:
    return trip_time(time, df.schema[time].dataType)


def project_trips(
    df: DataFrame, region: str = "region", datasource: str = "datasource", time: str = "datetime"
) -> DataFrame:
    """The three columns the star schema uses, typed: labels with empty text as null, the trip
    time as ``timestamp_ntz`` (null when unreadable). Coordinates and notes are dropped."""
    return df.select(
        blank_to_null(region).alias("region"),
        blank_to_null(datasource).alias("datasource"),
        _time(df, time).alias("datetime"),
    )


def _found_once(df: DataFrame, *columns: str) -> DataFrame:
    """The distinct values of ``columns``. They are counted, as Spark leaves out a plain ``distinct`` below
    a minimum: every row would then be hashed and sorted, not only the few distinct ones."""
    return df.groupBy(*columns).agg(F.count(F.lit(1)).alias("_n")).where("_n > 0").select(*columns)


def dimension_members(df: DataFrame, label: str, key: str) -> DataFrame:
    """One member per surrogate key: ``(key, label)`` with the smallest spelling by code point.

    Null and empty labels give no member. The distinct labels are taken first, so the
    ``min`` runs over a handful of spellings, not over every line.
    """
    labels = _found_once(df.select(blank_to_null(label).alias(label)).where(F.col(label).isNotNull()), label)
    return labels.groupBy(surrogate_key(label).alias(key)).agg(F.min(label).alias(label))


def first_batch_members(df: DataFrame, label: str, key: str, batch: str = "batch_id") -> DataFrame:
    """Members labelled as by loading batches in ascending ``batch`` order from an empty
    dimension: each key takes the smallest spelling among the lines of the first batch that
    holds it. Output ``(key, label, batch)``."""
    pairs = _found_once(df.select(batch, blank_to_null(label).alias(label)).where(F.col(label).isNotNull()), batch, label)
    first = pairs.groupBy(surrogate_key(label).alias(key)).agg(
        F.min(F.struct(F.col(batch).alias("b"), F.col(label).alias("l"))).alias("m")
    )
    return first.select(key, F.col("m.l").alias(label), F.col("m.b").alias(batch))


def _label_hour_groups(
    df: DataFrame, region: str, datasource: str, time: str, by: Sequence[str]
) -> DataFrame:
    """Lines per (region text, datasource text, hour), possibly with one hour split over
    several rows; callers aggregate again on their own keys.

    Text times are grouped on their validated ``yyyy-MM-dd HH`` prefix and only the distinct
    prefixes are parsed, so the per-line work is one pattern match.
    """
    text_time = isinstance(df.schema[time].dataType, T.StringType)
    slot = hour_prefix(time) if text_time else hour_bucket(_time(df, time))
    groups = df.groupBy(
        *by,
        blank_to_null(region).alias("region"),
        blank_to_null(datasource).alias("datasource"),
        slot.alias("_slot"),
    ).agg(F.count(F.lit(1)).alias("trips"))
    hour = hour_of_prefix("_slot") if text_time else F.col("_slot")
    return groups.select(*by, "region", "datasource", hour.alias("hour"), "trips")


def hourly_counts(
    df: DataFrame,
    region: str = "region",
    datasource: str = "datasource",
    time: str = "datetime",
    by: Sequence[str] = (),
) -> DataFrame:
    """Lines per region text, datasource text and clock hour, as stored (empty text is null).

    Output ``(*by, region, datasource, hour, trips)``; empty hours give no row and nulls form
    their own groups.
    """
    groups = _label_hour_groups(df, region, datasource, time, by)
    if not isinstance(df.schema[time].dataType, T.StringType):
        return groups  # typed times are grouped by the hour itself, so no hour is split
    return groups.groupBy(*by, "region", "datasource", "hour").agg(F.sum("trips").cast("bigint").alias("trips"))


def keyed_cells(cells: DataFrame, *by: str) -> DataFrame:
    """The fact's columns for hourly counts by label text, after the columns ``by``; cells of one key are
    not summed yet."""
    return cells.select(
        *by,
        surrogate_key("region").alias("cdregion"),
        surrogate_key("datasource").alias("cddatasource"),
        F.col("hour").alias("datetime"),
        F.col("trips").alias("count_trips"),
    )


def fact_counts(
    df: DataFrame,
    region: str = "region",
    datasource: str = "datasource",
    time: str = "datetime",
    by: Sequence[str] = (),
) -> DataFrame:
    """Trips per region key, datasource key and clock hour: the fact contribution of ``df``.

    Every line counts once, repeated lines separately; null keys and hours form their own
    cells. Output ``(*by, cdregion, cddatasource, datetime, count_trips)``.
    """
    text = _label_hour_groups(df, region, datasource, time, by)
    keyed = text.select(
        *by,
        surrogate_key("region").alias("cdregion"),
        surrogate_key("datasource").alias("cddatasource"),
        F.col("hour").alias("datetime"),
        "trips",
    )
    return keyed.groupBy(*by, "cdregion", "cddatasource", "datetime").agg(
        F.sum("trips").alias("count_trips")
    )


def key_lookup(df: DataFrame, dim: DataFrame, label: str, dim_label: str, key: str) -> DataFrame:
    """Every row of ``df`` with the ``key`` of the dimension member whose label equals its
    ``label`` after case folding; no match, null or empty gives a null key.

    The dimension's folded labels must be unique, so no row is repeated.
    """
    folded = dim.select(F.col(key), fold_case(dim_label).alias("_folded"))
    probe = df.withColumn("_folded", fold_case(blank_to_null(label)))
    return probe.join(folded, "_folded", "left").drop("_folded")


def attach_labels(
    fact: DataFrame, dim: DataFrame, key: str, label: str, when: Column | None = None
) -> DataFrame:
    """Left join of the fact to a dimension on its surrogate key: each fact row once, with
    the member's label, or null for a null or unmatched key. With ``when``, a member's label
    is attached only if it passes that predicate (a condition in the join, not a filter)."""
    members = dim.select(key, label)
    if when is not None:
        members = members.where(when)
    return fact.join(members, key, "left")


def restrict_to_keys(fact: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Fact rows whose ``key`` is in ``keys``, each once even when ``keys`` repeats a value.
    A null key never matches."""
    return fact.join(keys.select(key), key, "left_semi")
