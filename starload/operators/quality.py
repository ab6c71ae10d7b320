"""Checks on landed batches: validation counts, quarantine of bad lines, reconciliation,
lateness, touched months, header drift and label spellings."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starload.functions import blank_to_null, hour_of_text, month_text, surrogate_key, trip_time_of_text, valid_point
from starload.operators.star import fact_counts
from starload.schemas import STANDARD_HEADER

BAD_TIME, NO_REGION, NO_DATASOURCE = "bad_time", "no_region", "no_datasource"


def _missing(c: str) -> Column:
    return blank_to_null(c).isNull()


def _count_if(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1)))


def line_digest(cols: Sequence[str]) -> Column:
    """A 256-bit digest of a whole line, nulls and empty text kept apart, so that repeated
    lines can be counted without shuffling their (possibly long) text."""
    return F.unhex(F.sha2(F.to_json(F.struct(*[F.col(c) for c in cols])), 256))


def batch_quality(lines: DataFrame, uploads: DataFrame) -> DataFrame:
    """Per uploaded batch: whether its file is missing, and counts of lines, missing labels,
    unreadable times, bad coordinates and repeated lines (zeros for batches without lines)."""
    cols = lines.columns
    per_line = lines.groupBy("batch_id", line_digest(cols).alias("_d")).agg(
        F.count(F.lit(1)).alias("n"),
        _count_if(_missing("region")).alias("no_region"),
        _count_if(_missing("datasource")).alias("no_datasource"),
        _count_if(trip_time_of_text("datetime").isNull()).alias("bad_time"),
        _count_if(~(valid_point("start_point") & valid_point("end_point"))).alias("bad_point"),
    )
    stats = per_line.groupBy("batch_id").agg(
        F.sum("n").alias("lines"),
        F.sum("no_region").alias("no_region"),
        F.sum("no_datasource").alias("no_datasource"),
        F.sum("bad_time").alias("bad_time"),
        F.sum("bad_point").alias("bad_point"),
        F.sum(F.col("n") - 1).alias("repeated_lines"),
    )
    batches = uploads.groupBy("batch_id").agg(F.bool_and(F.col("header").isNull()).alias("file_missing"))
    counts = ["lines", "no_region", "no_datasource", "bad_time", "bad_point", "repeated_lines"]
    return batches.join(stats, "batch_id", "left").select(
        "batch_id", "file_missing", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts]
    )


def rejection_reason(time: str = "datetime", region: str = "region", datasource: str = "datasource") -> Column:
    """The first failed check of a line: bad_time, then no_region, then no_datasource."""
    return (
        F.when(trip_time_of_text(time).isNull(), F.lit(BAD_TIME))
        .when(_missing(region), F.lit(NO_REGION))
        .when(_missing(datasource), F.lit(NO_DATASOURCE))
    )


def split_bad_rows(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(loadable, quarantine)``: lines passing every check unchanged, and the others with
    their ``reason``. Together they hold every input line exactly once."""
    tagged = lines.withColumn("reason", rejection_reason())
    good = tagged.where(F.col("reason").isNull()).drop("reason")
    bad = tagged.where(F.col("reason").isNotNull())
    return good, bad


def batch_trip_totals(lines: DataFrame) -> DataFrame:
    """Per batch: its lines, the trips and cells of its fact contribution, and whether the
    lines and trips balance."""
    counted = lines.groupBy("batch_id").agg(F.count(F.lit(1)).alias("lines"))
    contribution = fact_counts(lines, by=["batch_id"]).groupBy("batch_id").agg(
        F.sum("count_trips").cast("bigint").alias("fact_trips"), F.count(F.lit(1)).alias("cells")
    )
    both = counted.join(contribution, "batch_id", "full")
    return both.select(
        "batch_id",
        F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"),
        F.coalesce("fact_trips", F.lit(0)).cast("bigint").alias("fact_trips"),
        F.coalesce("cells", F.lit(0)).cast("bigint").alias("cells"),
        (F.coalesce("lines", F.lit(0)) == F.coalesce("fact_trips", F.lit(0))).alias("balanced"),
    )


def late_trips(lines: DataFrame, uploads: DataFrame, lateness_hours: int = 24) -> DataFrame:
    """Per batch with lines: timed lines, lines older than landing minus ``lateness_hours``,
    lines dated after landing, and the oldest trip time."""
    landed = uploads.groupBy("batch_id").agg(F.min("landed_at").alias("landed_at"))
    timed = lines.select("batch_id", trip_time_of_text("datetime").alias("t"))
    joined = timed.join(landed, "batch_id", "left")
    limit = F.col("landed_at") - F.make_dt_interval(F.lit(0), F.lit(lateness_hours))
    return joined.groupBy("batch_id").agg(
        F.count("t").alias("timed"),
        _count_if(F.col("t") < limit).alias("late"),
        _count_if(F.col("t") > F.col("landed_at")).alias("ahead"),
        F.min("t").alias("oldest"),
    )


def touched_months(lines: DataFrame) -> DataFrame:
    """Trips per batch and calendar month (``yyyy-MM``; null for unreadable times)."""
    return lines.groupBy("batch_id", month_text(hour_of_text("datetime")).alias("month")).agg(
        F.count(F.lit(1)).alias("trips")
    )


def header_drift(uploads: DataFrame, standard: Sequence[str] = STANDARD_HEADER) -> DataFrame:
    """Per distinct (batch, header): column count, whether the standard names are reordered,
    names beyond the standard, and standard names absent."""
    std = F.array(*[F.lit(c) for c in standard])
    names = F.split(F.col("header"), ",")
    headers = uploads.where(F.col("header").isNotNull()).select("batch_id", "header").distinct()
    with_names = headers.withColumn("_names", names)
    extra = F.filter("_names", lambda x: ~F.array_contains(std, x))
    missing = F.filter(std, lambda x: ~F.array_contains(F.col("_names"), x))
    in_std_order = F.filter("_names", lambda x: F.array_contains(std, x))
    return with_names.select(
        "batch_id",
        "header",
        F.size("_names").cast("int").alias("n_columns"),
        ((F.size(missing) == 0) & (in_std_order != std)).alias("reordered"),
        extra.alias("extra"),
        missing.alias("missing"),
    )


def spelling_variants(lines: DataFrame, label: str = "region", key: str = "cdregion") -> DataFrame:
    """Keys arriving under two or more spellings: the spellings by code point and their lines."""
    per_spelling = (
        lines.select(blank_to_null(label).alias("spelling"))
        .where(F.col("spelling").isNotNull())
        .groupBy("spelling")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    per_key = per_spelling.groupBy(surrogate_key("spelling").alias(key)).agg(
        F.array_sort(F.collect_list("spelling")).alias("spellings"),
        F.sum("n").cast("bigint").alias("lines"),
    )
    return per_key.where(F.size("spellings") > 1)


def region_first_batch(lines: DataFrame) -> DataFrame:
    """Per region key: the first batch bringing it, the label it gets, and how many batches."""
    pairs = lines.select("batch_id", blank_to_null("region").alias("region")).where(F.col("region").isNotNull()).distinct()
    per_key = pairs.groupBy(surrogate_key("region").alias("cdregion")).agg(
        F.min(F.struct("batch_id", "region")).alias("_first"),
        F.countDistinct("batch_id").alias("batches"),
    )
    return per_key.select(
        "cdregion",
        F.col("_first.batch_id").alias("first_batch_id"),
        F.col("_first.region").alias("region"),
        "batches",
    )


def top_locations_by_lines(lines: DataFrame, k: int = 10) -> DataFrame:
    """Busiest region keys by trip lines, ``(cdregion, est_trips)``, one scan.

    Lines are counted per label text with a map-side partial aggregate (one row per label
    per task, however skewed the labels), then per key; the counts are exact, so the
    estimate's error is zero, within any stated bound.
    """
    per_label = lines.select(blank_to_null("region").alias("region")).where(F.col("region").isNotNull()).groupBy(
        "region"
    ).agg(F.count(F.lit(1)).alias("n"))
    per_key = per_label.groupBy(surrogate_key("region").alias("cdregion")).agg(
        F.sum("n").cast("double").alias("est_trips")
    )
    return per_key.orderBy(F.col("est_trips").desc(), F.col("cdregion")).limit(k)


def approx_regions_per_source(lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct region keys per datasource key (HyperLogLog++, relative standard
    deviation ``rsd``). Label pairs are reduced first, so each key is hashed once per pair."""
    pairs = (
        lines.select(blank_to_null("region").alias("r"), blank_to_null("datasource").alias("d"))
        .where(F.col("r").isNotNull() & F.col("d").isNotNull())
        .distinct()
    )
    keyed = pairs.select(surrogate_key("d").alias("cddatasource"), surrogate_key("r").alias("cdregion"))
    return keyed.groupBy("cddatasource").agg(
        F.approx_count_distinct("cdregion", rsd).cast("double").alias("est_regions")
    )
