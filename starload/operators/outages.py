"""Stretches of hours without any trips, the sign of a broken feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starload.functions import hour_bucket


def datasource_outages(fact: DataFrame, sources: DataFrame) -> DataFrame:
    """Per datasource, each unbroken stretch of hours without trips between its first hour and the
    fact's latest hour, with the stretch's first and last hour, its length and whether it goes on.

    Only the hours with trips are looked at, each next to the one that follows it; silent hours are
    never listed.
    """
    one = F.expr("INTERVAL 1 HOUR")
    hours = fact.where("datetime is not null").select("cddatasource", hour_bucket("datetime").alias("hour")).distinct()
    latest = hours.agg(F.max("hour").alias("latest"))
    following = F.lead("hour").over(Window.partitionBy("cddatasource").orderBy("hour"))
    active = hours.where("cddatasource is not null").withColumn("next", following)
    # one row on the right side
    gaps = active.crossJoin(F.broadcast(latest)).select(
        "cddatasource",
        (F.col("hour") + one).alias("silent_from"),
        F.coalesce(F.col("next") - one, "latest").alias("silent_until"),
        F.col("next").isNull().alias("ongoing"),
    )
    gaps = gaps.where("silent_from <= silent_until")
    # a difference of wall-clock times, which no time zone shortens
    length = F.expr("CAST(CAST(silent_until - silent_from AS INTERVAL HOUR) AS BIGINT)") + 1
    return gaps.join(sources, "cddatasource", "left").select(
        "cddatasource", "datasource", "silent_from", "silent_until", length.alias("hours"), "ongoing"
    )
