"""Repairs of a star schema: regions stored as several members become one, and trips without a region
get that of the trips around them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starload.functions import blank_to_null, surrogate_key
from starload.functions.places import coordinate, map_cell
from starload.operators.star import fact_counts
from starload.schemas import FACT


def plain_label(label: Column | str) -> Column:
    """A label without spaces at either end; empty ones become null."""
    return blank_to_null(F.trim(label))


def merged_regions(regions: DataFrame) -> DataFrame:
    """One member for all whose plain labels are equal but for case, with the smallest plain label."""
    plain = regions.select(plain_label("region").alias("region")).where("region is not null")
    return plain.groupBy(surrogate_key("region").alias("cdregion")).agg(F.min("region").alias("region"))


def merge_duplicate_regions(fact: DataFrame, regions: DataFrame) -> DataFrame:
    """The fact with every trip under the key of its merged region. Null keys and keys without a
    member stay; members whose label is only spaces lose their key. No trip is lost."""
    moves = regions.select("cdregion", F.struct(surrogate_key(plain_label("region")).alias("key")).alias("moved"))
    key = F.when(F.col("moved").isNull(), F.col("cdregion")).otherwise(F.col("moved.key"))
    moved = fact.join(moves, "cdregion", "left").withColumn("cdregion", key)
    return moved.groupBy("cdregion", "cddatasource", "datetime").agg(F.sum("count_trips").alias("count_trips")).select(*FACT.fieldNames())


def counts_with_recovered_regions(lines: DataFrame, size: str = "0.1") -> DataFrame:
    """Trips per region key, datasource key and hour, as ``fact_counts`` gives them, but a line without a
    region counts for the commonest region of the lines that start in its map cell.

    Ties go to the smallest key. Lines without a usable start point, or in a cell without any region,
    keep their null key. Cells may come in several rows, to be summed with others.
    """
    start = [map_cell(coordinate("start_point", axis), size).alias(axis) for axis in "xy"]
    placed = lines.select("region", "datasource", "datetime", *start)
    unnamed = blank_to_null("region").isNull()
    usable = F.col("x").isNotNull() & F.col("y").isNotNull()
    votes = placed.where(~unnamed & usable).groupBy("x", "y", "region").agg(F.count("*").alias("trips"))
    votes = votes.groupBy("x", "y", surrogate_key("region").alias("key")).agg(F.sum("trips").alias("trips"))
    around = votes.groupBy("x", "y").agg(F.min(F.struct(-F.col("trips"), "key")).getField("key").alias("around"))
    open_lines = fact_counts(placed.where(unnamed & usable), by=["x", "y"]).join(around, ["x", "y"], "left")
    recovered = open_lines.withColumn("cdregion", F.col("around")).select(*FACT.fieldNames())
    return fact_counts(placed.where(~(unnamed & usable))).select(*FACT.fieldNames()).unionByName(recovered)
