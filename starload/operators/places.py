"""Busy places, found from where trips end."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.functions.places import coordinate, map_cell


def busy_cells(lines: DataFrame, size: str = "0.02", least: int = 5) -> DataFrame:
    """Map cells ``(x, y, trips)`` in which at least ``least`` trips end. Lines without a usable end
    point are left out."""
    ends = lines.select(*[map_cell(coordinate("end_point", axis), size).alias(axis) for axis in "xy"]).dropna()
    return ends.groupBy("x", "y").agg(F.count("*").alias("trips")).where(F.col("trips") >= least)


def connected(pairs: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``pairs`` (a, b): the smallest node that links reach.

    In turn, every node hands its larger neighbours, then its smaller ones, to the smallest node it
    knows. The links end up as one star around each root after about log(n) rounds, so a long chain of
    nodes takes few of them. No round makes more links than it got, and each starts from a checkpoint.
    """

    def handed_over(links: DataFrame, larger: bool) -> DataFrame:
        """``links`` run from a node to a smaller one; so do those returned."""
        down = links.select(F.col("a").alias("node"), F.col("b").alias("other"))
        known = down.unionByName(links.select(F.col("b").alias("node"), F.col("a").alias("other"))) if larger else down
        least = known.groupBy("node").agg(F.least("node", F.min("other")).alias("least"))
        moved = known.where("other > node") if larger else down.unionByName(down.select("node", F.col("node").alias("other")).distinct())
        found = moved.join(least, "node").select(F.col("other").alias("a"), F.col("least").alias("b"))
        return found.where("a != b").distinct().checkpoint()

    def state(links: DataFrame) -> tuple:
        return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.bit_xor(F.xxhash64("b", "a"))).first())

    links = pairs.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct().checkpoint()
    before, now = None, state(links)
    while now != before:
        links = handed_over(handed_over(links, larger=True), larger=False)
        before, now = now, state(links)
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())


def visited_places(cells: DataFrame) -> DataFrame:
    """Busy cells that share a side, directly or through others, as one place each.

    Returns each place's busiest cell (ties go to the smallest x, then y), its number of cells and the
    trips that end in them. Cells that touch at a corner only are not neighbours.
    """
    named = cells.withColumn("node", F.struct("x", "y")).checkpoint()
    beside = F.explode(F.array(F.struct((F.col("x") + 1).alias("x"), "y"), F.struct("x", (F.col("y") + 1).alias("y"))))
    pairs = named.select(F.col("node").alias("a"), beside.alias("b")).join(named.select(F.col("node").alias("b")), "b")
    placed = named.join(connected(pairs), "node", "left").withColumn("root", F.coalesce("root", "node"))
    busiest = F.min(F.struct((-F.col("trips")).alias("order"), "x", "y")).alias("busiest")
    found = placed.groupBy("root").agg(busiest, F.count("*").alias("cells"), F.sum("trips").alias("trips"))
    return found.select("busiest.x", "busiest.y", "cells", "trips")
