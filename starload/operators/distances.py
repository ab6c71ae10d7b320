"""How far trips go, from raw coordinates."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starload.functions import surrogate_key
from starload.functions.places import degrees, in_range

EARTH_KM = 6371
#: Width of the bins in which the middle distance is looked for.
BIN_KM = 0.01


def trip_distances(lines: DataFrame) -> DataFrame:
    """``(cdregion, km)``: each trip's great-circle distance. Lines without two usable points are left out."""
    usable = lines.where(in_range("start_point") & in_range("end_point"))
    points = usable.select(
        surrogate_key("region").alias("cdregion"),
        *[F.radians(degrees(f"{end}_point", axis)).alias(f"{end}_{axis}") for end in ("start", "end") for axis in ("x", "y")],
    )
    across, up = (F.sin((F.col(f"end_{axis}") - F.col(f"start_{axis}")) / 2) for axis in ("x", "y"))
    chord = up * up + F.cos("start_y") * F.cos("end_y") * (across * across)
    return points.select("cdregion", (2 * EARTH_KM * F.asin(F.least(F.lit(1.0), F.sqrt(chord)))).alias("km"))


def distance_summary(distances: DataFrame) -> DataFrame:
    """Trips and their mean, median and longest distance for each ``cdregion``, null being one group.

    The median is exact. Trips are counted in narrow bins first, and only the one or two bins that hold
    a region's middle trips are put in order, so no task ever sorts all trips of a region.
    ``distances`` is read twice.
    """
    binned = distances.withColumn("bin", F.floor(F.col("km") / BIN_KM))
    bins = binned.groupBy("cdregion", "bin").agg(F.count("*").alias("n"), F.sum("km").alias("km"), F.max("km").alias("max_km"))
    region = Window.partitionBy("cdregion")
    counted = bins.select(
        "cdregion",
        "bin",
        "n",
        F.sum("n").over(region).alias("trips"),
        F.sum("n").over(region.orderBy("bin")).alias("upto"),
    )
    # the middle trips, counted from 1; the same one twice where their number is odd
    lower, upper = F.floor((F.col("trips") + 1) / 2), F.floor((F.col("trips") + 2) / 2)
    before = F.col("upto") - F.col("n")
    middle = counted.where((F.col("upto") >= lower) & (before < upper)).select("cdregion", "bin", before.alias("before"), lower.alias("lower"), upper.alias("upper"))
    known = (F.col("b.bin") == F.col("m.bin")) & F.col("b.cdregion").eqNullSafe(F.col("m.cdregion"))
    near = binned.alias("b").join(middle.alias("m"), known).groupBy("m.cdregion", "m.bin", "before", "lower", "upper", "b.km").agg(F.count("*").alias("n"))
    upto = F.col("before") + F.sum("n").over(Window.partitionBy("cdregion", "bin").orderBy("km"))
    placed = near.withColumn("upto", upto).withColumn("first", F.col("upto") - F.col("n") + 1)

    def trip_at(place: str):
        return F.max(F.when(F.col(place).between(F.col("first"), F.col("upto")), F.col("km")))

    medians = placed.groupBy("cdregion").agg(((trip_at("lower") + trip_at("upper")) / 2).alias("median_km"))
    totals = bins.groupBy("cdregion").agg(F.sum("n").alias("trips"), (F.sum("km") / F.sum("n")).alias("avg_km"), F.max("max_km").alias("max_km"))
    same = F.col("t.cdregion").eqNullSafe(F.col("d.cdregion"))
    return totals.alias("t").join(medians.alias("d"), same).select("t.cdregion", "trips", "avg_km", "median_km", "max_km")
