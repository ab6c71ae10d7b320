"""Journeys between map cells, from raw coordinates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.functions import trip_time_of_text
from starload.functions.places import coordinate, map_cell

FLOW = ("start_x", "start_y", "end_x", "end_y", "hour_of_day")


def origin_destination_flows(lines: DataFrame, size: str = "0.1") -> DataFrame:
    """Trips per map cell of the start, map cell of the end and hour of the day, over all dates.

    Lines without two usable points and a readable time are left out. ``size`` is the side of a map
    cell in degrees.
    """
    ends = lines.select(
        *[
            map_cell(coordinate(f"{end}_point", axis), size).alias(f"{end}_{axis}")
            for end in ("start", "end")
            for axis in ("x", "y")
        ],
        F.hour(trip_time_of_text("datetime")).alias("hour_of_day"),
    )
    return ends.dropna().groupBy(*FLOW).agg(F.count("*").alias("trips"))
