"""Map cells of coordinates at the limits of what is usable. Points are made up for the tests."""

from starload.functions.places import coordinate, degrees, in_range, map_cell
from starload.operators.distances import trip_distances
from starload.operators.flows import origin_destination_flows

CELLS = {
    "POINT (0.3 -0.05)": (3, -1),
    "POINT (-180 90)": (-1800, 900),
    "POINT (180.000 -90.0)": (1800, -900),
    "POINT (-0000000000000000000000000000000000000000012.5 007)": (-125, 70),
    "POINT (0.30000000000000000000000000000000001 -0.10000000000000000000000000000000001)": (3, -2),
    "POINT (-0 0.29999999999999999999999999999999999)": (0, 2),
    "POINT (180.0000000000000000000000000000000001 0)": (None, None),
    "POINT (181 0)": (None, None),
    "POINT (0 90.1)": (None, None),
    "POINT (1e1 0)": (None, None),
    "POINT (1. 0)": (None, None),
    "POINT (1 2)\n": (None, None),
    "": (None, None),
    None: (None, None),
}


def test_cells_are_exact(spark):
    points = spark.createDataFrame([(x,) for x in CELLS], "point string")
    cells = [map_cell(coordinate("point", axis), "0.1").alias(axis) for axis in "xy"]
    assert {x.point: (x.x, x.y) for x in points.select("point", *cells).collect()} == CELLS


def test_a_line_is_not_parsed_over_and_over(spark, capsys):
    lines = spark.createDataFrame([], "start_point string, end_point string, datetime string")
    origin_destination_flows(lines).explain(True)
    optimized = capsys.readouterr().out.split("== Optimized Logical Plan ==")[1].split("== Physical Plan ==")[0]
    # four numbers, each in the filter and in the result, and a branch for long numbers
    assert optimized.count("regexp_extract(") <= 16


def test_degrees_are_those_of_the_exact_coordinates(spark):
    points = spark.createDataFrame([(x,) for x in [*CELLS, "POINT (3.166193 43.470982)", "POINT (-0.1 -89.999999999)"]], "point string")
    usable = points.where(in_range("point"))
    found = usable.select(*[degrees("point", x).alias(x) for x in "xy"]).collect()
    exact = points.select(*[coordinate("point", x).cast("double").alias(x) for x in "xy"]).dropna().collect()
    assert found == exact and len(found) == 8


def test_distances_check_each_point_once(spark, capsys):
    lines = spark.createDataFrame([], "region string, start_point string, end_point string")
    trip_distances(lines).explain(True)
    optimized = capsys.readouterr().out.split("== Optimized Logical Plan ==")[1].split("== Physical Plan ==")[0]
    assert optimized.count("POINT") == 2 and "regexp_extract(" not in optimized
