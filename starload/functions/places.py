"""Coordinates given as text, and their map cells, exact for the decimals as written."""

from __future__ import annotations

from decimal import ROUND_CEILING, Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

#: A point ``POINT (lon lat)`` in range, and the place of each axis in it. That the range is part of the
#: pattern leaves nothing to be checked on the number, so that each number is read once.
LONGITUDE = r"-?0*(?:180(?:\.0+)?|(?:1[0-7]\d|\d\d?)(?:\.\d+)?)"
LATITUDE = r"-?0*(?:90(?:\.0+)?|[0-8]?\d(?:\.\d+)?)"
POINT_IN_RANGE = rf"^POINT \(({LONGITUDE}) ({LATITUDE})\)\z"
AXES = {"x": 1, "y": 2}
#: No number of a point this short has more than 21 decimals.
SHORT_POINT = 33


def _short(number: Column) -> Column:
    """A number's text within 21 decimals. Where digits other than 0 are cut off, the last one left is
    1, so that it stays on its side of every map cell's border."""
    cut = F.regexp_replace(number, r"^(-?\d+\.\d{20})\d*[1-9]\d*$", "$11")
    return F.regexp_replace(F.regexp_replace(cut, r"^(-?\d+\.\d{21})\d*$", "$1"), r"^(-?)0+(?=\d)", "$1")


def coordinate(point: Column | str, axis: str) -> Column:
    """The longitude (``x``) or latitude (``y``) of a well-formed point in range, else null."""
    point = F.col(point) if isinstance(point, str) else point
    text = F.regexp_extract(point, POINT_IN_RANGE, AXES[axis])
    return F.when(F.length(point) <= SHORT_POINT, text).otherwise(_short(text)).try_cast("decimal(25,21)")


def in_range(point: Column | str) -> Column:
    """True for a well-formed point in range, false or null otherwise."""
    return (F.col(point) if isinstance(point, str) else point).rlike(POINT_IN_RANGE)


def degrees(point: Column | str, axis: str) -> Column:
    """The longitude (``x``) or latitude (``y``) of a point that is known to be ``in_range``, as a double.
    It only cuts the text, so reading both axes costs little once the point is checked."""
    point = F.col(point) if isinstance(point, str) else point
    number = F.substring_index(point, " ", -1) if axis == "y" else F.substring_index(F.substring_index(point, " ", 2), "(", -1)
    return F.rtrim(number, F.lit(")")).try_cast("double")


def map_cell(value: Column, size: str) -> Column:
    """``floor(value / size)`` for a ``coordinate`` and a ``size`` given as text, such as 0.1."""
    # moved by whole cells to where no value is negative, as `div` rounds towards 0
    moved = int((180 / Decimal(size)).to_integral_value(ROUND_CEILING))
    start = F.lit(str(moved * Decimal(size))).cast("decimal(22,18)")
    return (F.call_function("div", value + start, F.lit(size).cast("decimal(20,18)")) - moved).cast("int")
