"""Validation predicates for landed trip lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A coordinate: POINT (lon lat), numbers with optional minus and optional fraction.
POINT_PATTERN = r"^POINT \(-?\d+(\.\d+)? -?\d+(\.\d+)?\)\z"


def valid_point(c: Column | str) -> Column:
    """True for a well-formed ``POINT (lon lat)``, false otherwise, null included."""
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(c.rlike(POINT_PATTERN), F.lit(False))
