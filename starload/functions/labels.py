"""Label handling: case folding, surrogate keys and case-insensitive comparison.

Spark's ``lower`` applies the full Unicode default lower-casing rules without a locale,
including context rules: a final capital sigma becomes a final small sigma and a dotted
capital I becomes ``i`` followed by a combining dot. Labels are never trimmed, so
``" Oslo"`` and ``"Oslo"`` stay different labels.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_null(c: Column | str) -> Column:
    """Empty text becomes null; every other value, nulls included, is kept as it is."""
    c = _col(c)
    return F.when(c != F.lit(""), c)


def fold_case(c: Column | str) -> Column:
    """The comparison form of a label: Unicode lower case, nothing trimmed."""
    return F.lower(_col(c))


def surrogate_key(c: Column | str) -> Column:
    """Lower-case hex SHA-256 of the UTF-8 bytes of the folded label.

    Null and empty labels have no key. Labels equal after folding share one key.
    """
    return F.sha2(fold_case(blank_to_null(c)), 256)


def label_equals(c: Column | str, name: str) -> Column:
    """Case-insensitive equality of a label with a literal name; null never matches."""
    return fold_case(c) == F.lower(F.lit(name))
