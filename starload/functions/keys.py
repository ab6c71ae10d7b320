"""Composite-key predicates."""

from __future__ import annotations

from functools import reduce
from typing import Sequence

from pyspark.sql import Column, DataFrame


def key_match(left: DataFrame, right: DataFrame, keys: Sequence[str], null_safe: bool = True) -> Column:
    """AND of equalities over ``keys``; with ``null_safe`` two nulls count as equal."""
    parts = [left[k].eqNullSafe(right[k]) if null_safe else left[k] == right[k] for k in keys]
    return reduce(lambda a, b: a & b, parts)
