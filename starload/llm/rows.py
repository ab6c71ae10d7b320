"""Carrying a table's other columns, whatever their names, through work on its texts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def columns(frame: DataFrame, *left_out: str) -> Column:
    """A struct of all columns but those left out."""
    quoted = ["`" + x.replace("`", "``") + "`" for x in frame.columns if x not in left_out]
    return F.struct(*map(F.col, quoted))


def with_document(rows: DataFrame, others: str) -> T.StructType:
    """The schema of a result that has the column `document` of `rows` first, then `others`."""
    return T.StructType([rows.schema["document"], *T.StructType.fromDDL(others).fields])
