"""Stream output tables: epochs, compactions and what readers see."""

from pyspark.sql import functions as F

from starload.schemas import FACT
from starload.streaming.hourly import counts_table
from tests.tables import ts


def cells(spark, rows):
    return spark.createDataFrame([(r, d, ts(t) if t else None, n) for r, d, t, n in rows], FACT)


def test_compaction_keeps_totals_and_bounds_reads(spark, tmp_path):
    table = counts_table(spark, str(tmp_path / "counts"))
    table.write(cells(spark, [("a", "x", "2024-01-01 10:00:00", 2), (None, "x", None, 1)]), 0)
    table.write(cells(spark, [("a", "x", "2024-01-01 10:00:00", 3)]), 1)
    table.compact()
    table.write(cells(spark, [(None, "x", None, 4)]), 2)
    table.write(cells(spark, [("a", "x", "2024-01-01 10:00:00", 3)]), 1)
    got = {(r.cdregion, r.count_trips) for r in table.read().collect()}
    assert got == {("a", 5), (None, 5)}
    assert table.current().where(F.col("epoch") <= 1).count() == 2
    table.compact()
    table.compact()
    assert {(r.cdregion, r.count_trips) for r in table.read().collect()} == got
    # Merged rows count as of their latest epoch: the null cell (epochs 0 and 2) is later.
    assert table.current(before=2).agg(F.sum("count_trips")).first()[0] == 5
