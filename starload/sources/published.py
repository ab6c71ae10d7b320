"""A published copy of the fact that is brought up to date by sending changed cells only."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.operators.merge import changed_cells
from starload.schemas import FACT, FACT_KEYS
from starload.sources.parts import PartTable


class PublishedFact:
    """A copy of the fact under ``root``, kept as the differences sent so far.

    Every publication adds one load with the changed cells and by how many trips they changed. A load
    cut short is never seen. Publications to one copy must follow one another.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.sent = PartTable(spark, root, FACT)

    def fact(self) -> DataFrame:
        """The copy as last published."""
        loads = [x.load for x in self.sent.records().select("load").distinct().collect()]
        cells = self.sent.of_loads(loads).groupBy(*FACT_KEYS).agg(F.sum("count_trips").alias("count_trips"))
        return cells.where("count_trips != 0")

    def publish(self, fact: DataFrame) -> DataFrame:
        """Make the copy equal to ``fact``. Returns the cells that were sent; publishing the same fact
        again sends none."""
        before = self.fact()
        change = F.coalesce("new_trips", F.lit(0)) - F.coalesce("old_trips", F.lit(0))
        self.sent.write(changed_cells(before, fact).select(*FACT_KEYS, change.alias("count_trips")))
        # `before` reads the earlier loads only, whatever is sent later
        return changed_cells(before, self.fact())
