"""Storage layout of a star schema kept under one root folder.

::

    raw/load=<id>/batch_id=<b>/         typed landed lines, a folder for each copy of a batch
    cells/load=<id>/                    hourly trip counts of these batches, by label text
    dimregions/, dimdatasources/        versions of the dimensions, load=<id> each
    facttrips/load=<id>/month=<m>/      versions of each month of the fact
    changes/load=<id>/                  cells that a load changed in the fact, and by how many trips
    trips_load/                         status log, append-only

See ``starload.sources.parts`` for how loads become visible. Raw lines are read once, when a batch is
stored: its hourly counts hold all that the dimensions and the fact need. The fact is updated by
difference: the counts of a batch's new copy less those of the copy that the fact holds so far. One
file records the new months together with the copies they count, so a load that is cut short or run
again never counts a trip twice.
"""

from __future__ import annotations

import threading
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starload import schemas
from starload.functions import month_text
from starload.operators.star import first_batch_members, hourly_counts, keyed_cells
from starload.sources.parts import TEXT, PartTable, new_load, read_or_empty

_LOCKS: dict[str, threading.RLock] = {}
_LOCKS_GUARD = threading.Lock()

KINDS = {
    "regions": ("region", "cdregion", schemas.REGION_DIM, "dimregions"),
    "datasources": ("datasource", "cddatasource", schemas.SOURCE_DIM, "dimdatasources"),
}

CELLS = T.StructType(
    [
        T.StructField("batch_id", TEXT),
        T.StructField("region", TEXT),
        T.StructField("datasource", TEXT),
        T.StructField("hour", T.TimestampNTZType()),
        T.StructField("trips", T.LongType()),
    ]
)


#: Marks the months of a fact that was taken over, not loaded.
ADOPTED = "adopted"


def side_by_side(jobs: list[Callable[[], object]]) -> list[Exception | None]:
    """Run jobs at the same time, each in a thread; waits for all and gives each one's error. A
    single job runs in this thread."""

    def outcome(job: Callable[[], object]) -> Exception | None:
        try:
            job()
        except Exception as err:
            return err
        return None

    if len(jobs) < 2:
        return [outcome(job) for job in jobs]
    with ThreadPoolExecutor(max_workers=len(jobs)) as pool:
        return list(pool.map(outcome, jobs))


@dataclass(frozen=True)
class Copies:
    """Stored copies of batches: rows ``(batch_id, load)``, and the distinct loads among them."""

    batches: DataFrame
    loads: list[str]


class Warehouse:
    """A star schema under ``root``: its tables, and how batches are added to them."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.raw_lines = PartTable(spark, self.path("raw"), schemas.RAW_TRIPS, "batch_id", unlike=("start_point", "end_point"))
        self.cells = PartTable(spark, self.path("cells"), CELLS)
        self.cell_changes = PartTable(spark, self.path("changes"), schemas.FACT)
        self.months = PartTable(spark, self.path("facttrips"), schemas.FACT, "month")
        self.members = {
            kind: PartTable(spark, self.path(table), T.StructType([*schema.fields, T.StructField("batch_id", TEXT)]))
            for kind, (_, _, schema, table) in KINDS.items()
        }

    def path(self, *parts: str) -> str:
        return "/".join([self.root, *parts])

    def kept(self, rows: DataFrame, purpose: str) -> DataFrame:
        """``rows`` written under the root and read back, so that their plan runs once."""
        path = self.path("work", f"{purpose}-{new_load()}")
        rows.write.parquet(path)
        return self.spark.read.schema(rows.schema).parquet(path)

    def _lock(self, table: str) -> threading.RLock:
        with _LOCKS_GUARD:
            return _LOCKS.setdefault(self.path(table), threading.RLock())

    def adopt(self, regions: DataFrame | None = None, sources: DataFrame | None = None, fact: DataFrame | None = None, log: DataFrame | None = None) -> "Warehouse":
        """Take existing tables as the starting point. Absent tables start empty."""
        writes = []
        for kind, rows in (("regions", regions), ("datasources", sources)):
            if rows is not None:
                # an empty batch id sorts before all others: adopted members keep their labels
                members = rows.select(*KINDS[kind][2].fieldNames(), F.lit("").alias("batch_id"))
                writes.append(partial(self.members[kind].write, members))
        if fact is not None:
            by_month = fact.select(*schemas.FACT.fieldNames(), month_text("datetime").alias("month"))
            parts = by_month.select(F.col("month").alias("part"), F.lit(ADOPTED).alias("source")).distinct()
            writes.append(partial(self.months.write, by_month, parts))
        if log is not None:
            writes.append(partial(self.append_log, log.select(*schemas.LOAD_LOG.fieldNames())))
        for err in filter(None, side_by_side(writes)):
            raise err
        return self

    # --- current tables ---------------------------------------------------------------

    def raw(self) -> DataFrame:
        return self.raw_lines.current()

    def raw_batch(self, batch_id: str) -> DataFrame:
        """The stored lines of one batch; no other batch's files are opened."""
        return self.raw_lines.current([batch_id])

    def regions(self) -> DataFrame:
        return self.members["regions"].current().select(*schemas.REGION_DIM.fieldNames())

    def sources(self) -> DataFrame:
        return self.members["datasources"].current().select(*schemas.SOURCE_DIM.fieldNames())

    def fact(self) -> DataFrame:
        return self.months.current()

    def log(self) -> DataFrame:
        return read_or_empty(self.spark, self.path("trips_load"), schemas.LOAD_LOG)

    def append_log(self, rows: DataFrame) -> None:
        """Append status rows. Appends to one folder share its commit area, so appends from
        concurrent loads in this process take turns."""
        with self._lock("trips_load"):
            rows.write.mode("append").parquet(self.path("trips_load"))

    def counted_cells(self) -> DataFrame:
        """The hourly counts of every batch, by label text, that the fact holds."""
        counted = self.counted()
        loads = [x.load for x in counted.select("load").distinct().collect()]
        return self.cells.of_loads(loads).join(counted, ["batch_id", "load"], "left_semi").drop("load")

    def adopted_fact(self) -> DataFrame:
        """The fact that the warehouse began with."""
        adopted = self.months.records().where(F.col("source") == ADOPTED).where("batch_id is null")
        loads = [x.load for x in adopted.select("load").distinct().collect()]
        return self.months.of_loads(loads).select(*schemas.FACT.fieldNames())

    # --- adding batches ---------------------------------------------------------------

    def store_batches(self, lines: DataFrame, batches: DataFrame, dealt: bool = False) -> Copies:
        """Store typed ``lines`` as the newest copy of ``batches``, which may have none. For ``dealt`` see
        ``PartTable.stage``."""
        load = self.raw_lines.stage(lines, dealt=dealt)
        self.cells.stage(hourly_counts(self.raw_lines.of_loads([load]), by=["batch_id"]), load)
        self.raw_lines.record(load, batches.select(F.col("batch_id").alias("part")))
        return Copies(batches.select("batch_id", F.lit(load).alias("load")).distinct(), [load])

    def stored(self, batches: DataFrame) -> Copies:
        """The newest stored copies of ``batches``."""
        newest = self.raw_lines.newest().withColumnRenamed("part", "batch_id")
        return self._copies(newest.join(batches.select("batch_id"), "batch_id", "left_semi"))

    def _copies(self, batches: DataFrame) -> Copies:
        batches = self.kept(batches, "copies")
        return Copies(batches, [x.load for x in batches.select("load").distinct().collect()])

    def add_members(self, kind: str, copies: Copies) -> None:
        """Add the members that these copies bring to a dimension. A key keeps the label of the
        smallest batch that ever held it, so the order of loads doesn't matter."""
        label, key, _, name = KINDS[kind]
        cells = self.cells.of_loads(copies.loads).join(copies.batches, ["batch_id", "load"], "left_semi")
        table = self.members[kind]
        with self._lock(name):
            both = table.current().unionByName(first_batch_members(cells, label, key))
            first = both.groupBy(key).agg(F.min(F.struct("batch_id", label)).alias("first"))
            table.write(first.select(key, f"first.{label}", "first.batch_id"))

    def add_trips(self, copies: Copies) -> None:
        """Bring the fact up to date with these copies. Only the months in which they differ from
        the copies counted so far are written anew."""
        with self._lock("facttrips"):
            counted = self.counted().withColumnRenamed("load", "source")
            moved = copies.batches.join(counted, "batch_id", "left").where("source is null or source < load")
            # each batch's new copy once, and the copy that it replaces once with a minus
            signed = moved.select("batch_id", F.explode(F.array(F.struct("load", F.lit(1).alias("sign")), F.struct(F.col("source").alias("load"), F.lit(-1).alias("sign")))).alias("copy"))
            signed = self.kept(signed.select("batch_id", "copy.*").where("load is not null"), "copies")
            cells = self.cells.of_loads([x.load for x in signed.select("load").distinct().collect()])
            # summed by label text first: where a new copy equals the old one, no key is needed
            texts = cells.join(signed, ["batch_id", "load"]).groupBy("region", "datasource", "hour")
            texts = texts.agg(F.sum(F.col("trips") * F.col("sign")).alias("trips")).where("trips != 0")
            change = keyed_cells(texts).groupBy(*schemas.FACT_KEYS).agg(F.sum("count_trips").alias("count_trips")).where("count_trips != 0")
            load = self.cell_changes.stage(change)
            change = self.cell_changes.of_loads([load]).select(*schemas.FACT.fieldNames())
            # calendar months: a list that grows with time, not with the data
            months = [x.month for x in change.select(month_text("datetime").alias("month")).distinct().collect()]
            if months:
                both = self.months.current(months).unionByName(change)
                cells = both.groupBy(*schemas.FACT_KEYS).agg(F.sum("count_trips").alias("count_trips")).where("count_trips != 0")
                self.months.stage(cells.withColumn("month", month_text("datetime")), load)
            parts = self.spark.createDataFrame([(x,) for x in months], "part string")
            new = signed.where("sign = 1").select("batch_id", F.col("load").alias("source"))
            self.months.record(load, parts.unionByName(new, allowMissingColumns=True))

    def counted(self) -> DataFrame:
        """``(batch_id, load)``: the copy of each batch whose trips are in the fact."""
        counted = self.months.records().where("batch_id is not null")
        return counted.groupBy("batch_id").agg(F.max_by("source", "load").alias("load"))
