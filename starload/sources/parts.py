"""Stored tables whose parts, such as batches or months, are replaced as a whole.

Every write goes to a folder of its own, ``<root>/load=<id>/<part>=<value>/``. Once it is complete,
one small file under ``<root>-parts`` records which parts it holds, and from then on readers take these
parts from it. So a write cut short is never seen, a part can be replaced by one with fewer rows or
none, no path being read is ever overwritten, and readers open only the folders that still count.
Superseded folders stay until a retention policy deletes them.
"""

from __future__ import annotations

import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TEXT = T.StringType()
#: A recorded part, or a batch whose trips a fact load counts and the load that stored them.
RECORD = T.StructType([T.StructField(name, TEXT) for name in ("part", "batch_id", "source", "load")])

#: Up to this many pieces, a shuffle writes rows straight to files and doesn't collect them in memory.
MOST_PIECES = 200
#: Up to this many rows of a part are told apart in one task.
ROWS_TOGETHER = 500_000


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The table at ``path``, or an empty one when no table exists there yet.

    Only a missing path means "no table yet"; any other failure to read is raised.
    """
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if err.getCondition() == "PATH_NOT_FOUND":
            return spark.createDataFrame([], schema)
        raise


def new_load() -> str:
    """An id for a write; later ones sort behind earlier ones."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def record_rows(parts: DataFrame) -> DataFrame:
    """The rows that record ``parts``, each once and all in one piece. The parts are told apart in many
    tasks before: one task that did it for all would need more memory the more parts there are."""
    known = [F.col(x) if x in parts.columns else F.lit(None).cast(TEXT).alias(x) for x in RECORD.names[:-1]]
    return parts.select(*known).distinct().repartition(1)


def distinct_by_part(rows: DataFrame, part: str, source: DataFrame | None = None) -> DataFrame:
    """Each distinct row once, with a part in one task, or a large one in several. So the rows move once,
    and ``PartTable`` can store them as they lie (``dealt``). Where ``rows`` were picked from a ``source``,
    the sizes of its parts do as well, and counting those needs no other column."""
    sizes = (rows if source is None else source).groupBy(F.col(part).alias("_part")).agg(F.ceil(F.count(F.lit(1)) / ROWS_TOGETHER).alias("_pieces"))
    # equal rows have the same hash, so they meet in one piece
    pieces = rows.join(F.broadcast(sizes), F.col(part).eqNullSafe(F.col("_part")))
    pieces = pieces.select(*rows.columns, F.pmod(F.xxhash64(*rows.columns), "_pieces").alias("_piece"))
    return pieces.repartition(MOST_PIECES, part, "_piece").distinct().drop("_piece")


class PartTable:
    """A table under ``root``. Without a ``part`` column each write replaces all of it. Columns whose
    values are mostly ``unlike`` each other are written without trying a dictionary first."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, part: str | None = None, unlike: tuple[str, ...] = ()):
        self.spark, self.root, self.part, self.unlike = spark, root.rstrip("/"), part, unlike
        self.columns = schema.fieldNames()
        extra = [x for x in (part, "load") if x and x not in self.columns]
        self.schema = T.StructType([*schema.fields, *[T.StructField(x, TEXT) for x in extra]])

    def stage(self, rows: DataFrame, load: str | None = None, dealt: bool = False) -> str:
        """Write ``rows`` as a new load that readers don't see yet. Returns its id. Rows that are ``dealt``
        lie in few tasks for each part already and are not moved again."""
        load = load or new_load()
        writer = rows.write
        if self.part:
            # each part in few tasks, and large ones in several: a task has little to sort and few files to write
            rows = rows if dealt else rows.hint("rebalance", MOST_PIECES, self.part)
            writer = rows.write.partitionBy(self.part)
        for column in self.unlike:
            writer = writer.option(f"parquet.enable.dictionary#{column}", "false")
        writer.option("compression", "lz4_raw").parquet(f"{self.root}/load={load}")
        return load

    def record(self, load: str, parts: DataFrame) -> None:
        """Make a staged load the newest copy of ``parts``, also of those without rows."""
        record_rows(parts).write.parquet(f"{self.root}-parts/load={load}")

    def write(self, rows: DataFrame, parts: DataFrame | None = None) -> str:
        """Write ``rows`` and make them the newest copy of ``parts`` (column ``part``)."""
        load = self.stage(rows)
        self.record(load, self.spark.range(1) if parts is None else parts)
        return load

    def records(self) -> DataFrame:
        return read_or_empty(self.spark, f"{self.root}-parts", RECORD)

    def newest(self) -> DataFrame:
        """``(part, load)``: the load that holds the newest copy of each part."""
        return self.records().where("batch_id is null").groupBy("part").agg(F.max("load").alias("load"))

    def of_loads(self, loads: list[str]) -> DataFrame:
        """All rows of some loads, with their ``load``."""
        if not loads:
            return self.spark.createDataFrame([], self.schema)
        paths = [f"{self.root}/load={x}" for x in loads]
        return self.spark.read.schema(self.schema).option("basePath", self.root).parquet(*paths)

    def current(self, parts: list[str | None] | None = None) -> DataFrame:
        """The newest copy of every part, or of the ``parts`` named. The result stays the same when
        later loads are recorded."""

        def named(column: str) -> Column:
            return F.col(column).isin([x for x in parts if x is not None]) | (F.col(column).isNull() & F.lit(None in parts))

        newest = self.newest() if parts is None else self.newest().where(named("part"))
        # one id for each folder to read
        loads = [x.load for x in newest.select("load").distinct().collect()]
        rows = self.of_loads(loads)
        if self.part is None:
            return rows.where(F.col("load") == max(loads, default="")).select(*self.columns)
        if parts is not None:
            rows = rows.where(named(self.part))
        held = self.records().where("batch_id is null").where(F.col("load").isin(loads))
        held = held.groupBy(F.col("part").alias("_part")).agg(F.max("load").alias("_load"))
        same = (F.col("load") == F.col("_load")) & F.col(self.part).eqNullSafe(F.col("_part"))
        return rows.join(held, same, "left_semi").select(*self.columns)
