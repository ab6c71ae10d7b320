"""Load trip files into a stored warehouse, which may be new or hold earlier loads, report what each
file brought, and recognise files that were uploaded before."""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from pathlib import PurePosixPath

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.functions import surrogate_key
from starload.operators.fingerprints import originals
from starload.operators.status import status_rows
from starload.plans.loads import Loader, new_warehouse
from starload.sources.csv import as_trip_lines, read_csv
from starload.schemas import FACT_KEYS, REQUIRED_COLUMNS, SKIPPED
from starload.sources.tables import read_input
from starload.sources.warehouse import KINDS, Warehouse


def header_of(spark: SparkSession, path: str) -> tuple[str | None, list[str]]:
    """The first line of a file, empty for an empty file, or None where there is no file; and the files
    that the path stands for."""
    try:
        text = spark.read.text(path)
        first = text.first()
    except AnalysisException as err:
        if err.getCondition() == "PATH_NOT_FOUND":
            return None, []
        raise
    return first.value if first else "", text.inputFiles()


def lines_of_batches(spark: SparkSession, batches: dict[str, str], found: dict[str, tuple[str | None, list[str]]]) -> DataFrame:
    """The lines of all batches, given each one's path, and its header and files as found there. Paths
    that share a header are read together, so the plan doesn't grow with their number."""
    layouts: dict[str, list[str]] = {}
    for batch, (header, _) in found.items():
        if header:
            layouts.setdefault(header, []).append(batch)
    parts = []
    for header, members in layouts.items():
        names = spark.createDataFrame([(file, x) for x in members for file in found[x][1]], "file string, batch_id string")
        lines = read_csv(spark, [batches[x] for x in members], header).drop("batch_id").withColumn("file", F.input_file_name())
        parts.append(lines.join(F.broadcast(names), "file").drop("file"))
    return as_trip_lines(spark, parts)


def load_files(spark: SparkSession, root: str, files: list[str]) -> DataFrame:
    """Load CSV trip files into the warehouse at ``root``; returns the status rows of this load.

    A file's name without its ending is its ``batch_id`` (of a folder ``batch_id=<id>`` the id), so a corrected file of the same name
    replaces the trips of the earlier one. If any file is missing or lacks a required column,
    ``LoadFailed`` is raised and the current tables stay as they were.
    """
    batches = {PurePosixPath(path).stem.removeprefix("batch_id="): path for path in files}
    if len(batches) < len(files):
        raise ValueError("two files of one load have the same name")
    with ThreadPoolExecutor(max_workers=16) as pool:
        found = dict(zip(batches, pool.map(partial(header_of, spark), batches.values()), strict=True))
    runs = spark.createDataFrame(
        [(uuid.uuid4().hex, batch, header) for batch, (header, _) in found.items()],
        "run_id string, batch_id string, header string",
    )
    wh = Warehouse(spark, root)
    Loader(wh, lines_of_batches(spark, batches, found)).load(runs, strict=True)
    return wh.log().join(runs.select(F.col("run_id").alias("hashid")), "hashid", "left_semi")


def brought_by_batch(wh: Warehouse) -> DataFrame:
    """What each loaded batch changed in the star schema: its trips, the cells and members that no
    smaller batch and no adopted table held, and its other cells."""
    cells = wh.counted_cells().select(
        "batch_id", surrogate_key("region").alias("cdregion"), surrogate_key("datasource").alias("cddatasource"), F.col("hour").alias("datetime"), "trips"
    )
    cells = cells.groupBy("batch_id", *FACT_KEYS).agg(F.sum("trips").alias("trips"))
    # an empty batch id sorts before all others
    held = cells.drop("trips").unionByName(wh.adopted_fact().select(F.lit("").alias("batch_id"), *FACT_KEYS))
    first = held.groupBy(*FACT_KEYS).agg(F.min("batch_id").alias("batch_id")).groupBy("batch_id").agg(F.count("*").alias("cells_added"))
    found = cells.groupBy("batch_id").agg(F.sum("trips").alias("trips"), F.count("*").alias("cells")).join(first, "batch_id", "left")
    for kind in KINDS:
        new = wh.members[kind].current().groupBy("batch_id").agg(F.count("*").alias(f"{kind}_added"))
        found = found.join(new, "batch_id", "left")
    found = found.na.fill(0)
    return found.select(
        "batch_id", "trips", "cells_added", (F.col("cells") - F.col("cells_added")).alias("cells_updated"), "regions_added", "datasources_added"
    )


def skip_resubmitted_files(spark: SparkSession, tables: str) -> DataFrame:
    """Load each file's content once: an upload that holds the same lines as an earlier one, under
    whatever name, is logged as skipped. Returns for every upload the one whose content it repeats."""
    lines, uploads = read_input(spark, tables, "trip_lines"), read_input(spark, tables, "trip_uploads")
    wh = new_warehouse(spark, tables)
    found = wh.kept(originals(uploads, lines), "originals")
    again = found.where("run_id != original_run_id")
    wh.append_log(status_rows(again, "raw", SKIPPED, F.concat(F.lit("same content as run "), "original_run_id")))
    new = uploads.join(found.where("run_id = original_run_id"), "run_id", "left_semi")
    # the lines are there, so the file is readable whatever header was listed
    Loader(wh, lines).load(new.withColumn("header", F.lit(",".join(REQUIRED_COLUMNS))))
    return found


SKIP_RESUBMITTED_FILES_SQL = """
WITH content AS (
  SELECT batch_id, count(*) AS lines, list(line ORDER BY line) AS whole
  FROM (SELECT batch_id, to_json([nullif(region, ''), nullif(start_point, ''), nullif(end_point, ''),
                                  nullif(datetime, ''), nullif(datasource, ''), nullif(notes, '')])::VARCHAR AS line FROM trip_lines)
  GROUP BY batch_id)
SELECT run_id, first_value(run_id) OVER (PARTITION BY whole ORDER BY triggered_at, run_id) AS original_run_id, lines
FROM trip_uploads JOIN content USING (batch_id)"""
