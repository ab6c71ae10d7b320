"""Load jobs: land batches in the raw layer, grow both dimensions, add trips into the fact,
and log every step of every run.

A load takes a set of upload runs (``run_id``, ``batch_id``, ``header``) and the landed
lines, and runs the four steps for all of them together: each step works on all batches of
the set, and each status write records the step for every run at once. The two dimension
steps run side by side.
Single-batch loads, replays, resumed loads and streamed loads are the same job on a
different set of runs.

Any step can be rerun, for any batch, any number of times, without double counting (see
``starload.sources.warehouse``).
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starload import schemas
from starload.functions import blank_to_null, trip_time
from starload.operators.loadlog import load_progress, pending_batches
from starload.operators.star import hourly_counts
from starload.operators.status import status_rows
from starload.schemas import FAILED, REQUIRED_COLUMNS, STARTED, STEPS, SUCCEEDED
from starload.plans.sql_fragments import NEW_CELLS_CTE, RAW_LINES_SELECT, added_to_prior, cells_cte
from starload.session import new_work_dir
from starload.sources.tables import read_input
from starload.sources.warehouse import KINDS, Copies, Warehouse, side_by_side

MISSING_FILE = "input file not found"


class LoadFailed(RuntimeError):
    """A step failed for some runs; its failure rows are already in the log."""


def typed_lines(lines: DataFrame) -> DataFrame:
    """Landed text lines in raw form: text kept exactly except empty becomes null, and the
    trip time typed (null when unreadable). Absent optional columns come back null."""
    present = set(lines.columns)
    out = []
    for f in schemas.RAW_TRIPS.fields:
        if f.name not in present:
            out.append(F.lit(None).cast(f.dataType).alias(f.name))
        elif f.name == "datetime":
            out.append(trip_time("datetime", lines.schema["datetime"].dataType).alias("datetime"))
        elif f.name == "batch_id":
            out.append(F.col("batch_id"))
        else:
            out.append(blank_to_null(f.name).alias(f.name))
    return lines.select(*out)


def header_problem(header: Column) -> Column:
    """Why a run cannot be loaded from its file's header, or null when it can."""
    names = F.split(header, ",")
    missing = F.filter(F.array(*[F.lit(c) for c in REQUIRED_COLUMNS]), lambda c: ~F.array_contains(names, c))
    return F.when(header.isNull(), F.lit(MISSING_FILE)).when(
        F.size(missing) > 0, F.concat(F.lit("missing column: "), F.array_join(missing, ", "))
    )


class Loader:
    """Runs load steps against one warehouse, logging each step of each run.

    ``publish``, if given, is called with the warehouse at the end of every fact step (for
    example to replace external copies of the tables with ``sources.jdbc.publish``); a
    failure there fails the fact step. ``log_sink``, if given, receives every batch of
    status rows after they are stored (for example an external log table in append mode).
    ``dealt`` says that each batch's ``lines`` lie in few tasks already, as ``distinct_by_part``
    leaves them; they are then stored without being moved again.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        lines: DataFrame,
        publish: Callable[[Warehouse], None] | None = None,
        log_sink: Callable[[DataFrame], None] | None = None,
        dealt: bool = False,
    ):
        self.wh = warehouse
        self.spark: SparkSession = warehouse.spark
        self.lines = lines
        self.publish = publish
        self.log_sink = log_sink
        self.dealt = dealt
        self._pending: list[DataFrame] = []

    # --- logging ----------------------------------------------------------------------

    def log(self, rows: DataFrame, defer: bool = False) -> None:
        """Store status rows. With ``defer`` they are held back and stored with the next
        rows, so a step's end rows and the next step's start rows take one write."""
        self._pending.append(rows)
        if defer:
            return
        batch = self._pending[0]
        for more in self._pending[1:]:
            batch = batch.unionByName(more)
        self._pending = []
        self.wh.append_log(batch)
        if self.log_sink is not None:
            self.log_sink(batch)

    def flush_log(self) -> None:
        if self._pending:
            last = self._pending.pop()
            self.log(last)

    def _run_steps(self, runs: DataFrame, steps: dict[str, Callable[[], None]]) -> None:
        """Log ``started``, run the steps side by side, then log ``succeeded`` (held for the next
        write) or ``failed`` of each for ``runs``."""
        for step in steps:
            self.log(status_rows(runs, step, STARTED), defer=True)
        self.flush_log()
        failed = None
        for step, err in zip(steps, side_by_side(list(steps.values())), strict=True):
            if err is None:
                self.log(status_rows(runs, step, SUCCEEDED), defer=True)
            else:
                self.log(status_rows(runs, step, FAILED, f"{type(err).__name__}: {err}"), defer=True)
                failed = failed or (step, err)
        if failed:
            raise LoadFailed(f"step {failed[0]} failed") from failed[1]

    # --- steps ------------------------------------------------------------------------

    def ingest(self, runs: DataFrame) -> DataFrame:
        """Raw step: copy the lines of every loadable run's batch to the raw layer. Runs whose
        file is missing or lacks a required column are logged failed. Returns loadable runs."""
        return self.load(runs, to_step="raw")

    def _ingest(self, runs: DataFrame, strict: bool) -> tuple[DataFrame, Copies | None]:
        self.log(status_rows(runs, "raw", STARTED))
        ok = runs.where("problem is null")
        loadable = F.when(F.col("problem").isNull(), F.col("batch_id"))
        found = runs.agg(F.min(loadable).alias("first"), F.max(loadable).alias("last"), F.count("problem").alias("bad")).first()
        copies = None
        if found.first is not None:
            # the range of ids lets the scan skip other batches' row groups
            lines = self.lines.where(F.col("batch_id").between(found["first"], found["last"]))
            lines = lines.join(ok.select("batch_id"), "batch_id", "left_semi")
            try:
                copies = self.wh.store_batches(typed_lines(lines), ok, self.dealt)
            except Exception as err:
                self.log(status_rows(runs, "raw", FAILED, f"{type(err).__name__}: {err}"))
                raise LoadFailed("step raw failed") from err
        ended = status_rows(ok, "raw", SUCCEEDED)
        if found.bad:
            ended = ended.unionByName(status_rows(runs.where("problem is not null"), "raw", FAILED, F.col("problem")))
        self.log(ended, defer=True)
        if strict and found.bad:
            raise LoadFailed("some runs failed at the raw step")
        return ok, copies

    def _add_trips(self, copies: Copies) -> None:
        self.wh.add_trips(copies)
        if self.publish is not None:
            self.publish(self.wh)

    # --- whole loads ------------------------------------------------------------------

    def load(
        self, runs: DataFrame, from_step: str = "raw", to_step: str = "facttrips", strict: bool = False
    ) -> DataFrame:
        """Run the steps from ``from_step`` to ``to_step`` for ``runs``, stopping at the first
        failed step. Returns the runs that passed the raw step (all when starting later).

        Runs whose file is missing or unusable are logged failed and skipped; with
        ``strict`` the load then raises ``LoadFailed`` before any later step, leaving the
        current tables as they were.
        """
        problem = header_problem(F.col("header")).alias("problem")
        # written once: every log row and every step below reads this short list
        runs = self.wh.kept(runs.select("run_id", "batch_id", "header", problem), "runs")
        order = list(STEPS)
        start, stop = order.index(from_step), order.index(to_step)
        try:
            if start == 0:
                runs, copies = self._ingest(runs, strict)
            else:
                copies = self.wh.stored(runs)
            if copies is not None:
                wanted = order[max(start, 1) : stop + 1]
                kinds = {table: kind for kind, (_, _, _, table) in KINDS.items() if table in wanted}
                if kinds:
                    self._run_steps(runs, {x: partial(self.wh.add_members, kind, copies) for x, kind in kinds.items()})
                if "facttrips" in wanted:
                    self._run_steps(runs, {"facttrips": partial(self._add_trips, copies)})
        finally:
            self.flush_log()
        return runs.select("run_id", "batch_id", "header")


# --- jobs over a folder of input tables -------------------------------------------------


def new_warehouse(spark: SparkSession, tables: str, prior: bool = True) -> Warehouse:
    """A fresh warehouse in the shared folder, seeded with the prior tables of ``tables``."""
    wh = Warehouse(spark, new_work_dir(spark, "warehouse"))
    if prior:
        return wh.adopt(
            regions=read_input(spark, tables, "region_dim_prior"),
            sources=read_input(spark, tables, "source_dim_prior"),
            fact=read_input(spark, tables, "trip_cells_prior"),
        )
    return wh.adopt()


def first_runs(uploads: DataFrame) -> DataFrame:
    """One run per batch: its first upload with a usable file, if any has one (earliest trigger,
    ties to the smallest run id)."""
    order = F.struct(header_problem(F.col("header")).isNotNull(), "triggered_at", "run_id", "header")
    first = uploads.groupBy("batch_id").agg(F.min(order).alias("_r"))
    return first.select(F.col("_r.run_id").alias("run_id"), "batch_id", F.col("_r.header").alias("header"))


def later_runs(uploads: DataFrame) -> DataFrame:
    """Every upload run that is not its batch's first: the replays."""
    return uploads.select("run_id", "batch_id", "header").join(first_runs(uploads).select("run_id"), "run_id", "left_anti")


def with_unlisted(lines: DataFrame, uploads: DataFrame) -> DataFrame:
    """The upload runs, and one more run for each batch that has lines but no usable upload."""
    filed = uploads.where(header_problem(F.col("header")).isNull()).select("batch_id")
    unlisted = lines.select("batch_id").distinct().join(filed, "batch_id", "left_anti")
    runs = unlisted.select(
        F.concat(F.lit("unlisted-"), "batch_id").alias("run_id"),
        "batch_id",
        F.lit(None).cast(uploads.schema["triggered_at"].dataType).alias("triggered_at"),
        F.lit(",".join(REQUIRED_COLUMNS)).alias("header"),
    )
    return uploads.select("run_id", "batch_id", "triggered_at", "header").unionByName(runs)


def _inputs(spark: SparkSession, tables: str) -> tuple[DataFrame, DataFrame]:
    return read_input(spark, tables, "trip_lines"), read_input(spark, tables, "trip_uploads")


def _all_inputs(spark: SparkSession, tables: str) -> tuple[DataFrame, DataFrame]:
    """As ``_inputs``, with a run for every batch that has lines."""
    lines, uploads = _inputs(spark, tables)
    return lines, with_unlisted(lines, uploads)


def ingest_raw(spark: SparkSession, tables: str) -> DataFrame:
    """Land every upload run's batch in the raw layer; returns the raw layer."""
    lines, uploads = _all_inputs(spark, tables)
    wh = new_warehouse(spark, tables, prior=False)
    Loader(wh, lines).ingest(uploads)
    return wh.raw()


def dim_regions(spark: SparkSession, tables: str) -> DataFrame:
    """The region dimension after every upload run is loaded onto the prior dimension."""
    lines, uploads = _all_inputs(spark, tables)
    wh = new_warehouse(spark, tables)
    Loader(wh, lines).load(uploads, to_step="dimregions")
    return wh.regions()


def dim_datasources(spark: SparkSession, tables: str) -> DataFrame:
    """The datasource dimension after every upload run is loaded onto the prior one."""
    lines, uploads = _all_inputs(spark, tables)
    wh = new_warehouse(spark, tables)
    Loader(wh, lines).load(uploads, from_step="raw", to_step="dimdatasources")
    return wh.sources()


def fact_trips(spark: SparkSession, tables: str) -> DataFrame:
    """The fact after every upload run is loaded onto the prior fact."""
    lines, uploads = _all_inputs(spark, tables)
    wh = new_warehouse(spark, tables)
    Loader(wh, lines).load(uploads)
    return wh.fact()


def load_log(spark: SparkSession, tables: str) -> DataFrame:
    """The status rows written while loading every upload run."""
    lines, uploads = _inputs(spark, tables)
    wh = new_warehouse(spark, tables)
    Loader(wh, lines).load(uploads)
    return wh.log().select("hashid", "datetime", "step", "state", "comments")


def load_batch(spark: SparkSession, tables: str, batch_id: str | None = None) -> DataFrame:
    """The fact after loading one batch (default: the smallest batch_id uploaded) onto the
    prior tables. A batch without a file raises ``LoadFailed`` and changes nothing."""
    lines, uploads = _inputs(spark, tables)
    if batch_id is None:
        batch_id = uploads.agg(F.min("batch_id")).first()[0]
    wh = new_warehouse(spark, tables)
    Loader(wh, lines).load(first_runs(uploads.where(F.col("batch_id") == batch_id)), strict=True)
    return wh.fact()


def replay_batch_load(spark: SparkSession, tables: str) -> DataFrame:
    """Load every batch once, then run every replayed upload again; the fact is unchanged."""
    lines, uploads = _all_inputs(spark, tables)
    wh = new_warehouse(spark, tables)
    uploads = wh.kept(uploads, "uploads")
    loader = Loader(wh, lines)
    loader.load(first_runs(uploads))
    loader.load(later_runs(uploads))
    return wh.fact()


def rebuild(source: Warehouse, target: Warehouse) -> Warehouse:
    """Recompute both dimensions and the fact from every raw batch of ``source`` into
    ``target``, reading the lines once; ``source``'s tables are left untouched."""
    load = target.cells.stage(hourly_counts(source.raw(), by=["batch_id"]))
    batches = source.raw_lines.newest().select(F.col("part").alias("batch_id"), F.lit(load).alias("load"))
    copies = Copies(batches, [load])
    for kind in KINDS:
        target.add_members(kind, copies)
    target.add_trips(copies)
    return target


def rebuild_from_raw(spark: SparkSession, tables: str) -> DataFrame:
    """The fact recomputed from all raw batches at once, with no prior tables."""
    lines, uploads = _all_inputs(spark, tables)
    wh = new_warehouse(spark, tables, prior=False)
    Loader(wh, lines).ingest(uploads)
    target = Warehouse(spark, new_work_dir(spark, "rebuild"))
    return rebuild(wh, target).fact()


def first_load(spark: SparkSession, tables: str) -> DataFrame:
    """With no curated tables yet, load the smallest batch_id of the lines: its own counts
    become the fact."""
    lines, uploads = _all_inputs(spark, tables)
    first = lines.agg(F.min("batch_id")).first()[0]
    wh = new_warehouse(spark, tables, prior=False)
    runs = uploads.where(F.col("batch_id") == first)
    Loader(wh, lines).load(runs)
    return wh.fact()


def resume_step(log: DataFrame, runs: DataFrame) -> DataFrame:
    """For each run, the first step (in load order) whose latest attempt did not succeed:
    ``(run_id, batch_id, header, from_step)``; runs with every step done are left out."""
    progress = load_progress(log)
    done = progress.where(F.col("state") == SUCCEEDED).groupBy(F.col("hashid").alias("run_id")).agg(
        F.collect_set("step").alias("_done")
    )
    first_open = F.coalesce(
        *[F.when(~F.array_contains(F.coalesce("_done", F.array().cast("array<string>")), s), F.lit(s)) for s in STEPS]
    )
    return (
        runs.select("run_id", "batch_id", "header")
        .join(done, "run_id", "left")
        .select("run_id", "batch_id", "header", first_open.alias("from_step"))
        .where(F.col("from_step").isNotNull())
    )


def resume(loader: Loader, uploads: DataFrame) -> None:
    """Rerun, from its first unfinished step onwards, the latest run with a file of every batch
    whose fact step never succeeded. Partial writes left by a crash are never added twice."""
    pending = pending_batches(uploads, loader.wh.log()).select("batch_id")
    filed = uploads.where(header_problem(F.col("header")).isNull()).join(pending, "batch_id", "left_semi")
    latest = filed.groupBy("batch_id").agg(F.max(F.struct("triggered_at", "run_id", "header")).alias("_r"))
    runs = latest.select("_r.run_id", "batch_id", "_r.header")
    # The plan reads the log that the reruns append to, so fix it before running them.
    todo = resume_step(loader.wh.log(), runs).checkpoint(eager=True)
    for step in STEPS:
        group = todo.where(F.col("from_step") == step)
        if not group.isEmpty():
            loader.load(group, from_step=step)


def load_concurrently(loader: Loader, run_sets: list[DataFrame]) -> None:
    """Run several loads on the same warehouse at the same time, one thread (and one loader)
    each.

    Their raw copies are disjoint; updates of the shared tables and log appends take turns
    within this process."""
    loaders = [Loader(loader.wh, loader.lines, loader.publish, loader.log_sink, loader.dealt) for _ in run_sets]
    with ThreadPoolExecutor(max_workers=len(run_sets)) as pool:
        for future in [pool.submit(one.load, runs) for one, runs in zip(loaders, run_sets)]:
            future.result()


def load_batches_concurrently(spark: SparkSession, tables: str) -> DataFrame:
    """Load the uploaded batches as two concurrent loads, split at the approximate median of
    a hash of the batch id; the fact must equal loading them one after the other."""
    lines, uploads = _inputs(spark, tables)
    runs = first_runs(uploads).withColumn("_h", F.xxhash64("batch_id"))
    median = runs.agg(F.percentile_approx("_h", 0.5)).first()[0]
    wh = new_warehouse(spark, tables)
    loader = Loader(wh, lines)
    if median is None:
        loader.load(runs)
        return wh.fact()
    load_concurrently(loader, [runs.where(F.col("_h") <= median), runs.where(F.col("_h") > median)])
    return wh.fact()


INGEST_RAW_SQL = RAW_LINES_SELECT

REBUILD_FROM_RAW_SQL = f"WITH {NEW_CELLS_CTE} SELECT * FROM new_cells"

FIRST_LOAD_SQL = f"""
WITH {cells_cte('first_cells', 'batch_id = (SELECT min(batch_id) FROM trip_lines)')}
SELECT * FROM first_cells"""

LOAD_BATCH_SQL = f"""
WITH {cells_cte('batch_cells', 'batch_id = (SELECT min(batch_id) FROM trip_uploads)')}
{added_to_prior('batch_cells')}"""
