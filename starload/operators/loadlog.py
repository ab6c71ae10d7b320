"""The load status log: rows for steps starting, succeeding or failing, and what they say
about each step's latest attempt.

An attempt begins at a ``started`` row and holds the rows of its run and step up to the next
``started`` row. The latest attempt of a step is therefore the rows at or after its latest
``started`` time (or all its rows, when it never logged a start). One window partitioned by
run and step finds that time; the following aggregate reuses the same partitioning, so the
log is shuffled once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starload.schemas import FAILED, STARTED, STEPS, SUCCEEDED

LOG_COLUMNS = ("hashid", "datetime", "comments", "step", "state")


def usable_rows(log: DataFrame) -> DataFrame:
    """Usable status rows: run, step, state and time all present, exact repeats once."""
    cols = [F.col(c) for c in LOG_COLUMNS]
    usable = F.col("hashid").isNotNull() & F.col("step").isNotNull() & F.col("state").isNotNull() & F.col("datetime").isNotNull()
    return log.select(*cols).where(usable).distinct()


def latest_attempts(log: DataFrame) -> DataFrame:
    """The rows of each (hashid, step)'s latest attempt."""
    rows = usable_rows(log)
    w = Window.partitionBy("hashid", "step")
    begin = F.coalesce(F.max(F.when(F.col("state") == STARTED, F.col("datetime"))).over(w), F.min("datetime").over(w))
    return rows.withColumn("_begin", begin).where(F.col("datetime") >= F.col("_begin")).drop("_begin")


def load_progress(log: DataFrame) -> DataFrame:
    """State, start, end and duration of the latest attempt of each step of each run.

    ``state`` is the attempt's last row (an end row wins a tie with a start at the same
    time); ``ended`` its latest succeeded or failed time; ``seconds`` = ended - started.
    ``last_comments`` carries the last row's comments for failure reports.
    """
    is_end = F.col("state").isin(SUCCEEDED, FAILED)
    last = F.max(
        F.struct(
            F.col("datetime").alias("t"),
            is_end.cast("int").alias("end_first"),
            F.col("state").alias("state"),
            F.col("comments").alias("comments"),
        )
    )
    agg = latest_attempts(log).groupBy("hashid", "step").agg(
        last.alias("_last"),
        F.max(F.when(F.col("state") == STARTED, F.col("datetime"))).alias("started"),
        F.max(F.when(is_end, F.col("datetime"))).alias("ended"),
    )
    seconds = F.expr("CAST(CAST(ended - started AS INTERVAL SECOND) AS DECIMAL(18, 6))")
    return agg.select(
        "hashid",
        "step",
        F.col("_last.state").alias("state"),
        "started",
        "ended",
        seconds.cast("double").alias("seconds"),
        F.col("_last.comments").alias("last_comments"),
    )


def step_duration_summary(progress: DataFrame) -> DataFrame:
    """Count, mean, minimum and maximum seconds of the latest successful attempts per step."""
    ok = progress.where((F.col("state") == SUCCEEDED) & F.col("seconds").isNotNull())
    return ok.groupBy("step").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.avg("seconds").alias("avg_seconds"),
        F.min("seconds").alias("min_seconds"),
        F.max("seconds").alias("max_seconds"),
    )


def incomplete_steps(progress: DataFrame) -> DataFrame:
    """Steps whose latest attempt started and never logged an end."""
    return progress.where((F.col("state") == STARTED) & F.col("ended").isNull()).select("hashid", "step", "started")


def failed_steps(progress: DataFrame) -> DataFrame:
    """Steps whose latest attempt failed, with the failure's time and comments."""
    return progress.where(F.col("state") == FAILED).select(
        "hashid", "step", "ended", F.col("last_comments").alias("comments")
    )


def pending_batches(uploads: DataFrame, log: DataFrame, done_step: str = "facttrips") -> DataFrame:
    """Batches none of whose runs logged ``done_step`` succeeded: runs, the last run (latest
    trigger, ties to the greatest run id) and that run's latest logged step and state."""
    steps = log.where(F.col("step").isNotNull() & F.col("state").isNotNull())
    done_runs = steps.where((F.col("step") == done_step) & (F.col("state") == SUCCEEDED)).select(
        F.col("hashid").alias("run_id")
    )
    done = uploads.join(done_runs, "run_id", "left_semi").select("batch_id")
    per_batch = uploads.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("runs"),
        F.max(F.struct("triggered_at", "run_id")).getField("run_id").alias("last_run_id"),
    )
    pending = per_batch.join(done, "batch_id", "left_anti")
    last_row = steps.groupBy(F.col("hashid").alias("last_run_id")).agg(
        F.max_by(F.struct("step", "state"), "datetime").alias("_row")
    )
    return pending.join(last_row, "last_run_id", "left").select(
        "batch_id",
        "runs",
        "last_run_id",
        F.col("_row.step").alias("last_step"),
        F.col("_row.state").alias("last_state"),
    )


def replayed_batches(uploads: DataFrame) -> DataFrame:
    """Batches with more than one upload row, with the first and last trigger times."""
    return (
        uploads.groupBy("batch_id")
        .agg(
            F.count(F.lit(1)).alias("runs"),
            F.min("triggered_at").alias("first_triggered"),
            F.max("triggered_at").alias("last_triggered"),
        )
        .where(F.col("runs") > 1)
    )


#: Texts by which old status rows tell a step's start or success.
OLD_TEXTS = {
    "Running Raw Layer": ("raw", "started"),
    "Running Dim Layer - DIMREGIONS": ("dimregions", "started"),
    "Running Dim Layer - DIMDATASOURCES": ("dimdatasources", "started"),
    "Running Fact Layer": ("facttrips", "started"),
    "RAW Layer runs successfully!": ("raw", "succeeded"),
    "Dimregions Layer runs successfully!": ("dimregions", "succeeded"),
    "Dimdatasources Layer runs successfully!": ("dimdatasources", "succeeded"),
    "Facttrips Layer runs successfully!": ("facttrips", "succeeded"),
    "Fact Layer runs successfully!": ("facttrips", "succeeded"),
}
#: How the text of an old failure of the raw step begins.
OLD_FAILURE = "Error when trying to "


def upgrade_status_rows(log: DataFrame) -> DataFrame:
    """The log with step and state of old rows, which have neither, read out of their comments.

    A comment that names both, such as ``raw failed: no file``, or one of the texts above counts. Rows
    with other comments, and all rows with a step or state, stay as they are, so upgrading again
    changes nothing.
    """
    text = F.col("comments")
    named = rf"(?s)^({'|'.join(STEPS)}) ({STARTED}|{SUCCEEDED}|{FAILED})(?::.*)?\z"
    known = F.create_map(*[F.lit(x) for old, (step, state) in OLD_TEXTS.items() for x in (old, f"{step} {state}")])
    found = (
        F.when(text.rlike(named), F.concat_ws(" ", F.regexp_extract(text, named, 1), F.regexp_extract(text, named, 2)))
        .when(text.startswith(OLD_FAILURE), F.lit(f"raw {FAILED}"))
        .otherwise(known[text])
    )
    old = F.col("step").isNull() & F.col("state").isNull()
    parts = F.split(F.when(old, found), " ")
    return log.withColumns({"step": F.coalesce("step", parts[0]), "state": F.coalesce("state", parts[1])})
