"""Jobs over the load status log and the upload list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.operators import loadlog
from starload.schemas import LOAD_LOG
from starload.sources.tables import read_input


def load_progress(spark: SparkSession, tables: str) -> DataFrame:
    """State and duration of the latest attempt of each step of each run."""
    progress = loadlog.load_progress(read_input(spark, tables, "load_status"))
    return progress.drop("last_comments")


def step_duration_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Typical and worst duration of each step over the latest successful attempts."""
    return loadlog.step_duration_summary(loadlog.load_progress(read_input(spark, tables, "load_status")))


def incomplete_runs(spark: SparkSession, tables: str) -> DataFrame:
    """Steps that started but never logged an end."""
    return loadlog.incomplete_steps(loadlog.load_progress(read_input(spark, tables, "load_status")))


def failed_steps(spark: SparkSession, tables: str) -> DataFrame:
    """Steps whose latest attempt failed, with time and error text."""
    return loadlog.failed_steps(loadlog.load_progress(read_input(spark, tables, "load_status")))


def pending_batches(spark: SparkSession, tables: str) -> DataFrame:
    """Landed batches whose fact step never succeeded."""
    return loadlog.pending_batches(read_input(spark, tables, "trip_uploads"), read_input(spark, tables, "load_status"))


def replayed_batches(spark: SparkSession, tables: str) -> DataFrame:
    """Batches uploaded or run more than once."""
    return loadlog.replayed_batches(read_input(spark, tables, "trip_uploads"))


_PROGRESS_CTES = """
rows AS (
  SELECT DISTINCT hashid, datetime, comments, step, state FROM load_status
  WHERE hashid IS NOT NULL AND step IS NOT NULL AND state IS NOT NULL AND datetime IS NOT NULL),
bounds AS (
  SELECT hashid, step, coalesce(max(datetime) FILTER (WHERE state = 'started'), min(datetime)) AS b
  FROM rows GROUP BY ALL),
att AS (SELECT r.* FROM rows r JOIN bounds USING (hashid, step) WHERE r.datetime >= bounds.b),
progress AS (
  SELECT hashid, step,
         arg_max(state, (datetime, CASE WHEN state IN ('succeeded', 'failed') THEN 1 ELSE 0 END, state, comments)) AS state,
         arg_max(comments, (datetime, CASE WHEN state IN ('succeeded', 'failed') THEN 1 ELSE 0 END, state, comments)) AS last_comments,
         max(datetime) FILTER (WHERE state = 'started') AS started,
         max(datetime) FILTER (WHERE state IN ('succeeded', 'failed')) AS ended
  FROM att GROUP BY ALL)"""

LOAD_PROGRESS_SQL = f"""
WITH {_PROGRESS_CTES}
SELECT hashid, step, state, started, ended,
       CAST(epoch_us(ended) - epoch_us(started) AS DOUBLE) / 1e6 AS seconds
FROM progress"""

STEP_DURATION_SUMMARY_SQL = f"""
WITH p AS ({LOAD_PROGRESS_SQL})
SELECT step, count(*) AS attempts, avg(seconds) AS avg_seconds, min(seconds) AS min_seconds, max(seconds) AS max_seconds
FROM p WHERE state = 'succeeded' AND seconds IS NOT NULL GROUP BY step"""

INCOMPLETE_RUNS_SQL = f"""
WITH {_PROGRESS_CTES}
SELECT hashid, step, started FROM progress WHERE state = 'started' AND ended IS NULL"""

FAILED_STEPS_SQL = f"""
WITH {_PROGRESS_CTES}
SELECT hashid, step, ended, last_comments AS comments FROM progress WHERE state = 'failed'"""

PENDING_BATCHES_SQL = """
WITH steps AS (SELECT * FROM load_status WHERE step IS NOT NULL AND state IS NOT NULL),
done AS (
  SELECT DISTINCT u.batch_id FROM trip_uploads u JOIN steps s
    ON s.hashid = u.run_id AND s.step = 'facttrips' AND s.state = 'succeeded'),
per_batch AS (
  SELECT batch_id, count(*) AS runs, arg_max(run_id, (triggered_at, run_id)) AS last_run_id
  FROM trip_uploads GROUP BY batch_id),
last_row AS (SELECT hashid, arg_max(step, datetime) AS last_step, arg_max(state, datetime) AS last_state FROM steps GROUP BY hashid)
SELECT p.batch_id, p.runs, p.last_run_id, l.last_step, l.last_state
FROM per_batch p LEFT JOIN last_row l ON l.hashid = p.last_run_id
WHERE p.batch_id NOT IN (SELECT batch_id FROM done)"""

REPLAYED_BATCHES_SQL = """
SELECT batch_id, count(*) AS runs, min(triggered_at) AS first_triggered, max(triggered_at) AS last_triggered
FROM trip_uploads GROUP BY batch_id HAVING count(*) > 1"""


def load_throughput_by_step(spark: SparkSession, tables: str) -> DataFrame:
    """Lines per second of each succeeded step of each run; null where a step took no time."""
    steps = load_progress(spark, tables).where("state = 'succeeded' AND seconds IS NOT NULL")
    runs = read_input(spark, tables, "trip_uploads").select(F.col("run_id").alias("hashid"), "batch_id").distinct()
    lines = read_input(spark, tables, "trip_lines").groupBy("batch_id").agg(F.count("*").alias("lines"))
    found = steps.join(runs, "hashid").join(lines, "batch_id", "left").withColumn("lines", F.coalesce("lines", F.lit(0)))
    rate = F.when(F.col("seconds") != 0, F.col("lines") / F.col("seconds"))
    return found.select("hashid", "step", "batch_id", "lines", "seconds", rate.alias("lines_per_second"))


def upgrade_old_status_rows(spark: SparkSession, tables: str) -> DataFrame:
    """The status log with step and state filled in for old rows, so that monitoring sees those runs."""
    return loadlog.upgrade_status_rows(read_input(spark, tables, "load_status")).select(*LOAD_LOG.fieldNames())


_OLD_TEXT_ROWS = ", ".join(f"('{text}', '{step}', '{state}')" for text, (step, state) in loadlog.OLD_TEXTS.items())

UPGRADE_OLD_STATUS_ROWS_SQL = f"""
WITH known(text, s, t) AS (VALUES {_OLD_TEXT_ROWS}),
named AS (SELECT s, t FROM (VALUES ('raw'), ('dimregions'), ('dimdatasources'), ('facttrips')) a(s), (VALUES ('started'), ('succeeded'), ('failed')) b(t))
SELECT hashid, datetime, comments, coalesce(step, known.s, named.s, CASE WHEN old AND starts_with(comments, '{loadlog.OLD_FAILURE}') THEN 'raw' END) AS step,
       coalesce(state, known.t, named.t, CASE WHEN old AND starts_with(comments, '{loadlog.OLD_FAILURE}') THEN 'failed' END) AS state
FROM (SELECT *, step IS NULL AND state IS NULL AS old FROM load_status)
LEFT JOIN known ON old AND comments = known.text
LEFT JOIN named ON old AND (comments = named.s || ' ' || named.t OR starts_with(comments, named.s || ' ' || named.t || ':'))"""
