"""Streams stopped and restarted on the same checkpoint, with new files landing in between,
end where one pass over everything ends."""

import os

from pyspark.sql import functions as F

from starload.operators import loadlog
from starload.operators.star import fact_counts, first_batch_members
from starload.plans.loads import Loader, new_warehouse
from starload.plans import star
from starload.sources.tables import read_input
from starload.streaming import batches, hourly, members, progress
from tests.compare import rows_of


def _land_in_parts(df, folder, column):
    """Write ``df`` as one Parquet folder per value of ``column``, in ascending order."""
    values = [r[0] for r in df.select(column).distinct().orderBy(column).collect()]
    paths = []
    for i, v in enumerate(values):
        path = os.path.join(folder, f"part-{i:03d}")
        df.where(F.col(column) == v).coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _sorted(df):
    return sorted(rows_of(df), key=str)


def _stream_twice(tmp_path, df, column, start, compact=None):
    """Land the first half of the parts, run the stream (then ``compact``), land the rest,
    run it again."""
    staged = str(tmp_path / "staged")
    source = tmp_path / "source"
    os.makedirs(source)
    parts = _land_in_parts(df, staged, column)
    half = len(parts) // 2
    for i, p in enumerate(parts):
        if i == half:
            start().awaitTermination()
            if compact is not None:
                compact()
        for name in os.listdir(p):
            if name.endswith(".parquet"):
                os.link(os.path.join(p, name), source / f"{i:03d}-{name}")
    start().awaitTermination()
    return str(source)


def test_hourly_counts_resume(spark, odd, tmp_path):
    lines = read_input(spark, odd, "trip_lines")
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    source = str(tmp_path / "source")
    _stream_twice(
        tmp_path,
        lines,
        "batch_id",
        lambda: hourly.start_hourly_counts(spark, source, out, ckpt, max_files=1),
        compact=lambda: hourly.counts_table(spark, out).compact(),
    )
    assert _sorted(hourly.hourly_counts(spark, out)) == _sorted(fact_counts(lines))


def test_dimension_members_resume(spark, odd, tmp_path):
    lines = read_input(spark, odd, "trip_lines")
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    source = str(tmp_path / "source")
    _stream_twice(
        tmp_path,
        lines,
        "batch_id",
        lambda: members.start_dimension_members(spark, source, out, ckpt, max_files=1),
        compact=lambda: members.members_table(spark, out).compact(),
    )
    expected = first_batch_members(lines, "region", "cdregion").select("cdregion", "region")
    assert _sorted(members.dimension_members(spark, out)) == _sorted(expected)


def test_load_progress_resume(spark, odd, tmp_path):
    log = read_input(spark, odd, "load_status").withColumn("_part", F.substring("hashid", 1, 1))
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    source = str(tmp_path / "source")
    _stream_twice(
        tmp_path,
        log,
        "_part",
        lambda: progress.start_load_progress(spark, source, out, ckpt, max_files=1),
        compact=lambda: (progress.rows_table(spark, out).compact(), progress.progress_table(spark, out).compact()),
    )
    expected = loadlog.load_progress(read_input(spark, odd, "load_status")).drop("last_comments")
    assert _sorted(progress.load_progress(spark, out)) == _sorted(expected)


def test_new_batch_loads_resume_without_reloading(spark, sf001, tmp_path):
    uploads = read_input(spark, sf001, "trip_uploads")
    wh = new_warehouse(spark, sf001)
    loader = Loader(wh, read_input(spark, sf001, "trip_lines"))
    ckpt = str(tmp_path / "ckpt")
    source = str(tmp_path / "source")
    _stream_twice(tmp_path, uploads, "run_id", lambda: batches.start_new_batch_loads(loader, source, ckpt, max_files=1))
    assert _sorted(wh.fact()) == _sorted(star.fact_from_tables(spark, sf001))
    runs_started = wh.log().where((F.col("step") == "raw") & (F.col("state") == "started")).count()
    assert runs_started == uploads.select("batch_id").distinct().count()
    batches.start_new_batch_loads(loader, source, ckpt, max_files=1).awaitTermination()
    assert wh.log().where((F.col("step") == "raw") & (F.col("state") == "started")).count() == runs_started
