"""The command line lists every job over a tables folder and writes results."""

from starload.__main__ import jobs, main


def test_jobs_are_found():
    found = jobs()
    for name in ("weekly_avg_trips", "fact_trips", "load_progress", "stream_hourly_counts", "fold_case"):
        assert name in found
    assert "current_star" not in found


def test_writes_a_result(spark, sf001, tmp_path):
    out = str(tmp_path / "weekly")
    main(["weekly_avg_trips", sf001, "--out", out])
    assert spark.read.parquet(out).columns == ["region", "week_start_date", "weekly_avg_trips"]
