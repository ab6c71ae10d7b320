"""Files loaded one after the other into a stored warehouse. Their contents are made up for the test."""

import datetime

import pytest

from starload.__main__ import main
from starload.plans import files, reports
from starload.plans.loads import LoadFailed
from starload.sources.warehouse import Warehouse

HEADER = "region,start_point,end_point,datetime,datasource\n"


def trips(region: str, *hours: int) -> str:
    return HEADER + "".join(f"{region},,,2024-01-03 {hour:02}:30:00,taxi_meter\n" for hour in hours)


def weekly(spark, root):
    return [tuple(r) for r in reports.weekly_avg_trips(spark, Warehouse(spark, root)).collect()]


def test_two_loads_then_a_corrected_file(spark, tmp_path):
    root, monday = str(tmp_path / "warehouse"), datetime.date(2024, 1, 1)
    first, second = tmp_path / "a.csv", tmp_path / "b.csv"
    first.write_text(trips("Oslo", 8, 8, 8, 9), encoding="utf-8")
    second.write_text(trips("Lima", 10), encoding="utf-8")
    main(["load_files", root, str(first)])
    assert weekly(spark, root) == [("Oslo", monday, 2.0)]
    main(["load_files", root, str(second)])
    assert weekly(spark, root) == [("Lima", monday, 1.0), ("Oslo", monday, 2.0)]

    first.write_text(trips("Oslo", 8), encoding="utf-8")
    main(["load_files", root, str(first)])
    assert weekly(spark, root) == [("Lima", monday, 1.0), ("Oslo", monday, 1.0)]

    with pytest.raises(LoadFailed):
        main(["load_files", root, str(tmp_path / "missing.csv")])
    assert weekly(spark, root) == [("Lima", monday, 1.0), ("Oslo", monday, 1.0)]

    out = str(tmp_path / "report")
    main(["top_locations", root, "--stored", "--out", out])
    assert sorted(tuple(r) for r in spark.read.parquet(out).collect()) == [("Lima", 1), ("Oslo", 1)]


def test_many_files_are_read_in_one_scan_for_each_header(spark, tmp_path, monkeypatch):
    root, scans = str(tmp_path / "warehouse"), []
    paths = [tmp_path / f"trips {i}+é%20.csv" for i in range(6)] + [tmp_path / "other.csv"]
    for i, path in enumerate(paths[:-1]):
        path.write_text(trips("Oslo", *range(i + 1)), encoding="utf-8")
    paths[-1].write_text("datetime,datasource,region\n2024-01-03 08:30:00,taxi_meter,Lima\n", encoding="utf-8")
    monkeypatch.setattr(files, "read_csv", lambda *args, read=files.read_csv: scans.append(args) or read(*args))
    files.load_files(spark, root, [str(x) for x in paths])
    assert len(scans) == 2
    stored = {x.batch_id: x["count"] for x in Warehouse(spark, root).raw().groupBy("batch_id").count().collect()}
    assert stored == {x.stem: i + 1 for i, x in enumerate(paths[:-1])} | {"other": 1}
