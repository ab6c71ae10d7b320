"""Landed CSV files with differing layouts, read by header. The file contents are made up
for the test."""

import os

from pyspark.sql import functions as F

from starload.plans.loads import typed_lines
from starload.sources.csv import read_landed_csv, write_landed_csv
from starload.schemas import TRIP_LINE_COLUMNS

FILES = {
    "b1": (
        "region,start_point,end_point,datetime,datasource",
        'Oslo,POINT (1 2),POINT (3 4),2024-01-01 10:00:00,fleet_gps\n'
        '007,"POINT (1, 2)",,2024-01-01 11:00:00,cheap_mobile\n'
        ' Oslo,,,oops,""\n',
    ),
    "b2": (
        "datasource,datetime,region,start_point,end_point,notes",
        'taxi_meter,2024-01-02 10:00:00,Lima,,,"two\nlines, with ""quotes"""\n'
        'taxi_meter,2024-01-02 10:00:00,Lima,,,"two\nlines, with ""quotes"""\n',
    ),
    "b3": ("region,start_point,end_point,datetime,datasource", ""),
}


def land(tmp_path):
    rows = []
    for batch, (header, body) in FILES.items():
        folder = tmp_path / f"batch_id={batch}"
        os.makedirs(folder)
        (folder / "trips.csv").write_text(header + "\n" + body, encoding="utf-8")
        rows.append((batch, header, str(folder)))
    return rows


def test_read_by_header(spark, tmp_path):
    manifest = spark.createDataFrame(land(tmp_path), "batch_id string, header string, file_path string")
    lines = read_landed_csv(spark, manifest)
    assert lines.columns == list(TRIP_LINE_COLUMNS)
    got = sorted((tuple(r) for r in lines.collect()), key=str)
    assert len(got) == 5
    typed = typed_lines(lines)
    by_region = {r.region: r for r in typed.collect()}
    assert by_region["007"].start_point == "POINT (1, 2)" and by_region["007"].end_point is None
    assert by_region[" Oslo"].datetime is None and by_region[" Oslo"].datasource is None
    lima = typed.where(F.col("region") == "Lima").collect()
    assert len(lima) == 2 and lima[0].notes == 'two\nlines, with "quotes"' and lima[0].batch_id == "b2"
    assert typed.where(F.col("batch_id") == "b1").where(F.col("notes").isNotNull()).count() == 0


def test_write_then_read_round_trip(spark, tmp_path):
    manifest = spark.createDataFrame(land(tmp_path), "batch_id string, header string, file_path string")
    lines = read_landed_csv(spark, manifest)
    out = str(tmp_path / "again")
    for batch, (header, _) in FILES.items():
        write_landed_csv(lines.where(F.col("batch_id") == batch), out, header)
    written = [
        (b, h, f"{out}/batch_id={b}") for b, (h, body) in FILES.items() if body
    ]
    again = read_landed_csv(spark, spark.createDataFrame(written, "batch_id string, header string, file_path string"))
    assert _typed_rows(again) == _typed_rows(lines)


def _typed_rows(df):
    return sorted((tuple(r) for r in typed_lines(df).collect()), key=str)
