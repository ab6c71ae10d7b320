"""Landed comma-separated trip files.

Spark binds a CSV schema to columns by position and takes the header of one file for all
files of a read, so files whose headers differ must not be read together. Files are
therefore read in groups sharing one header (there are only a few layouts), each group with
the schema its header names, and the groups are united by column name. ``enforceSchema`` is
off, so a file whose header does not match its group's raises instead of mislabelling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starload.schemas import TRIP_LINE_COLUMNS

CSV_OPTIONS = {
    "header": "true",
    "enforceSchema": "false",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "mode": "FAILFAST",
}

BATCH_IN_PATH = r"batch_id=([^/]+)/"


def read_csv(spark: SparkSession, paths: list[str], header: str) -> DataFrame:
    """Files sharing one ``header`` (comma-separated names), every field as text, with the
    ``batch_id`` taken from each file's ``batch_id=<id>/`` folder."""
    schema = T.StructType([T.StructField(n, T.StringType()) for n in header.split(",")])
    df = spark.read.options(**CSV_OPTIONS).schema(schema).csv(paths)
    return df.withColumn("batch_id", F.regexp_extract(F.col("_metadata.file_path"), BATCH_IN_PATH, 1))


def as_trip_lines(spark: SparkSession, parts: list[DataFrame]) -> DataFrame:
    """Lines of several layouts united by column name; columns that all of them lack are null."""
    if not parts:
        return spark.createDataFrame([], T.StructType([T.StructField(c, T.StringType()) for c in TRIP_LINE_COLUMNS]))
    united = parts[0]
    for p in parts[1:]:
        united = united.unionByName(p, allowMissingColumns=True)
    present = set(united.columns)
    return united.select(
        *[(F.col(c) if c in present else F.lit(None).cast("string")).alias(c) for c in TRIP_LINE_COLUMNS]
    )


def read_landed_csv(spark: SparkSession, manifest: DataFrame) -> DataFrame:
    """All landed files listed in ``manifest`` (``header``, ``file_path``), united by column
    name into the trip line layout; columns a layout lacks come back null.

    Only the distinct layouts and their paths reach the driver, never any line.
    """
    layouts = (
        manifest.where(F.col("header").isNotNull())
        .groupBy("header")
        .agg(F.sort_array(F.collect_set("file_path")).alias("paths"))
        .collect()
    )
    return as_trip_lines(spark, [read_csv(spark, list(row["paths"]), row["header"]) for row in layouts])


def write_landed_csv(df: DataFrame, root: str, header: str) -> None:
    """Write lines as CSV with ``header``'s column order, one file per ``batch_id=<id>/``
    folder; fields holding a comma, quote or line break are quoted, nulls are empty."""
    names = header.split(",")
    cols = [(F.col(n) if n in df.columns else F.lit(None).cast("string")).alias(n) for n in names]
    out = df.select(*cols, "batch_id").repartition("batch_id")
    out.write.mode("append").partitionBy("batch_id").options(
        header="true",
        quote='"',
        escape='"',
        encoding="UTF-8",
        emptyValue='""',
        nullValue="",
        ignoreLeadingWhiteSpace="false",
        ignoreTrailingWhiteSpace="false",
    ).csv(root)
