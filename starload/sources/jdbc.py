"""Publishing tables to an external SQL database over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def publish(df: DataFrame, url: str, table: str, properties: dict[str, str], mode: str = "overwrite") -> None:
    """Write ``df`` to ``table``.

    ``overwrite`` empties the existing table (``truncate``) instead of dropping and
    recreating it, so its declared column types and layout survive; ``append`` adds rows and
    leaves existing ones alone. Spark writes from every partition in parallel, one
    connection per task.
    """
    writer = df.write.mode(mode)
    if mode == "overwrite":
        writer = writer.option("truncate", "true")
    writer.jdbc(url, table, properties=properties)


def read_published(spark: SparkSession, url: str, table: str, properties: dict[str, str]) -> DataFrame:
    """The external table, timestamps read back without a zone."""
    return spark.read.option("preferTimestampNTZ", "true").jdbc(url, table, properties=properties)
