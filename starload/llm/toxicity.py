"""Toxicity scores by logistic regression over hashed words, word pairs and skip pairs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.llm.linear import drawn, scored, train

#: Labelled rows from which the model learns at most.
TRAINING_ROWS = 20_000


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept from training, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(True))


def toxicity(documents: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> DataFrame:
    """Score every whole text of `documents` from 0 to 1, higher for likelier toxic.

    Learns from the texts of `labels` (doc_id, toxic), except held-out ones; rows without a label,
    id or text teach nothing. Null and empty texts get the score of a text without words. Returns
    `document` (a struct of the row's columns but the text), `text` and `score`. Without any
    labelled rows, every score is 0.5.
    """
    known = labels.select("doc_id", F.col("toxic").alias("target")).where("target is not null").where(~held_out())
    known = known.groupBy("doc_id").agg(F.max("target").alias("target"))
    examples = documents.select("doc_id", "text").where("text is not null").join(known, "doc_id")
    return scored(documents, train(drawn(examples, rows)))


def toxicity_of_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The toxicity score of every document, and whether its label was kept from training."""
    documents, labels = (spark.read.parquet(f"{tables}/{x}.parquet") for x in ("documents", "labels"))
    found = toxicity(documents, labels).select("document.doc_id", "score")
    return found.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
