"""From raw documents to training sequences: clean, filter, remove copies, pack.

Each stage takes the documents that the one before it kept, as a table, and works on all of them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.llm.near_duplicates import near_duplicates
from starload.llm.packing import pack, word_tokenizer
from starload.llm.quality_rules import apply_rules
from starload.llm.repeated_passages import remove_repeats
from starload.llm.rows import columns
from starload.llm.storage import saved
from starload.llm.toxicity import toxicity


def with_text(found: DataFrame, documents: DataFrame) -> DataFrame:
    """The columns of `documents` in their order, with the text from an operator's result. The
    character count follows the text where there is one."""

    def column(name: str):
        if name == "text":
            return F.col("text")
        own = F.col("document").getField(name)
        return F.length("text").cast(documents.schema[name].dataType).alias(name) if name == "n_chars" else own.alias(name)

    return found.select(*(column(x) for x in documents.columns))


def clean(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop failing lines, and documents that the quality rules reject, null and empty texts among
    them. Repeated rows are judged alike."""
    return with_text(apply_rules(docs).where("kept"), docs)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that score as toxic. Null and empty texts are scored like any other, and
    repeated rows alike."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return with_text(toxicity(docs, labels).where("score < 0.5"), docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of near duplicates, and every row without words. Rows are told
    apart by id and text, as sources may number their documents alike or not at all."""
    row = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "mark")
    first = near_duplicates(docs).where("group is not null").groupBy("group").agg(F.min(row).alias("row"))
    first = first.select(F.col("group").alias("kept_group"), F.col("row.doc_id").alias("kept_id"), F.col("row.mark").alias("kept_mark"))
    rows = docs.select(columns(docs).alias("document"))
    same = F.col("document.doc_id").eqNullSafe(F.col("kept_id")) & (F.xxhash64("document.text") == F.col("kept_mark"))
    kept = rows.join(first, same).dropDuplicates(["kept_group"]).select("document.*")
    wordless = ~F.coalesce(F.col("document.text").rlike(r"[^\x20\x09-\x0D]"), F.lit(False))
    return kept.union(rows.where(wordless).select("document.*"))


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take passages that repeat out of the texts. Null and empty texts stay as they are; of repeated
    rows all copies of a passage go."""
    return with_text(remove_repeats(docs), docs)


def sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut the texts into training sequences. Null and empty texts give one sequence with the end id
    alone; repeated rows have sequences of their own."""
    return pack(docs, word_tokenizer())


STAGES = [
    ("quality_rules", clean),
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeats),
    ("packing", sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table, each reading what the one before it wrote."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return reduce(lambda docs, stage: saved(stage[1](spark, docs, sf_dir)), STAGES, documents)
