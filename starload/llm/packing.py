"""Training sequences without padding, by power-of-two decomposition.

Each document's tokens are cut into pieces whose lengths are powers of two: as many of the longest
as fit, then the binary digits of the rest. Every piece is a sequence of its own. Sequences of one
length form a bucket, from which equal batches can be drawn, so no sequence crosses documents and
none needs padding.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.llm.tokens import encoder
from starload.llm.words import blocks

SEQUENCE_TOKENS, END_TOKEN = 2048, 1


def pieces(length: int, longest: int) -> list[int]:
    """Powers of two that add up to `length`, largest first, none over `longest`."""
    rest = length % longest
    return [longest] * (length // longest) + [1 << b for b in range(rest.bit_length() - 1, -1, -1) if rest >> b & 1]


def pack(documents: DataFrame, tokenizer: str, longest: int = SEQUENCE_TOKENS, end: int = END_TOKEN) -> DataFrame:
    """Tokenize all texts, each followed by the id `end`, and cut them into sequences.

    `tokenizer` is a file for a WordEncoder that all executors can read, `longest` a power of two. Returns
    per piece doc_id, start, length, tokens, doc_tokens, sequence_id and offset (always 0). The
    length names the bucket. A null or empty text is one piece with the end id. Repeated rows get
    sequences of their own. sequence_id comes from the partition and place of the row, so the input
    should be a table, which gives a retried task the same rows.
    """

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer)
        next_id = TaskContext.get().partitionId() << 40
        for batch in batches:
            for block in blocks(batch, "text"):
                ids, bounds = encode(block["text"])
                tokens = np.insert(ids, bounds[1:], end)
                totals_of = np.diff(bounds) + 1
                cuts = [pieces(int(x), longest) for x in totals_of]
                rows = np.repeat(np.arange(len(cuts)), [len(x) for x in cuts])
                lengths = np.array([x for own in cuts for x in own], np.int64)
                ends = np.cumsum(lengths)
                starts = ends - lengths - (np.cumsum(totals_of) - totals_of)[rows]
                totals = totals_of[rows]
                bounds = pa.array(np.append(0, ends), pa.int32())
                columns = [block["doc_id"].take(pa.array(rows)), pa.array(starts), pa.array(lengths)]
                columns += [pa.ListArray.from_arrays(bounds, pa.array(tokens)), pa.array(totals)]
                columns += [pa.array(np.arange(next_id, next_id + len(rows))), pa.array(np.zeros(len(rows), np.int64))]
                next_id += len(rows)
                yield pa.RecordBatch.from_arrays(columns, names)

    names = ["doc_id", "start", "length", "tokens", "doc_tokens", "sequence_id", "offset"]
    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        work, f"doc_id {kind}, start long, length long, tokens array<int>, doc_tokens long, sequence_id long, offset long"
    )


def checksums(packed: DataFrame) -> DataFrame:
    """The pieces with `ids_crc32`, a checksum of their ids as little-endian 32-bit numbers, in
    place of the tokens."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = [zlib.crc32(x.values.to_numpy().astype("<u4").tobytes()) for x in batch["tokens"]]
            columns = [pa.array(sums, pa.int64()) if x == "tokens" else batch[x] for x in batch.schema.names]
            yield pa.RecordBatch.from_arrays(columns, ["ids_crc32" if x == "tokens" else x for x in batch.schema.names])

    fields = [("ids_crc32", "long") if name == "tokens" else (name, kind) for name, kind in packed.dtypes]
    return packed.mapInArrow(work, ", ".join(f"{name} {kind}" for name, kind in fields))


def word_tokenizer(folder: str | None = None) -> str:
    """The word-level BPE file in a folder of tokenizers, by default TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Every document cut into sequences, each piece with its place and a checksum of its ids."""
    packed = checksums(pack(spark.read.parquet(f"{tables}/documents.parquet"), word_tokenizer()))
    return packed.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", F.col("offset"))
