"""Byte pair encoding by a priority queue of merges, and decoding by vocabulary strings.

A word begins as one symbol per character, in a doubly linked list. Every two neighbours that the
tokenizer file knows a merge for wait in a queue, best rank first. A merge joins them and queues
the pairs that it creates. Queued pairs whose symbols have changed since are skipped when their turn
comes, so a word of n characters takes about n log n steps, however long it is.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import re
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.llm.packing import word_tokenizer
from starload.llm.tokens import WordEncoder
from starload.llm.words import blocks

#: Ids decoded at once; a longer text is decoded alone.
DECODED_IDS = 2_000_000
Merges = dict[tuple[int, int], tuple[int, int]]


def merged(symbols: list[int], merges: Merges) -> list[int]:
    """The symbols after all merges; `merges` gives the rank and the new symbol of a pair. The
    lowest rank goes first, among equal ones the leftmost pair."""
    end = len(symbols)
    tokens: list[int | None] = list(symbols)
    after, before = list(range(1, end + 1)), list(range(-1, end - 1))
    queue = []

    def offer(left: int, right: int) -> None:
        if left >= 0 and right < end and (found := merges.get((tokens[left], tokens[right]))):
            heapq.heappush(queue, (found[0], left, found[1]))

    for i in range(end - 1):
        offer(i, i + 1)
    while queue:
        _, at, token = heapq.heappop(queue)
        right = after[at]
        if tokens[at] is None or right == end or merges.get((tokens[at], tokens[right]), (0, -1))[1] != token:
            continue
        tokens[at], tokens[right] = token, None
        after[at] = after[right]
        if after[at] < end:
            before[after[at]] = at
        offer(before[at], at)
        offer(at, after[at])
    return [x for x in tokens if x is not None]


class PairEncoder(WordEncoder):
    """A word encoder that applies the merges of its tokenizer file itself."""

    def __init__(self, path: str):
        super().__init__(path)
        model = json.loads(Path(path).read_text(encoding="utf-8"))["model"]
        self.ids_of, self.end = model["vocab"], model["end_of_word_suffix"] or ""
        pairs = [x.split(" ") if isinstance(x, str) else x for x in model["merges"]]
        self.merges = {(self.ids_of[a], self.ids_of[b]): (rank, self.ids_of[a + b]) for rank, (a, b) in enumerate(pairs)}
        self.marks = {x.content: i for i, x in self.tokenizer.get_added_tokens_decoder().items()}
        self.mark = re.compile("(" + "|".join(map(re.escape, self.marks)) + ")") if self.marks else None
        size = self.tokenizer.get_vocab_size()
        self.strings = pa.array([self.tokenizer.id_to_token(i) for i in range(size)], pa.string())

    def pieces(self, word: str) -> list[str]:
        """The stretches of a word that merges stay within, one character per byte."""
        if word.isascii() and word.isalpha():
            return [word.lower()]
        plain = self.tokenizer.normalizer.normalize_str(word)
        return [piece for piece, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(plain)]

    def word_ids(self, word: str) -> list[int]:
        found = []
        for part in self.mark.split(word) if self.mark and "<" in word else [word]:
            if part in self.marks:
                found.append(self.marks[part])
            elif part:
                for piece in self.pieces(part):
                    symbols = [self.ids_of[x] for x in piece[:-1]] + [self.ids_of[piece[-1] + self.end]]
                    found += merged(symbols, self.merges)
        return found

    def encoded(self, words: list[str]) -> list[np.ndarray]:
        return [np.array(self.word_ids(word), np.int32) for word in words]


ENCODERS: dict[str, PairEncoder] = {}


def encoder(path: str) -> PairEncoder:
    """This Python worker's encoder for a tokenizer file, kept from task to task."""
    if path not in ENCODERS:
        ENCODERS[path] = PairEncoder(path)
    return ENCODERS[path]


def encode(documents: DataFrame, tokenizer: str) -> DataFrame:
    """(doc_id, ids, ids_sha256): the token ids of each whole text, and a checksum of them as
    little-endian 32-bit numbers.

    `tokenizer` is a file for a WordEncoder that all executors can read. Null and empty texts have no
    ids. Every row has its own result, repeated rows equal ones. An empty table gives an empty result.
    """

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch, "text"):
                ids, bounds = encoder(tokenizer)(block["text"])
                stored = ids.astype("<u4").tobytes()
                sums = [hashlib.sha256(stored[4 * a : 4 * b]).hexdigest() for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)]
                lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids))
                yield pa.RecordBatch.from_arrays([block["doc_id"], lists, pa.array(sums, pa.string())], ["doc_id", "ids", "ids_sha256"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(work, f"doc_id {kind}, ids array<int>, ids_sha256 string")


def runs(batch: pa.RecordBatch, column: str) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose lists hold at most DECODED_IDS items, or one row."""
    offsets, start = batch[column].offsets.to_numpy(), 0
    while start < batch.num_rows:
        end = max(int(np.searchsorted(offsets, offsets[start] + DECODED_IDS, side="right")) - 1, start + 1)
        yield batch.slice(start, end - start)
        start = end


def decode(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """The rows with `text`, the vocabulary strings of their `ids` in order, a space between two.
    No ids give an empty text, null ids null."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        strings = encoder(tokenizer).strings
        for batch in batches:
            for part in runs(batch, "ids"):
                own = part["ids"]
                bounds = pa.array(own.offsets.to_numpy() - own.offsets[0].as_py(), pa.int32())
                text = pc.binary_join(pa.ListArray.from_arrays(bounds, strings.take(own.flatten())), " ")
                text = pc.if_else(own.is_null(), None, text)
                yield pa.RecordBatch.from_arrays([*part.columns, text], [*part.schema.names, "text"])

    schema = encoded.select("*", F.lit("").alias("text")).schema
    return encoded.mapInArrow(work, schema)


def decoded_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's number of tokens, with digests of its ids and of the text that they decode to."""
    tokenizer = word_tokenizer()
    found = decode(encode(spark.read.parquet(f"{tables}/documents.parquet"), tokenizer), tokenizer)
    return found.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids_sha256", F.sha2("text", 256).alias("decoded_sha256"))
