"""Groups of spelling variants among the words of a corpus, by reduced-alphabet generation.

Two words are near if one inserted, deleted or replaced letter tells them apart. Comparing all words
with each other would be far too much work, and so would be all edits of each word over a full
alphabet. Therefore letters are first hashed to a few symbols. A word's reduced form has few one-edit
neighbours. Of any two near words, one has the other's reduced form among the neighbours generated for
it. The pairs found are then verified on the original words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.llm.storage import saved
from starload.llm.words import Words, blocks, text_bytes

LEAST_LETTERS, LEAST_COUNT = 5, 3
#: Symbols that letters are hashed to.
SYMBOLS = 8
#: Reduced words are numbers to this odd base, modulo 2 ** 64.
BASE = np.uint64(SYMBOLS + 1)


def letters(texts: pa.Array) -> Words:
    """Maximal runs of the letters A-Z, a-z and U+00C0 to U+00FF, with A-Z in lower case."""
    data, offsets = text_bytes(texts)
    data = data + ((data >= 65) & (data <= 90)) * np.uint8(32)
    # those beyond ASCII are the byte C3 and any byte behind it
    high = data == 0xC3
    inside = (data >= 97) & (data <= 122) | high
    inside[1:] |= high[:-1]
    edge = np.diff(np.concatenate([[0], inside.view(np.int8), [0]]))
    begins, ends = edge == 1, edge == -1
    # a text's border also parts two runs
    borders = offsets[1:-1]
    borders = borders[(borders > 0) & (borders < len(data))]
    borders = borders[inside[borders] & inside[borders - 1]] if len(borders) else borders
    begins[borders] = ends[borders] = True
    starts = np.flatnonzero(begins)
    return Words(data, starts, np.flatnonzero(ends), np.searchsorted(starts, offsets))


def word_counts(documents: DataFrame) -> DataFrame:
    """(word, n): how often each run of letters occurs in all texts."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch, "text"):
                found = letters(block["text"])
                _, sample, counts = np.unique(found.hashes(), return_index=True, return_counts=True)
                raw = found.data.tobytes()
                words = [raw[a:b] for a, b in zip(found.starts[sample].tolist(), found.ends[sample].tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays([pa.array(words, pa.binary()).cast(pa.string()), pa.array(counts, pa.int64())], ["word", "n"])

    return documents.select("text").mapInArrow(work, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def reduced(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length, the places of its words and their letters as symbols from 1 to SYMBOLS."""
    codes = [np.frombuffer(x.encode("utf-32-le"), np.uint32) for x in words.to_pylist()]
    lengths = np.array([len(x) for x in codes], np.int64)
    for length in np.unique(lengths):
        at = np.flatnonzero(lengths == length)
        yield at, np.stack([codes[i] for i in at]).astype(np.uint64) % np.uint64(SYMBOLS) + np.uint64(1)


def powers(length: int) -> np.ndarray:
    return np.multiply.accumulate(np.concatenate([[np.uint64(1)], np.full(length, BASE, np.uint64)]))


def neighbourhood(symbols: np.ndarray) -> np.ndarray:
    """One row for each reduced word: the number of the word itself, of every word that a deletion makes
    of it, and of every word in which one symbol is replaced by a larger one. Insertions and smaller
    symbols are left to the other word of a pair. Numbers that a row repeats are 0 but once."""
    rows, length = symbols.shape
    power = powers(length)
    left = np.zeros((rows, length + 1), np.uint64)
    right = np.zeros((rows, length + 1), np.uint64)
    left[:, 1:] = np.cumsum(symbols * power[:-1], axis=1, dtype=np.uint64)
    for i in range(length - 1, -1, -1):
        right[:, i] = symbols[:, i] + BASE * right[:, i + 1]
    own = right[:, :1]
    found = [own, left[:, :-1] + power[:-1] * right[:, 1:]]
    for more in np.arange(1, SYMBOLS, dtype=np.uint64):
        found.append(np.where(symbols + more <= np.uint64(SYMBOLS), own + more * power[:-1], np.uint64(0)))
    found = np.sort(np.concatenate(found, axis=1), axis=1)
    found[:, 1:][found[:, 1:] == found[:, :-1]] = 0
    return found


def keyed(words: DataFrame) -> DataFrame:
    """The words (word, n) with `key`, the number of their reduced form."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = np.zeros(batch.num_rows, np.uint64)
            for at, symbols in reduced(batch["word"]):
                keys[at] = (symbols * powers(symbols.shape[1])[:-1]).sum(axis=1, dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(keys.view(np.int64))], ["word", "n", "key"])

    return words.select("word", "n").mapInArrow(work, "word string, n long, key long")


def near_words(words: DataFrame) -> DataFrame:
    """(word, near, near_n) for every two of the distinct `words` (word, n) that are one edit apart,
    in both directions."""
    vocabulary = saved(keyed(words))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 2000):
                own = batch.slice(start, 2000)
                for at, symbols in reduced(own["word"]):
                    keys = neighbourhood(symbols)
                    row, column = np.nonzero(keys)
                    columns = own.take(pa.array(at[row])).columns
                    yield pa.RecordBatch.from_arrays([*columns, pa.array(keys[row, column].view(np.int64))], ["word", "n", "own", "key"])

    edits = vocabulary.select("word", "n", F.col("key").alias("own")).mapInArrow(work, "word string, n long, own long, key long")
    others = vocabulary.select("key", F.col("word").alias("near"), F.col("n").alias("near_n"))
    found = edits.join(others, "key").where(F.levenshtein("word", "near", 1) == 1)
    # words of one reduced form find each other, all others are found from one side only
    there = F.struct("word", "near", "near_n")
    back = F.struct(F.col("near").alias("word"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    return found.select(F.inline(F.when(F.col("own") == F.col("key"), F.array(there)).otherwise(F.array(there, back))))


def roots(forms: DataFrame) -> DataFrame:
    """(word, root): where following `forms` (word, form) from each word ends. Each round doubles
    the steps taken."""
    found = saved(forms.select("word", F.col("form").alias("root")))
    while True:
        further = found.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = saved(found.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"))
        found = moved.select("word", "root")
        if moved.where("next is not null").isEmpty():
            return found


def variants(documents: DataFrame, least_letters: int = LEAST_LETTERS, least_count: int = LEAST_COUNT) -> DataFrame:
    """The words of all texts with the spelling that each most likely stands for.

    Words are runs of letters, A-Z in lower case, with at least `least_letters` letters and
    `least_count` occurrences, `n`. `n_near` is the number of words one edit away. `form` is the most
    frequent of these (of equal ones the first in code-point order) if it is at least twice as frequent
    as the word, else null; `form_n` is its count. `root` is where following the forms ends, the word
    itself if it has none. Null and empty texts and empty tables have no words. Repeated rows count
    separately.
    """
    words = saved(word_counts(documents).where((F.length("word") >= least_letters) & (F.col("n") >= least_count)))
    best = F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("form"))).alias("best")
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best)
    fits = -F.col("best.n") >= 2 * F.col("n")
    found = saved(
        words.join(near, "word", "left").select(
            "word",
            F.when(fits, F.col("best.form")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
            F.when(fits, -F.col("best.n")).alias("form_n"),
        )
    )
    ends = roots(found.where("form is not null"))
    return found.join(ends, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
