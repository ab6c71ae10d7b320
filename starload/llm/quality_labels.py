"""Document quality without labels: heuristic labellers, weighed against each other, teach a scorer.

Every labeller votes good, bad or nothing on a document. Expectation-maximisation estimates from
their agreement alone how often each is right, and with that the probability that a document is
good. These posterior labels train a hashed linear scorer, which then scores every document.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.llm.linear import drawn, features, scored, train
from starload.llm.quality_rules import measures
from starload.llm.words import PUNCTUATION, Words, blocks, mix, text_bytes

#: Texts that train the scorer, at most.
TRAINING_ROWS = 20_000
#: (bad below, good from, good up to, bad above) for each measured share; a vote is withheld between.
LABELLERS = {
    "words": (20, 40, np.inf, np.inf),
    "symbols_per_word": (-1, 0, 0.1, 0.4),
    "repeated_share": (-1, 0, 0.1, 0.3),
    "letters_per_word": (2, 3, 12, 20),
    "marks_per_word": (-1, 0, 0.35, 0.7),
    "capitals_share": (-1, 0, 0.2, 0.5),
    "echoed_share": (-1, 0, 0.05, 0.2),
    "letterless_share": (-1, 0, 0.1, 0.2),
}


def word_faults(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Words of each text that only repeat the word before them, and words without any letter or digit."""
    words = Words.of(texts, lower=True)
    hashes, first = words.hashes(), words.first
    echo = np.zeros(len(hashes), np.int64)
    echo[1:] = hashes[1:] == hashes[:-1]
    # a text's first word has none before it
    echo[first[:-1][words.counts > 0]] = 0
    plain = np.concatenate([[0], np.cumsum(~PUNCTUATION[words.data] & (words.data > 32))])
    bare = plain[words.ends] == plain[words.starts]
    return tuple(np.diff(np.concatenate([[0], np.cumsum(x)])[first]) for x in (echo, bare))


def shares(texts: pa.Array) -> np.ndarray:
    """The measure that each labeller looks at, one column for each."""
    words, chars, symbols, repeated = measures(texts)
    data, offsets = text_bytes(texts)

    def count(which: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(which)])[offsets])

    capitals = count((data >= 65) & (data <= 90))
    small = count((data >= 97) & (data <= 122))
    marks = count((data > 32) & (data < 127)) - capitals - small - count((data >= 48) & (data <= 57))
    n = np.maximum(words, 1)
    echoed, bare = word_faults(texts)
    found = [words, symbols / n, repeated / n, chars / n, marks / n, capitals / np.maximum(capitals + small, 1), echoed / n, bare / n]
    return np.stack(found, axis=1)


def votes(found: np.ndarray) -> np.ndarray:
    """1 for good, 0 for bad, -1 for no vote."""
    low, good, best, high = (np.array(x) for x in zip(*LABELLERS.values(), strict=True))
    return np.where((found < low) | (found > high), 0, np.where((found >= good) & (found <= best), 1, -1))


def marks_of(texts: pa.Array) -> list[np.ndarray]:
    """Hashed features: the step of a logarithmic scale that each measure falls on, singly and in
    neighbouring pairs. Feature 0 is always there."""
    steps = np.round(2 * np.log2(shares(texts) + 0.01)).astype(np.int64).astype(np.uint64)
    single = [mix(steps[:, i] + np.uint64(1000 * (i + 1))) for i in range(steps.shape[1])]
    columns = single + [mix(a * np.uint64(3) + b) for a, b in pairwise(single)]
    hashed = (np.stack(columns, axis=1) >> np.uint64(44)).astype(np.int64)
    return [np.append(np.unique(x), 0) for x in hashed]


def clues(texts: pa.Array) -> list[np.ndarray]:
    """The measures' steps and the hashed words and word pairs of each text, so that the scorer also
    learns from the words of documents on which the labellers are sure."""
    return [np.unique(np.concatenate(both)) for both in zip(marks_of(texts), features(texts), strict=True)]


def accuracies(patterns: np.ndarray, counts: np.ndarray, rounds: int = 50) -> tuple[np.ndarray, np.ndarray]:
    """Each labeller's accuracy on good and bad documents, by expectation-maximisation over the
    distinct vote patterns, and each pattern's posterior probability of good."""
    # documents that two labellers object to start out as bad
    good = np.where((patterns == 0).sum(axis=1) < 2, 0.9, 0.1)
    rates = np.full((2, patterns.shape[1]), 0.8)
    for _ in range(rounds):
        for kind, weight in ((1, good * counts), (0, (1 - good) * counts)):
            right, cast = ((patterns == kind) * weight[:, None]).sum(axis=0), ((patterns >= 0) * weight[:, None]).sum(axis=0)
            rates[kind] = (right + 8) / (cast + 10)
        share = np.clip((good * counts).sum() / max(counts.sum(), 1), 0.01, 0.99)
        log = np.log(share / (1 - share)) + np.where(patterns == 1, np.log(rates[1] / (1 - rates[0])), 0).sum(axis=1)
        log += np.where(patterns == 0, np.log((1 - rates[1]) / rates[0]), 0).sum(axis=1)
        good = 1 / (1 + np.exp(-np.clip(log, -30, 30)))
    return rates, good


def quality(documents: DataFrame, rows: int = TRAINING_ROWS) -> DataFrame:
    """Score every whole text from 0 to 1, higher for better: `document` (a struct of the row's
    columns but the text), `text` and `score`.

    Null and empty texts count as texts without words. Every row is scored alone, so repeated rows
    get equal scores. An empty table gives an empty result.
    """

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch, "text"):
                found = votes(shares(block["text"])).tolist()
                yield pa.RecordBatch.from_arrays([block["text"], pa.array(found, pa.list_(pa.int64()))], ["text", "votes"])

    def voted(texts: DataFrame) -> DataFrame:
        return texts.select("text").mapInArrow(vote, "text string, votes array<long>")

    texts = documents.select("doc_id", "text")
    # at most 3 to the power of the number of labellers
    patterns = voted(texts).groupBy("votes").count().orderBy("votes").toPandas()
    cast = np.array(patterns["votes"].tolist()).reshape(-1, len(LABELLERS))
    _, good = accuracies(cast, patterns["count"].to_numpy(float))
    table = [{"votes": v.tolist(), "target": float(p)} for v, p in zip(cast, good, strict=True)]
    posterior = documents.sparkSession.createDataFrame(table, "votes array<long>, target double")
    examples = voted(drawn(texts, rows)).join(F.broadcast(posterior), "votes").select("text", "target")
    return scored(documents, train(examples, featurize=clues), featurize=clues)


def quality_of_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The quality score of every document, and whether it is good enough to keep."""
    found = quality(spark.read.parquet(f"{tables}/documents.parquet"))
    return found.select("document.doc_id", "score", (F.col("score") >= 0.5).alias("kept"))
