"""Logistic regression over hashed word features, trained by FTRL-proximal.

Each coordinate has its own learning rate, and an L1 penalty keeps all weights at zero that the
examples don't support, so the model stays small enough to send to every task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.llm.rows import columns as carried
from starload.llm.rows import with_document
from starload.llm.words import Words, blocks, mix

#: Features are hashed into 2 ** WEIGHT_BITS weights, at most 4 MB to broadcast.
WEIGHT_BITS = 20
Featurize = Callable[[pa.Array], list[np.ndarray]]


def features(texts: pa.Array, bits: int = WEIGHT_BITS) -> list[np.ndarray]:
    """The distinct hashed words, word pairs and pairs with one word left out of each text, in
    lower case. Feature 0 is always there."""
    words = Words.of(texts, lower=True, plain=True)
    hashes = words.hashes()
    shift = np.uint64(64 - bits)
    pairs = mix(hashes[:-1] * np.uint64(3) + hashes[1:])
    skips = mix(hashes[:-2] * np.uint64(5) + hashes[2:])
    found = []
    for i, n in enumerate(words.counts):
        start = words.first[i]
        parts = [hashes[start : start + n], pairs[start : start + max(n - 1, 0)], skips[start : start + max(n - 2, 0)]]
        found.append(np.append(np.unique(np.concatenate(parts) >> shift).astype(np.int64), 0))
    return found


class Ftrl:
    """State of an FTRL-proximal logistic regression."""

    def __init__(self, bits: int = WEIGHT_BITS, alpha: float = 0.3, beta: float = 1.0, l1: float = 3.0, l2: float = 0.0):
        self.z, self.n = np.zeros(1 << bits), np.zeros(1 << bits)
        self.alpha, self.beta, self.l1, self.l2 = alpha, beta, l1, l2

    def weights(self, at: np.ndarray | slice) -> np.ndarray:
        z = self.z[at]
        rate = (self.beta + np.sqrt(self.n[at])) / self.alpha + self.l2
        return np.where(np.abs(z) <= self.l1, 0.0, (np.sign(z) * self.l1 - z) / rate)

    def learn(self, at: np.ndarray, target: float) -> float:
        """One step on an example with the features `at`; the target may lie between 0 and 1.
        Returns the log-odds that the model gave before."""
        weights = self.weights(at)
        odds = float(weights.sum())
        error = 1 / (1 + np.exp(-np.clip(odds, -30, 30))) - target
        n = self.n[at]
        self.z[at] += error - (np.sqrt(n + error * error) - np.sqrt(n)) / self.alpha * weights
        self.n[at] = n + error * error
        return odds


def turning_point(odds: np.ndarray, positive: np.ndarray) -> float:
    """The log-odds from which on calling examples positive gives the best F1 score; of equally
    good ones the middle."""
    order = np.argsort(-odds)
    hits = np.cumsum(positive[order])
    if not len(odds) or not hits[-1] or hits[-1] == len(odds):
        return 0.0
    best = int(np.argmax(2 * hits / (np.arange(1, len(odds) + 1) + hits[-1])))
    return float(odds[order[best : best + 2]].mean())


def drawn(examples: DataFrame, rows: int) -> DataFrame:
    """At most `rows` of the examples, picked by a hash of all their columns but the target. With an id
    among these, the copies of a frequent text are drawn in proportion, not all or none. The target
    stays out so that a join with labels comes after the draw. The share drawn leaves room for chance,
    so the limit at the end hardly ever cuts anything."""
    share = min(1.0, rows / max(examples.count(), 1))
    if share < 1:
        share *= 1 - min(0.5, 4 / rows**0.5)
    hashed = F.xxhash64(*[x for x in examples.columns if x != "target"], F.lit("draw"))
    return examples.where(F.pmod(hashed, F.lit(1 << 20)) < int(share * (1 << 20))).limit(rows)


def train(examples: DataFrame, passes: int = 2, featurize: Featurize = features) -> np.ndarray:
    """Weights learnt from `examples` (text, target), a bounded number as `drawn` gives. One task
    trains on them, and the model alone reaches the driver.

    The score of 0.5 is set where it separates best the examples of the second half of the first
    pass, each judged before it was learnt."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, seen, odds = Ftrl(), [], []
        for batch in batches:
            for block in blocks(batch, "text"):
                for at, target in zip(featurize(block["text"]), block["target"].to_pylist(), strict=True):
                    odds.append(model.learn(at, target))
                    seen.append((at.astype(np.int32), target))
        for _ in range(passes - 1):
            for at, target in seen:
                model.learn(at, target)
        weights, half = model.weights(slice(None)), len(seen) // 2
        weights[0] -= turning_point(np.array(odds[half:]), np.array([x > 0.5 for _, x in seen[half:]]))
        at = np.flatnonzero(weights)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(weights[at])], ["at", "weight"])

    ordered = examples.repartition(1).sortWithinPartitions(F.xxhash64("text"), "target")
    found = ordered.select("text", F.col("target").cast("double")).mapInArrow(work, "at long, weight double").toArrow()
    weights = np.zeros(1 << WEIGHT_BITS, np.float32)
    weights[found["at"].to_numpy()] = found["weight"].to_numpy()
    return weights


def scored(documents: DataFrame, weights: np.ndarray, featurize: Featurize = features) -> DataFrame:
    """The rows with `score`, the model's probability for each whole text. The other columns come
    in the struct `document`."""
    shared = documents.sparkSession.sparkContext.broadcast(weights)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch, "text"):
                sums = np.array([shared.value[at].sum(dtype=np.float64) for at in featurize(block["text"])])
                score = 1 / (1 + np.exp(-np.clip(sums, -30, 30)))
                yield pa.RecordBatch.from_arrays([block["document"], block["text"], pa.array(score)], ["document", "text", "score"])

    rows = documents.select(carried(documents, "text").alias("document"), "text")
    return rows.mapInArrow(work, with_document(rows, "text string, score double"))
