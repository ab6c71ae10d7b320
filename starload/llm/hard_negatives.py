"""Hard negatives for contrastive training, found exactly through an inverted multi-index.

An anchor's hard negatives are vectors of other labels that score nearly as high as one of its own
label. Vectors are cut into two halves, each with a codebook of its own; the two codes of a vector name
its cell. For an anchor, a half's centre and radius bound the half-scores of all vectors with that code,
so the sum of two bounds holds for a whole cell. A priority queue walks the cells from the highest bound
down, and the search stops once no further cell can change any of the wanted score windows.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starload.llm.neighbours import of_common_length
from starload.llm.storage import saved

#: Vectors that the codebooks are fitted on, and codes of each half.
FIT_VECTORS, CODES = 10_000, 16
#: Vectors indexed by one task, and anchors that it looks up.
BLOCK_VECTORS, BLOCK_ANCHORS = 20_000, 2_000
#: Vectors scored before the first look at whether the search may stop; each further look doubles it.
FIRST_LOOK = 512
#: Steps of a unit that components are rounded down to, so that scores are whole numbers.
STEPS = 256


def numbers(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A column of equally long lists as the rows of a matrix."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy().reshape(len(column), -1)


def halves(vectors: np.ndarray) -> list[np.ndarray]:
    return np.array_split(vectors, 2, axis=1)


def codebook(points: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Centres of the points by k-means."""
    centres = points[rng.choice(len(points), min(CODES, len(points)), replace=False)].astype(float)
    for _ in range(10):
        code = nearest(points, centres)
        centres = np.stack([points[code == i].mean(axis=0) if (code == i).any() else x for i, x in enumerate(centres)])
    return centres


def nearest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.argmin((centres**2).sum(axis=1) - 2 * (points @ centres.T), axis=1)


class MultiIndex:
    """The vectors of one block, ordered by cell."""

    def __init__(self, table: pa.Table, codebooks: list[np.ndarray]):
        vectors = numbers(table["vector"])
        # products of floats are exact, and faster, as long as sums stay below 2 ** 53
        exact = float(np.abs(vectors).max(initial=0)) ** 2 * max(vectors.shape[1], 1) < 2**52
        vectors = vectors.astype(np.float64 if exact else np.int64)
        codes = [nearest(x.astype(float), c) for x, c in zip(halves(vectors), codebooks, strict=True)]
        self.centres = codebooks
        self.radii = []
        for points, centres, code in zip(halves(vectors), codebooks, codes, strict=True):
            far = np.zeros(len(centres))
            np.maximum.at(far, code, np.linalg.norm(points - centres[code], axis=1))
            self.radii.append(far)
        self.width = len(codebooks[1])
        cell = codes[0] * self.width + codes[1]
        order = np.argsort(cell, kind="stable")
        self.vectors, self.ids = vectors[order], table["vec_id"].to_numpy()[order]
        self.labels = table["label"].to_numpy()[order]
        self.first = np.searchsorted(cell[order], np.arange(len(codebooks[0]) * self.width + 1))

    def cells(self, anchor: np.ndarray) -> Iterator[tuple[float, int, int]]:
        """Bound, start and end of each cell that has vectors, highest bound first."""
        bounds, orders = [], []
        for part, centres, radii in zip(halves(anchor[None].astype(float)), self.centres, self.radii, strict=True):
            bound = (centres @ part[0]) + np.linalg.norm(part) * radii
            orders.append(np.argsort(-bound).tolist())
            # room for rounding
            bounds.append(np.sort(bound + 1 + 1e-9 * np.abs(bound))[::-1].tolist())
        queue = [(-bounds[0][0] - bounds[1][0], 0, 0)]
        while queue:
            bound, i, j = heapq.heappop(queue)
            cell = orders[0][i] * self.width + orders[1][j]
            if self.first[cell] < self.first[cell + 1]:
                yield -bound, self.first[cell], self.first[cell + 1]
            if j + 1 < len(bounds[1]):
                heapq.heappush(queue, (-bounds[0][i] - bounds[1][j + 1], i, j + 1))
            if j == 0 and i + 1 < len(bounds[0]):
                heapq.heappush(queue, (-bounds[0][i + 1] - bounds[1][0], i + 1, 0))

    def best(self, anchor: np.ndarray, wanted: Callable, windows: list[tuple[float, float]], k: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """Ids and scores of the `k` best `wanted` vectors in each window of scores (least, most)."""
        cells = self.cells(anchor)
        ids, scores = np.zeros(0, np.int64), np.zeros(0, self.vectors.dtype)
        look, waiting = FIRST_LOOK, next(cells, None)
        anchor = anchor.astype(self.vectors.dtype)
        while True:
            taken, rows = [], 0
            while waiting is not None and rows < look:
                taken.append(np.arange(waiting[1], waiting[2]))
                rows += len(taken[-1])
                waiting = next(cells, None)
            if taken:
                at = np.concatenate(taken)
                at = at[wanted(self.ids[at], self.labels[at])]
                ids, scores = np.append(ids, self.ids[at]), np.append(scores, self.vectors[at] @ anchor)
            found, certain = [], True
            for least, most in windows:
                inside = np.flatnonzero((scores >= least) & (scores <= most))
                inside = inside[np.lexsort((ids[inside], -scores[inside]))[:k]]
                found.append((ids[inside], scores[inside]))
                if waiting is not None and waiting[0] >= least:
                    certain &= len(inside) == k and scores[inside[-1]] > waiting[0]
            if certain or waiting is None:
                return found
            look *= 2


def usable(embeddings: DataFrame) -> DataFrame:
    """(vec_id, label, vector) with whole-numbered components."""
    rows = embeddings.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), F.col("embedding").cast("array<double>"))
    wrong = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = rows.where("vec_id is not null and label is not null and size(embedding) > 0").where(~wrong)
    vector = F.transform("embedding", lambda x: F.floor(x * STEPS))
    one = rows.select("vec_id", F.struct("label", vector.alias("vector")).alias("row")).groupBy("vec_id").agg(F.min("row").alias("row"))
    return one.select("vec_id", "row.label", "row.vector")


def search(vectors: DataFrame, anchors: DataFrame, codebooks: list[np.ndarray], find: Callable, schema: str) -> DataFrame:
    """The rows that `find(index, anchor)` gives for every anchor and every block of vectors. Both
    sides are dealt evenly, so a task holds a bounded number of each."""
    sizes = [max(1, -(-x.count() // most)) for x, most in ((vectors, BLOCK_VECTORS), (anchors, BLOCK_ANCHORS))]
    shared = vectors.sparkSession.sparkContext.broadcast(codebooks)
    names = [x.split()[0] for x in schema.split(", ")]

    def part(count: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(count))

    def every(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(count - 1).cast("long")))

    def work(own: pa.Table, asked: pa.Table) -> pa.Table:
        rows = []
        if own.num_rows and asked.num_rows:
            index = MultiIndex(own, shared.value)
            others = asked.drop_columns(["vector", "block", "part"]).to_pylist()
            for anchor, vector in zip(others, numbers(asked["vector"]), strict=True):
                rows += find(index, anchor, vector)
        return pa.table([pa.array([int(x[i]) for x in rows], pa.int64()) for i in range(len(names))], names)

    own = vectors.withColumn("block", part(sizes[0])).withColumn("part", every(sizes[1]))
    asked = anchors.withColumn("part", part(sizes[1])).withColumn("block", every(sizes[0]))
    return own.groupBy("block", "part").cogroup(asked.groupBy("block", "part")).applyInArrow(work, schema)


def best_first(score: str, tie: str, *keys: str) -> Column:
    return F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc(score), tie))


def hard_negatives(
    embeddings: DataFrame, every: int = 100, positives: int = 5, negatives: int = 10, least: int = 30, most: int = 90
) -> DataFrame:
    """Hard negatives of every vector whose vec_id is divisible by `every`, the anchors.

    Components are rounded down to steps of 1/256, and a score is the inner product in such steps. Higher
    scores come first, ties by smaller vec_id. An anchor's positives are its first `positives` others of
    the same label. For each, the first `negatives` vectors of other labels are returned whose score is
    `least` to `most` per cent of the positive's: anchor_id, positive_id, rank, negative_id,
    positive_score and negative_score.

    Rows with a null id, label or vector, or a null or non-finite component, take no part, and of rows
    that repeat a vec_id the smallest counts. If lengths differ, vectors of the commonest length (of
    equally common ones the shortest) take part. Where there are fewer positives or negatives, all are
    returned; an empty table gives an empty result.
    """
    vectors = of_common_length(saved(usable(embeddings)), "vector")
    sample = vectors.orderBy(F.xxhash64("vec_id")).limit(FIT_VECTORS).toArrow()
    rng = np.random.default_rng(7)
    codebooks = [codebook(x, rng) for x in halves(numbers(sample["vector"]))] if sample.num_rows else []
    anchors = vectors.where(F.col("vec_id") % every == 0)

    def same_label(index: MultiIndex, anchor: dict, vector: np.ndarray) -> list[tuple]:
        def wanted(ids: np.ndarray, labels: np.ndarray) -> np.ndarray:
            return (labels == anchor["label"]) & (ids != anchor["vec_id"])

        ((ids, scores),) = index.best(vector, wanted, [(-np.inf, np.inf)], positives)
        return [(anchor["vec_id"], i, score) for i, score in zip(ids, scores, strict=True)]

    def other_labels(index: MultiIndex, anchor: dict, vector: np.ndarray) -> list[tuple]:
        # whole scores, so that the window's ends are exact
        windows = [(-(-least * x["score"] // 100), most * x["score"] // 100) for x in anchor["positives"]]
        found = index.best(vector, lambda ids, labels: labels != anchor["label"], windows, negatives)
        return [
            (anchor["vec_id"], x["id"], i, x["score"], score)
            for x, (ids, scores) in zip(anchor["positives"], found, strict=True)
            for i, score in zip(ids, scores, strict=True)
        ]

    near = search(vectors, anchors, codebooks, same_label, "anchor_id long, id long, score long")
    near = near.withColumn("rank", best_first("score", "id", "anchor_id")).where(F.col("rank") <= positives)
    near = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.struct("id", "score")).alias("positives"))
    paired = saved(anchors.join(near, "vec_id"))
    schema = "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long"
    found = search(vectors, paired, codebooks, other_labels, schema)
    found = found.withColumn("rank", best_first("negative_score", "negative_id", "anchor_id", "positive_id"))
    return found.where(F.col("rank") <= negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )
