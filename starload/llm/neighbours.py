"""Approximate nearest neighbours by a hierarchical k-means tree with best-bin-first search.

The tree is fitted on a bounded sample and deals all vectors into leaves. A query walks the tree with
a priority queue, nearest branch first, which orders the leaves for it. How many leaves it visits is
calibrated: some queries are searched in full, and visits widen until their true neighbours are found.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starload.llm.storage import saved

#: Vectors that the tree is fitted on, and queries that calibrate the visits.
FIT_VECTORS, PROBES = 10_000, 200
BRANCHES, LEAF_VECTORS = 8, 64
WANTED_RECALL = 0.96
#: Vectors of a leaf that one task compares with its queries.
BLOCK_VECTORS = 20_000


@dataclass
class Node:
    leaf: int = -1
    centres: np.ndarray | None = None
    children: list[Node] = field(default_factory=list)


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def fit(vectors: np.ndarray, leaves: list[Node], rng: np.random.Generator) -> Node:
    """A tree over unit vectors; appends its leaves to `leaves`."""
    node = Node()
    if len(vectors) > LEAF_VECTORS:
        centres = vectors[rng.choice(len(vectors), BRANCHES, replace=False)]
        for _ in range(10):
            nearest = np.argmax(vectors @ centres.T, axis=1)
            groups = [vectors[nearest == i].sum(axis=0) for i in range(len(centres)) if (nearest == i).any()]
            centres = unit(np.stack([x for x in groups if np.linalg.norm(x) > 0] or [vectors[0]]))
        nearest = np.argmax(vectors @ centres.T, axis=1)
        parts = [vectors[nearest == i] for i in range(len(centres))]
        if max(map(len, parts)) < len(vectors):
            node.centres = centres
            node.children = [fit(x, leaves, rng) for x in parts]
            return node
    node.leaf = len(leaves)
    leaves.append(node)
    return node


def leaves_of(root: Node, vectors: np.ndarray) -> np.ndarray:
    """The leaf that each vector belongs to."""
    found = np.zeros(len(vectors), np.int64)
    waiting = [(root, np.arange(len(vectors)))]
    while waiting:
        node, at = waiting.pop()
        if node.centres is None:
            found[at] = node.leaf
        else:
            nearest = np.argmax(vectors[at] @ node.centres.T, axis=1)
            waiting += [(x, at[nearest == i]) for i, x in enumerate(node.children) if (nearest == i).any()]
    return found


def best_bins(root: Node, query: np.ndarray, most: int | None = None) -> list[int]:
    """Leaves in the order in which a best-bin-first search visits them."""
    queue, pushed, found = [(0.0, 0, root)], 0, []
    while queue and (most is None or len(found) < most):
        _, _, node = heapq.heappop(queue)
        if node.centres is None:
            found.append(node.leaf)
            continue
        for child, near in zip(node.children, node.centres @ query, strict=True):
            pushed += 1
            heapq.heappush(queue, (-float(near), pushed, child))
    return found


def matrix(column: pa.Array) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy().astype(np.float64).reshape(len(column), -1)


def nearest(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """Query id, vector id and cosine of each query's k nearest vectors other than its own."""
    rows = []
    sizes = np.linalg.norm(vectors, axis=1)
    for query, own, rough in zip(queries, query_ids, queries @ (vectors / sizes[:, None]).T, strict=True):
        rough = np.where(ids == own, -np.inf, rough)
        size = np.linalg.norm(query)
        least = np.partition(rough, -k)[-k] if len(rough) > k else -np.inf
        at = np.flatnonzero((rough >= least - 1e-9 * size) & (ids != own))
        # a plain sum for each row, so that equal vectors get equal scores
        score = (vectors[at] * query).sum(axis=1) / (sizes[at] * size)
        order = np.lexsort((ids[at], -score))[:k]
        rows += [(own, ids[at[i]], score[i]) for i in order]
    if not rows:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
    return tuple(np.array(x) for x in zip(*rows, strict=True))


def top(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def usable(embeddings: DataFrame) -> DataFrame:
    """(vec_id, embedding) of vectors with a direction, as doubles. Of rows that repeat a vec_id
    the smallest vector counts."""
    vectors = embeddings.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))
    wrong = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    some = F.exists("embedding", lambda x: x != 0)
    return vectors.where("vec_id is not null and embedding is not null").where(~wrong & some).groupBy("vec_id").agg(F.min("embedding").alias("embedding"))


def of_common_length(vectors: DataFrame, column: str) -> DataFrame:
    """The rows whose vector has the commonest length, of equally common ones the shortest."""
    common = vectors.groupBy(F.size(column).alias("length")).count().orderBy(F.desc("count"), "length").first()
    return vectors.where(F.size(column) == (common.length if common else 0))


def nearest_vectors(embeddings: DataFrame, every: int = 50, k: int = 5) -> DataFrame:
    """For each vector whose vec_id is divisible by `every`, the `k` nearest others by cosine.

    Returns query_id, rank, vec_id and score, ties to the smaller vec_id. Vectors that are null,
    zero or hold null or non-finite components take no part. If lengths differ, vectors of the
    commonest length (of equally common ones the shortest) take part. With
    fewer than `k` others, all are returned; an empty table gives an empty result.
    """
    vectors = of_common_length(saved(usable(embeddings)), "embedding")
    session = vectors.sparkSession
    sample = vectors.orderBy(F.xxhash64("vec_id")).limit(FIT_VECTORS).toArrow()
    leaves: list[Node] = []
    points = unit(matrix(sample["embedding"])) if sample.num_rows else np.zeros((0, 1))
    root = fit(points, leaves, np.random.default_rng(7))
    tree = session.sparkContext.broadcast(root)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                at = leaves_of(tree.value, unit(matrix(batch["embedding"])))
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(at)], ["vec_id", "embedding", "leaf"])

    index = saved(vectors.mapInArrow(deal, "vec_id long, embedding array<double>, leaf long"))
    queries = vectors.where(F.col("vec_id") % every == 0)
    probes = queries.orderBy(F.xxhash64("vec_id", F.lit("probe"))).limit(PROBES).toArrow()
    shared = session.sparkContext.broadcast(probes)

    def search_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked = shared.value
        for batch in batches:
            if batch.num_rows and asked.num_rows:
                ids = batch["vec_id"].to_numpy()
                found = nearest(matrix(asked["embedding"]), asked["vec_id"].to_numpy(), matrix(batch["embedding"]), ids, k)
                home = dict(zip(ids.tolist(), batch["leaf"].to_pylist(), strict=True))
                columns = [*map(pa.array, found), pa.array([home[x] for x in found[1].tolist()], pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, ["query_id", "vec_id", "score", "leaf"])

    true = top(index.mapInArrow(search_all, "query_id long, vec_id long, score double, leaf long"), k).toArrow()
    places = {}
    for own, vector in zip(probes["vec_id"].to_pylist(), unit(matrix(probes["embedding"])) if probes.num_rows else [], strict=True):
        places[own] = {leaf: i + 1 for i, leaf in enumerate(best_bins(root, vector))}
    needed = sorted(places[q][leaf] for q, leaf in zip(true["query_id"].to_pylist(), true["leaf"].to_pylist(), strict=True))
    visits = needed[min(int(WANTED_RECALL * len(needed)), len(needed) - 1)] if needed else 1

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                bins = [best_bins(tree.value, x, visits) for x in unit(matrix(batch["embedding"]))]
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(bins, pa.list_(pa.int64()))], ["vec_id", "embedding", "leaves"])

    def compare(own: pa.Table, asked: pa.Table) -> pa.Table:
        if not own.num_rows or not asked.num_rows:
            found = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
        else:
            found = nearest(matrix(asked["embedding"]), asked["vec_id"].to_numpy(), matrix(own["embedding"]), own["vec_id"].to_numpy(), k)
        return pa.table(dict(zip(("query_id", "vec_id", "score"), map(pa.array, found), strict=True)))

    # a leaf with many vectors is compared in blocks, each with all queries that visit the leaf
    blocks = index.groupBy("leaf").agg(F.ceil(F.count("*") / BLOCK_VECTORS).alias("blocks"))
    own = index.join(blocks, "leaf").withColumn("block", F.pmod(F.xxhash64("vec_id"), F.col("blocks")))
    asked = queries.mapInArrow(walk, "vec_id long, embedding array<double>, leaves array<long>")
    asked = asked.select("vec_id", "embedding", F.explode("leaves").alias("leaf")).join(blocks, "leaf")
    asked = asked.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    sides = [x.select("leaf", "block", "vec_id", "embedding").toDF("leaf", "block", "vec_id", "embedding").groupBy("leaf", "block") for x in (own, asked)]
    found = sides[0].cogroup(sides[1]).applyInArrow(compare, "query_id long, vec_id long, score double")
    return top(found, k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    return nearest_vectors(spark.read.parquet(f"{tables}/embeddings.parquet"))
