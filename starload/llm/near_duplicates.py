"""Near-duplicate documents by MinHash with tensored banding.

Two documents are linked when the Jaccard similarity of their word shingles reaches a threshold.
A plain banding scheme computes fresh minhashes for each of its tables. Here each document gets
two small collections of band hashes, and every combination of one from each is a table key: 2m
band hashes make m * m tables, so the minhash work shrinks to about a square root.

Copies with equal shingle sets are one node from the start. The nodes of a small table bucket are
all compared with each other. Those of a larger one are compared with its most central nodes, which
share most band hashes with others, so that a group of many near copies costs no all-pairs
comparison. Nodes that share a band hash and are still in different groups are then all compared, in
blocks, so a link between two pages of a template is found however many pages the template has.
Every link is confirmed on the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starload.llm.components import components
from starload.llm.storage import saved
from starload.llm.words import Words, blocks, grams, mix, whole_grams

SHINGLE_WORDS = 5
#: Links need `SIMILAR[1] * intersection >= SIMILAR[0] * union`.
SIMILAR = (75, 100)
#: Band hashes in each of the two collections, and minhashes in a band hash. At a similarity of
#: 0.75, a pair shares no table with a probability of 2 * (1 - 0.75 ** 2) ** 12, or 0.0001.
BANDS, BAND_ROWS = 12, 2
#: Nodes in the largest bucket whose nodes are all compared with each other, and the central nodes
#: of a larger one with which its other nodes are compared.
SMALL_BUCKET, CENTRES = 8, 2
#: Nodes with one band hash that a task compares at once with as many others.
BLOCK_NODES = 1000


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingle hashes of each text end to end, and their bounds. A text with fewer
    words than a shingle has one shingle of all its words."""
    words = Words.of(texts, lower=True)
    hashes = words.hashes()
    starts, bounds = whole_grams(words, size)
    shingles = grams(hashes, size)[starts] if len(starts) else np.zeros(0, np.uint64)
    sets = []
    for i, n in enumerate(words.counts):
        if n >= size:
            sets.append(np.unique(shingles[bounds[i] : bounds[i + 1]]))
        elif n:
            sets.append(mix(grams(hashes[words.first[i] : words.first[i + 1]], int(n)) + np.uint64(n)))
        else:
            sets.append(np.zeros(0, np.uint64))
    return np.concatenate([*sets, np.zeros(0, np.uint64)]), np.cumsum([0, *map(len, sets)])


def set_names(shingles: np.ndarray, filled: np.ndarray) -> np.ndarray:
    """A 128-bit name of each non-empty set, equal for equal sets."""
    halves = [np.add.reduceat(mix(shingles ^ np.uint64(seed)), filled) for seed in (0x5BD1E995, 0x1B873593)]
    return np.stack(halves, axis=1)


def band_hashes(shingles: np.ndarray, filled: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """Hashes of `rows` minhashes each, for every non-empty set: one column per band."""
    factors = mix(np.arange(1, bands * rows + 1, dtype=np.uint64)) | np.uint64(1)
    columns = []
    for band in range(bands):
        hashed = np.full(len(filled), band + 1, np.uint64)
        for factor in factors[band * rows : (band + 1) * rows]:
            hashed = mix(hashed + np.minimum.reduceat((shingles ^ (factor >> np.uint64(7))) * factor, filled))
        columns.append(hashed)
    return np.stack(columns, axis=1)


def signatures(documents: DataFrame, size: int, bands: int, rows: int) -> DataFrame:
    """Per row its set's size, name and band hashes; no name where there are no words."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch, "text"):
                shingles, bounds = shingle_sets(block["text"], size)
                counts = np.diff(bounds)
                at = np.flatnonzero(counts)
                names = np.full(block.num_rows, None, object)
                bands_of = np.full(block.num_rows, None, object)
                if len(at):
                    names[at] = [x.tobytes() for x in set_names(shingles, bounds[at])]
                    bands_of[at] = list(band_hashes(shingles, bounds[at], 2 * bands, rows).view(np.int64))
                yield pa.RecordBatch.from_arrays(
                    [
                        block["doc_id"],
                        block["mark"],
                        pa.array(counts, pa.int64()),
                        pa.array(names, pa.binary()),
                        pa.array(bands_of, pa.list_(pa.int64())),
                    ],
                    ["doc_id", "mark", "n_shingles", "node", "bands"],
                )

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text", F.xxhash64("text").alias("mark")).mapInArrow(
        work, f"doc_id {kind}, mark long, n_shingles long, node binary, bands array<long>"
    )


def full_sets(documents: DataFrame, wanted: DataFrame, size: int) -> DataFrame:
    """The shingles of each wanted node, from the text of one of its rows."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch, "text"):
                shingles, bounds = shingle_sets(block["text"], size)
                sets = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(shingles.view(np.int64)))
                yield pa.RecordBatch.from_arrays([block["node"], sets], ["node", "shingles"])

    texts = documents.select("doc_id", "text", F.xxhash64("text").alias("mark"))
    same = texts.doc_id.eqNullSafe(wanted.doc_id) & (texts.mark == wanted.mark)
    found = texts.join(wanted, same).select("node", "text")
    return found.mapInArrow(work, "node binary, shingles array<long>").dropDuplicates(["node"])


def candidates(nodes: DataFrame, bands: int, small: int, centres: int) -> DataFrame:
    """Pairs (a, b) of nodes that share a table key, b being central there, and the number of
    keys they share. In a bucket of at most `small` nodes all are central, else `centres` are. Nodes that share no band hash in both collections never reach the tables."""
    single = nodes.select("node", F.posexplode("bands").alias("band", "hash"))
    shared = single.groupBy("hash").agg(F.count("*").alias("sharers")).where("sharers > 1")
    sides = (
        single.join(shared, "hash")
        .groupBy("node")
        .agg(
            F.collect_list(F.when(F.col("band") < bands, F.col("hash"))).alias("left"),
            F.collect_list(F.when(F.col("band") >= bands, F.col("hash"))).alias("right"),
            F.sum("sharers").alias("centrality"),
        )
    )
    tables = saved(
        sides.select("node", "centrality", "right", F.explode("left").alias("one"))
        .select("node", "centrality", "one", F.explode("right").alias("other"))
        .select("node", "centrality", F.xxhash64("one", "other").alias("key"))
    )
    order = Window.partitionBy("key").orderBy(F.desc("centrality"), "node")
    central = (
        tables.withColumn("place", F.row_number().over(order))
        .where(F.col("place") <= small + 1)
        .groupBy("key")
        .agg(F.array_sort(F.collect_list(F.struct("place", "centrality", "node"))).alias("first"))
        .where(F.size("first") > 1)
        .select("key", F.when(F.size("first") > small, F.slice("first", 1, centres)).otherwise(F.col("first")).alias("centres"))
    )
    pairs = tables.join(central, "key").select("node", "centrality", F.explode("centres").alias("centre"))
    # each pair once: from the less central node to the more central one
    ahead = (F.col("centre.centrality") > F.col("centrality")) | (
        (F.col("centre.centrality") == F.col("centrality")) & (F.col("centre.node") < F.col("node"))
    )
    return (
        pairs.where(ahead)
        .groupBy(F.col("node").alias("a"), F.col("centre.node").alias("b"))
        .agg(F.count("*").alias("shared"))
    )


def confirmed(pairs: DataFrame, sets: DataFrame, similar: tuple[int, int]) -> DataFrame:
    """The pairs whose full sets are similar enough."""
    one = sets.select(F.col("node").alias("a"), F.col("shingles").alias("mine"))
    other = sets.select(F.col("node").alias("b"), F.col("shingles").alias("theirs"))
    common = F.size(F.array_intersect("mine", "theirs")).cast("long")
    return (
        pairs.select("a", "b")
        .join(one, "a")
        .join(other, "b")
        .select("a", "b", common.alias("common"), (F.size("mine") + F.size("theirs")).alias("total"))
        .where(similar[1] * F.col("common") >= similar[0] * (F.col("total") - F.col("common")))
        .select("a", "b")
    )


def late_links(nodes: DataFrame, roots: DataFrame, sets: DataFrame, similar: tuple[int, int], least: int) -> DataFrame:
    """All links still missing between groups (root) of `nodes` (node, left), among nodes that share
    one of their `left` band hashes with more than `least` nodes.

    Of the nodes with a band hash, those outside its largest group are compared with all that are in
    another group than their own. Both sides are dealt into blocks of about BLOCK_NODES, and a task
    gets one block of each. A pair is compared only at the first band hash that it shares.
    """

    def work(members: pa.Table, others: pa.Table) -> pa.Table:
        found: list[tuple[bytes, bytes]] = []
        if members.num_rows and others.num_rows:
            members, others = members.combine_chunks(), others.combine_chunks()
            band = members["band"][0].as_py()
            groups = pa.concat_arrays([x["root"].chunk(0) for x in (members, others)]).dictionary_encode().indices.to_numpy()
            theirs = members["shingles"].chunk(0)
            values, sizes = theirs.flatten().to_numpy(), theirs.value_lengths().to_numpy().astype(np.int64)
            starts = np.cumsum(sizes) - sizes
            earlier, own_earlier = (
                x["left"].chunk(0).flatten().to_numpy().reshape(x.num_rows, -1)[:, :band] for x in (members, others)
            )
            names = members["node"].to_pylist()
            for i, (node, mine) in enumerate(zip(others["node"].to_pylist(), others["shingles"].chunk(0), strict=True)):
                mine = np.sort(mine.values.to_numpy())
                group = groups[len(names) + i]
                near = (similar[1] * np.minimum(sizes, len(mine)) >= similar[0] * np.maximum(sizes, len(mine))) & (groups[: len(names)] != group)
                at = np.flatnonzero(near)
                at = at[~(earlier[at] == own_earlier[i]).any(axis=1)]
                if not len(at):
                    continue
                first = np.cumsum(sizes[at]) - sizes[at]
                held = values[np.arange(sizes[at].sum()) + np.repeat(starts[at] - first, sizes[at])]
                same = mine[np.minimum(np.searchsorted(mine, held), len(mine) - 1)] == held
                common = np.add.reduceat(same.astype(np.int64), first)
                linked = at[similar[1] * common >= similar[0] * (sizes[at] + len(mine) - common)]
                # one link to each group is enough
                linked = linked[np.unique(groups[linked], return_index=True)[1]]
                found += [(node, names[x]) for x in linked]
        return pa.table({"a": pa.array([x for x, _ in found], pa.binary()), "b": pa.array([x for _, x in found], pa.binary())})

    def blocks_of(count: Column) -> Column:
        return F.ceil(count / BLOCK_NODES)

    def at(count: str) -> Column:
        return F.pmod(F.xxhash64("node"), F.col(count))

    def every(count: str) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.col(count) - 1))

    grouped = nodes.join(roots, "node", "left").select("node", "left", F.coalesce("root", "node").alias("root"))
    single = grouped.select("node", "left", "root", F.posexplode("left").alias("band", "hash"))
    parts = single.groupBy("hash", "root").agg(F.count("*").alias("nodes"))
    shared = parts.groupBy("hash").agg(F.sum("nodes").alias("all"), F.max(F.struct("nodes", "root")).alias("largest"))
    sizes = shared.where((F.col("all") > least) & (F.col("all") > F.col("largest.nodes"))).select(
        "hash",
        F.col("largest.root").alias("main"),
        blocks_of(F.col("all")).alias("rows"),
        blocks_of(F.col("all") - F.col("largest.nodes")).alias("columns"),
    )
    dealt = saved(single.join(sizes, "hash"))
    columns = ["node", "left", "root", "band", "hash"]
    members = dealt.select(*columns, at("rows").alias("i"), every("columns").alias("j"))
    others = dealt.where("root != main").select(*columns, every("rows").alias("i"), at("columns").alias("j"))
    left, right = (
        x.join(sets, "node").toDF(*columns, "i", "j", "shingles").groupBy("hash", "i", "j") for x in (members, others)
    )
    return left.cogroup(right).applyInArrow(work, "a binary, b binary")


def near_duplicates(
    documents: DataFrame,
    size: int = SHINGLE_WORDS,
    similar: tuple[int, int] = SIMILAR,
    bands: int = BANDS,
    band_rows: int = BAND_ROWS,
    small_bucket: int = SMALL_BUCKET,
    centres: int = CENTRES,
) -> DataFrame:
    """Group documents (doc_id, text) by links of near duplicates.

    Returns for each row doc_id, mark (a hash of its text), n_shingles, component_id (the smallest
    doc_id that links reach, its own included), kept (whether that is its own) and group (a key that
    the rows of a group have in common, and null for a row without shingles).

    Null and empty texts, and texts of white space, have no shingles and no links. Rows that repeat
    a doc_id are documents of their own; a null doc_id is never a group's component_id unless all
    are null. Other columns are ignored. An empty table gives an empty result.
    """
    rows = saved(signatures(documents, size, bands, band_rows))
    nodes = (
        rows.where("node is not null")
        .groupBy("node")
        .agg(
            F.min("doc_id").alias("smallest"),
            F.min(F.struct("doc_id", "mark")).alias("row"),
            F.first("bands").alias("bands"),
        )
    )
    pairs = saved(candidates(nodes.select("node", "bands"), bands, small_bucket, centres))
    involved = pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct()
    wanted = nodes.join(involved, "node").select("node", "row.doc_id", "row.mark")
    sets = saved(full_sets(documents, wanted, size))

    # each node's likeliest partner first; then whatever pairs still join different components
    best = pairs.groupBy("a").agg(F.max_by("b", F.struct("shared", "b")).alias("b"))
    links = saved(confirmed(best, sets, similar))
    roots = components(links)
    ends = [roots.select(F.col("node").alias(x), F.col("root").alias(f"{x}_root")) for x in "ab"]
    apart = F.coalesce("a_root", "a") != F.coalesce("b_root", "b")
    open_pairs = (
        pairs.join(best, ["a", "b"], "left_anti").join(ends[0], "a", "left").join(ends[1], "b", "left").where(apart)
    )
    links = saved(links.union(confirmed(open_pairs, sets, similar)))
    roots = components(links)
    banded = nodes.join(involved, "node").select("node", F.slice("bands", 1, bands).alias("left"))
    late = saved(late_links(banded, roots, sets, similar, small_bucket))
    if not late.isEmpty():
        roots = components(links.union(late))

    named = nodes.select("node", "smallest").join(roots, "node", "left")
    named = named.select("node", "smallest", F.coalesce("root", "node").alias("root"))
    groups = named.groupBy("root").agg(F.min("smallest").alias("component_id"))
    of_node = named.join(groups, "root").select("node", "component_id", F.col("root").alias("group"))
    component = F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
    return rows.join(of_node, "node", "left").select(
        "doc_id",
        "mark",
        "n_shingles",
        component.alias("component_id"),
        F.col("doc_id").eqNullSafe(component).alias("kept"),
        "group",
    )


def near_duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Every document with its shingle count and group of near duplicates."""
    found = near_duplicates(spark.read.parquet(f"{tables}/documents.parquet"))
    return found.select("doc_id", "n_shingles", "component_id", "kept")
