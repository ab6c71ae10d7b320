"""Sampled segmentations of texts into the pieces of a SentencePiece model, and their decoding.

A stretch of text can be cut into pieces in many ways, which form a lattice. Forward filtering adds up
the probability of all ways to reach each place; backward sampling then draws one way from the end.
Texts are cut into stretches only between two bytes that no piece has side by side, so no way is lost.
The draws are seeded by the row's key, so a repeated run gives the same pieces. Bytes that no piece
covers have pieces of their own, so every text can be encoded and decoding gives it back exactly.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.llm.words import Words, blocks, mix, text_bytes

HASH_BASE = np.uint64(0x9E3779B97F4A7C15)
SLOT_BITS = 20
#: Bytes of text whose equal stretches are drawn together, and bytes whose lattice is held at once.
BLOCK_BYTES, LATTICE_BYTES = 2 << 20, 1 << 18


class Pieces:
    """The pieces of a model file as bytes, and where to find them by a hash."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        self.bytes: list[bytes] = []
        self.of_byte = np.zeros(256, np.int64)
        self.costs = np.zeros(len(model))
        by_hash: dict[int, int] = {}
        for i in range(len(model)):
            piece = model.id_to_piece(i)
            text = b"" if model.is_control(i) or model.is_unknown(i) else piece.replace("▁", " ").encode()
            if model.is_byte(i):
                text = bytes([int(piece[3:5], 16)])
                self.of_byte[text[0]] = i
            elif text:
                by_hash[self.hash(text)] = i
            self.bytes.append(text)
            # the model ranks its pieces; frequencies fall about as one over the rank
            self.costs[i] = -np.log(2.0 - model.get_score(i))
        #: Whether some piece has the second byte right after the first.
        self.joined = np.zeros((256, 256), bool)
        for text in self.bytes:
            self.joined[list(text[:-1]), list(text[1:])] = True
        self.byte_cost = 2 * self.costs.min()
        self.longest = max(map(len, self.bytes))
        self.hashes = np.array(sorted(by_hash), np.uint64)
        self.ids = np.array([by_hash[x] for x in sorted(by_hash)], np.int64)
        self.slots = np.zeros(1 << SLOT_BITS, bool)
        self.slots[(self.hashes >> np.uint64(64 - SLOT_BITS)).astype(np.int64)] = True

    @staticmethod
    def hash(text: bytes) -> int:
        rolled = np.zeros(1, np.uint64)
        for x in text:
            rolled = rolled * HASH_BASE + np.uint64(x + 1)
        return int(mix(rolled)[0])

    def edges(self, data: np.ndarray, left: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, length and id of every piece in `data` that ends within its stretch; `left` is the
        number of bytes from each place to the end of its stretch."""
        at = np.arange(len(data))
        found = [(at, np.ones(len(data), np.int64), self.of_byte[data])]
        rolled = np.zeros(len(data), np.uint64)
        for length in range(1, self.longest + 1):
            inside = left[at] >= length
            at, rolled = at[inside], rolled[inside]
            if not len(at):
                break
            rolled = rolled * HASH_BASE + data[at + length - 1].astype(np.uint64) + np.uint64(1)
            mixed = mix(rolled)
            likely = np.flatnonzero(self.slots[(mixed >> np.uint64(64 - SLOT_BITS)).astype(np.int64)])
            place = np.minimum(np.searchsorted(self.hashes, mixed[likely]), len(self.hashes) - 1)
            same = self.hashes[place] == mixed[likely]
            found.append((at[likely[same]], np.full(same.sum(), length), self.ids[place[same]]))
        starts, lengths, ids = (np.concatenate(x) for x in zip(*found, strict=True))
        return starts, lengths, ids

    def priced(self, data: np.ndarray, left: np.ndarray, sharpness: float) -> tuple[np.ndarray, ...]:
        """The edges of `data` as start, length, id and log-probability."""
        begin, length, ids = self.edges(data, left)
        return begin, length, ids, np.where(self.of_byte[data[begin]] == ids, self.byte_cost, self.costs[ids]) * sharpness

    def sample(self, texts: pa.Array, keys: np.ndarray, sharpness: float) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of all texts end to end, and the bounds of each text's."""
        data, offsets = text_bytes(texts)
        if not len(data):
            return np.zeros(0, np.int32), np.zeros(len(texts) + 1, np.int64)
        begins = np.append(True, ~self.joined[data[:-1], data[1:]])
        begins[offsets[:-1][np.diff(offsets) > 0]] = True
        starts = np.flatnonzero(begins)
        first = np.searchsorted(starts, offsets)
        text = np.repeat(np.arange(len(texts)), np.diff(first))
        seeds = mix(keys[text] + mix((np.arange(len(starts)) - first[text]).astype(np.uint64)))
        edges = np.append(starts, len(data))
        counts, found = [], []
        for a, b in runs(edges, BLOCK_BYTES):
            part = self.stretches(data[edges[a] : edges[b]], edges[a : b + 1] - edges[a], seeds[a:b], sharpness)
            counts.append(part[0])
            found.append(part[1])
        return np.concatenate(found), np.concatenate([[0], np.cumsum(np.concatenate(counts))])[first]

    def stretches(self, data: np.ndarray, edges: np.ndarray, seeds: np.ndarray, sharpness: float) -> tuple[np.ndarray, np.ndarray]:
        """How many pieces each stretch has, and the pieces of all of them end to end."""
        starts, ends = edges[:-1], edges[1:]
        _, sample, which = np.unique(Words(data, starts, ends, np.array([0, len(starts)])).hashes(), return_index=True, return_inverse=True)
        # equal stretches side by side, so that their draws read the same part of a lattice
        same = np.argsort(which, kind="stable")
        uses = np.concatenate([[0], np.cumsum(np.bincount(which))])
        sizes = np.concatenate([[0], np.cumsum((ends - starts)[sample])])
        drawn = []
        for a, b in runs(sizes, LATTICE_BYTES):
            active = same[uses[a] : uses[b]]
            if sizes[b] - sizes[a] > LATTICE_BYTES:
                own = data[starts[sample[a]] : ends[sample[a]]]
                drawn += [(active[i : i + 1], x) for i in range(len(active)) for x in self.long_stretch(own, seeds[active[i]], sharpness)]
            else:
                drawn += self.lattice(data, starts[sample[a:b]], ends[sample[a:b]], which[active] - a, active, seeds[active], sharpness)
        count = np.zeros(len(starts), np.int64)
        for at, ids in drawn:
            count[at] += len(ids) // len(at)
        bounds = np.concatenate([[0], np.cumsum(count)])
        result, open_ends = np.zeros(bounds[-1], np.int32), bounds[1:].copy()
        for at, ids in drawn:
            if len(at) == 1:
                open_ends[at[0]] -= len(ids)
                result[open_ends[at[0]] : open_ends[at[0]] + len(ids)] = ids
            else:
                open_ends[at] -= 1
                result[open_ends[at]] = ids
        return count, result

    def lattice(
        self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, which: np.ndarray, active: np.ndarray, seed: np.ndarray, sharpness: float
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        """Draws for stretches that `which` names, as lists of stretches and their next piece from the
        end. A stretch of n bytes has n + 1 places between them."""
        sizes = ends - starts
        total = np.cumsum(sizes)
        inner = np.arange(total[-1]) - np.repeat(total - sizes, sizes)
        distinct = data[np.repeat(starts, sizes) + inner]
        number = np.repeat(np.arange(len(sizes)), sizes)
        begin, length, ids, cost = self.priced(distinct, sizes[number] - inner, sharpness)
        source = begin + number[begin]
        target = source + length
        depth = inner[begin] + length
        order = np.lexsort((target, depth))
        reach = np.zeros(total[-1] + len(sizes))
        for edges in np.split(order, np.cumsum(np.bincount(depth))[:-1]):
            if len(edges):
                value = reach[source[edges]] + cost[edges]
                groups = np.flatnonzero(np.append(True, np.diff(target[edges]) > 0))
                top = np.maximum.reduceat(value, groups)
                spread = np.repeat(top, np.diff(np.append(groups, len(edges))))
                reach[target[edges][groups]] = top + np.log(np.add.reduceat(np.exp(value - spread), groups))
        ladder, source, ids = self.ladder(source, target, ids, cost, reach)
        home = (total - sizes + np.arange(len(sizes)))[which]
        place, drawn = home + sizes[which], []
        while len(active):
            seed = mix(seed + np.uint64(1))
            edge = np.minimum(np.searchsorted(ladder, place + chance(seed), side="right"), len(ladder) - 1)
            drawn.append((active, ids[edge]))
            place = source[edge]
            going = place > home
            place, active, seed, home = place[going], active[going], seed[going], home[going]
        return drawn

    @staticmethod
    def ladder(source: np.ndarray, target: np.ndarray, ids: np.ndarray, cost: np.ndarray, reach: np.ndarray) -> tuple[np.ndarray, ...]:
        """Edges ordered by target, with the target plus the summed share of the edges into it."""
        order = np.argsort(target, kind="stable")
        source, target, ids = source[order], target[order], ids[order]
        share = np.exp(reach[source] + cost[order] - reach[target])
        groups = np.flatnonzero(np.append(True, np.diff(target) > 0))
        counts = np.diff(np.append(groups, len(target)))
        summed = np.cumsum(share)
        summed -= np.repeat(summed[groups] - share[groups], counts)
        summed[groups + counts - 1] = 1.0
        return target + np.minimum(summed, 1.0), source, ids

    def long_stretch(self, data: np.ndarray, seed: np.uint64, sharpness: float) -> list[np.ndarray]:
        """The pieces drawn for one stretch of any length, as runs from the end. Only the forward sums
        of all places are kept; the pieces themselves are found again, window by window, on the way back."""

        def into(a: int, b: int) -> tuple[np.ndarray, ...]:
            """The edges that end behind place a and up to place b."""
            low = max(a - self.longest, 0)
            begin, length, ids, cost = self.priced(data[low:b], np.arange(b - low, 0, -1), sharpness)
            fits = begin + length + low > a
            return begin[fits] + low, (begin + length)[fits] + low, ids[fits], cost[fits]

        reach = np.zeros(len(data) + 1)
        windows = [(a, min(a + LATTICE_BYTES, len(data))) for a in range(0, len(data), LATTICE_BYTES)]
        for a, b in windows:
            source, target, _, cost = into(a, b)
            order = np.argsort(target, kind="stable")
            source, cost = source[order], cost[order]
            ends = np.cumsum(np.bincount(target - a - 1)).tolist()
            for i, (x, y) in enumerate(zip([0, *ends[:-1]], ends, strict=True)):
                reach[a + 1 + i] = np.logaddexp.reduce(reach[source[x:y]] + cost[x:y])
        place, found, seeds = len(data), [], np.array([seed])
        for a, b in reversed(windows):
            source, target, ids, cost = into(a, b)
            ladder, source, ids = self.ladder(source, target, ids, cost, reach)
            drawn = []
            while place > a:
                seeds = mix(seeds + np.uint64(1))
                edge = min(int(np.searchsorted(ladder, place + chance(seeds)[0], side="right")), len(ladder) - 1)
                drawn.append(ids[edge])
                place = int(source[edge])
            found.append(np.array(drawn[::-1], np.int64))
        return found


def chance(seeds: np.ndarray) -> np.ndarray:
    """A number from 0 to just below 1 for each seed."""
    return (seeds >> np.uint64(12)).astype(np.float64) / (1 << 52) * (1 - 1e-9)


def runs(edges: np.ndarray, most: int) -> Iterator[tuple[int, int]]:
    """Cut neighbouring stretches, given by their `edges`, into runs of at most `most` bytes, or one."""
    start = 0
    while start < len(edges) - 1:
        end = max(int(np.searchsorted(edges, edges[start] + most, side="right")) - 1, start + 1)
        yield start, end
        start = end


LOADED: dict[str, Pieces] = {}


def loaded(path: str) -> Pieces:
    """This Python worker's pieces of a model file, kept from task to task."""
    if path not in LOADED:
        LOADED[path] = Pieces(path)
    return LOADED[path]


def encode(documents: DataFrame, model: str, sharpness: float = 1.0) -> DataFrame:
    """(doc_id, ids): a sampled segmentation of each whole text into the pieces of `model`, a file
    that all executors can read. A higher `sharpness` draws likely segmentations more often.

    Null texts have null ids, empty texts none. Rows with one doc_id and text get equal ids.
    """
    rows = documents.select("doc_id", "text", F.xxhash64("doc_id").alias("key"))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch, "text", BLOCK_BYTES):
                ids, bounds = loaded(model).sample(block["text"], block["key"].to_numpy().view(np.uint64), sharpness)
                lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids), mask=block["text"].is_null())
                yield pa.RecordBatch.from_arrays([block["doc_id"], lists], ["doc_id", "ids"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(work, f"doc_id {kind}, ids array<int>")


def decode(encoded: DataFrame, model: str) -> DataFrame:
    """(doc_id, ids, text): the exact texts that `encode` was given."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = np.array(loaded(model).bytes, object)
        for batch in batches:
            texts = [None if x.values is None else b"".join(own[x.values.to_numpy()].tolist()) for x in batch["ids"]]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary()).cast(pa.string())], ["doc_id", "ids", "text"])

    kind = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.mapInArrow(work, f"doc_id {kind}, ids array<int>, text string")


def encoded_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The sampled pieces of every document, with a digest of the text that they decode to."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    found = decode(encode(spark.read.parquet(f"{tables}/documents.parquet"), model), model)
    return found.select("doc_id", "ids", F.size("ids").cast("long").alias("n_pieces"), F.sha2("text", 256).alias("text_sha256"))
