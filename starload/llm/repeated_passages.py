"""Removal of long passages that repeat anywhere in a corpus, by seed and extend.

Winnowing picks in every window of words its smallest n-gram hash as an anchor. Equal windows pick
equal anchors at the same place, so documents that share a passage meet in a join on anchors. An
anchor is then extended both ways over all windows that picked it. Where another place has the same
stretch, all of it repeats. Where only part of it can, at the borders of a passage, its windows are
compared one by one. Together the repeated windows are the maximal repeats over the threshold.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.llm.rows import columns as carried
from starload.llm.rows import with_document
from starload.llm.storage import saved
from starload.llm.words import Words, blocks, grams, mix, whole_grams

#: Words in the shortest passage that is removed, and in an anchor.
PASSAGE_WORDS, ANCHOR_WORDS = 35, 8


def picked(hashes: np.ndarray, window: int) -> np.ndarray:
    """For each window of hashes, the place of its smallest, the last one of equals."""
    place, length = np.arange(len(hashes)), 1
    while length < window:
        step = min(length, window - length)
        left, right = place[: len(place) - step], place[step:]
        place = np.where(hashes[right] <= hashes[left], right, left)
        length += step
    return place


def stretches(texts: pa.Array, passage: int, anchor: int) -> tuple[np.ndarray, ...]:
    """Runs of neighbouring windows with one anchor. For each run: its text's number, its first
    window's place in that text, its length, the anchor's hash and a hash of all its words. Also
    the hashes of all windows, and where each run begins there."""
    words = Words.of(texts)
    hashes = words.hashes()
    windows, bounds = whole_grams(words, passage)
    if not len(windows):
        none = np.zeros(0, np.int64)
        return none, none, none, none, none, none, none
    anchors = grams(hashes, anchor)
    at = picked(anchors, passage - anchor + 1)[windows]
    contents = grams(hashes, passage)[windows]
    text = np.repeat(np.arange(len(texts)), np.diff(bounds))
    new = np.flatnonzero(np.concatenate([[True], (at[1:] != at[:-1]) | (text[1:] != text[:-1])]))
    lengths = np.diff(np.append(new, len(at)))
    whole = mix(contents[new] + np.uint64(3) * mix(contents[new + lengths - 1] + lengths.astype(np.uint64)))
    place = windows[new] - words.first[text[new]]
    return text[new], place, lengths, anchors[at[new]].view(np.int64), whole.view(np.int64), contents, new


def anchored(documents: DataFrame, passage: int, anchor: int) -> DataFrame:
    """All runs of windows of all texts: (doc_id, mark, start, length, anchor, whole)."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch, "text"):
                text, start, length, anchors, whole, _, _ = stretches(block["text"], passage, anchor)
                columns = [block["doc_id"].take(pa.array(text)), block["mark"].take(pa.array(text))]
                columns += [pa.array(x, pa.int32()) for x in (start, length)] + [pa.array(anchors), pa.array(whole)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "mark", "start", "length", "anchor", "whole"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text", F.xxhash64("text").alias("mark")).mapInArrow(
        work, f"doc_id {kind}, mark long, start int, length int, anchor long, whole long"
    )


def single_windows(texts: DataFrame, passage: int, anchor: int) -> DataFrame:
    """The windows of the runs that begin at the places in `starts`, one by one."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch, "text"):
                text, start, length, anchors, _, contents, new = stretches(block["text"], passage, anchor)
                lists = block["starts"]
                asked = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
                asked = (asked << 40) + lists.flatten().to_numpy()
                run = np.flatnonzero(np.isin((text << 40) + start, asked))
                run = np.repeat(run, length[run])
                within = np.arange(len(run)) - np.searchsorted(run, run)
                rows = pa.array(text[run])
                columns = [block["doc_id"].take(rows), block["mark"].take(rows), pa.array(start[run] + within, pa.int32())]
                columns += [pa.array(anchors[run]), pa.array(contents[new[run] + within].view(np.int64))]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "mark", "start", "anchor", "content"])

    kind = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(work, f"doc_id {kind}, mark long, start int, anchor long, content long")


def repeated_spans(documents: DataFrame, passage: int, anchor: int) -> DataFrame:
    """Runs of windows that also start elsewhere: (doc_id, mark, start, length)."""
    runs = anchored(documents, passage, anchor)
    # saved first: a join of two tables lets adaptive execution split a very common anchor
    shared = saved(runs.groupBy("anchor").count().where("count > 1").select("anchor"))
    runs = saved(runs.join(shared, "anchor"))
    kinds = saved(
        runs.groupBy("anchor", "whole").agg(
            F.count("*").alias("places"), F.min(F.struct("doc_id", "mark", "start")).alias("one")
        )
    )
    entire = runs.join(kinds.where("places > 1").select("anchor", "whole"), ["anchor", "whole"])

    # an anchor in differing stretches: one place of each is looked at window by window
    mixed = kinds.groupBy("anchor").count().where("count > 1").select("anchor")
    looked = kinds.join(mixed, "anchor").select("one.*")
    looked = looked.groupBy("doc_id", "mark").agg(F.collect_set("start").alias("starts"))
    texts = documents.select(F.col("doc_id").alias("id"), "text", F.xxhash64("text").alias("text_mark"))
    texts = texts.join(looked, F.col("id").eqNullSafe(F.col("doc_id")) & (F.col("text_mark") == F.col("mark")))
    windows = saved(single_windows(texts.select("doc_id", "mark", "text", "starts"), passage, anchor))
    again = windows.groupBy("anchor", "content").count().where("count > 1").select("anchor", "content")
    partly = windows.join(again, ["anchor", "content"])
    return entire.select("doc_id", "mark", "start", "length").union(
        partly.select("doc_id", "mark", "start", F.lit(1).alias("length"))
    )


def cut(texts: pa.Array, spans: pa.Array, passage: int) -> tuple[np.ndarray, np.ndarray, list[str | None]]:
    """The number of words, of removed words, and the text without these."""
    words = Words.of(texts)
    removed, kept = np.zeros(len(texts), np.int64), texts.to_pylist()
    for i in np.flatnonzero(spans.is_valid().to_numpy(zero_copy_only=False)):
        begin, end = words.first[i], words.first[i + 1]
        edges = np.zeros(end - begin + 1, np.int64)
        fields = spans[int(i)].values
        start, length = (fields.field(x).to_numpy() for x in ("start", "length"))
        np.add.at(edges, start, 1)
        np.add.at(edges, start + length + passage - 1, -1)
        gone = np.cumsum(edges)[:-1] > 0
        starts = words.starts[begin:end]
        after = np.append(starts[1:], words.ends[end - 1])
        removed[i] = gone.sum()
        # a removed word goes with the space behind it
        keep = np.repeat(~gone, after - starts)
        kept[i] = words.data[starts[0] : after[-1]][keep].tobytes().decode()
    return words.counts, removed, kept


def remove_repeats(documents: DataFrame, passage: int = PASSAGE_WORDS, anchor: int = ANCHOR_WORDS) -> DataFrame:
    """Take out every word covered by a window of `passage` words that also starts elsewhere in the
    corpus, in the same text or another.

    Returns for each row `document` (a struct of its columns but the text), `text` (what is left,
    with its own spacing), `n_words` and `n_removed`. Windows are judged on the input, so all copies
    of a passage go. Null and empty texts stay as they are, with no words. Rows that repeat
    another are documents of their own, so their shared windows go. An empty table gives an
    empty result.
    """
    spans = (
        repeated_spans(documents, passage, anchor)
        .groupBy(F.col("doc_id").alias("id"), F.col("mark").alias("text_mark"))
        .agg(F.collect_list(F.struct("start", "length")).alias("spans"))
    )
    rows = documents.select(carried(documents, "text").alias("document"), "text", F.xxhash64("text").alias("mark"))
    same = F.col("document.doc_id").eqNullSafe(F.col("id")) & (F.col("mark") == F.col("text_mark"))
    rows = rows.join(spans, same, "left").select("document", "text", "spans")

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch, "text"):
                counts, removed, kept = cut(block["text"], block["spans"], passage)
                columns = [block["document"], pa.array(kept, pa.string()), pa.array(counts), pa.array(removed)]
                yield pa.RecordBatch.from_arrays(columns, ["document", "text", "n_words", "n_removed"])

    return rows.mapInArrow(work, with_document(rows, "text string, n_words long, n_removed long"))


def documents_without_repeats(spark: SparkSession, tables: str) -> DataFrame:
    """Words of every document, how many of them are repeated passages, and a digest of the rest."""
    found = remove_repeats(spark.read.parquet(f"{tables}/documents.parquet"))
    plain = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return found.select("document.doc_id", "n_words", "n_removed", F.sha2(plain, 256).alias("kept_sha256"))
