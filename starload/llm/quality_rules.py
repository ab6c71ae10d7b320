"""Line-first cleaning: judge every line, drop those that fail, then judge what is left.

A line fails for its punctuation (mostly symbols, or exclamation marks behind most words), as
navigation (a row of short items between separators) or as boilerplate (mostly stock phrases of web
pages, or a line that the text has already had). A document that loses too much of its text that
way is rejected, as is one that is too short or repeats itself.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from starload.llm.rows import columns as carried
from starload.llm.rows import with_document
from starload.llm.words import Words, blocks, grams, whole_grams

LEAST_WORDS, REPEAT_WORDS, MOST_REPEATED = 20, 8, 0.3
#: Share of its characters that a document may lose with its lines.
MOST_LOST = 0.5
#: Symbols, exclamation marks and separators a line may have for each of its words.
MOST_SYMBOLS, MOST_SHOUTS, MOST_SEPARATORS = 0.5, 0.5, 0.4
#: Share of its words that a line may have in stock phrases.
MOST_STOCK = 0.5
SYMBOLS = re.compile(r"[#*$%&|<>]+")
SEPARATORS = re.compile(r"(?:^|\s)[|»›·•>/](?=\s|$)")
BOILERPLATE = (
    "accept cookies",
    "accept all cookies",
    "use of cookies",
    "all rights reserved",
    "terms of use",
    "terms of service",
    "privacy policy",
    "enable javascript",
    "subscribe to our newsletter",
    "click here",
    "skip to content",
    "skip to main content",
)
STOCK = re.compile("|".join(BOILERPLATE))
WORD = re.compile(r"[^\x20\x09-\x0D]+")
IS_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))


def cleaned(text: str) -> tuple[str, int]:
    """The text without its failing lines, and how many lines repeat an earlier one."""
    lower = text.lower()
    phrases = any(x in lower for x in BOILERPLATE)
    marked = SYMBOLS.search(text) or SEPARATORS.search(text)
    seen: set[str] = set()
    kept, repeats = [], 0
    for line in text.split("\n"):
        words = len(line.split())
        if not words and not WORD.search(line):
            kept.append(line)
            continue
        again = line in seen
        repeats += again
        seen.add(line)
        if again or line.count("!") > MOST_SHOUTS * words:
            continue
        if marked and len(SYMBOLS.findall(line)) > MOST_SYMBOLS * words:
            continue
        if marked and len(SEPARATORS.findall(line)) > MOST_SEPARATORS * words:
            continue
        if phrases and sum(len(x.split()) for x in STOCK.findall(line.lower())) > MOST_STOCK * words:
            continue
        kept.append(line)
    return "\n".join(kept), repeats


def measures(texts: pa.Array) -> list[np.ndarray]:
    """Words, characters in words, symbols, and words in repeated windows of each text."""
    words = Words.of(texts)
    firsts = np.concatenate([[0], np.cumsum((words.data & 0xC0) != 0x80)])
    chars = np.concatenate([[0], np.cumsum(firsts[words.ends] - firsts[words.starts])])
    symbols = np.concatenate([[0], np.cumsum(IS_SYMBOL[words.data])])
    inside = np.concatenate([[0], np.cumsum(symbols[words.ends] - symbols[words.starts])])
    windows, bounds = whole_grams(words, REPEAT_WORDS)
    repeated = np.zeros(len(texts), np.int64)
    if len(windows):
        hashes = grams(words.hashes(), REPEAT_WORDS)[windows]
        for i in np.flatnonzero(np.diff(bounds) > 1):
            own = hashes[bounds[i] : bounds[i + 1]]
            ordered = np.sort(own)
            twice = ordered[1:][ordered[1:] == ordered[:-1]]
            if len(twice):
                edges = np.zeros(len(own) + REPEAT_WORDS, np.int64)
                at = np.flatnonzero(np.isin(own, twice))
                edges[at] += 1
                np.subtract.at(edges, at + REPEAT_WORDS, 1)
                repeated[i] = (np.cumsum(edges) > 0).sum()
    return [words.counts, chars[words.first[1:]] - chars[words.first[:-1]], inside[words.first[1:]] - inside[words.first[:-1]], repeated]


def apply_rules(documents: DataFrame) -> DataFrame:
    """Clean every whole text line by line and decide which documents stay.

    Returns `document` (a struct of the row's columns but the text), `text` (without failing
    lines), the measures n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words of the text
    as given, `base_failed` and `kept`. Null and empty texts have no words and are rejected. Every
    row is judged alone, so repeated rows get equal results. An empty table gives an empty result.
    """

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch, "text"):
                words, chars, symbols, repeated = measures(block["text"])
                texts = block["text"].to_pylist()
                clean = [(None, 0) if x is None else cleaned(x) for x in texts]
                left = np.array([len(x or "") for x, _ in clean])
                size = np.array([len(x or "") for x in texts])
                failed = (words < LEAST_WORDS) | (repeated > MOST_REPEATED * words)
                kept = ~failed & (size - left <= MOST_LOST * size)
                columns = [block["document"], pa.array([x for x, _ in clean], pa.string())]
                columns += [pa.array(x) for x in (words, chars, symbols, [x for _, x in clean], repeated, failed, kept)]
                yield pa.RecordBatch.from_arrays(columns, names)

    rows = documents.select(carried(documents, "text").alias("document"), "text")
    numbers = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    names = ["document", "text", *numbers, "base_failed", "kept"]
    whole = ", ".join(f"{x} long" for x in numbers)
    return rows.mapInArrow(work, with_document(rows, f"text string, {whole}, base_failed boolean, kept boolean"))


def rules_on_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The measures and the verdict of the quality rules for every document."""
    return apply_rules(spark.read.parquet(f"{tables}/documents.parquet")).select("document.doc_id", "*").drop("document", "text")
