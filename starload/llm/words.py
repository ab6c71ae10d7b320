"""Words and word n-grams of Arrow text columns as 64-bit hashes, computed for many rows at once.

A word is a run of characters other than space, tab, line feed, vertical tab, form feed and
carriage return. Null and empty texts have no words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

WORD_BASE = np.uint64(0x9E3779B97F4A7C13)
GRAM_BASE = np.array([0xC2B2AE3D27D4EB4B], np.uint64)
PUNCTUATION = np.array([x < 128 and not chr(x).isalnum() for x in range(256)])
#: Bytes of text hashed at once; a longer text is hashed alone.
BLOCK_BYTES = 4 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts end to end, and the offsets at which each begins."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if not len(texts) or texts.buffers()[2] is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def blocks(batch: pa.RecordBatch, column: str, most: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose texts take at most `most` bytes, or one row."""
    _, offsets = text_bytes(batch[column])
    start = 0
    while start < batch.num_rows:
        end = int(np.searchsorted(offsets, offsets[start] + most, side="right")) - 1
        end = min(max(end, start + 1), batch.num_rows)
        yield batch.slice(start, end - start)
        start = end


@dataclass
class Words:
    """Words of several texts: `starts` and `ends` are byte positions in `data`; the words of
    text i are those from `first[i]` up to `first[i + 1]`."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, lower: bool = False, plain: bool = False) -> Words:
        """`lower` turns the letters A-Z, and no others, into a-z. `plain` ends words at ASCII
        characters other than letters and digits too."""
        data, offsets = text_bytes(texts)
        if plain:
            data = np.where(PUNCTUATION[data], np.uint8(32), data)
        if lower:
            data = data + ((data >= 65) & (data <= 90)) * np.uint8(32)
        inside = np.zeros(len(data) + 1, bool)
        inside[:-1] = (data != 32) & ((data < 9) | (data > 13))
        begins = inside.copy()
        begins[1:] &= ~inside[:-1]
        ends = ~inside
        ends[0] = False
        ends[1:] &= inside[:-1]
        # a text's first byte also starts a word, and ends the one before it
        edges = offsets[:-1][np.diff(offsets) > 0]
        begins[edges] = inside[edges]
        edges = edges[edges > 0]
        ends[edges] |= inside[edges - 1]
        starts = np.flatnonzero(begins)
        return cls(data, starts, np.flatnonzero(ends), np.searchsorted(starts, offsets))

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        if not len(self.starts):
            return np.zeros(0, np.uint64)
        lengths = self.ends - self.starts
        powers = np.full(int(lengths.max()), WORD_BASE, np.uint64)
        powers[0] = 1
        powers = np.multiply.accumulate(powers)
        before = np.cumsum(lengths) - lengths
        place = np.arange(int(lengths.sum())) - np.repeat(before, lengths)
        letters = self.data[place + np.repeat(self.starts, lengths)].astype(np.uint64) + np.uint64(1)
        return mix(np.add.reduceat(letters * powers[place], before))


def grams(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of each run of `size` neighbouring hashes, in order, across text borders too."""
    if len(hashes) < size:
        return np.zeros(0, np.uint64)
    done, length, result, covered = hashes, 1, None, 0
    base = GRAM_BASE[:]
    while True:
        if size & length:
            if result is None:
                result, covered = done, length
            else:
                n = len(hashes) - covered - length + 1
                result = result[:n] * base + done[covered : covered + n]
                covered += length
        if covered == size:
            return mix(result)
        done = done[: len(done) - length] * base + done[length:]
        length *= 2
        base = base * base


def whole_grams(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions (in all words) of the n-grams that lie in one text, and their first[] bounds."""
    counts = np.maximum(words.counts - size + 1, 0)
    bounds = np.concatenate([[0], np.cumsum(counts)])
    starts = np.arange(bounds[-1]) - np.repeat(bounds[:-1], counts) + np.repeat(words.first[:-1], counts)
    return starts, bounds
