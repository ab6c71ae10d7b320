"""Token ids of whole texts, encoding each distinct word once.

For a tokenizer that splits at white space and ignores it, a text's ids are those of its words end
to end. Common words then cost a table lookup instead of a run of the tokenizer.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starload.llm.words import Words

#: Words remembered by one Python worker, about 100 MB; beyond that it starts afresh.
MOST_WORDS = 3_000_000
#: Marks that begin a new token behind an ASCII letter or digit.
MARKS = np.isin(np.arange(256), list(b".,;:!?%&*#$"))
ALNUM = np.array([x < 128 and chr(x).isalnum() for x in range(256)])


class WordEncoder:
    """Encodes texts with a tokenizer file that lower-cases and drops white space."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.closes = np.zeros(self.tokenizer.get_vocab_size(), bool)
        self.closes[[i for token, i in self.tokenizer.get_vocab().items() if token.endswith("</w>")]] = True
        self.forget()

    def forget(self) -> None:
        self.hashes, self.starts, self.lengths = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.int32)

    def encoded(self, words: list[str]) -> list[np.ndarray]:
        """The ids of each word. Words of letters only are one stretch for the tokenizer, whose
        last token is marked as closing it, so they are encoded in one go."""
        found: list[np.ndarray] = [np.zeros(0, np.int32)] * len(words)
        plain = [i for i, word in enumerate(words) if word.isalpha()]
        ids = np.array(self.tokenizer.encode_batch_fast([" ".join(words[i] for i in plain)], add_special_tokens=False)[0].ids, np.int32)
        ends = np.flatnonzero(self.closes[ids]) + 1 if len(ids) else np.zeros(0, np.int64)
        if len(ends) == len(plain):
            for i, part in zip(plain, np.split(ids, ends[:-1]), strict=False):
                found[i] = part
            rest = [i for i, word in enumerate(words) if not word.isalpha()]
        else:
            rest = list(range(len(words)))
        for i, one in zip(rest, self.tokenizer.encode_batch_fast([words[i] for i in rest], add_special_tokens=False), strict=True):
            found[i] = np.array(one.ids, np.int32)
        return found

    def learn(self, hashes: np.ndarray, words: list[str]) -> None:
        """Remember the ids of words new to the table; `hashes` is sorted."""
        found = self.encoded(words)
        lengths = np.array([len(x) for x in found], np.int64)
        starts = len(self.ids) + np.cumsum(lengths) - lengths
        self.ids = np.concatenate([self.ids, *found])
        at = np.searchsorted(self.hashes, hashes)
        self.hashes = np.insert(self.hashes, at, hashes)
        self.starts, self.lengths = np.insert(self.starts, at, starts), np.insert(self.lengths, at, lengths)

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts end to end, and the bounds of each text's."""
        # the tokenizer's own marks, such as <|endoftext|>, are only found in lower case
        marked = pc.any(pc.match_substring(texts, "<|")).as_py()
        words = Words.of(texts, lower=not marked)
        data = words.data
        breaks = np.flatnonzero(MARKS[data[1:]] & ALNUM[data[:-1]]) + 1
        # a text may begin with a mark right behind the last letter of another
        breaks = np.setdiff1d(breaks, words.starts, assume_unique=True)
        starts, ends = np.sort(np.append(words.starts, breaks)), np.sort(np.append(words.ends, breaks))
        if not len(starts):
            return np.zeros(0, np.int32), np.zeros(len(texts) + 1, np.int64)
        first = np.searchsorted(starts, np.append(words.starts, len(data) + 1))[words.first]
        distinct, sample, which = np.unique(Words(data, starts, ends, first).hashes(), return_index=True, return_inverse=True)
        if len(self.hashes) > MOST_WORDS:
            self.forget()
        new = np.flatnonzero(~np.isin(distinct, self.hashes, assume_unique=True))
        if len(new):
            raw, at = data.tobytes(), sample[new]
            self.learn(distinct[new], [raw[a:b].decode() for a, b in zip(starts[at].tolist(), ends[at].tolist(), strict=True)])
        known = np.searchsorted(self.hashes, distinct)[which]
        lengths = self.lengths[known]
        total = np.concatenate([[0], np.cumsum(lengths)])
        places = np.arange(total[-1]) + np.repeat(self.starts[known] - total[:-1], lengths)
        return self.ids[places], total[first]


ENCODERS: dict[str, WordEncoder] = {}


def encoder(path: str) -> WordEncoder:
    """This Python worker's encoder for a tokenizer file, kept from task to task."""
    if path not in ENCODERS:
        ENCODERS[path] = WordEncoder(path)
    return ENCODERS[path]
