"""Merged pairs, spelling variants and hard negatives against brute-force versions, on rows made up
for the tests."""

import hashlib
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from starload.llm import hard_negatives, merged_pairs, neighbours, packing, sampled_pieces, spelling_variants

RANDOM = random.Random(11)
TEXTS = [
    "It's the <|endoftext|> mark, not <|ENDOFTEXT|> or a<|startoftext|>b",
    "Größe ΣΑΣ ÉCOLE école 中文字 12 3½ don't we'll   \U0001f642!!!",
    None,
    "",
    " \n\t ",
    "x" * 3000 + " " + "ab" * 3000,
]


def test_merged_pairs_equal_the_tokenizer(documents):
    from tokenizers import Tokenizer

    path = packing.word_tokenizer()
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    rows = [*enumerate(TEXTS), (0, TEXTS[0]), (None, "no id")]
    found = merged_pairs.decode(merged_pairs.encode(documents(rows), path), path).collect()
    assert len(found) == len(rows)
    for (doc_id, text), row in zip(rows, found, strict=True):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        assert (row.doc_id, row.ids) == (doc_id, ids)
        assert row.text == tokenizer.decode(ids, skip_special_tokens=False)
        assert row.ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()


def test_packing_reads_marks_as_the_tokenizer_does(documents):
    tokens = packing.pack(documents([(1, TEXTS[0])]), packing.word_tokenizer()).orderBy("start").collect()
    assert 49407 in sum((x.tokens for x in tokens), [])


def edits(word, letters):
    cut = {word[:i] + word[i + 1 :] for i in range(len(word))}
    swapped = {word[:i] + x + word[i + 1 :] for i in range(len(word)) for x in letters}
    longer = {word[:i] + x + word[i:] for i in range(len(word) + 1) for x in letters}
    return (cut | swapped | longer) - {word}


def brute_force_variants(texts):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    runs = Counter(x.translate(lower) for text in texts for x in re.findall("[A-Za-zÀ-ÿ]+", text or ""))
    counts = {word: n for word, n in runs.items() if len(word) >= 5 and n >= 3}
    letters = {x for word in counts for x in word}
    near = {word: edits(word, letters) & counts.keys() for word in counts}
    form = {word: min(own, key=lambda x: (-counts[x], x), default=None) for word, own in near.items()}
    form = {word: x if x and counts[x] >= 2 * counts[word] else None for word, x in form.items()}

    def root(word):
        return root(form[word]) if form[word] else word

    return {(word, form[word], root(word), n, len(near[word]), counts.get(form[word])) for word, n in counts.items()}


def test_spelling_variants_match_brute_force(documents):
    words = ["colour", "color", "colours", "coloür", "Ärger", "ärger", "aaaaa", "aaaaaa", "aaaaab", "tiny", "z" * 70, "z" * 71]
    texts = [" ".join(RANDOM.choices(words, weights=range(1, len(words) + 1), k=60)) for _ in range(8)]
    texts += ["colour,COLOUR;colour\ncolour×colour 中colour中"] * 9 + ["end", "ing", None, "", "color" * 3]
    texts += ["stone " * 20 + "stonr " * 8 + "stomr " * 3]
    found = spelling_variants.variants(documents(list(enumerate(texts)))).collect()
    assert {tuple(x) for x in found} == brute_force_variants(texts)
    assert any(x.form and x.root != x.form for x in found)


def test_near_words_are_found_without_the_driver(spark, monkeypatch):
    def refused(*_):
        raise AssertionError("the vocabulary passes through the driver")

    words = spark.createDataFrame([("house", 9), ("mouse", 4), ("houses", 3), ("hguse", 3), ("garden", 5)], "word string, n long")
    with monkeypatch.context() as patch:
        for owner, name in ((type(words), "toArrow"), (type(words), "collect"), (type(spark.sparkContext), "broadcast")):
            patch.setattr(owner, name, refused)
        near = spelling_variants.near_words(words)
    # "o" and "g" reduce to one symbol
    pairs = {("house", "mouse"), ("house", "houses"), ("house", "hguse")}
    counts = dict(tuple(x) for x in words.collect())
    assert sorted(map(tuple, near.collect())) == sorted((a, b, counts[b]) for x, y in pairs for a, b in ((x, y), (y, x)))


def test_hard_negatives_match_brute_force(spark):
    centres = np.random.default_rng(3).normal(size=(4, 6))
    rows = []
    for i in range(900):
        vector = (centres[i % 4] + np.random.default_rng(i).normal(size=6) * 0.7).tolist()
        rows.append((i, vector, i % 4 if i % 5 else (i + 1) % 4, "extra"))
    rows += [(1000 + i, rows[7][1], 1, None) for i in range(30)]
    rows += [(2000, None, 1, None), (2001, [math.nan] * 6, 1, None), (2002, [None] * 6, 1, None), (2003, rows[3][1], None, None)]
    rows += [(2004, [1.0], 1, None), (None, rows[3][1], 1, None), (100, rows[100][1], rows[100][2], "again")]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int, vector string")

    own = {i: (label, np.floor(256 * np.array(x)).astype(int)) for i, x, label, _ in rows if i is not None and (i < 2000)}
    expected = set()
    for a in (x for x in own if x % 50 == 0):
        scores = {i: int(x @ own[a][1]) for i, (_, x) in own.items()}
        order = sorted(scores, key=lambda i: (-scores[i], i))
        for p in [i for i in order if own[i][0] == own[a][0] and i != a][:5]:
            fits = [i for i in order if own[i][0] != own[a][0] and 30 * scores[p] <= 100 * scores[i] <= 90 * scores[p]]
            expected |= {(a, p, rank + 1, i, scores[p], scores[i]) for rank, i in enumerate(fits[:10])}
    found = hard_negatives.hard_negatives(table, every=50).collect()
    assert {tuple(x) for x in found} == expected and len(found) == len(expected) > 100


def test_a_search_may_stop_before_the_last_cell():
    points = np.repeat(np.eye(4, dtype=np.int64) * 1000, 400, axis=0)
    table = pa.table({"vec_id": np.arange(1600), "label": np.zeros(1600, np.int64), "vector": pa.array(points.tolist())})
    index = hard_negatives.MultiIndex(table, [np.array([[1000.0, 0.0], [0.0, 1000.0], [0.0, 0.0]])] * 2)
    seen = []

    def wanted(ids, labels):
        seen.extend(ids)
        return labels == 0

    ((ids, _),) = index.best(np.array([1, 0, 0, 0]) * 1000, wanted, [(-np.inf, np.inf)], 5)
    assert ids.tolist() == [0, 1, 2, 3, 4] and len(seen) < 1600


def test_a_long_stretch_without_cuts_decodes_to_itself(documents):
    """Longer than the text whose lattice is held at once."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    text = "ation" * 60_000 + " and the rest"
    found = sampled_pieces.decode(sampled_pieces.encode(documents([(1, text), (2, "ation")]), model), model).collect()
    assert [x.text for x in found] == [text, "ation"] and len(found[0].ids) < len(text) / 2


def test_neighbours_of_vectors_of_mixed_lengths(spark):
    rows = [(i, [1.0, i / 10]) for i in range(8)] + [(50, [1.0]), (100, [1.0, 2.0, 3.0])]
    found = neighbours.nearest_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert [(x.query_id, x.vec_id) for x in found] == [(0, i) for i in range(1, 6)]


def test_empty_tables(spark, documents):
    path = packing.word_tokenizer()
    assert merged_pairs.decode(merged_pairs.encode(documents([]), path), path).count() == 0
    assert spelling_variants.variants(documents([])).count() == 0
    table = spark.createDataFrame([], "vec_id long, embedding array<double>, label int")
    assert hard_negatives.hard_negatives(table).where(F.lit(True)).count() == 0
