"""Operators on documents against brute-force versions, on texts made up for the tests."""

import os
import random
import re
from collections import Counter
from itertools import combinations

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from starload.llm import linear, near_duplicates, packing, quality_labels, quality_rules, repeated_passages, sampled_pieces, toxicity

WORD = re.compile(r"[^\x20\x09-\x0D]+")
RANDOM = random.Random(5)


def prose(words):
    return " ".join(RANDOM.choice(["stone", "river", "Moss", "old", "walks", "über", "light"]) + str(RANDOM.randrange(500)) for _ in range(words))


PASSAGE = prose(50)
BASE = prose(120)
ROWS = [
    (1, BASE),
    (2, BASE.upper() + "\t"),
    (3, BASE.replace(BASE.split()[60], "changed", 1)),
    (4, f"{prose(30)} {PASSAGE}\n{prose(40)}"),
    (5, f"{prose(10)}\n{PASSAGE}"),
    (6, "a b a b " * 60),
    (7, None),
    (8, ""),
    (9, " \n\t "),
    (10, "one two"),
    (11, "One  two"),
    (12, prose(3000)),
    (12, prose(90)),
    (13, BASE),
    (13, BASE),
    (None, "no id here"),
    (None, None),
]


def test_repeated_passages_match_brute_force(documents):
    texts = [WORD.findall(text or "") for _, text in ROWS]
    windows = Counter(tuple(w[i : i + 35]) for w in texts for i in range(len(w) - 34))
    expected = Counter()
    for (doc_id, _), words in zip(ROWS, texts, strict=True):
        gone = {j for i in range(len(words) - 34) if windows[tuple(words[i : i + 35])] > 1 for j in range(i, i + 35)}
        expected[doc_id, len(words), len(gone), tuple(w for i, w in enumerate(words) if i not in gone)] += 1
    found = repeated_passages.remove_repeats(documents(ROWS)).select("document.*", "n_words", "n_removed", "text").collect()
    assert Counter((x.doc_id, x.n_words, x.n_removed, tuple(WORD.findall(x.text or ""))) for x in found) == expected


def shingles(text):
    words = [re.sub("[A-Z]", lambda x: x[0].lower(), w) for w in WORD.findall(text or "")]
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


def test_near_duplicates_match_brute_force(documents):
    sets = [shingles(text) for _, text in ROWS]
    group = list(range(len(ROWS)))
    for a, b in combinations(range(len(ROWS)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
            group = [group[a] if x == group[b] else x for x in group]
    ids = {g: min((i for (i, _), x in zip(ROWS, group, strict=True) if x == g and i is not None), default=None) for g in group}
    expected = Counter((i, len(s), ids[g]) for (i, _), s, g in zip(ROWS, sets, group, strict=True))
    found = near_duplicates.near_duplicates(documents(ROWS)).collect()
    assert Counter((x.doc_id, x.n_shingles, x.component_id) for x in found) == expected
    assert all(x.kept == (x.doc_id == x.component_id) for x in found)


def test_two_close_pages_of_a_large_template_are_linked(documents):
    """Pages of a template are too far from each other for a link, but for six pairs of them."""
    template = [prose(1) for _ in range(400)]

    def page(own):
        return " ".join([*template, *own])

    pages = [[f"page{i}word{j}" for j in range(90)] for i in range(120)]
    for i in range(0, 60, 10):
        pages[i + 1] = pages[i][:30] + pages[i + 1][30:]
    rows = [(i, page(own)) for i, own in enumerate(pages)]
    sets = [shingles(text) for _, text in rows]
    linked = {(a, b) for a, b in combinations(range(len(rows)), 2) if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])}
    assert linked == {(i, i + 1) for i in range(0, 60, 10)}
    found = near_duplicates.near_duplicates(documents(rows)).where("not kept").collect()
    assert {(x.component_id, x.doc_id) for x in found} == linked


def test_packing_keeps_every_token(documents):
    from tokenizers import Tokenizer

    path = packing.word_tokenizer()
    tokenizer = Tokenizer.from_file(path)
    found = packing.pack(documents(ROWS[:12]), path).orderBy("doc_id", "start").collect()
    for doc_id, text in ROWS[:12]:
        own = [x for x in found if x.doc_id == doc_id]
        assert sum((x.tokens for x in own), []) == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        assert all(x.length == len(x.tokens) <= 2048 and x.length & (x.length - 1) == 0 for x in own)
    assert len({x.sequence_id for x in found}) == len(found)


def test_sampled_pieces_decode_to_the_same_text(documents):
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    rows = [*ROWS, (20, "▁odd ▁ marks\u0000 and  spaces \U0001f600"), (21, "x" * 500)]
    encoded = sampled_pieces.encode(documents(rows), model)
    found = sampled_pieces.decode(encoded, model).collect()
    assert Counter((x.doc_id, x.text) for x in found) == Counter(rows)
    assert sorted(encoded.collect(), key=str) == sorted((x[:2] for x in found), key=str)


def test_pieces_may_lie_anywhere_in_a_text(documents):
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    rows = [(1, "ation" * 40), (2, "x" + " " * 8 + "y")]
    found = {x.doc_id: x.ids for x in sampled_pieces.encode(documents(rows), model, sharpness=50.0).collect()}
    pieces = sampled_pieces.loaded(model).bytes
    assert [pieces[i] for i in found[1]] == [b"ation"] * 40
    assert max(len(pieces[i]) for i in found[2]) > 1


def test_quality_rules(documents):
    menu = "Home | News | Shop | Help | About"
    good = "\n".join(f"{prose(12)}." for _ in range(5))
    rows = [(1, good), (2, f"{menu}\n{good}"), (3, "\n".join(f"{menu} {i}" for i in range(9))), (4, "too short"), (5, None)]
    found = {x.document.doc_id: x for x in quality_rules.apply_rules(documents(rows)).collect()}
    assert {i: x.kept for i, x in found.items()} == {1: True, 2: True, 3: False, 4: False, 5: False}
    assert found[1].text == found[2].text == good
    assert found[4].base_failed and (found[4].n_words, found[4].word_chars) == (2, 8)


def test_an_article_may_mention_a_stock_phrase(documents):
    article = f"{prose(40)} as the privacy policy says, {prose(40)}."
    found = quality_rules.apply_rules(documents([(1, article), (2, f"{article}\nPrivacy Policy | Terms of Use")])).collect()
    assert [(x.text, x.kept) for x in found] == [(article, True)] * 2


def test_repeats_and_symbols_are_counted(documents):
    text = "a b c d e f g h i a b c d e f g h j\n#x é$\n#x é$\n\n"
    found = quality_rules.apply_rules(documents([(1, text)])).first()
    assert (found.n_words, found.word_chars, found.n_symbols, found.n_dup_lines, found.n_repeat_words) == (22, 26, 4, 1, 16)


def test_toxicity_learns_from_labels(spark, documents):
    rows = [(i, prose(60) + (" vile insult. " if i % 4 == 0 else " ") + prose(20)) for i in range(1, 601)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i, _ in rows], "doc_id long, toxic int")
    found = toxicity.toxicity(documents([*rows, (None, None)]), labels).select("document.doc_id", "score", toxicity.held_out("document.doc_id").alias("held_out"))
    held = [x for x in found.collect() if x.held_out and x.doc_id]
    assert sum((x.score >= 0.5) == (x.doc_id % 4 == 0) for x in held) > 0.9 * len(held) > 0


def test_quality_labels_need_no_labels(documents):
    junk = [(i, " ".join(f"{w}%%%&&" for w in prose(40).split())) for i in range(100)]
    found = quality_labels.quality(documents([(i + 100, prose(80)) for i in range(300)] + junk + [(999, None)]))
    kept = {x.doc_id for x in found.where("score >= 0.5").select("document.doc_id").collect()}
    assert len(kept & set(range(100, 400))) > 290 and len(kept & set(range(100))) < 10


def test_repeated_and_letterless_words_are_counted():
    texts = pa.array(["a A a b | | é", None, "a", "a a -- 5", ""])
    echoed, bare = quality_labels.word_faults(texts)
    assert (echoed.tolist(), bare.tolist()) == ([3, 0, 0, 1, 0], [2, 0, 0, 1, 0])


def test_training_rows_are_bounded_whatever_repeats(spark):
    examples = spark.range(30_000).select("id", F.when(F.col("id") % 3 == 0, "same").otherwise(F.col("id").cast("string")).alias("text"))
    found = linear.drawn(examples, 2000)
    texts = Counter(x.text for x in found.collect())
    assert 1600 < texts.total() <= 2000 and 400 < texts["same"] < 900
    assert linear.drawn(examples, 30_000).count() == 30_000


@pytest.mark.parametrize(
    "operator",
    [repeated_passages.remove_repeats, near_duplicates.near_duplicates, quality_rules.apply_rules, quality_labels.quality],
)
def test_empty_tables(documents, operator):
    assert operator(documents([])).where(F.lit(True)).count() == 0
