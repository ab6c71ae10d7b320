"""URL filtering by rules, and where none fits by the words in host and path.

Host names run words together. A unigram model finds the likeliest split of each name (Viterbi), and
multinomial naive Bayes scores the words of host and path. It learns from the corpus itself: urls
whose host has a word of SPAM_WORDS teach it the company that such words keep. Both models know every
word of the corpus, so they are tables that names and words are joined with.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.llm.storage import saved

#: (verdict, host, path): holds for the host and its subdomains where the url's path starts so.
RULES = [
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
]
SPAM_WORDS = ("spam", "pills", "casino", "viagra", "porn", "xxx", "betting", "jackpot", "warez", "malware", "phishing")
#: Letters of the longest word that names are split into; an unknown stretch may be longer.
LONGEST_WORD = 24
#: Added to each word's count in naive Bayes; small, as most words are rare on one side.
SMOOTHING = 0.01
#: Letters, and numerals other than digits.
NAME = r"[\p{L}\p{Nl}\p{No}]+"


def split_name(name: str, costs: dict[str, float], unknown: float) -> list[str]:
    """The likeliest words of a name; an unknown stretch costs `unknown` for each letter."""
    best: list[tuple[float, int]] = [(0.0, 0)]
    for end in range(1, len(name) + 1):
        options = []
        for start in range(max(0, end - LONGEST_WORD), end):
            cost = costs.get(name[start:end], unknown * (end - start + 1))
            options.append((best[start][0] + cost, start))
        best.append(min(options))
    words, end = [], len(name)
    while end:
        start = best[end][1]
        words.append(name[start:end])
        end = start
    return words[::-1]


def split_names(names: DataFrame, words: DataFrame) -> DataFrame:
    """(name, words): the likeliest words of each distinct `name`, by the counts of `words`."""
    total = words.agg(F.sum("count")).first()[0] or 0
    seen = {x["word"]: x["count"] for x in words.where(F.col("word").isin(*SPAM_WORDS)).collect()}
    spam = {word: max(seen.get(word, 0), total // 10_000 + 1) for word in SPAM_WORDS}
    total += sum(spam.values()) - sum(seen.values())

    def stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for name in batch["name"].to_pylist():
                ends = range(2, len(name) + 1)
                rows += [(name, x) for x in {name, *(name[i:end] for end in ends for i in range(max(0, end - LONGEST_WORD), end - 1))}]
            yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in rows], pa.string()) for i in (0, 1)], ["name", "word"])

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for name, known in zip(batch["name"].to_pylist(), batch["known"].to_pylist(), strict=True):
                counts = {x["word"]: x["count"] for x in known} | spam
                costs = {word: math.log(total / count) for word, count in counts.items()}
                found.append(split_name(name, costs, math.log(total + 1)))
            yield pa.RecordBatch.from_arrays([batch["name"], pa.array(found, pa.list_(pa.string()))], ["name", "words"])

    known = F.collect_list(F.when(F.col("count").isNotNull(), F.struct("word", "count"))).alias("known")
    pieces = names.mapInArrow(stretches, "name string, word string").join(words, "word", "left")
    return pieces.groupBy("name").agg(known).mapInArrow(split, "name string, words array<string>")


def spam_scores(tokens: DataFrame) -> tuple[DataFrame, float]:
    """(host, path, score) of each url of `tokens` (host, path, n, words), a row for each of its names,
    and the score that all urls start from. A url counts `n` times."""
    spam = F.array(*map(F.lit, SPAM_WORDS))
    kinds = tokens.groupBy("host", "path").agg(F.max(F.arrays_overlap("words", spam)).alias("spam"))
    single = tokens.join(kinds, ["host", "path"]).select("host", "path", "n", "spam", F.explode("words").alias("word"))
    single = saved(single)
    counts = [F.sum(F.when(F.col("spam") == kind, F.col("n")).otherwise(0)).alias(name) for name, kind in (("bad", True), ("good", False))]
    learnt = saved(single.groupBy("word").agg(*counts))
    known, bad, good = learnt.agg(F.count("*"), F.sum("bad"), F.sum("good")).first()
    bad, good = ((x or 0) + SMOOTHING * (known + 1) for x in (bad, good))
    odds = F.log((F.col("bad") + SMOOTHING) / bad) - F.log((F.col("good") + SMOOTHING) / good)
    scores = single.join(learnt.select("word", odds.alias("odds")), "word").groupBy("host", "path")
    return scores.agg(F.sum("odds").alias("score")), math.log(bad / good)


def parts_of(url: Column) -> tuple[Column, Column]:
    """Host and path; both empty without `://`."""
    rest = F.when(F.instr(url, "://") > 0, F.expr("substring(url, instr(url, '://') + 3)")).otherwise("")
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), capitals, capitals.lower())
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_of(rules: list[tuple[str, str, str]]) -> Column:
    """The longest rule that fits `host` and `path`, as a struct of rule and verdict, or null."""
    chosen = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, host, path in sorted(rules, key=lambda x: len(x[1] + x[2])):
        fits = ((F.col("host") == host) | F.col("host").endswith(f".{host}")) & F.col("path").startswith(path)
        chosen = F.when(fits, F.struct(F.lit(host + path).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(chosen)
    return chosen


def filter_urls(pages: DataFrame, rules: list[tuple[str, str, str]] = RULES) -> DataFrame:
    """Judge each url of (page_id, url, html): page_id, host, path, rule and verdict.

    `rule` is the rule that decides, or null where the words do. Null urls, and those without
    `://`, have an empty host and path and are allowed. Null html is fine: words are known from titles
    and paths, where they stand apart. An empty table gives an empty result.
    """
    host, path = parts_of(F.col("url"))
    urls = pages.select("page_id", host.alias("host"), path.alias("path"))
    title = F.lower(F.regexp_extract("html", r"(?is)<title[^>]*>(.*?)</title>", 1))
    named = urls.select(F.lower("path").alias("text")).union(pages.select(title))
    words = named.select(F.explode(F.split("text", r"[^\p{L}]+")).alias("word")).where(F.length("word").between(2, LONGEST_WORD))
    words = saved(words.groupBy("word").count())
    sites = urls.groupBy("host", "path").agg(F.count("*").alias("n"))
    found = F.regexp_extract_all(F.concat("host", F.lit("/"), F.lower("path")), F.lit(NAME), F.lit(0))
    named = saved(sites.select("host", "path", "n", F.explode(found).alias("name")))
    names = saved(split_names(named.select("name").distinct(), words))
    scores, prior = spam_scores(saved(named.join(names, "name").drop("name")))
    judged = urls.join(scores, ["host", "path"], "left").withColumn("spam", F.coalesce("score", F.lit(0.0)) + prior > 0)
    by_words = F.when(F.col("spam"), "block").otherwise("allow")
    return judged.withColumn("ruled", rule_of(rules)).select(
        "page_id", "host", "path", "ruled.rule", F.coalesce("ruled.verdict", by_words).alias("verdict")
    )


def judged_urls(spark: SparkSession, tables: str) -> DataFrame:
    """The verdict on every page's url."""
    return filter_urls(spark.read.parquet(f"{tables}/pages.parquet"))
