"""Archives, URL filter and neighbour search on small inputs made up for the tests."""

import gzip
from itertools import islice, product

import numpy as np

from starload.llm import neighbours, url_filter, warc

HTML = "<p>" + "long enough to be shared " * 6


def test_archives_round_trip(spark, tmp_path):
    rows = [(3, "http://a/", HTML), (1, "http://b/\r\nx", HTML), (2, None, "short"), (4, "u", "short"), (5, "u", None), (None, "u", HTML)]
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), f"{tmp_path}/warc")
    found = {x.page_id: x for x in warc.read_archives(spark, f"{tmp_path}/warc").collect()}
    assert {i: (x.record_type, x.refers_to) for i, x in found.items()} == {
        1: ("response", None), 2: ("response", None), 3: ("revisit", 1), 4: ("response", None), 5: ("response", None), None: ("revisit", 1),
    }
    assert found[1].payload.decode() == HTML and found[3].payload_bytes == len(HTML) and found[5].payload_bytes == 0


def test_damaged_archives_are_salvaged():
    """The records are damaged on purpose."""
    plain = [warc.record(i, "u", b"page %d" % i, warc.hashlib.sha256(b"page %d" % i).hexdigest(), None, "now") for i in range(4)]
    for records in (plain, [gzip.compress(x) for x in plain]):
        broken = records[1][: len(records[1]) // 2] + b"??"
        found = list(warc.salvaged(b"".join([records[0], broken, records[2], records[3][:-20]])))
        assert [x.get("page_id") for x in found if "reason" not in x] == [0, 2]
        gaps = [(x["gap_start"], x["gap_end"]) for x in found if "reason" in x]
        start = len(records[0])
        assert gaps[0] == (start, start + len(broken)) and len(gaps) == 2
    assert list(warc.salvaged(b"")) == []


def test_url_rules_and_words(spark):
    urls = [
        "http://Example.com/en/1?q", "https://www.example.com/en/", "http://m.example.com/fr/x#y", "http://a.net/es/2",
        "http://aspam.org/", "http://notcom/", "example.com/en/", None, "x://cheappills.org/de/1", "http://quiet.org/de/1",
    ]
    pages = spark.createDataFrame([(i, u, None) for i, u in enumerate(urls * 3)], "page_id long, url string, html string")
    found = {x.page_id: x for x in url_filter.filter_urls(pages).collect() if x.page_id < len(urls)}
    assert [found[i].rule for i in range(8)] == ["example.com/en/", "www.example.com/en/", "com/", "net/es/", None, None, None, None]
    assert [found[i].verdict for i in range(4)] == ["block", "allow", "allow", "block"]
    assert (found[0].host, found[0].path, found[6].host, found[7].path) == ("example.com", "/en/1", "", "")
    assert found[8].verdict == "block" and found[9].verdict == "allow"


def test_rare_words_of_blocked_urls_count_among_many_others(spark):
    letters = "bcdfghjklmnpqrstvwxz"
    words = ["".join(x) for x in islice(product(letters, repeat=4), 60_000)]
    urls = [f"http://quiet/{'/'.join(words[i : i + 200])}" for i in range(0, len(words), 200)] * 3
    urls += ["http://casino/aubrietia"] * 2 + ["http://other/aubrietia"]
    pages = spark.createDataFrame([(i, u, None) for i, u in enumerate(urls)], "page_id long, url string, html string")
    found = url_filter.filter_urls(pages).groupBy("host", "verdict").count().collect()
    assert {tuple(x) for x in found} == {("quiet", "allow", 900), ("casino", "block", 2), ("other", "block", 1)}


def test_names_are_split_into_likely_words():
    costs = {"cheap": 2.0, "pills": 2.0, "che": 4.0, "app": 3.0}
    assert url_filter.split_name("cheappills", costs, 5.0) == ["cheap", "pills"]


def test_neighbours_reach_the_wanted_recall(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(3000, 16)).astype(np.float32).tolist()
    vectors[7] = vectors[8] = vectors[50]
    odd = [(5000, None), (5050, [0.0] * 16), (5100, [float("nan")] * 16), (5150, [None] * 16)]
    table = spark.createDataFrame([*enumerate(vectors), *odd], "vec_id long, embedding array<float>")
    found = neighbours.nearest_vectors(table).collect()
    ids, points = np.arange(3000), np.array(vectors, np.float32).astype(float)
    true = neighbours.nearest(points[::50], ids[::50], points, ids, 5)
    want = set(zip(true[0].tolist(), true[1].tolist(), strict=True))
    assert len(want & {(x.query_id, x.vec_id) for x in found}) >= 0.9 * len(want)
    assert [x.vec_id for x in sorted(found) if x.query_id == 50][:2] == [7, 8]
    assert neighbours.nearest_vectors(table.limit(0)).count() == 0
