"""Approximate queries against brute-force counts, with their stated error bounds."""

import hashlib

import pytest

from starload.plans import checks
from starload.sources.tables import read_input


def key(label: str) -> str:
    return hashlib.sha256(label.lower().encode("utf-8")).hexdigest()


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_top_locations_within_bound(spark, request, which):
    folder = request.getfixturevalue(which)
    rows = read_input(spark, folder, "trip_lines").select("region").collect()
    n = len(rows)
    exact: dict[str, int] = {}
    for r in rows:
        if r.region:
            exact[key(r.region)] = exact.get(key(r.region), 0) + 1
    k = 10
    got = {r.cdregion: r.est_trips for r in checks.approx_top_locations(spark, folder, k).collect()}
    assert len(got) <= k
    for cd, est in got.items():
        assert abs(est - exact[cd]) <= 0.001 * n
    kth = sorted(exact.values(), reverse=True)[min(k, len(exact)) - 1]
    for cd, c in exact.items():
        if c > kth + 0.002 * n:
            assert cd in got
        if c < kth - 0.002 * n:
            assert cd not in got


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_distinct_regions_per_source_within_five_percent(spark, request, which):
    folder = request.getfixturevalue(which)
    exact: dict[str, set] = {}
    for r in read_input(spark, folder, "trip_lines").select("region", "datasource").collect():
        if r.region and r.datasource:
            exact.setdefault(key(r.datasource), set()).add(key(r.region))
    got = {r.cddatasource: r.est_regions for r in checks.approx_distinct_regions_per_source(spark, folder).collect()}
    assert set(got) == set(exact)
    for cd, regions in exact.items():
        assert abs(got[cd] - len(regions)) <= 0.05 * len(regions)
