"""Graph queries against plain-Python versions over the same edges."""

from __future__ import annotations

from collections import defaultdict, deque

import numpy as np
import pytest

from flightdeck import jobs
from tests.compare import duckdb_rows


@pytest.fixture(scope="module", params=["sf001", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def _edges(data_dir, where="cancelled = 0 AND origin_airport <> destination_airport"):
    _, rows = duckdb_rows(
        data_dir,
        "SELECT origin_airport, destination_airport, COUNT(*) FROM flights "
        f"WHERE origin_airport IS NOT NULL AND destination_airport IS NOT NULL AND {where} GROUP BY ALL",
    )
    return rows


def test_two_hop_reachability(spark, data_dir):
    out = defaultdict(set)
    for o, d, _ in _edges(data_dir):
        out[o].add(d)
    expected = {}
    for a, direct in out.items():
        two = set().union(*(out.get(b, set()) for b in direct)) - direct - {a}
        expected[a] = (len(direct), len(two))
    got = {r.airport_code: (r.nonstop, r.one_stop) for r in jobs.two_hop_reachability(spark, data_dir).collect()}
    assert got == expected


def test_min_hops_from_hub(spark, data_dir):
    _, hub_rows = duckdb_rows(
        data_dir,
        "SELECT origin_airport FROM flights WHERE origin_airport IS NOT NULL GROUP BY 1 "
        "ORDER BY COUNT(*) DESC, origin_airport COLLATE \"C\" LIMIT 1",
    )
    hub = hub_rows[0][0]
    out = defaultdict(set)
    for o, d, _ in _edges(data_dir):
        out[o].add(d)
    hops = {hub: 0}
    queue = deque([hub])
    while queue:
        a = queue.popleft()
        for b in out.get(a, ()):
            if b not in hops:
                hops[b] = hops[a] + 1
                queue.append(b)
    got = {r.airport_code: r.hops for r in jobs.min_hops_from_hub(spark, data_dir).collect()}
    assert got == hops


def test_connected_components(spark, data_dir):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for o, d, _ in _edges(data_dir, where="true"):
        ra, rb = find(o), find(d)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    members = defaultdict(list)
    for x in list(parent):
        members[find(x)].append(x)
    expected = {}
    for group in members.values():
        label = min(group)
        for x in group:
            expected[x] = (label, len(group))
    got = {r.airport_code: (r.component, r.component_size) for r in jobs.route_connected_components(spark, data_dir).collect()}
    assert got == expected


def test_pagerank_matches_power_iteration(spark, data_dir):
    edges = _edges(data_dir)
    nodes = sorted({o for o, _, _ in edges} | {d for _, d, _ in edges})
    index = {c: i for i, c in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for o, d, c in edges:
        w[index[o], index[d]] += c
    out = w.sum(axis=1)
    dangling = out == 0
    p = np.divide(w, out[:, None], out=np.zeros_like(w), where=out[:, None] > 0)
    r = np.full(n, 1.0 / n)
    for _ in range(10_000):
        nr = 0.15 / n + 0.85 * (r @ p + r[dangling].sum() / n)
        if np.abs(nr - r).sum() < 1e-15:
            r = nr
            break
        r = nr
    got = {row.airport_code: row.rank for row in jobs.airport_pagerank(spark, data_dir).collect()}
    assert set(got) == set(nodes)
    assert abs(sum(got.values()) - 1.0) < 1e-9
    for c, i in index.items():
        assert abs(got[c] - r[i]) < 1e-10
