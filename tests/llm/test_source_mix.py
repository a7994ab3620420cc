"""Targets against a direct computation, and copies against the targets."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from flightdeck.llm.source_mix import mix_sources

SCHEMA = "doc_id long, text string, source string, size string"


def _targets(sizes: dict, weights=(3, 1, 2)) -> dict:
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % 3] for i, s in enumerate(order)}
    left, open_, out = 1.5 * sum(sizes.values()), set(order), {}
    while open_:
        unit = left / sum(weight[s] for s in open_)
        over = {s for s in open_ if unit * weight[s] > 2 * sizes[s]}
        if not over:
            return out | {s: unit * weight[s] for s in open_}
        out |= {s: 2 * sizes[s] for s in over}
        left -= sum(out[s] for s in over)
        open_ -= over
    return out


def test_sources_come_near_their_targets(spark):
    rng = random.Random(5)
    names = ["a", "b", "é", None, "c", "c c"]
    rows = [
        (i, rng.choice([None, "", " \n"]) if i % 50 == 0 else "w " * rng.randint(1, 80), rng.choices(names, [9, 1, 1, 2, 3, 4])[0], "x")
        for i in range(3000)
    ]
    rows += [(9000 + i, "w " * 30, "a", "x") for i in range(2000)]
    result = mix_sources(spark.createDataFrame(rows, SCHEMA))
    got = result.collect()
    assert len(got) == len(rows)
    sizes, taken = defaultdict(int), defaultdict(int)
    for r in got:
        sizes[r.source] += r["size"]
        taken[r.source] += r["size"] * r.copies
        assert 0 <= r.copies <= 2
    want = _targets(sizes)
    for r in got:
        assert r.source_size == sizes[r.source]
        assert r.target == pytest.approx(want[r.source])
    for s in sizes:
        assert abs(taken[s] - want[s]) <= 2 * 80
    assert sorted(map(str, result.collect())) == sorted(map(str, got))


def test_odd_sources(spark):
    assert mix_sources(spark.createDataFrame([], SCHEMA)).count() == 0
    blank = mix_sources(spark.createDataFrame([(1, None, "a", None), (2, "", None, None)], SCHEMA)).collect()
    assert [(r["size"], r.target) for r in blank] == [(0, 0), (0, 0)]
    one = mix_sources(spark.createDataFrame([(1, "w w", None, None)] * 4, SCHEMA)).collect()
    assert sum(r["size"] * r.copies for r in one) == 12
