"""Groups of near duplicates against comparing all pairs. Texts are made up."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa

from flightdeck.llm import near_duplicates as module
from flightdeck.llm.components import components
from flightdeck.llm.near_duplicates import _block_candidates, _sketch, near_duplicates

SCHEMA = "doc_id long, text string, n string, id string, signature string"


def _expected(rows, k, percent):
    sets, parent = {}, {}
    for i, t, *_ in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets[i] = {tuple(w[p : p + k]) for p in range(max(len(w) - k + 1, 1))} if w else set()
        parent[i] = i

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a, x in sets.items():
        for b, y in sets.items():
            if a < b and x and 100 * len(x & y) >= percent * len(x | y):
                ra, rb = root(a), root(b)
                parent[max(ra, rb)] = min(ra, rb)
    return {i: (len(s), root(i)) for i, s in sets.items()}


def test_groups_match_all_pairs(spark):
    for seed, k, percent in ((1, 4, 85), (2, 5, 80), (3, 2, 50)):
        rng = random.Random(seed)
        prose = lambda n: [f"W{rng.randrange(900)}é" for _ in range(n)]
        texts = [None, "", " \n", "one", "One", "one two", "a a a a a a a a", "a a a a a a"]
        passage = prose(25)
        for _ in range(12):
            base = prose(rng.randint(20, 120))
            for _ in range(rng.choice([1, 2, 40])):
                copy = base[:]
                for _ in range(rng.randrange(6)):
                    at = rng.randrange(len(copy))
                    copy[at : at + rng.randrange(2)] = prose(1)
                if rng.random() < 0.3:
                    copy += passage
                texts.append(" ".join(copy))
        ids = rng.sample(range(5000), len(texts))
        rows = [(i, t, None, "x", "y") for i, t in zip(ids, texts, strict=True)]
        got = near_duplicates(spark.createDataFrame(rows, SCHEMA), n_words=k, percent=percent).collect()
        assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == _expected(rows, k, percent)


def test_shingles_that_share_a_bucket_by_chance_change_no_groups(spark, monkeypatch):
    monkeypatch.setattr(module, "BUCKET_BITS", 3)
    rng = random.Random(8)
    texts = [" ".join(f"w{rng.randrange(500)}" for _ in range(60)) for _ in range(30)]
    rows = [(i, t, None, "x", "y") for i, t in enumerate([*texts, *(t + " end" for t in texts[:10])])]
    got = near_duplicates(spark.createDataFrame(rows, SCHEMA), n_words=4, percent=85).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == _expected(rows, 4, 85)


def test_sketches_rule_out_no_similar_sets():
    rng = np.random.default_rng(4)
    top = np.iinfo(np.int64).max
    for _ in range(300):
        n = int(rng.integers(1, 3000))
        own = rng.integers(-top, top, n)
        other = own.copy()
        # As many other shingles as a similarity of 0.8 allows.
        if rng.random() < 0.5:
            other[: n // 9] = rng.integers(-top, top, n // 9)
        else:
            other = np.append(own, rng.integers(-top, top, n // 4))
        left, right = (
            pa.table({"hub": [0], "i": [0], "j": [0], "id": [i], "n": [len(x)], "sketch": [_sketch(x).tolist()]})
            for i, x in enumerate((own, other))
        )
        assert _block_candidates(80)(left, right)["id"].to_pylist() == [0, 1]


def test_no_links(spark):
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = [(5, None, None, None, None), (6, "some words", None, None, None)]
    got = near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {5: (0, 5), 6: (1, 6)}


def test_long_chains_stay_whole(spark):
    rng = random.Random(6)
    many = [rng.sample(range(start, start + 100), rng.randint(2, 30)) for start in range(0, 10_000, 100)]
    # The short chain is alone, as others would keep the search going for it.
    for chains in ([[1, 4, 3, 5, 2]], many):
        links = [link for chain in chains for link in zip(chain, chain[1:], strict=False)]
        got = components(spark.createDataFrame(links, "a long, b long")).collect()
        want = sorted((i, min(chain)) for chain in chains for i in chain if i != min(chain))
        assert sorted((r.id, r.component) for r in got) == want
