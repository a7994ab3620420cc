"""Sharding by consistent hashing: balance, slots, common keys and movement."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from flightdeck.llm.hash_ring import place_stretches, shard_by_ring

SCHEMA = "doc_id long, key string, slot string"


def placed(spark, rows, n_shards, **options):
    df = spark.createDataFrame(rows, SCHEMA)
    found = shard_by_ring(df, n_shards, key="key", then_by=("doc_id",), **options)
    assert found.columns == ["doc_id", "key", "shard", "slot"]
    return found.collect()


def test_rows_overflow_clockwise():
    # Shard 0 has room for two of its five rows. Shard 1 is full with its own,
    # so that three rows go on to shard 2.
    found = place_stretches([5, 2, 0], [0, 1, 2], [2, 2, 3])
    assert found == [(0, 2, 0), (2, 3, 2), (5, 2, 1)]


def test_every_row_gets_a_place():
    rng = random.Random(1)
    for _ in range(300):
        n_shards = rng.randrange(1, 6)
        owners = list(range(n_shards)) + [rng.randrange(n_shards) for _ in range(rng.randrange(9))]
        rng.shuffle(owners)
        counts = [rng.choice([0, 1, 5, 40]) for _ in owners]
        total = sum(counts)
        room = [total // n_shards + (s < total % n_shards) for s in range(n_shards)]
        numbers, used = [], Counter()
        for first, count, shard in place_stretches(counts, owners, room):
            numbers += range(first, first + count)
            used[shard] += count
        assert numbers == list(range(total))
        assert [used[s] for s in range(n_shards)] == room


@pytest.mark.parametrize("n_rows", [0, 1, 7, 1000])
def test_shards_are_even_and_slots_have_no_gaps(spark, n_rows):
    # A third of the rows share one key, some have none, and ids repeat or are null.
    keys = ["common", None, "", "twice"]
    rows = [(i // 2 if i % 5 else None, keys[i % 12] if i % 12 < 4 else str(i), "x") for i in range(n_rows)]
    rows += [(i, "common", "x") for i in range(n_rows // 2)]
    slots = defaultdict(list)
    found = placed(spark, rows, 8)
    for row in found:
        slots[row.shard].append(row.slot)
    sizes = [len(slots[s]) for s in range(8)]
    assert sum(sizes) == len(rows) and max(sizes) - min(sizes) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert Counter((r.doc_id, r.key) for r in found) == Counter((r[0], r[1]) for r in rows)
    assert sorted(map(str, found)) == sorted(map(str, placed(spark, rows[::-1], 8)))


def test_equal_keys_stay_together_and_few_rows_move(spark):
    rows = [(i, f"text {i // 3}", None) for i in range(3000)]
    before = {r.doc_id: r.shard for r in placed(spark, rows, 10, slack=0.25)}
    shards = defaultdict(set)
    for doc_id, shard in before.items():
        shards[doc_id // 3].add(shard)
    assert sum(len(s) > 1 for s in shards.values()) <= 20
    more = {r.doc_id: r.shard for r in placed(spark, rows + [(9000 + i, f"new {i}", None) for i in range(30)], 10, slack=0.25)}
    grown = {r.doc_id: r.shard for r in placed(spark, rows, 11, slack=0.25)}
    assert sum(more[i] != s for i, s in before.items()) < 150
    assert sum(grown[i] != s for i, s in before.items()) < 900
