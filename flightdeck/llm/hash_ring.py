"""Sharding by consistent hashing with bounded loads.

Every shard has many points on a ring of hashes, its virtual nodes. A row
belongs to the shard whose point comes next, clockwise, after the hash of the
row's key. A shard takes no more rows than its share. What is left over when a
shard is full continues clockwise to the next shard with room. So the balance is
guaranteed, and when rows or shards are added, most rows stay where they are.

Only counts decide what overflows: the rows are numbered along the ring, counted
between its points, and each stretch of numbers then goes to one shard."""

from __future__ import annotations

import hashlib
from collections import deque

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightdeck.llm.numbering import number_rows

POINTS_PER_SHARD = 128


def ring_points(n_shards: int, points_per_shard: int) -> tuple[np.ndarray, np.ndarray]:
    """The places of all virtual nodes on the ring, ascending, and the shard of each."""
    points = sorted(
        (int.from_bytes(hashlib.sha256(f"{shard}/{i}".encode()).digest()[:8], "big", signed=True), shard)
        for shard in range(n_shards)
        for i in range(points_per_shard)
    )
    return np.array([p for p, _ in points], np.int64), np.array([s for _, s in points], np.int64)


def place_stretches(counts: list[int], owners: list[int], room: list[int]) -> list[tuple[int, int, int]]:
    """Deal rows, given by their number before each point of the ring, to shards.

    ``owners`` has each point's shard and ``room`` the rows that each shard
    can take, at least all together. Shards first take the rows before their
    own points; the others then move on clockwise. Returns (first, rows, shard)
    for stretches of the rows' numbers along the ring, in ascending order."""
    room, stretches, left_over = list(room), [], []
    start = 0
    for count, shard in zip(counts, owners, strict=True):
        taken = min(count, room[shard])
        room[shard] -= taken
        stretches.append((start, taken, shard))
        left_over.append((start + taken, count - taken))
        start += count
    moving: deque[tuple[int, int]] = deque()
    for lap in range(2):
        for point, shard in enumerate(owners):
            if lap == 0:
                moving.append(left_over[point])
            while moving and room[shard]:
                first, count = moving.popleft()
                taken = min(count, room[shard])
                room[shard] -= taken
                stretches.append((first, taken, shard))
                if taken < count:
                    moving.appendleft((first + taken, count - taken))
    return sorted(s for s in stretches if s[1])


def shard_by_ring(
    rows: DataFrame,
    n_shards: int,
    key: str = "doc_id",
    then_by: tuple[str, ...] = (),
    slack: float = 0.0,
    points_per_shard: int = POINTS_PER_SHARD,
) -> DataFrame:
    """``rows`` with ``shard`` (from 0) and ``slot``, the place in its shard,
    counted from 0 without gaps.

    Without slack, shards differ by one row at most. With it, a shard takes up
    to ``(1 + slack)`` times the mean, and fewer rows leave the shard that the
    ring gives them.

    Rows with equal keys are neighbours on the ring, in the order of
    ``then_by``. They get into one shard unless it has no room for all of them,
    so that a very common key spreads over as many shards as it needs. Null is
    a key like any other. Rows equal in the key and ``then_by`` can swap slots
    between runs. An empty table stays empty. Columns that are already called
    ``shard`` or ``slot`` are replaced. Give large columns that aren't
    needed in the result as hashes or leave them out, since rows are sorted."""
    points, owners = ring_points(n_shards, points_per_shard)

    @F.pandas_udf("int")
    def next_point(place: pd.Series) -> pd.Series:
        # Behind the last point the ring begins again, which is a stretch of its own here.
        return pd.Series(np.searchsorted(points, place.to_numpy()).astype(np.int32))

    placed = rows.withColumn("_place", F.xxhash64(key))
    ordered = number_rows(placed, [F.col(c) for c in ("_place", key, *then_by)], "_number")
    counts = [0] * (len(points) + 1)
    for point, count in ordered.groupBy(next_point("_place")).count().collect():
        counts[point] = count
    total = sum(counts)
    room = [total // n_shards + (shard < total % n_shards) for shard in range(n_shards)]
    if slack:
        room = [int(np.ceil(total * (1 + slack) / n_shards))] * n_shards
    stretches = place_stretches(counts, [*owners, owners[0]], room)
    firsts = np.array([first for first, _, _ in stretches], np.int64)
    shards = np.array([shard for _, _, shard in stretches], np.int32)
    slots, used = np.zeros(len(stretches), np.int64), [0] * n_shards
    for i, (first, count, shard) in enumerate(stretches):
        slots[i] = used[shard] - first
        used[shard] += count

    @F.pandas_udf("shard int, slot long")
    def shard_and_slot(number: pd.Series) -> pd.DataFrame:
        at = np.searchsorted(firsts, number.to_numpy(), side="right") - 1
        return pd.DataFrame({"shard": shards[at], "slot": slots[at] + number.to_numpy()})

    found = ordered.withColumn("_found", shard_and_slot("_number"))
    kept = [c for c in rows.columns if c not in ("shard", "slot")]
    return found.select(*kept, "_found.shard", "_found.slot")
