"""Exact top-k search by inner product: a Voronoi kNN join.

Queries and data are grouped by their nearest pivot, a few vectors of the
data. From the groups' sizes and distances to their pivots follows, for each
query, a distance within which its k nearest vectors must lie, and for each
group, how near its closest member can be. A query is copied only to the
groups that may hold one of its k best. Those solve it locally, and the
partial results are merged.

An inner product is a distance after adding one coordinate to the data: with
all data vectors filled up to the same length, the nearest one to a query has
the largest product.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightdeck.sources.tables import checkpoint_root

PIVOTS = 64
# Rows of one side in a group's block.
BLOCK = 4096
SLACK = 1e-6


def _matrix(column: pa.ListArray) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1).astype(np.float64)


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    squares = (a * a).sum(1)[:, None] + (b * b).sum(1) - 2 * a @ b.T
    return np.sqrt(np.maximum(squares, 0))


def top_by_inner_product(
    vectors: DataFrame,
    is_query: Column,
    k: int = 5,
    scale: int = 256,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """For each row where ``is_query`` holds, the ``k`` other rows with the
    largest inner product, ties to the smaller id: ``query_id``, ``rank`` from
    1, the found row's id, and ``score``.

    Components are read as ``floor(scale * x)``, so products are exact
    integers. A vector that is null, or has a null, infinite or NaN
    component, takes no part. A shorter vector counts as filled up with zeros.
    Ids must be numbers, unique and not null. Products must stay below 2**53."""
    checkpoint_root(vectors.sparkSession)
    finite = lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf"))
    whole = (
        vectors.select(F.col(id_column).alias("id"), F.col(vector_column).alias("v"), is_query.alias("asks"))
        .where(F.col("v").isNotNull() & F.forall("v", finite))
        .select("id", F.coalesce("asks", F.lit(False)).alias("asks"), F.transform("v", lambda x: F.floor(x.cast("double") * scale)).alias("v"))
    )
    square = F.aggregate("v", F.lit(0).cast("double"), lambda total, x: total + x * x)
    most, width = whole.agg(F.max(square), F.max(F.size("v"))).first()
    result = f"query_id long, {id_column} long, score long"
    if not width:
        return vectors.sparkSession.createDataFrame([], f"query_id long, rank int, {id_column} long, score long")
    padded = whole.withColumn("v", F.concat("v", F.array_repeat(F.lit(0).cast("long"), F.lit(width) - F.size("v"))))

    def lifted(v: np.ndarray) -> np.ndarray:
        return np.column_stack([v, np.sqrt(np.maximum(most - (v * v).sum(1), 0))])

    chosen = padded.orderBy(F.xxhash64("v"), "id").select("v").limit(PIVOTS).collect()
    pivots = np.unique(lifted(np.array([r.v for r in chosen], np.float64)), axis=0)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            gaps = _distances(lifted(_matrix(batch.column("v"))), pivots)
            cell = gaps.argmin(1)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("id", "asks", "v")), pa.array(cell, pa.int32()), pa.array(gaps[np.arange(len(cell)), cell])],
                names=["id", "asks", "v", "cell", "gap"],
            )

    placed = padded.mapInArrow(assign, "id long, asks boolean, v array<long>, cell int, gap double").checkpoint()
    # One row for each pivot.
    cells = placed.groupBy("cell").agg(
        F.count(F.lit(1)).alias("n"), F.min("gap").alias("near"), F.max("gap").alias("far"), F.count_if("asks").alias("asking")
    ).collect()
    index = np.array([r.cell for r in cells])
    n, near, far = (np.array([r[c] for r in cells]) for c in ("n", "near", "far"))
    blocks = np.ceil(n / BLOCK).astype(int)
    query_blocks = -(-sum(r.asking for r in cells) // BLOCK)
    centres = pivots[index]

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            queries = _matrix(batch.column("v"))
            gaps = _distances(np.column_stack([queries, np.zeros(len(queries))]), centres)
            # With the query itself, k + 1 vectors must be within reach.
            order = np.argsort(gaps + far, axis=1)
            reach = np.take_along_axis(gaps + far, order, 1)
            enough = (np.cumsum(n[order], axis=1) > k).argmax(1)
            limit = np.where(n.sum() > k, reach[np.arange(len(queries)), enough], np.inf)
            closest = np.maximum(gaps - far, near - gaps)
            row, place = np.nonzero(closest <= limit[:, None] * (1 + SLACK) + SLACK)
            copies = np.repeat(np.arange(len(row)), blocks[place])
            block = np.arange(len(copies)) - np.repeat(np.cumsum(blocks[place]) - blocks[place], blocks[place])
            row, place = row[copies], place[copies]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(index[place], pa.int32()),
                    pa.array(block, pa.int32()),
                    batch.column("id").take(pa.array(row)),
                    batch.column("v").take(pa.array(row)),
                ],
                names=["cell", "block", "id", "v"],
            )

    def solve(queries: pa.Table, data: pa.Table) -> pa.Table:
        if not len(queries) or not len(data):
            return pa.table({c: pa.array([], pa.int64()) for c in ("query_id", id_column, "score")})
        data = data.sort_by("id")
        asked, ids = queries["id"].to_numpy(), data["id"].to_numpy()
        values = _matrix(data["v"].combine_chunks()).T
        out = []
        for start in range(0, len(asked), 256):
            own = asked[start : start + 256]
            scores = _matrix(queries["v"].slice(start, 256).combine_chunks()) @ values
            scores[own[:, None] == ids] = -np.inf
            best = np.argsort(-scores, axis=1, kind="stable")[:, :k]
            found = np.take_along_axis(scores, best, 1)
            real = found > -np.inf
            out.append((np.broadcast_to(own[:, None], best.shape)[real], ids[best][real], found[real].astype(np.int64)))
        return pa.table(dict(zip(("query_id", id_column, "score"), map(np.concatenate, zip(*out, strict=True)), strict=True)))

    block_of = F.element_at(F.array(*[F.lit(int(b)) for b in np.bincount(index, blocks)]), F.col("cell") + 1)
    part = F.pmod(F.xxhash64("id"), F.lit(max(query_blocks, 1)))
    queries = placed.where("asks").select("id", "v").mapInArrow(
        spread, "cell int, block int, id long, v array<long>"
    ).withColumn("part", part)
    data = placed.select(
        "cell",
        F.pmod(F.xxhash64("id"), block_of).cast("int").alias("block"),
        "id",
        "v",
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(max(query_blocks, 1) - 1).cast("long"))).alias("part"),
    )
    key = ["cell", "block", "part"]
    local = queries.groupBy(*key).cogroup(data.groupBy(*key)).applyInArrow(solve, result)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), id_column)
    return (
        local.withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", id_column, "score")
    )
