"""Numbering rows in a global order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightdeck.sources.tables import checkpoint_root

# monotonically_increasing_id has the partition above this many bits, and a row's place in it below.
PLACE_BITS = 33


def number_rows(rows: DataFrame, order_by: list[Column], name: str = "number") -> DataFrame:
    """``rows`` with a column that counts them from 0 in the given order.

    Ranges of the order are sorted side by side and written to the checkpoint
    folder. Each row's number is its place in its range, plus the rows of the
    ranges before. No task gets more than its range, however many rows share
    the first column of the order. Rows that tie in the whole order are
    numbered in any order."""
    checkpoint_root(rows.sparkSession)
    ranges = (
        rows.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumn("_row_place", F.monotonically_increasing_id())
        .withColumn("_row_range", F.shiftright("_row_place", PLACE_BITS))
        .checkpoint()
    )
    # One row for each range: at most as many as the shuffle has partitions.
    sizes = ranges.groupBy("_row_range").count().collect()
    before, start = {}, 0
    for size in sorted(sizes, key=lambda r: r["_row_range"]):
        before[size["_row_range"]] = start - (size["_row_range"] << PLACE_BITS)
        start += size["count"]
    if not before:
        return ranges.select(*rows.columns, F.col("_row_place").alias(name))
    offsets = rows.sparkSession.createDataFrame(list(before.items()), "_row_range long, _offset long")
    return ranges.join(F.broadcast(offsets), "_row_range").select(
        *[ranges[c] for c in rows.columns], (F.col("_row_place") + F.col("_offset")).alias(name)
    )
