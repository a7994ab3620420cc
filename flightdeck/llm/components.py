"""Connected components of links between rows, without driver-side state."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def components(links: DataFrame) -> DataFrame:
    """The smallest id that each linked id reaches: rows (id, component) for
    every id in links (a, b) that is not the smallest of its component.

    Alternates two steps until every id points only at the smallest one:
    first the larger neighbours of each id are linked to its smallest
    neighbour, then the smaller ones. A much-linked id is joined to one row,
    its minimum, and its links never meet in one task."""
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("id"), F.least("a", "b").alias("to"))
    edges = edges.distinct().checkpoint()
    while True:
        both = edges.union(edges.select("to", "id"))
        least = both.groupBy("id").agg(F.min("to").alias("least"))
        larger = (
            both.join(least, "id")
            .where("to > id")
            .select(F.col("to").alias("id"), F.least("id", "least").alias("to"))
            .distinct()
        )
        least = larger.groupBy("id").agg(F.min("to").alias("least"))
        edges = (
            larger.join(least, "id")
            .select(F.explode(F.array(F.struct("id", "least"), F.struct(F.col("to").alias("id"), "least"))).alias("e"))
            .select(F.col("e.id").alias("id"), F.col("e.least").alias("to"))
            .where("id <> to")
            .distinct()
            .checkpoint()
        )
        # An id is settled once it has one target and is nobody's target.
        ends = edges.select("id", F.lit(1).alias("target")).union(edges.select("to", F.lit(0)))
        counts = ends.groupBy("id").agg(F.sum("target").alias("targets"), F.count("target").alias("links"))
        if counts.where("targets > 0 and links > 1").isEmpty():
            return edges.withColumnRenamed("to", "component")
