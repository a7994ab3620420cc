"""The route network as a graph of airport codes.

Graphs are derived from the fact table by aggregation (distinct or weighted
directed edges), so their size follows the number of routes, not flights.
Iterative algorithms (PageRank, connected components, breadth-first search)
run as DataFrame joins and aggregations per step. Every step's state is
written with a reliable ``checkpoint()`` to the session's checkpoint folder,
which cuts the lineage (plans stay small, and a lost executor never forces a
replay of earlier steps).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightdeck.operators.lookup import DEFAULT_BROADCAST_ROWS
from flightdeck.sources.tables import checkpoint_root


def _flown(flights: DataFrame) -> DataFrame:
    return flights.where(
        (F.col("cancelled") == 0)
        & F.col("origin_airport").isNotNull()
        & F.col("destination_airport").isNotNull()
        & (F.col("origin_airport") != F.col("destination_airport"))
    )


def route_edges(flights: DataFrame) -> DataFrame:
    """Distinct directed (src, dst) pairs of non-cancelled flights between
    two different known airports."""
    return _flown(flights).select(
        F.col("origin_airport").alias("src"), F.col("destination_airport").alias("dst")
    ).distinct()


def _materialize(df: DataFrame) -> DataFrame:
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def two_hop_reachability(flights: DataFrame) -> DataFrame:
    """Per airport with an outgoing edge: its direct destinations, and the
    airports reachable with exactly one stop that are neither direct
    destinations nor itself.

    Two-edge paths are never listed. Each airport gets a numeric id, and each
    airport's out-neighbours become a bitmap (32,768 ids per bucket). An
    airport's one-stop set is the OR of its neighbours' bitmaps; it is
    OR-ed again with its own neighbours and itself, and the one-stop count is
    that union's size minus the direct destinations and itself. Rows handled
    grow with the number of edges times buckets, not with paths."""
    edges = _materialize(route_edges(flights))
    nodes = edges.select(F.col("src").alias("code")).union(edges.select(F.col("dst").alias("code"))).distinct()
    ids = _materialize(nodes.withColumn("id", F.monotonically_increasing_id() + 1))
    e = (
        edges.join(ids.select(F.col("code").alias("src"), F.col("id").alias("src_id")), "src")
        .join(ids.select(F.col("code").alias("dst"), F.col("id").alias("dst_id")), "dst")
    )
    bucket = F.bitmap_bucket_number
    position = F.bitmap_bit_position
    # Out-neighbour bitmaps of every source, per bucket.
    out_bitmaps = e.groupBy("src", bucket("dst_id").alias("bucket")).agg(
        F.bitmap_construct_agg(position("dst_id")).alias("bm")
    )
    # For airport a: bitmaps of every neighbour b's neighbours ...
    second = e.select(F.col("src").alias("a"), F.col("dst").alias("b")).join(
        out_bitmaps.withColumnRenamed("src", "b"), "b"
    ).select("a", "bucket", "bm")
    # ... plus a's own neighbours and a itself.
    own = out_bitmaps.select(F.col("src").alias("a"), "bucket", "bm")
    me = (
        e.select(F.col("src").alias("a"), F.col("src_id").alias("id"))
        .distinct()
        .groupBy("a", bucket("id").alias("bucket"))
        .agg(F.bitmap_construct_agg(position("id")).alias("bm"))
    )
    union = (
        second.unionByName(own)
        .unionByName(me)
        .groupBy("a", "bucket")
        .agg(F.bitmap_or_agg("bm").alias("bm"))
        .groupBy("a")
        .agg(F.sum(F.bitmap_count("bm")).alias("_all"))
    )
    nonstop = edges.groupBy(F.col("src").alias("a")).agg(F.count(F.lit(1)).alias("nonstop"))
    return union.join(nonstop, "a").select(
        F.col("a").alias("airport_code"),
        "nonstop",
        (F.col("_all") - F.col("nonstop") - 1).alias("one_stop"),
    )


def min_hops_from_hub(flights: DataFrame) -> DataFrame:
    """Fewest directed legs from the busiest origin (most rows, ties to the
    smallest code) to every reachable airport; the hub itself has 0."""
    hub = (
        flights.where(F.col("origin_airport").isNotNull())
        .groupBy("origin_airport")
        .agg(F.count(F.lit(1)).alias("_n"))
        .orderBy(F.desc("_n"), F.asc("origin_airport"))
        .limit(1)
        .select(F.col("origin_airport").alias("airport_code"), F.lit(0).alias("hops"))
    )
    edges = _materialize(route_edges(flights))
    visited = _materialize(hub)
    frontier = visited
    step = 0
    while not frontier.isEmpty():
        step += 1
        reached = (
            frontier.join(edges, frontier["airport_code"] == edges["src"])
            .select(F.col("dst").alias("airport_code"))
            .distinct()
            .join(visited, "airport_code", "left_anti")
            .select("airport_code", F.lit(step).alias("hops"))
        )
        frontier = _materialize(reached)
        visited = _materialize(visited.unionByName(frontier))
    return visited


def route_connected_components(flights: DataFrame) -> DataFrame:
    """Connected components of the undirected airport graph (any row with
    both codes known, cancelled included): each airport's component is the
    smallest code in it, with the component's size.

    Minimum-label propagation: every step, each airport takes the smallest
    label among itself and its neighbours, until no label changes."""
    rows = flights.where(F.col("origin_airport").isNotNull() & F.col("destination_airport").isNotNull())
    directed = rows.select(F.col("origin_airport").alias("u"), F.col("destination_airport").alias("v"))
    edges = _materialize(
        directed.union(directed.select(F.col("v").alias("u"), F.col("u").alias("v"))).distinct()
    )
    labels = _materialize(edges.select(F.col("u").alias("airport_code")).distinct().withColumn("component", F.col("airport_code")))
    changed = 1
    while changed:
        offered = edges.join(labels.withColumnRenamed("airport_code", "u"), "u").select(
            F.col("v").alias("airport_code"), "component"
        )
        updated = _materialize(
            labels.unionByName(offered).groupBy("airport_code").agg(F.min("component").alias("component"))
        )
        changed = (
            updated.join(labels.withColumnRenamed("component", "_old"), "airport_code")
            .where(F.col("component") != F.col("_old"))
            .limit(1)
            .count()
        )
        labels = updated
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "component").select("airport_code", "component", "component_size")


def airport_pagerank(
    flights: DataFrame, damping: float = 0.85, tolerance: float = 1e-11, max_steps: int = 2000
) -> DataFrame:
    """Weighted PageRank of airports over non-cancelled flights between two
    different known airports; an edge's weight is its number of rows. The
    rank of airports without outgoing flights is spread evenly over all
    nodes. Iterates until the ranks change by less than ``tolerance`` in
    total (L1), and fails if ``max_steps`` are not enough; ranks sum to 1.

    Each power step writes one checkpoint and runs one aggregation: the rank
    vector (one row per airport, broadcast when its size is proven small)
    meets the transition table, contributions are summed per destination,
    and a single aggregation returns both the step's change and the rank held
    by dangling airports. A step reads the previous ranks twice, so the
    checkpoint of every step also keeps the plan from doubling."""
    weights = _materialize(
        _flown(flights)
        .groupBy(F.col("origin_airport").alias("src"), F.col("destination_airport").alias("dst"))
        .agg(F.count(F.lit(1)).cast("double").alias("w"))
    )
    out_weight = weights.groupBy("src").agg(F.sum("w").alias("_out"))
    transition = _materialize(
        weights.join(out_weight, "src").select("src", "dst", (F.col("w") / F.col("_out")).alias("p"))
    )
    nodes = _materialize(
        weights.select(F.col("src").alias("airport_code"))
        .union(weights.select(F.col("dst").alias("airport_code")))
        .distinct()
        .join(
            out_weight.select(F.col("src").alias("airport_code"), F.lit(True).alias("_has_out")),
            "airport_code",
            "left",
        )
        .select("airport_code", F.col("_has_out").isNull().alias("dangling"))
    )
    n = nodes.count()
    if n == 0:
        return nodes.select("airport_code", F.lit(0.0).alias("rank"))
    small = n <= DEFAULT_BROADCAST_ROWS
    ranks = nodes.select("airport_code", "dangling", F.lit(1.0 / n).alias("rank"))
    dangling_mass = nodes.where("dangling").count() / n
    for _ in range(max_steps):
        base = (1.0 - damping) / n + damping * dangling_mass / n
        vector = ranks.select(F.col("airport_code").alias("src"), "rank")
        contributions = (
            transition.join(F.broadcast(vector) if small else vector, "src")
            .groupBy(F.col("dst").alias("airport_code"))
            .agg(F.sum(F.col("rank") * F.col("p")).alias("_in"))
        )
        updated = _materialize(
            ranks.select("airport_code", "dangling", F.col("rank").alias("_old"))
            .join(F.broadcast(contributions) if small else contributions, "airport_code", "left")
            .select(
                "airport_code",
                "dangling",
                (F.lit(base) + damping * F.coalesce(F.col("_in"), F.lit(0.0))).alias("rank"),
                "_old",
            )
        )
        change, dangling_mass = updated.agg(
            F.sum(F.abs(F.col("rank") - F.col("_old"))),
            F.coalesce(F.sum(F.when(F.col("dangling"), F.col("rank"))), F.lit(0.0)),
        ).first()
        ranks = updated.drop("_old")
        if change < tolerance:
            return ranks.select("airport_code", "rank")
    raise RuntimeError(f"ranks still change by {change} after {max_steps} steps")
