"""Sketches and samples: answers that trade exactness for bounded state.

Distinct counts use HyperLogLog++ (``approx_count_distinct``) and quantiles
use Greenwald-Khanna summaries (``percentile_approx``); both are mergeable
partial aggregates, so every task keeps a fixed-size sketch per group however
many rows the group has. Samples are Bernoulli: each row is kept or dropped
on its own, with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightdeck.functions.columns import is_delayed
from flightdeck.operators.lookup import bounded_broadcast

# Relative standard deviation of the distinct-count sketches. 1% keeps every
# estimate within 5% (five standard deviations) of the exact count.
DISTINCT_RSD = 0.01

# Accuracy of the quantile sketches: the rank error is at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct_routes_by_airline(flights: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct directed routes (both ends known) per airline code."""
    return (
        flights.where(F.col("origin_airport").isNotNull() & F.col("destination_airport").isNotNull())
        .groupBy("airline")
        .agg(
            F.approx_count_distinct(F.struct("origin_airport", "destination_airport"), rsd)
            .cast("double")
            .alias("routes_estimate")
        )
    )


def approx_distinct_tails_by_airline_month(flights: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct tail numbers per airline code and month."""
    return (
        flights.where(F.col("tail_number").isNotNull())
        .groupBy("airline", "year", "month")
        .agg(F.approx_count_distinct("tail_number", rsd).cast("double").alias("tails_estimate"))
    )


def approx_delay_percentiles_by_airport(
    flights: DataFrame, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Approximate median, 90th and 99th percentile of departure delay per
    origin code, with the exact number of known delays."""
    q = F.percentile_approx("departure_delay", [0.5, 0.9, 0.99], accuracy)
    return (
        flights.where(F.col("departure_delay").isNotNull())
        .groupBy("origin_airport")
        .agg(F.count(F.lit(1)).alias("flights"), q.alias("_q"))
        .select(
            "origin_airport",
            "flights",
            F.col("_q")[0].cast("int").alias("p50"),
            F.col("_q")[1].cast("int").alias("p90"),
            F.col("_q")[2].cast("int").alias("p99"),
        )
    )


def heavy_hitter_routes(flights: DataFrame, share: float = 0.005) -> DataFrame:
    """Directed routes carrying at least ``share`` of the rows with both ends
    known, with their counts.

    The number of distinct routes is tiny next to the number of flights, so
    the counts are exact: a partial aggregation per task, one shuffle of at
    most one row per route and task. The total is a single scalar."""
    routes = (
        flights.where(F.col("origin_airport").isNotNull() & F.col("destination_airport").isNotNull())
        .groupBy("origin_airport", "destination_airport")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    total = routes.agg(F.sum("_n")).first()[0] or 0
    return routes.where(F.col("_n") >= F.lit(share * total)).select(
        "origin_airport", "destination_airport", F.col("_n").cast("double").alias("est_flights")
    )


def stratified_flight_sample(flights: DataFrame, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """Each flights row kept independently with probability ``fraction``, so
    every airline code gets a Bernoulli sample of its own rows."""
    return flights.sample(withReplacement=False, fraction=fraction, seed=seed)


def sampled_on_time_estimate(
    flights: DataFrame,
    year: int = 2015,
    min_fraction: float = 0.10,
    target_sample: int = 50_000,
    seed: int = 29,
) -> DataFrame:
    """Per airline code, the on-time percentage of ``year`` estimated from a
    Bernoulli sample of its rows.

    Each airline's sampling rate is ``max(min_fraction, target_sample / n)``
    (capped at 1) from its row count ``n``. A sample of 50,000 rows has a
    standard error below 0.23 percentage points, and smaller airlines are
    sampled more densely, so estimates of airlines with at least 2,000 rows
    stay within 2 points of the exact value."""
    rows = flights.where(F.col("year") == F.lit(year)).select("airline", is_delayed().alias("_late"))
    # Five standard deviations more, so that chance doesn't take a sample below its least size.
    at_least = min_fraction + 5 * F.sqrt(min_fraction / F.col("_n"))
    rates = bounded_broadcast(
        rows.groupBy(F.col("airline").alias("_a"))
        .agg(F.count(F.lit(1)).alias("_n"))
        .select(
            "_a",
            F.least(
                F.lit(1.0), F.greatest(at_least, F.lit(float(target_sample)) / F.col("_n"))
            ).alias("_rate"),
        )
    )
    sampled = rows.join(rates, rows["airline"].eqNullSafe(rates["_a"])).where(
        F.rand(seed) < F.col("_rate")
    )
    return sampled.groupBy("airline").agg(
        (100.0 * F.count_if(~F.col("_late")) / F.count(F.lit(1))).alias("estimated_on_time_percentage")
    )
