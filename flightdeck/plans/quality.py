"""Data-quality checks on the loaded tables.

Checks that always report a fixed set of issues compute all counters in one
global aggregation (one scan, partial aggregation per task) and then turn the
single result row into one row per issue with ``stack``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightdeck.functions.columns import (
    arrival_delay_minutes,
    great_circle_miles,
    valid_clock_number,
    valid_clock_text,
)
from flightdeck.operators.lookup import bounded_broadcast
from flightdeck.schemas import (
    CANCELLATION_REASONS,
    DELAY_CAUSES,
    FLIGHT_COLUMNS,
    FLIGHT_KEY,
    STRING_FLIGHT_COLUMNS,
)


def _counts_to_rows(df: DataFrame, counters: list[tuple[str, F.Column]], label: str, value: str):
    """One global aggregation of named counters, returned as (label, value)
    rows in the given order."""
    agg = df.agg(*[c.alias(f"_c{i}") for i, (_, c) in enumerate(counters)])
    pairs = ", ".join(f"'{name}', _c{i}" for i, (name, _) in enumerate(counters))
    return agg.selectExpr(f"stack({len(counters)}, {pairs}) AS (`{label}`, `{value}`)")


def deduplicate_flights(flights: DataFrame) -> DataFrame:
    """One row per distinct flights row, comparing all columns exactly with
    NULL equal to NULL. Rows that share a flight key but differ anywhere are
    all kept."""
    return flights.select(*FLIGHT_COLUMNS).distinct()


def flight_key_conflicts(flights: DataFrame) -> DataFrame:
    """Flight keys carrying more than one distinct row, with the number of
    distinct versions and of rows. Distinct rows are counted first, so a key
    with very many repeats is combined before the key-level grouping."""
    versions = flights.groupBy(*FLIGHT_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    return (
        versions.groupBy(*FLIGHT_KEY)
        .agg(F.count(F.lit(1)).alias("versions"), F.sum("_n").alias("rows"))
        .where(F.col("versions") > 1)
    )


def orphan_codes(flights: DataFrame, airlines: DataFrame, airports: DataFrame) -> DataFrame:
    """Airline, origin and destination codes used in flights that match no
    dimension row, with the rows using them."""
    used = flights.select(
        F.explode(
            F.array(
                F.struct(F.lit("airline").alias("kind"), F.col("airline").alias("code")),
                F.struct(F.lit("origin").alias("kind"), F.col("origin_airport").alias("code")),
                F.struct(F.lit("destination").alias("kind"), F.col("destination_airport").alias("code")),
            )
        ).alias("u")
    ).select("u.*").where(F.col("code").isNotNull())
    per_code = used.groupBy("kind", "code").agg(F.count(F.lit(1)).alias("flights"))
    known = bounded_broadcast(
        airlines.select(F.lit("airline").alias("_kind"), F.col("iata_code").alias("_code"))
        .unionByName(airports.select(F.lit("origin").alias("_kind"), F.col("iata_code").alias("_code")))
        .unionByName(
            airports.select(F.lit("destination").alias("_kind"), F.col("iata_code").alias("_code"))
        )
        .distinct()
    )
    return per_code.join(
        known, (per_code["kind"] == known["_kind"]) & (per_code["code"] == known["_code"]), "left_anti"
    )


def dimension_key_duplicates(airlines: DataFrame, airports: DataFrame) -> DataFrame:
    """Codes listed more than once in the airline or airport dimension, with
    their row count and number of distinct names."""

    def dupes(df: DataFrame, table: str, name: str) -> DataFrame:
        return (
            df.groupBy("iata_code")
            .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(name).alias("names"))
            .where(F.col("rows") > 1)
            .select(F.lit(table).alias("table_name"), "iata_code", "rows", "names")
        )

    return dupes(airlines, "airlines", "airline").unionByName(dupes(airports, "airports", "airport"))


def delay_cause_consistency(flights: DataFrame) -> DataFrame:
    """Rows failing each of four delay-cause checks, always four rows."""
    arr = arrival_delay_minutes()
    causes = [F.col(c) for c, _ in DELAY_CAUSES]
    guard, others = causes[0], causes[1:]
    any_set = F.greatest(*[c.isNotNull() for c in causes])
    all_set = F.least(*[c.isNotNull() for c in causes])
    all_null = ~any_set
    total = causes[0].cast("long")
    for c in others:
        total = total + c.cast("long")
    counters = [
        ("guard_null_others_set", F.count_if(guard.isNull() & F.greatest(*[c.isNotNull() for c in others]))),
        ("causes_without_late_arrival", F.count_if(any_set & (arr.isNull() | (arr < 15)))),
        (
            "late_arrival_without_causes",
            F.count_if((F.col("cancelled") == 0) & (F.col("diverted") == 0) & (arr >= 15) & all_null),
        ),
        ("sum_mismatch", F.count_if(all_set & (total != arr))),
    ]
    return _counts_to_rows(flights, counters, "check", "flights")


def cancellation_flag_mismatch(flights: DataFrame) -> DataFrame:
    """Rows whose cancellation flag, reason and arrival data disagree, per
    issue, always four rows."""
    cancelled = F.col("cancelled") == 1
    reason = F.col("cancellation_reason")
    known = reason.isin([code for code, _ in CANCELLATION_REASONS])
    counters = [
        ("cancelled_without_reason", F.count_if(cancelled & reason.isNull())),
        ("reason_without_cancelled", F.count_if(reason.isNotNull() & ~F.coalesce(cancelled, F.lit(False)))),
        ("reason_not_in_lookup", F.count_if(reason.isNotNull() & ~known)),
        ("cancelled_with_arrival", F.count_if(cancelled & F.col("arrival_time").isNotNull())),
    ]
    return _counts_to_rows(flights, counters, "issue", "flights")


def column_null_profile(flights: DataFrame) -> DataFrame:
    """Per flights column: the table's rows, NULL values and blank texts
    (empty or white space only; always 0 for number columns)."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(FLIGHT_COLUMNS):
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"_n{i}"))
        if c in STRING_FLIGHT_COLUMNS:
            aggs.append(F.count_if(F.col(c).rlike(r"^\s*$")).alias(f"_b{i}"))
        else:
            aggs.append(F.lit(0).cast("long").alias(f"_b{i}"))
    agg = flights.agg(*aggs)
    triples = ", ".join(f"'{c}', _n{i}, _b{i}" for i, c in enumerate(FLIGHT_COLUMNS))
    return agg.selectExpr(
        f"stack({len(FLIGHT_COLUMNS)}, {triples}) AS (column_name, null_count, blank_count)", "_rows"
    ).select("column_name", F.col("_rows").alias("rows"), "null_count", "blank_count")


CLOCK_TEXT_COLUMNS = ["scheduled_departure_time", "departure_time", "wheels_off", "arrival_time"]
CLOCK_NUMBER_COLUMNS = ["wheels_on", "scheduled_arrival"]


def invalid_clock_values(flights: DataFrame) -> DataFrame:
    """Present and invalid HHMM clock values in the six clock columns."""
    aggs = []
    names = CLOCK_TEXT_COLUMNS + CLOCK_NUMBER_COLUMNS
    for i, c in enumerate(names):
        valid = valid_clock_text(c) if c in CLOCK_TEXT_COLUMNS else valid_clock_number(c)
        aggs.append(F.count(c).alias(f"_p{i}"))
        aggs.append(F.count_if(F.col(c).isNotNull() & ~valid).alias(f"_i{i}"))
    triples = ", ".join(f"'{c}', _p{i}, _i{i}" for i, c in enumerate(names))
    return flights.agg(*aggs).selectExpr(
        f"stack({len(names)}, {triples}) AS (column_name, present, invalid)"
    )


def route_distance_check(flights: DataFrame, airports: DataFrame, tolerance: float = 0.10) -> DataFrame:
    """Reported distances per directed route against the great-circle
    distance of its airports; routes whose airports each have exactly one
    distinct known position. Routes are aggregated before the coordinate
    join, and a route is flagged when its extreme distances stray more than
    ``tolerance`` of the great-circle distance."""
    positions = (
        airports.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
        .select("iata_code", "latitude", "longitude")
        .distinct()
        .groupBy("iata_code")
        .agg(F.count(F.lit(1)).alias("_k"), F.first("latitude").alias("lat"), F.first("longitude").alias("lon"))
        .where(F.col("_k") == 1)
        .drop("_k")
    )
    positions = bounded_broadcast(positions)
    routes = (
        flights.where(F.col("origin_airport").isNotNull() & F.col("destination_airport").isNotNull())
        .groupBy("origin_airport", "destination_airport")
        .agg(
            F.count(F.lit(1)).alias("flights"),
            F.min("distance").alias("min_distance"),
            F.max("distance").alias("max_distance"),
        )
    )
    o = positions.select(F.col("iata_code").alias("_o"), F.col("lat").alias("olat"), F.col("lon").alias("olon"))
    d = positions.select(F.col("iata_code").alias("_d"), F.col("lat").alias("dlat"), F.col("lon").alias("dlon"))
    joined = routes.join(o, routes["origin_airport"] == o["_o"]).join(
        d, routes["destination_airport"] == d["_d"]
    )
    gc = great_circle_miles(F.col("olat"), F.col("olon"), F.col("dlat"), F.col("dlon"))
    return joined.withColumn("great_circle_miles", gc).select(
        "origin_airport",
        "destination_airport",
        "flights",
        "min_distance",
        "max_distance",
        "great_circle_miles",
        (
            (F.abs(F.col("max_distance") - F.col("great_circle_miles")) > tolerance * F.col("great_circle_miles"))
            | (F.abs(F.col("min_distance") - F.col("great_circle_miles")) > tolerance * F.col("great_circle_miles"))
        ).alias("flagged"),
    )
