"""The ten flight-operations reports.

Each report is a pure function from input DataFrames to a lazy result
DataFrame; none triggers an action on the fact table. Codes are resolved to
names by exact inner joins against the dimensions, so unmatched and NULL codes
drop out, a code listed twice in a dimension multiplies its rows, and codes
that share a name are grouped together.

Plan shape, chosen for very large fact tables:

* the fact table is scanned once per report, with only the columns it reads
  (endpoints and causes are expanded in place, not by a multi-branch union);
* rows are aggregated on codes first, with map-side partial aggregation, so
  a dominant airline or airport is pre-combined before any shuffle;
* only those per-code aggregates meet the (broadcast, size-checked)
  dimensions, and a final cheap aggregation re-groups them by name. Summing
  counts after the join equals counting joined rows, duplicates included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightdeck.functions.columns import is_delayed, percent_half_up
from flightdeck.operators.lists import ordered_list
from flightdeck.operators.lookup import bounded_broadcast, join_names
from flightdeck.operators.reshape import flight_endpoints, positive_causes
from flightdeck.schemas import CANCELLATION_REASONS, CANCELLATION_REASONS_SCHEMA

DEFAULT_YEAR = 2015


def _airline_names(df: DataFrame, airlines: DataFrame, code: str = "airline") -> DataFrame:
    """Adds ``airline_name`` for the airline code column."""
    return join_names(df, code, airlines, "iata_code", "airline", "airline_name")


def _airport_names(df: DataFrame, airports: DataFrame, code: str) -> DataFrame:
    """Adds ``airport_name`` for an airport code column."""
    return join_names(df, code, airports, "iata_code", "airport", "airport_name")


def cancellation_reasons_lookup(spark) -> DataFrame:
    """The fixed four-row reason lookup (code, text)."""
    return spark.createDataFrame(CANCELLATION_REASONS, CANCELLATION_REASONS_SCHEMA)


def num_flights_by_airline_airport(
    flights: DataFrame, airlines: DataFrame, airports: DataFrame
) -> DataFrame:
    """Monthly departures plus arrivals per airline and airport, by name.

    Every flight row counts once at its origin and once at its destination,
    each endpoint matched on its own. Sorted by airline, airport, year,
    month."""
    endpoints = flight_endpoints(
        flights, keep=["airline", "month", "year"], airport_alias="airport_code"
    )
    per_code = endpoints.groupBy("airline", "airport_code", "month", "year").agg(
        F.count(F.lit(1)).alias("n")
    )
    named = _airport_names(_airline_names(per_code, airlines), airports, "airport_code")
    return (
        named.groupBy(
            F.col("airline_name").alias("airline"),
            F.col("airport_name").alias("airport"),
            "month",
            "year",
        )
        .agg(F.sum("n").alias("flights"))
        .orderBy(
            F.asc_nulls_last("airline"),
            F.asc_nulls_last("airport"),
            F.asc_nulls_last("year"),
            F.asc_nulls_last("month"),
        )
    )


def num_flights_by_airline(flights: DataFrame, airlines: DataFrame) -> DataFrame:
    """Monthly flights per airline name, every row counted. Sorted by
    airline, year, month."""
    per_code = flights.groupBy("airline", "month", "year").agg(F.count(F.lit(1)).alias("n"))
    named = _airline_names(per_code, airlines)
    return (
        named.groupBy(F.col("airline_name").alias("airline"), "month", "year")
        .agg(F.sum("n").alias("flights"))
        .orderBy(
            F.asc_nulls_last("airline"), F.asc_nulls_last("year"), F.asc_nulls_last("month")
        )
    )


def on_time_percentage_by_airline(
    flights: DataFrame, airlines: DataFrame, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Share of an airline's flights in ``year`` that were not delayed, in
    percent rounded half up to two decimals. Unknown delays count as on time.
    Highest first, ties by name."""
    per_code = (
        flights.where(F.col("year") == F.lit(year))
        .groupBy("airline")
        .agg(F.count(F.lit(1)).alias("n"), F.count_if(is_delayed()).alias("d"))
    )
    named = _airline_names(per_code, airlines)
    totals = named.groupBy(F.col("airline_name").alias("airline")).agg(
        F.sum("n").alias("n"), F.sum("d").alias("d")
    )
    return (
        totals.withColumn("on_time", F.col("n") - F.col("d"))
        .select("airline", percent_half_up("on_time", "n").alias("on_time_percentage"))
        .orderBy(F.desc_nulls_last("on_time_percentage"), F.asc_nulls_last("airline"))
    )


def largest_num_of_delays_by_airline(flights: DataFrame, airlines: DataFrame) -> DataFrame:
    """Delayed flight rows per airline name over all years, most first.
    Airlines without a delayed row are absent."""
    per_code = (
        flights.where(is_delayed()).groupBy("airline").agg(F.count(F.lit(1)).alias("n"))
    )
    named = _airline_names(per_code, airlines)
    return (
        named.groupBy(F.col("airline_name").alias("airline"))
        .agg(F.sum("n").alias("number_of_delayed_flights"))
        .orderBy(F.desc_nulls_last("number_of_delayed_flights"), F.asc_nulls_last("airline"))
    )


def _matched_reasons(df: DataFrame) -> DataFrame:
    """Joins the reason code column to the fixed lookup, adding ``reason_text``."""
    lookup = bounded_broadcast(
        cancellation_reasons_lookup(df.sparkSession).select(
            F.col("code").alias("_reason_code"), F.col("text").alias("reason_text")
        )
    )
    return df.join(lookup, F.col("cancellation_reason") == lookup["_reason_code"], "inner").drop(
        "_reason_code"
    )


def cancellation_reasons_by_airport(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Comma-joined cancellation reason texts per origin airport name, in
    reason-code order. Pairs are deduplicated on codes before names are
    attached, so two codes sharing a name repeat a reason. Sorted by
    airport."""
    pairs = (
        flights.where(F.col("cancellation_reason").isNotNull())
        .select("origin_airport", "cancellation_reason")
        .distinct()
    )
    named = _airport_names(_matched_reasons(pairs), airports, "origin_airport")
    return (
        named.groupBy(F.col("airport_name").alias("airport"))
        .agg(ordered_list("reason_text", "cancellation_reason").alias("cancellation_reasons"))
        .orderBy(F.asc_nulls_last("airport"))
    )


def cancellations_by_reasons_and_airports(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Flight rows per origin airport name and cancellation reason text; the
    cancelled flag is not consulted. Unsorted."""
    per_code = (
        flights.where(F.col("cancellation_reason").isNotNull())
        .groupBy("origin_airport", "cancellation_reason")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    named = _airport_names(_matched_reasons(per_code), airports, "origin_airport")
    return named.groupBy(
        F.col("airport_name").alias("airport"), F.col("reason_text").alias("cancellation_reason")
    ).agg(F.sum("n").alias("cancellation_count"))


def delay_reasons_by_airport(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Comma-joined delay-cause labels seen at each origin airport name, in
    ascending binary order, deduplicated on codes first. Unsorted."""
    pairs = positive_causes(flights, keep=["origin_airport"]).select(
        "origin_airport", "delay_reason"
    ).distinct()
    named = _airport_names(pairs, airports, "origin_airport")
    return named.groupBy(F.col("airport_name").alias("airport")).agg(
        ordered_list("delay_reason").alias("delay_reasons")
    )


def delay_reason_counts_by_airport(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Flight rows per origin airport name and positive delay cause; a
    flight counts under each of its positive causes. Unsorted."""
    per_code = (
        positive_causes(flights, keep=["origin_airport"])
        .groupBy("origin_airport", "delay_reason")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    named = _airport_names(per_code, airports, "origin_airport")
    return named.groupBy(F.col("airport_name").alias("airport"), "delay_reason").agg(
        F.sum("n").alias("delays")
    )


def airline_unique_routes(flights: DataFrame, airlines: DataFrame) -> DataFrame:
    """Distinct directed (origin, destination, airline) code triples per
    airline name, NULL ends included as values. Most first, ties by name.

    Counted per code as ``distinct`` then ``count`` rather than
    ``count_distinct``, which would skip triples holding a NULL."""
    per_code = (
        flights.select("origin_airport", "destination_airport", "airline")
        .distinct()
        .groupBy("airline")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    named = _airline_names(per_code, airlines)
    return (
        named.groupBy(F.col("airline_name").alias("airline"))
        .agg(F.sum("n").alias("routes"))
        .orderBy(F.desc_nulls_last("routes"), F.asc_nulls_last("airline"))
    )


def airline_most_unique_routes(flights: DataFrame, airlines: DataFrame) -> DataFrame:
    """The one airline name with the most distinct routes; on a tie the
    first name in binary order. No flights, no row."""
    return airline_unique_routes(flights, airlines).limit(1).select("airline")


# Report name -> (function, input tables in argument order).
REPORTS = {
    "num_flights_by_airline_airport": (
        num_flights_by_airline_airport,
        ("flights", "airlines", "airports"),
    ),
    "num_flights_by_airline": (num_flights_by_airline, ("flights", "airlines")),
    "on_time_percentage_by_airline": (on_time_percentage_by_airline, ("flights", "airlines")),
    "largest_num_of_delays_by_airline": (
        largest_num_of_delays_by_airline,
        ("flights", "airlines"),
    ),
    "cancellation_reasons_by_airport": (cancellation_reasons_by_airport, ("flights", "airports")),
    "cancellations_by_reasons_and_airports": (
        cancellations_by_reasons_and_airports,
        ("flights", "airports"),
    ),
    "delay_reasons_by_airport": (delay_reasons_by_airport, ("flights", "airports")),
    "delay_reason_counts_by_airport": (delay_reason_counts_by_airport, ("flights", "airports")),
    "airline_most_unique_routes": (airline_most_unique_routes, ("flights", "airlines")),
    "airline_unique_routes": (airline_unique_routes, ("flights", "airlines")),
}

REPORT_NAMES = tuple(REPORTS)


def build_report(name: str, tables: dict[str, DataFrame]) -> DataFrame:
    """The named report over the given input tables. Unknown names raise
    ``KeyError`` listing the known ones."""
    if name not in REPORTS:
        raise KeyError(f"unknown report {name!r}; known reports: {', '.join(REPORT_NAMES)}")
    function, inputs = REPORTS[name]
    return function(*[tables[t] for t in inputs])
