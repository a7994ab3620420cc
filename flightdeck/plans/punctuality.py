"""Punctuality and delay analytics on codes as stored.

A flight row is delayed when it left or arrived more than zero minutes late;
unknown delays are not late. ``arrival_delay`` is text and is read as a
number (trimmed; empty or non-numeric text is NULL).

Percentiles and rankings are computed from pre-aggregated counts (per value,
per month), so no window ever holds the raw rows of one airline.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightdeck.functions.columns import (
    arrival_delay_minutes,
    flight_date,
    is_delayed,
    percent_half_up,
    ratio,
    scheduled_hour,
)
from flightdeck.operators.lookup import join_names
from flightdeck.operators.topk import top_k_per_group
from flightdeck.schemas import DELAY_CAUSES, FEED_FLIGHT_KEY
from flightdeck.streaming.feed import event_kind, first_copies


def _on_time(df: DataFrame, flights_col: str, delayed_col: str, alias: str) -> DataFrame:
    return df.withColumn("_on_time", F.col(flights_col) - F.col(delayed_col)).withColumn(
        alias, percent_half_up("_on_time", flights_col)
    ).drop("_on_time")


def cancellation_rate_by_airline_month(flights: DataFrame) -> DataFrame:
    """Rows, cancelled rows and their share per airline code and month."""
    return (
        flights.groupBy("airline", "year", "month")
        .agg(
            F.count(F.lit(1)).alias("flights"),
            F.count_if(F.col("cancelled") == 1).alias("cancelled"),
        )
        .withColumn("cancellation_rate", ratio("cancelled", "flights"))
    )


def on_time_by_route(flights: DataFrame) -> DataFrame:
    """On-time percentage per directed route and airline code, all years."""
    per_route = (
        flights.where(F.col("origin_airport").isNotNull() & F.col("destination_airport").isNotNull())
        .groupBy("origin_airport", "destination_airport", "airline")
        .agg(F.count(F.lit(1)).alias("flights"), F.count_if(is_delayed()).alias("delayed"))
    )
    return _on_time(per_route, "flights", "delayed", "on_time_percentage")


def route_delay_by_hour_heatmap(flights: DataFrame) -> DataFrame:
    """Flights, delayed flights and on-time percentage per directed route and
    scheduled departure hour: a route-by-hour grid that shows which routes
    fail at which time of day. Rows with an unknown end or a departure clock
    that is not four digits are left out."""
    per_cell = (
        flights.where(F.col("origin_airport").isNotNull() & F.col("destination_airport").isNotNull())
        .select("origin_airport", "destination_airport", scheduled_hour().alias("hour"), is_delayed().alias("_late"))
        .where(F.col("hour").isNotNull())
        .groupBy("origin_airport", "destination_airport", "hour")
        .agg(F.count(F.lit(1)).alias("flights"), F.count_if("_late").alias("delayed"))
    )
    return _on_time(per_cell, "flights", "delayed", "on_time_percentage")


def delay_by_departure_hour(flights: DataFrame) -> DataFrame:
    """Departure delay profile by scheduled hour of day (hour 24 is 0)."""
    rows = flights.where(F.col("departure_delay").isNotNull()).select(
        scheduled_hour().alias("hour"), "departure_delay"
    ).where(F.col("hour").isNotNull())
    return (
        rows.groupBy("hour")
        .agg(
            F.count(F.lit(1)).alias("flights"),
            F.avg("departure_delay").alias("avg_departure_delay"),
            F.count_if(F.col("departure_delay") >= 15).alias("late_15"),
        )
        .withColumn("late_15_share", ratio("late_15", "flights"))
        .select("hour", "flights", "avg_departure_delay", "late_15", "late_15_share")
    )


def delay_by_day_of_week(flights: DataFrame) -> DataFrame:
    """Rows, delayed share and mean arrival delay per day of week."""
    return (
        flights.groupBy("day_of_week")
        .agg(
            F.count(F.lit(1)).alias("flights"),
            F.count_if(is_delayed()).alias("_delayed"),
            F.avg(arrival_delay_minutes()).alias("avg_arrival_delay"),
        )
        .select(
            "day_of_week",
            "flights",
            ratio("_delayed", "flights").alias("delayed_share"),
            "avg_arrival_delay",
        )
    )


def delay_minutes_by_cause_airline_month(flights: DataFrame) -> DataFrame:
    """Minutes attributed to each delay cause per airline code and month,
    over rows where any cause is set."""
    causes = [c for c, _ in DELAY_CAUSES]
    any_cause = F.greatest(*[F.col(c).isNotNull() for c in causes])
    sums = [
        F.coalesce(F.sum(F.col(c).cast("long")), F.lit(0)).alias(c.replace("_delay", "_minutes"))
        for c in causes
    ]
    return (
        flights.where(any_cause)
        .groupBy("airline", "year", "month")
        .agg(F.count(F.lit(1)).alias("flights_with_causes"), *sums)
    )


def airline_delay_cause_share(flights: DataFrame) -> DataFrame:
    """Per airline code and year, the positive delay minutes of each of the
    five causes and that cause's share of the airline's cause minutes in the
    year. Airline-years without any cause minutes are left out.

    The five sums are taken in one aggregation over the rows, so each flight
    row is shuffled once as partial sums; only the small per-airline result
    is turned into one row per cause."""
    sums = [
        F.coalesce(F.sum(F.when(F.col(c) > 0, F.col(c).cast("long"))), F.lit(0)).alias(c)
        for c, _ in DELAY_CAUSES
    ]
    total = sum((F.col(c) for c, _ in DELAY_CAUSES), F.lit(0))
    per_year = flights.groupBy("airline", "year").agg(*sums).withColumn("_total", total)
    causes = F.array(
        *[F.struct(F.lit(label).alias("delay_reason"), F.col(c).alias("delay_minutes")) for c, label in DELAY_CAUSES]
    )
    return (
        per_year.where(F.col("_total") > 0)
        .select("airline", "year", "_total", F.inline(causes))
        .select(
            "airline",
            "year",
            "delay_reason",
            "delay_minutes",
            ratio("delay_minutes", "_total").alias("share"),
        )
    )


def on_time_percentage_by_airline_month(flights: DataFrame, airlines: DataFrame) -> DataFrame:
    """Monthly flights, delayed flights and on-time percentage per airline
    name, every year. Aggregated on codes before the name join."""
    per_code = flights.groupBy("airline", "year", "month").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(is_delayed()).alias("d")
    )
    named = join_names(per_code, "airline", airlines, "iata_code", "airline", "airline_name")
    totals = named.groupBy(F.col("airline_name").alias("airline"), "year", "month").agg(
        F.sum("n").alias("flights"), F.sum("d").alias("delayed")
    )
    return _on_time(totals, "flights", "delayed", "on_time_percentage")


# Arrival-delay buckets: label and upper bound in minutes (inclusive).
DELAY_BUCKETS = [("on_time", 0), ("1-15", 15), ("16-60", 60), ("61-180", 180)]


def delay_histogram_by_airline(flights: DataFrame) -> DataFrame:
    """Rows per airline code and arrival-delay bucket: on_time (<= 0),
    1-15, 16-60, 61-180, 181+ and unknown."""
    arr = arrival_delay_minutes()
    bucket = F.when(arr.isNull(), F.lit("unknown"))
    for label, upper in DELAY_BUCKETS:
        bucket = bucket.when(arr <= upper, F.lit(label))
    bucket = bucket.otherwise(F.lit("181+"))
    return flights.groupBy("airline", bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("flights"))


def worst_delays_per_airline(flights: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` most delayed arrivals of each airline code; ties by date,
    flight number, origin and then destination; exact repeats take separate
    ranks."""
    rows = flights.select(
        "airline",
        "year",
        "month",
        "day",
        "flight_number",
        "origin_airport",
        "destination_airport",
        arrival_delay_minutes().alias("arrival_delay_minutes"),
    ).where(F.col("arrival_delay_minutes").isNotNull())
    ranked = top_k_per_group(
        rows,
        ["airline"],
        [
            F.desc("arrival_delay_minutes"),
            F.asc("year"),
            F.asc("month"),
            F.asc("day"),
            F.asc("flight_number"),
            F.asc("origin_airport"),
            # rows equal on all of the above differ at most in destination;
            # ordering by it makes the output independent of the shuffle
            F.asc_nulls_last("destination_airport"),
        ],
        top,
    )
    return ranked.select(
        "airline",
        F.col("rank").cast("int").alias("rank"),
        "year",
        "month",
        "day",
        "flight_number",
        "origin_airport",
        "destination_airport",
        "arrival_delay_minutes",
    )


def airline_rank_by_month(flights: DataFrame) -> DataFrame:
    """Dense rank of airline codes by on-time percentage within each month,
    1 for the highest rounded percentage."""
    monthly = flights.groupBy("year", "month", "airline").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(is_delayed()).alias("d")
    )
    scored = _on_time(monthly, "n", "d", "on_time_percentage")
    w = Window.partitionBy("year", "month").orderBy(F.desc("on_time_percentage"))
    return scored.select(
        "year",
        "month",
        "airline",
        "on_time_percentage",
        F.dense_rank().over(w).cast("int").alias("rank"),
    )


def rolling_on_time_by_airline(flights: DataFrame) -> DataFrame:
    """Three-calendar-month rolling on-time percentage per airline code, for
    each month in which the airline has rows."""
    monthly = flights.groupBy("airline", "year", "month").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(is_delayed()).alias("d")
    )
    month_index = F.col("year") * 12 + F.col("month") - 1
    w = Window.partitionBy("airline").orderBy(month_index).rangeBetween(-2, 0)
    rolled = monthly.select(
        "airline",
        "year",
        "month",
        F.sum("n").over(w).alias("flights_3m"),
        F.sum("d").over(w).alias("delayed_3m"),
    )
    return _on_time(rolled, "flights_3m", "delayed_3m", "rolling_on_time_percentage")


def delay_anomaly_days(
    flights: DataFrame, min_rows: int = 10, min_days: int = 30, threshold: float = 3.0
) -> DataFrame:
    """Origin days whose delayed share lies more than ``threshold`` sample
    standard deviations above the origin's mean over its days with at least
    ``min_rows`` rows (origins need ``min_days`` such days)."""
    daily = (
        flights.where(F.col("origin_airport").isNotNull())
        .groupBy("origin_airport", flight_date().alias("flight_date"))
        .agg(F.count(F.lit(1)).alias("flights"), F.count_if(is_delayed()).alias("_d"))
        .where(F.col("flights") >= min_rows)
        .withColumn("delayed_share", F.col("_d") / F.col("flights"))
    )
    # The origin's statistics come from a window over its daily rows (one
    # row per day, so a partition is bounded by the calendar), which keeps
    # the plan to one scan instead of joining the daily table to itself.
    origin = Window.partitionBy("origin_airport")
    with_stats = (
        daily.withColumn("_days", F.count(F.lit(1)).over(origin))
        .withColumn("_mean", F.avg("delayed_share").over(origin))
        .withColumn("_sd", F.stddev_samp("delayed_share").over(origin))
        .where((F.col("_days") >= min_days) & (F.col("_sd") > 0))
    )
    return (
        with_stats.withColumn("z", (F.col("delayed_share") - F.col("_mean")) / F.col("_sd"))
        .where(F.col("z") > threshold)
        .select("origin_airport", "flight_date", "flights", "delayed_share", "z")
    )


def delay_recovery_by_airline(flights: DataFrame) -> DataFrame:
    """Minutes of departure delay made up before arrival, per airline code,
    and the share of late departures that arrived less late."""
    arr = arrival_delay_minutes()
    dep = F.col("departure_delay")
    rows = flights.select("airline", dep.alias("dep"), arr.alias("arr")).where(
        F.col("dep").isNotNull() & F.col("arr").isNotNull()
    )
    return rows.groupBy("airline").agg(
        F.count(F.lit(1)).alias("flights"),
        F.avg(F.col("dep") - F.col("arr")).alias("avg_recovery"),
        ratio(
            F.count_if((F.col("dep") > 0) & (F.col("arr") < F.col("dep"))),
            F.count_if(F.col("dep") > 0),
        ).alias("recovered_share"),
    )


def route_schedule_padding(flights: DataFrame) -> DataFrame:
    """Schedule padding per directed route and airline code: over flights
    that were neither cancelled nor diverted and have both a scheduled and
    an actual elapsed time, the mean minutes by which the schedule exceeds
    the time flown, and how many flights (and what share) took longer than
    scheduled. Rows with an unknown end are left out."""
    padding = F.col("scheduled_time") - F.col("elapsed_time")
    rows = flights.where(
        (F.col("cancelled") == 0)
        & (F.col("diverted") == 0)
        & F.col("scheduled_time").isNotNull()
        & F.col("elapsed_time").isNotNull()
        & F.col("origin_airport").isNotNull()
        & F.col("destination_airport").isNotNull()
    )
    return (
        rows.groupBy("origin_airport", "destination_airport", "airline")
        .agg(
            F.count(F.lit(1)).alias("flights"),
            F.avg(padding).alias("avg_padding_minutes"),
            F.count_if(padding < 0).alias("overruns"),
        )
        .withColumn("overrun_share", ratio("overruns", "flights"))
    )


def nearest_rank(q: float, n: str):
    """``ceil(q * n)`` in exact integer arithmetic; ``q`` is taken as the
    decimal fraction it is written as (0.9 is 9/10), so 0.9 * 10 is 9."""
    frac = Fraction(str(q))
    num, den = frac.numerator, frac.denominator
    return F.expr(f"(`{n}` * {num} + {den - 1}) div {den}")


def exact_percentiles(
    df: DataFrame, group: str, value: str, quantiles: dict[str, float]
) -> DataFrame:
    """Exact nearest-rank percentiles per group: the value at 1-based
    position ``ceil(q * n)`` of the group's ascending values.

    Rows are first counted per (group, value); the running count then walks
    the distinct values only, so a group's size never reaches one task."""
    counts = df.where(F.col(value).isNotNull()).groupBy(group, value).agg(
        F.count(F.lit(1)).alias("_c")
    )
    w_run = Window.partitionBy(group).orderBy(value).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    w_all = Window.partitionBy(group)
    walked = counts.select(
        group,
        value,
        F.sum("_c").over(w_run).alias("_cum"),
        F.sum("_c").over(w_all).alias("_n"),
    )
    picks = [
        F.min(F.when(F.col("_cum") >= nearest_rank(q, "_n"), F.col(value))).alias(name)
        for name, q in quantiles.items()
    ]
    return walked.groupBy(group).agg(F.first("_n").alias("flights"), *picks)


def delay_percentiles_by_airline(flights: DataFrame) -> DataFrame:
    """Exact median, 90th and 99th percentile of arrival delay per airline
    code, over rows with a known arrival delay."""
    rows = flights.select("airline", arrival_delay_minutes().alias("arr"))
    return exact_percentiles(rows, "airline", "arr", {"p50": 0.5, "p90": 0.9, "p99": 0.99}).select(
        "airline", "flights", "p50", "p90", "p99"
    )


def chronically_late_flights(flights: DataFrame, min_dates: int = 4) -> DataFrame:
    """Regular flights that were delayed on most of their days, month after
    month: one row per scheduled flight (airline, flight number and origin) and
    unbroken run of bad months.

    A month is bad with at least ``min_dates`` dates flown and more than half of
    them delayed. Flights are summed up by date and month first, so a window has
    one row for each month of a scheduled flight."""
    scheduled = ["airline", "flight_number", "origin_airport"]
    dates = (
        flights.where(F.col("cancelled") == 0)
        .select(*scheduled, flight_date().alias("_date"), is_delayed().alias("_late"))
        .where(F.col("_date").isNotNull())
        .groupBy(*scheduled, "_date")
        .agg(F.max("_late").alias("_late"))
    )
    bad = (
        dates.groupBy(*scheduled, F.trunc("_date", "month").alias("_month"))
        .agg(F.count(F.lit(1)).alias("_flown"), F.count_if("_late").alias("_delayed"))
        .where((F.col("_flown") >= min_dates) & (2 * F.col("_delayed") > F.col("_flown")))
    )
    # Months of one run keep the same distance to their number in the order.
    place = F.row_number().over(Window.partitionBy(*scheduled).orderBy("_month"))
    number = F.year("_month") * 12 + F.month("_month")
    return (
        bad.withColumn("_run", number - place)
        .groupBy(*scheduled, "_run")
        .agg(
            F.min("_month").alias("first_month"),
            F.max("_month").alias("last_month"),
            F.count(F.lit(1)).cast("int").alias("months"),
            F.sum("_flown").alias("dates_flown"),
            F.sum("_delayed").alias("dates_delayed"),
        )
        .drop("_run")
    )


def airline_punctuality_vs_expected(flights: DataFrame) -> DataFrame:
    """Per airline and year, its flights on time against the number to expect at
    its airports in its months, where 100 is as expected.

    What to expect of a flight is the share on time of all flights from the same
    airport in the same month. The window that finds it has one row for each
    airline there, as flights are counted before."""
    place = ["origin_airport", "year", "month"]
    counts = flights.groupBy("airline", *place).agg(
        F.count(F.lit(1)).alias("_flights"), F.count_if(~is_delayed()).alias("_on_time")
    )
    everyone = Window.partitionBy(*place)
    share = F.sum("_on_time").over(everyone) / F.sum("_flights").over(everyone)
    return (
        counts.withColumn("_expected", F.col("_flights") * share)
        .groupBy("airline", "year")
        .agg(
            F.sum("_flights").alias("flights"),
            F.sum("_on_time").alias("on_time"),
            F.sum("_expected").alias("expected_on_time"),
        )
        .withColumn("on_time_index", ratio(100 * F.col("on_time"), "expected_on_time"))
    )


def delay_notice_accuracy(events: DataFrame, late_minutes: int = 15) -> DataFrame:
    """Per airline, how many late departures were announced before their
    scheduled time, how early, and how far the announced delay was off.

    ``events`` has the status messages. A flight's messages meet once, in a
    window and an aggregation with the same key."""
    messages = first_copies(events).withColumn("_kind", event_kind())
    message = F.struct("event_ts", "event_id", "delay_minutes")
    departed = F.max(F.when(F.col("_kind") == "DEPARTED", message)).over(Window.partitionBy(*FEED_FLIGHT_KEY))
    minute = 60_000_000
    scheduled = F.unix_micros("_departed.event_ts") - F.col("_departed.delay_minutes").cast("long") * minute
    in_time = (
        (F.col("_kind") == "DELAYED")
        & F.col("delay_minutes").isNotNull()
        & (F.unix_micros("event_ts") < F.col("_scheduled"))
    )
    late = (
        messages.withColumn("_departed", departed)
        .where(F.col("_departed.delay_minutes") >= late_minutes)
        .withColumn("_scheduled", scheduled)
        .groupBy(*FEED_FLIGHT_KEY)
        .agg(
            F.max(F.when(in_time, message)).alias("_notice"),
            F.max("_scheduled").alias("_scheduled"),
            F.max("_departed.delay_minutes").alias("_delay"),
        )
    )
    announced = F.col("_notice.delay_minutes")
    return late.groupBy("airline").agg(
        F.count(F.lit(1)).alias("late_departures"),
        F.count("_notice").alias("announced"),
        F.avg((F.col("_scheduled") - F.unix_micros("_notice.event_ts")) / minute).alias("avg_notice_minutes"),
        F.avg(F.abs(announced - F.col("_delay"))).alias("avg_error_minutes"),
        F.count_if(announced < F.col("_delay")).alias("understated"),
    )
