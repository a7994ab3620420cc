"""Aircraft rotations and connections.

A tail's legs on one date are ordered by scheduled departure, flight number,
origin and destination. Ordered work runs in windows partitioned by (tail, date) or
(airport, airline, date): one aircraft-day or one airline's day at one
airport. These partitions are bounded by what can fly in a day, not by the
size of the table; Spark spills a window partition to disk if it must.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightdeck.functions.columns import (
    arrival_delay_minutes,
    clock_minutes,
    flight_date,
    number_clock_minutes,
)
from flightdeck.schemas import FLIGHT_COLUMNS

def leg_order() -> list[Column]:
    """The order of an aircraft's legs on one date: text in binary order,
    numbers by value, NULLs first.

    The last columns only matter for legs that are equal in what comes before
    (a flight delivered in two versions), so that results do not depend on the
    shuffle."""
    return [
        F.col("scheduled_departure_time"),
        F.col("flight_number"),
        F.col("origin_airport"),
        F.col("destination_airport"),
        F.col("departure_delay"),
        arrival_delay_minutes(),
        F.col("airline"),
        F.col("departure_time"),
        F.col("arrival_time"),
        F.col("scheduled_arrival"),
    ]


def _flown_legs(flights: DataFrame) -> DataFrame:
    """Distinct non-cancelled rows with a tail number, with their date.

    The rows are hash-partitioned by (tail, date) before the de-duplication:
    exact repeats share that key, so this one exchange serves the
    ``distinct``, the per-aircraft-day windows and the per-aircraft-day
    aggregation, instead of a full-row shuffle followed by a second one."""
    return (
        flights.where((F.col("cancelled") == 0) & F.col("tail_number").isNotNull())
        .select(*FLIGHT_COLUMNS, flight_date().alias("flight_date"))
        .repartition("tail_number", "flight_date")
        .distinct()
    )


def _with_previous_leg(legs: DataFrame, columns: dict[str, F.Column]) -> DataFrame:
    w = Window.partitionBy("tail_number", "flight_date").orderBy(*leg_order())
    out = legs.withColumn("_leg", F.row_number().over(w))
    for alias, column in columns.items():
        out = out.withColumn(alias, F.lag(column).over(w))
    return out


def aircraft_rotations(flights: DataFrame) -> DataFrame:
    """Per tail and date: legs flown and breaks, where a leg does not start
    at the airport the previous leg went to (a NULL destination breaks)."""
    legs = _with_previous_leg(
        _flown_legs(flights), {"_prev_dest": F.col("destination_airport")}
    )
    is_break = (F.col("_leg") > 1) & (
        F.col("_prev_dest").isNull() | (F.col("_prev_dest") != F.col("origin_airport"))
    )
    return legs.groupBy("tail_number", "flight_date").agg(
        F.count(F.lit(1)).alias("legs"), F.count_if(is_break).alias("breaks")
    )


def tail_turnaround_minutes(flights: DataFrame, short_minutes: int = 30) -> DataFrame:
    """Per tail and date: legs, turns, and the shortest and mean turn in
    minutes, with the number of short turns.

    A turn is the time from the previous leg's scheduled arrival to this
    leg's scheduled departure, both read as clocks of the flight date. A
    previous leg whose arrival clock is earlier than its departure clock
    lands after midnight, so its arrival counts 1440 minutes later. A turn
    is short below ``short_minutes``; a negative turn (overlapping
    schedules) is short too. Legs with an unknown clock on either side give
    no turn."""
    legs = _with_previous_leg(
        _flown_legs(flights),
        {
            "_prev_dep": clock_minutes("scheduled_departure_time"),
            "_prev_arr": number_clock_minutes("scheduled_arrival"),
        },
    )
    prev_arrival = F.when(F.col("_prev_arr") < F.col("_prev_dep"), F.col("_prev_arr") + 1440).otherwise(
        F.col("_prev_arr")
    )
    turn = F.when(F.col("_leg") > 1, clock_minutes("scheduled_departure_time") - prev_arrival)
    return (
        legs.withColumn("_turn", turn)
        .groupBy("tail_number", "flight_date")
        .agg(
            F.count(F.lit(1)).alias("legs"),
            F.count("_turn").alias("turns"),
            F.min("_turn").alias("min_turn_minutes"),
            F.avg("_turn").alias("avg_turn_minutes"),
            F.count_if(F.col("_turn") < short_minutes).alias("short_turns"),
        )
    )


def late_aircraft_propagation(flights: DataFrame, late_minutes: int = 15) -> DataFrame:
    """Per airline code, over legs that have a previous leg of the same
    aircraft that day and a known departure delay: how many had a late
    inbound leg and the mean departure delay with and without one."""
    legs = _with_previous_leg(
        _flown_legs(flights), {"_prev_arr": arrival_delay_minutes()}
    ).where((F.col("_leg") > 1) & F.col("departure_delay").isNotNull())
    late_in = F.coalesce(F.col("_prev_arr") >= late_minutes, F.lit(False))
    return legs.groupBy("airline").agg(
        F.count(F.lit(1)).alias("legs"),
        F.count_if(late_in).alias("late_inbound"),
        F.avg(F.when(late_in, F.col("departure_delay"))).alias("avg_delay_late_inbound"),
        F.avg(F.when(~late_in, F.col("departure_delay"))).alias("avg_delay_other"),
    )


def delay_chain_origins(flights: DataFrame) -> DataFrame:
    """Per airport, the chains of delay that begin there and how far they spread.

    A chain is an unbroken run of legs that left late, as long as possible,
    within one aircraft and date. ``spreading_chains`` have two legs or more.
    The knock-on legs are all but the first of their chain, and their minutes are
    the sum of their departure delays.

    A leg that is late while the one before it isn't begins a chain, and counting
    these beginnings along the day numbers the chains. It all happens within an
    aircraft's day, so legs are shuffled once."""
    late = F.coalesce(F.col("departure_delay") > 0, F.lit(False))
    order = Window.partitionBy("tail_number", "flight_date").orderBy("_leg")
    legs = _with_previous_leg(_flown_legs(flights), {"_late_before": late})
    begins = late & ~F.coalesce("_late_before", F.lit(False))
    chains = (
        legs.withColumn("_chain", F.count_if(begins).over(order))
        .where(late)
        .groupBy("tail_number", "flight_date", "_chain")
        .agg(
            F.count(F.lit(1)).alias("_legs"),
            F.min(F.struct("_leg", "origin_airport", "departure_delay")).alias("_first"),
            F.sum("departure_delay").alias("_minutes"),
        )
    )
    return chains.groupBy(F.col("_first.origin_airport").alias("origin_airport")).agg(
        F.count(F.lit(1)).alias("chains"),
        F.count_if(F.col("_legs") > 1).alias("spreading_chains"),
        F.sum(F.col("_legs") - 1).alias("knock_on_legs"),
        F.sum(F.col("_minutes") - F.col("_first.departure_delay")).alias("knock_on_minutes"),
        F.max("_legs").alias("longest_chain"),
    )


def tail_idle_spells(flights: DataFrame) -> DataFrame:
    """Per aircraft, the days between two consecutive flying days, and the
    longest such spell of the year it begins in.

    An aircraft's window has one row for each date, however many flights it has."""
    days = (
        flights.where((F.col("cancelled") == 0) & F.col("tail_number").isNotNull())
        .select("tail_number", flight_date().alias("flight_date"))
        .where(F.col("flight_date").isNotNull())
        .distinct()
    )
    after = F.lag("flight_date").over(Window.partitionBy("tail_number").orderBy("flight_date"))
    spells = (
        days.select("tail_number", F.date_add(after, 1).alias("idle_from"), F.date_sub("flight_date", 1).alias("idle_until"))
        .where(F.col("idle_from") <= F.col("idle_until"))
        .withColumn("idle_days", F.date_diff("idle_until", "idle_from") + 1)
        .withColumn("year", F.year("idle_from"))
    )
    return spells.withColumn("longest_in_year", F.max("idle_days").over(Window.partitionBy("tail_number", "year")))


def fleet_overnight_positions(flights: DataFrame) -> DataFrame:
    """Per airport and night, the aircraft that stay there, and those of them
    that did not fly on the day before it.

    An aircraft stays where its last leg went until it flies again, and is
    counted from its first to its last flying day; nowhere while that place is
    unknown. Each stay is spread over its nights once the legs of a day are
    down to one row."""
    last_leg = F.max(F.struct("scheduled_departure_time", "flight_number", "origin_airport", "destination_airport"))
    days = (
        flights.where((F.col("cancelled") == 0) & F.col("tail_number").isNotNull())
        .withColumn("_date", flight_date())
        .where(F.col("_date").isNotNull())
        .groupBy("tail_number", "_date")
        .agg(last_leg["destination_airport"].alias("airport_code"))
    )
    flies_again = F.lead("_date").over(Window.partitionBy("tail_number").orderBy("_date"))
    nights = F.sequence("_date", F.coalesce(F.date_sub(flies_again, 1), F.col("_date")))
    return (
        days.withColumn("_nights", nights)
        .where(F.col("airport_code").isNotNull())
        .select("airport_code", "_date", F.explode("_nights").alias("night_date"))
        .groupBy("airport_code", "night_date")
        .agg(F.count(F.lit(1)).alias("aircraft"), F.count_if(F.col("night_date") > F.col("_date")).alias("idle"))
    )


def connection_opportunities(
    flights: DataFrame, min_minutes: int = 45, max_minutes: int = 180
) -> DataFrame:
    """Same-airline connections per airport: an arrival followed on the same
    day by a departure ``min_minutes`` to ``max_minutes`` later that does not
    fly back to where the arrival came from.

    Pairs are counted, never listed. Arrivals and departures of one airline,
    airport and day form one time-ordered stream; for each departure a range
    window counts the arrivals in its connection window, and a second range
    window, also keyed by the far airport, counts those that came from its
    own destination. Their difference is its number of connections."""
    rows = flights.where(F.col("cancelled") == 0).select(*FLIGHT_COLUMNS).distinct()
    # Each distinct row becomes its inbound event at the destination and its
    # outbound event at the origin, from one scan and one de-duplication.
    sides = F.array(
        F.struct(
            F.col("destination_airport").alias("airport_code"),
            number_clock_minutes("scheduled_arrival").alias("minute"),
            F.col("origin_airport").alias("far_airport"),
            F.lit(1).alias("is_in"),
        ),
        F.struct(
            F.col("origin_airport").alias("airport_code"),
            clock_minutes("scheduled_departure_time").alias("minute"),
            F.col("destination_airport").alias("far_airport"),
            F.lit(0).alias("is_in"),
        ),
    )
    events = rows.select("airline", flight_date().alias("flight_date"), F.inline(sides)).where(
        F.col("airport_code").isNotNull()
        & F.col("minute").isNotNull()
        & F.col("far_airport").isNotNull()
        & F.col("flight_date").isNotNull()
    )
    frame = (-max_minutes, -min_minutes)
    w_all = (
        Window.partitionBy("airport_code", "airline", "flight_date")
        .orderBy("minute")
        .rangeBetween(*frame)
    )
    w_back = (
        Window.partitionBy("airport_code", "airline", "flight_date", "far_airport")
        .orderBy("minute")
        .rangeBetween(*frame)
    )
    counted = events.select(
        "airport_code",
        "airline",
        "is_in",
        (
            F.coalesce(F.sum("is_in").over(w_all), F.lit(0))
            - F.coalesce(F.sum("is_in").over(w_back), F.lit(0))
        ).alias("_conn"),
    ).where(F.col("is_in") == 0)
    return (
        counted.groupBy("airport_code", "airline")
        .agg(F.sum("_conn").cast("long").alias("connections"))
        .where(F.col("connections") >= 1)
    )
