"""Questions of the operations desk: rebooking after cancellations and queues
of aircraft on the taxiways."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightdeck.functions.columns import clock_minutes, flight_date, valid_clock_text

DAY = 1440


def scheduled_minute() -> Column:
    """The scheduled departure in minutes since 1970-01-01, ``2400`` being the
    end of the flight's date; NULL without a valid date and clock."""
    clock = F.when(valid_clock_text("scheduled_departure_time"), clock_minutes("scheduled_departure_time"))
    return F.unix_date(flight_date()).cast("long") * DAY + clock


def rebooking_after_cancellation(flights: DataFrame) -> DataFrame:
    """For each cancelled flight the next flight flown on its route, by any
    airline, and the minutes until it leaves; NULL if there is none.

    Cancelled and flown flights of a route and month are put in order of their
    departure, latest first, so that the best flight so far is the next one. A
    busy route is thus split by month. What the later months of a route begin
    with comes from a second, small window with one row per route and month."""
    flown = (F.col("cancelled") == 0) & (F.col("diverted") == 0)
    departures = (
        flights.where(F.col("destination_airport").isNotNull() & (flown | (F.col("cancelled") == 1)))
        .select(
            "origin_airport",
            "destination_airport",
            "airline",
            "flight_number",
            "scheduled_departure_time",
            flight_date().alias("flight_date"),
            scheduled_minute().alias("_minute"),
            flown.alias("_flown"),
        )
        .where(F.col("_minute").isNotNull())
        .distinct()
        # The month that the flight leaves in: 2400 on its last day is in the next one.
        .withColumn("_month", F.trunc(F.date_from_unix_date(F.floor(F.col("_minute") / DAY).cast("int")), "month"))
        .withColumn("_flight", F.when(F.col("_flown"), F.struct("_minute", "airline", "flight_number")))
    )
    route = ["origin_airport", "destination_airport"]
    later_months = Window.partitionBy(*route).orderBy(F.desc("_month")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    firsts = (
        departures.groupBy(*route, "_month")
        .agg(F.min("_flight").alias("_first"), F.max(~F.col("_flown")).alias("_asked"))
        .select(*route, "_month", "_asked", F.min("_first").over(later_months).alias("_later"))
        .where("_asked")
        .drop("_asked")
    )
    # Minutes count down, so all rows up to one minute before have left later.
    after = (
        Window.partitionBy(*route, "_month")
        .orderBy(-F.col("_minute"))
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    found = departures.withColumn("_next", F.min("_flight").over(after)).where(~F.col("_flown"))
    following = F.least("_next", "_later")
    return found.join(firsts, [*route, "_month"]).select(
        "flight_date",
        "airline",
        "flight_number",
        *route,
        "scheduled_departure_time",
        following["airline"].alias("next_airline"),
        following["flight_number"].alias("next_flight_number"),
        (following["_minute"] - F.col("_minute")).alias("wait_minutes"),
    )


def taxi_out_queue_peaks(flights: DataFrame) -> DataFrame:
    """Per origin airport and calendar date, the most aircraft that taxi out in
    one minute, and the first such minute after midnight.

    A flight taxis from the minute it leaves the gate up to the one before it
    takes off, and is cut at midnight. Entries and exits are summed up by minute
    before they meet in a window, which so has 1,440 rows for a day at most,
    however busy the airport is."""
    taxiing = (
        flights.where((F.col("cancelled") == 0) & F.col("departure_delay").isNotNull() & (F.col("taxi_out") > 0))
        .distinct()
        .select("origin_airport", (scheduled_minute() + F.col("departure_delay")).alias("_off"), "taxi_out")
        .where(F.col("_off").isNotNull())
        .withColumn("_end", F.col("_off") + F.col("taxi_out"))
    )
    day_of = lambda minute: F.floor(minute / DAY)
    days = taxiing.select("*", F.explode(F.sequence(day_of(F.col("_off")), day_of(F.col("_end") - 1))).alias("_day"))
    enters = F.greatest(F.col("_off") - F.col("_day") * DAY, F.lit(0))
    leaves = F.least(F.col("_end") - F.col("_day") * DAY, F.lit(DAY))
    steps = F.array(
        F.struct(enters.cast("int").alias("minute"), F.lit(1).alias("change")),
        F.struct(leaves.cast("int").alias("minute"), F.lit(-1).alias("change")),
    )
    changes = (
        days.select("origin_airport", "_day", F.inline(steps))
        .where(F.col("minute") < DAY)
        .groupBy("origin_airport", "_day", "minute")
        .agg(F.sum("change").alias("change"))
    )
    so_far = Window.partitionBy("origin_airport", "_day").orderBy("minute").rowsBetween(Window.unboundedPreceding, 0)
    return (
        changes.withColumn("_aircraft", F.sum("change").over(so_far))
        .groupBy("origin_airport", "_day")
        .agg(F.min(F.struct((-F.col("_aircraft")).alias("aircraft"), "minute")).alias("_peak"))
        .select(
            "origin_airport",
            F.date_from_unix_date(F.col("_day").cast("int")).alias("taxi_date"),
            (-F.col("_peak.aircraft")).alias("peak_aircraft"),
            F.col("_peak.minute").alias("peak_minute"),
        )
    )
