"""Traffic volume analytics on airport and airline codes as stored.

All of these aggregate the fact table on its codes, with no dimension join.
Windows run only over already-aggregated rows (per route, per airport and
month), never over raw flights, so a dominant key cannot overload one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightdeck.functions.columns import flight_date, ratio, scheduled_hour
from flightdeck.operators.lookup import bounded_broadcast
from flightdeck.operators.topk import top_k_per_group


def airport_daily_movements(flights: DataFrame) -> DataFrame:
    """Departures, arrivals and cancellations per airport code and day.

    A departure is a non-cancelled row at its origin; an arrival a row that
    was neither cancelled nor diverted, at its destination; a cancellation a
    cancelled row at its origin. Each flight row is expanded into its two
    endpoints in one scan."""
    cancelled = F.col("cancelled") == 1
    endpoint = F.explode(
        F.array(
            F.struct(
                F.col("origin_airport").alias("airport_code"),
                (~cancelled).alias("dep"),
                F.lit(False).alias("arr"),
                cancelled.alias("cxl"),
            ),
            F.struct(
                F.col("destination_airport").alias("airport_code"),
                F.lit(False).alias("dep"),
                ((F.col("cancelled") == 0) & (F.col("diverted") == 0)).alias("arr"),
                F.lit(False).alias("cxl"),
            ),
        )
    )
    rows = flights.select(flight_date().alias("flight_date"), endpoint.alias("e")).where(
        F.col("e.airport_code").isNotNull() & (F.col("e.dep") | F.col("e.arr") | F.col("e.cxl"))
    )
    return rows.groupBy(F.col("e.airport_code").alias("airport_code"), "flight_date").agg(
        F.count_if(F.col("e.dep")).alias("departures"),
        F.count_if(F.col("e.arr")).alias("arrivals"),
        F.count_if(F.col("e.cxl")).alias("cancellations"),
    )


def route_counts_by_year(flights: DataFrame) -> DataFrame:
    """Flight rows per year and directed route with both ends known."""
    return (
        flights.where(F.col("origin_airport").isNotNull() & F.col("destination_airport").isNotNull())
        .groupBy("year", "origin_airport", "destination_airport")
        .agg(F.count(F.lit(1)).alias("flights"))
    )


def busiest_routes_by_year(flights: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` directed routes by flight rows in each year, ranked by
    flights descending, then origin and destination ascending."""
    ranked = top_k_per_group(
        route_counts_by_year(flights),
        ["year"],
        [F.desc("flights"), F.asc("origin_airport"), F.asc("destination_airport")],
        top,
    )
    return ranked.select(
        "year", F.col("rank").cast("int").alias("rank"), "origin_airport", "destination_airport", "flights"
    )


def airline_share_by_origin(flights: DataFrame) -> DataFrame:
    """Each airline code's share of the rows at each origin and year."""
    per_airline = (
        flights.where(F.col("origin_airport").isNotNull())
        .groupBy("year", "origin_airport", "airline")
        .agg(F.count(F.lit(1)).alias("flights"))
    )
    totals = Window.partitionBy("year", "origin_airport")
    return per_airline.withColumn("share", ratio("flights", F.sum("flights").over(totals)))


def departures_by_state_month(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Monthly departures per state of the origin airport.

    Each origin code is matched to its distinct states, so identical airport
    rows count once and a code listed with two states counts under both.
    NULL and empty states stay separate groups."""
    per_origin = flights.groupBy("origin_airport", "year", "month").agg(
        F.count(F.lit(1)).alias("n")
    )
    states = bounded_broadcast(
        airports.select(F.col("iata_code").alias("_code"), "state").distinct()
    )
    joined = per_origin.join(states, per_origin["origin_airport"] == states["_code"], "inner")
    return joined.groupBy("state", "year", "month").agg(F.sum("n").alias("departures"))


def _flown_edges(flights: DataFrame) -> DataFrame:
    return flights.where(
        (F.col("cancelled") == 0)
        & F.col("origin_airport").isNotNull()
        & F.col("destination_airport").isNotNull()
    )


def airport_route_degree(flights: DataFrame) -> DataFrame:
    """Distinct destinations flown from, origins flown to, and airline codes
    departing from each airport, over non-cancelled rows with both ends."""
    # Each row marks its origin with its destination and airline and its
    # destination with its origin; one distinct and one aggregation count
    # them, from a single scan.
    marks = F.array(
        F.struct(F.lit("out").alias("kind"), F.col("origin_airport").alias("airport_code"), F.col("destination_airport").alias("other")),
        F.struct(F.lit("in").alias("kind"), F.col("destination_airport").alias("airport_code"), F.col("origin_airport").alias("other")),
        F.struct(F.lit("airline").alias("kind"), F.col("origin_airport").alias("airport_code"), F.col("airline").alias("other")),
    )
    distinct_marks = _flown_edges(flights).select(F.inline(marks)).distinct()
    return distinct_marks.groupBy("airport_code").agg(
        F.count_if(F.col("kind") == "out").alias("out_degree"),
        F.count_if(F.col("kind") == "in").alias("in_degree"),
        F.count_if((F.col("kind") == "airline") & F.col("other").isNotNull()).alias("airlines"),
    )


def year_over_year_airport_traffic(flights: DataFrame) -> DataFrame:
    """Monthly departures per origin with the same month a year earlier and
    the change in percent."""
    monthly = (
        flights.where(F.col("origin_airport").isNotNull())
        .groupBy("origin_airport", "year", "month")
        .agg(F.count(F.lit(1)).alias("departures"))
    )
    # One row per year in each (origin, month) window; the previous row is
    # the prior year's only when it is exactly one year earlier.
    by_year = Window.partitionBy("origin_airport", "month").orderBy("year")
    joined = monthly.withColumn(
        "prior_departures",
        F.when(F.lag("year").over(by_year) == F.col("year") - 1, F.lag("departures").over(by_year)),
    )
    return joined.select(
        "origin_airport",
        "year",
        "month",
        "departures",
        "prior_departures",
        (
            100.0 * (F.col("departures") - F.col("prior_departures")) / F.col("prior_departures")
        ).alias("change_pct"),
    )


def airport_departure_peaks(flights: DataFrame) -> DataFrame:
    """Per origin airport and date: non-cancelled departures, the busiest
    scheduled departure hour (hour 24 is 0; the earlier hour on a tie), its
    departures and its share of the day. Rows whose scheduled departure is
    not four digits or whose date is not valid are left out.

    Rows are counted per (origin, date, hour) first, with map-side partial
    aggregation, so the peak is picked among at most 24 rows per airport-day."""
    hour = scheduled_hour()
    hourly = (
        flights.where((F.col("cancelled") == 0) & F.col("origin_airport").isNotNull())
        .select("origin_airport", flight_date().alias("flight_date"), hour.alias("hour"))
        .where(F.col("flight_date").isNotNull() & F.col("hour").isNotNull())
        .groupBy("origin_airport", "flight_date", "hour")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    daily = hourly.groupBy("origin_airport", "flight_date").agg(
        F.sum("n").alias("departures"),
        F.max(F.struct(F.col("n"), (-F.col("hour")).alias("_earlier"))).alias("_peak"),
    )
    return daily.select(
        "origin_airport",
        "flight_date",
        "departures",
        (-F.col("_peak._earlier")).alias("peak_hour"),
        F.col("_peak.n").alias("peak_departures"),
        ratio("_peak.n", "departures").alias("peak_share"),
    )


def airline_route_changes_by_year(flights: DataFrame) -> DataFrame:
    """Per airline code and year: directed routes flown, routes entered
    (flown that year but not the year before) and routes exited (flown the
    year before but not that year). Routes come from non-cancelled rows with
    a known airline, year and both ends. Only years whose previous year also
    has flown routes are reported, so the first year is not all entries.

    One scan, no self-join: each row marks its route as flown in its year
    and as flown-the-year-before in the next year, and the marks are combined
    per (airline, year, route) with map-side partial aggregation, so a busy
    route is a single row per task before the shuffle. The year check runs
    over the small per-airline-year result."""
    flown = _flown_edges(flights).where(F.col("airline").isNotNull() & F.col("year").isNotNull())
    marks = F.array(
        F.struct(F.col("year").alias("year"), F.lit(True).alias("_now"), F.lit(False).alias("_before")),
        F.struct((F.col("year") + 1).alias("year"), F.lit(False).alias("_now"), F.lit(True).alias("_before")),
    )
    per_route = (
        flown.select("airline", "origin_airport", "destination_airport", F.inline(marks))
        .groupBy("airline", "year", "origin_airport", "destination_airport")
        .agg(F.max("_now").alias("_now"), F.max("_before").alias("_before"))
    )
    now, before = F.col("_now"), F.col("_before")
    per_year = per_route.groupBy("airline", "year").agg(
        F.count_if(now).alias("routes"),
        F.count_if(now & ~before).alias("entered"),
        F.count_if(before & ~now).alias("exited"),
        F.count_if(before).alias("_routes_before"),
    )
    # A year is comparable when some airline flew in it and some airline
    # flew the year before; each year's window holds one row per airline.
    in_year = Window.partitionBy("year")
    return (
        per_year.withColumn("_year_flown", F.max("routes").over(in_year))
        .withColumn("_year_before_flown", F.max("_routes_before").over(in_year))
        .where((F.col("_year_flown") > 0) & (F.col("_year_before_flown") > 0))
        .select("airline", "year", "routes", "entered", "exited")
    )


def cumulative_flights_by_airline(flights: DataFrame) -> DataFrame:
    """Monthly flight rows per airline code with the running total over the
    months of the same year."""
    monthly = flights.groupBy("airline", "year", "month").agg(F.count(F.lit(1)).alias("flights"))
    running = (
        Window.partitionBy("airline", "year")
        .orderBy("month")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return monthly.withColumn("cumulative_flights", F.sum("flights").over(running))


def hub_concentration_index(flights: DataFrame) -> DataFrame:
    """Herfindahl-Hirschman index of airline codes per origin and year:
    ``sum((100 * share)^2)``, from 0 to 10000."""
    per_airline = (
        flights.where(F.col("origin_airport").isNotNull())
        .groupBy("year", "origin_airport", "airline")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    totals = per_airline.groupBy("year", "origin_airport").agg(
        F.sum("n").alias("flights"),
        F.count(F.lit(1)).alias("airlines"),
        F.sum(F.col("n").cast("double") * F.col("n")).alias("_sq"),
    )
    return totals.select(
        "year",
        "origin_airport",
        "flights",
        "airlines",
        (10000.0 * F.col("_sq") / (F.col("flights").cast("double") * F.col("flights"))).alias("hhi"),
    )


def route_seasonality_index(flights: DataFrame) -> DataFrame:
    """Per directed route and calendar month (1 to 12): non-cancelled flights
    in that month over all years, the route's flights in all months, and the
    seasonality index ``12 * month flights / route flights`` (1.0 is an
    average month; months without flights have no row). Rows with an
    unknown end or a month outside 1 to 12 are left out.

    Flights are counted per (route, month) first, with map-side partial
    aggregation, so the window over a route holds at most twelve rows."""
    monthly = (
        _flown_edges(flights)
        .where(F.col("month").between(1, 12))
        .groupBy("origin_airport", "destination_airport", "month")
        .agg(F.count(F.lit(1)).alias("flights"))
    )
    route = Window.partitionBy("origin_airport", "destination_airport")
    return (
        monthly.withColumn("route_flights", F.sum("flights").over(route))
        .withColumn("seasonality_index", 12.0 * F.col("flights") / F.col("route_flights"))
    )


def airline_hub_dependence(flights: DataFrame) -> DataFrame:
    """Per airline code and year: non-cancelled departures, the busiest
    origin (the smaller code on a tie), its departures and share, and how
    many origins, busiest first, it takes to hold at least half of the
    departures.

    Departures are counted per (airline, year, origin) first, with map-side
    partial aggregation; the ordered window over an airline-year then holds
    one row per origin airport, however many flights the airline has."""
    per_origin = (
        flights.where((F.col("cancelled") == 0) & F.col("origin_airport").isNotNull())
        .groupBy("airline", "year", "origin_airport")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    airline_year = Window.partitionBy("airline", "year")
    busiest_first = airline_year.orderBy(F.desc("n"), F.asc("origin_airport"))
    ranked = (
        per_origin.withColumn("_total", F.sum("n").over(airline_year))
        .withColumn("_rank", F.row_number().over(busiest_first))
        .withColumn("_before", F.sum("n").over(busiest_first.rowsBetween(Window.unboundedPreceding, -1)))
    )
    hub = F.col("_rank") == 1
    return (
        ranked.groupBy("airline", "year")
        .agg(
            F.max("_total").alias("departures"),
            F.max(F.when(hub, F.col("origin_airport"))).alias("hub_airport"),
            F.max(F.when(hub, F.col("n"))).alias("hub_departures"),
            F.count_if(2 * F.coalesce(F.col("_before"), F.lit(0)) < F.col("_total")).alias("origins_for_half"),
        )
        .withColumn("hub_share", ratio("hub_departures", "departures"))
        .select("airline", "year", "departures", "hub_airport", "hub_departures", "hub_share", "origins_for_half")
    )


def tail_daily_utilization(flights: DataFrame) -> DataFrame:
    """Legs, air minutes and first scheduled departure per aircraft and day,
    over rows with a tail number that were not cancelled."""
    flown = flights.where(F.col("tail_number").isNotNull() & ~(F.col("cancelled") == 1))
    return flown.groupBy("tail_number", flight_date().alias("flight_date")).agg(
        F.count(F.lit(1)).alias("legs"),
        F.sum(F.col("air_time").cast("long")).alias("air_minutes"),
        F.min("scheduled_departure_time").alias("first_departure"),
    )


def tail_multi_airline(flights: DataFrame) -> DataFrame:
    """Tail numbers flown under at least two airline codes, with the number
    of codes and of rows. Counted per (tail, airline) first, so one busy
    tail is pre-combined before the final grouping."""
    per_pair = (
        flights.where(F.col("tail_number").isNotNull())
        .groupBy("tail_number", "airline")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        per_pair.groupBy("tail_number")
        .agg(F.count("airline").alias("airlines"), F.sum("n").alias("flights"))
        .where(F.col("airlines") >= 2)
    )


def route_airline_overlap(flights: DataFrame) -> DataFrame:
    """For each pair of airline codes (a < b), the number of flown routes
    both serve.

    The self-join runs on the distinct (route, airline) table, so a route
    yields one row per pair of airlines serving it; its size is bounded by
    the distinct routes times the airlines per route, not by flights."""
    served = _flown_edges(flights).select("origin_airport", "destination_airport", "airline").distinct()
    a = served.select(
        F.col("origin_airport").alias("o"), F.col("destination_airport").alias("d"), F.col("airline").alias("airline_a")
    )
    b = served.select(
        F.col("origin_airport").alias("o"), F.col("destination_airport").alias("d"), F.col("airline").alias("airline_b")
    )
    pairs = a.join(b, ["o", "d"]).where(F.col("airline_a") < F.col("airline_b"))
    return pairs.groupBy("airline_a", "airline_b").agg(F.count(F.lit(1)).alias("shared_routes"))


def taxi_out_congestion_by_hour(flights: DataFrame) -> DataFrame:
    """Per origin airport and scheduled departure hour (hour 24 is 0):
    non-cancelled departures, the dates they fall on, departures per such
    date, and the mean taxi-out minutes, so ground congestion can be read
    against how busy the hour is. Rows whose scheduled departure is not four
    digits are left out; a row with an invalid date still counts as a
    departure but adds no date."""
    hour = scheduled_hour()
    rows = (
        flights.where((F.col("cancelled") == 0) & F.col("origin_airport").isNotNull())
        .select("origin_airport", hour.alias("hour"), flight_date().alias("flight_date"), "taxi_out")
        .where(F.col("hour").isNotNull())
    )
    return (
        rows.groupBy("origin_airport", "hour")
        .agg(
            F.count(F.lit(1)).alias("departures"),
            F.count_distinct("flight_date").alias("days"),
            F.avg("taxi_out").alias("avg_taxi_out"),
        )
        .withColumn("departures_per_day", ratio("departures", "days"))
        .select("origin_airport", "hour", "departures", "days", "departures_per_day", "avg_taxi_out")
    )


def taxi_times_by_airport(flights: DataFrame) -> DataFrame:
    """Average taxi-out at each origin and taxi-in at each destination,
    per airport code, with the number of rows behind each average."""
    endpoint = F.explode(
        F.array(
            F.struct(
                F.col("origin_airport").alias("airport_code"),
                F.col("taxi_out").alias("taxi_out"),
                F.lit(None).cast("int").alias("taxi_in"),
            ),
            F.struct(
                F.col("destination_airport").alias("airport_code"),
                F.lit(None).cast("int").alias("taxi_out"),
                F.col("taxi_in").alias("taxi_in"),
            ),
        )
    )
    rows = flights.select(endpoint.alias("e")).select("e.*").where(F.col("airport_code").isNotNull())
    return rows.groupBy("airport_code").agg(
        F.count("taxi_out").alias("taxi_out_flights"),
        F.avg("taxi_out").alias("avg_taxi_out"),
        F.count("taxi_in").alias("taxi_in_flights"),
        F.avg("taxi_in").alias("avg_taxi_in"),
    )


def diversion_rate_by_route(flights: DataFrame) -> DataFrame:
    """Flight rows, diverted rows and their share per directed route."""
    return (
        flights.where(F.col("origin_airport").isNotNull() & F.col("destination_airport").isNotNull())
        .groupBy("origin_airport", "destination_airport")
        .agg(
            F.count(F.lit(1)).alias("flights"),
            F.count_if(F.col("diverted") == 1).alias("diverted"),
        )
        .withColumn("diversion_rate", ratio("diverted", "flights"))
    )
