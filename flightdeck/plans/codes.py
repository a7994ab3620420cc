"""Mending codes in flights that match no lookup, so that reports regain them.

Two faults are mended: codes that miss their lookup only by case or white space,
and airport codes from another system, of which no list exists."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightdeck.functions.columns import great_circle_miles
from flightdeck.operators.lookup import bounded_broadcast
from flightdeck.schemas import CANCELLATION_REASONS, CANCELLATION_REASONS_SCHEMA
from flightdeck.sources.tables import checkpoint_root

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Rounds in which routes pass on what their other end has learned.
ROUNDS = 5


def plain_code(code: str) -> Column:
    """A code without outer spaces, tabs and line breaks, and with A to Z in lower case."""
    return F.translate(F.regexp_replace(code, r"^[ \t\r\n]+|[ \t\r\n]+\z", ""), UPPER, UPPER.lower())


def repair_flight_codes(flights: DataFrame, airlines: DataFrame, airports: DataFrame) -> DataFrame:
    """``flights`` with airline, airport and reason codes spelled as their
    lookup does, where exactly one of its codes is the same but for case and
    outer white space. Codes that match exactly, several codes or none stay.

    A lookup has one row for each plain code, so flights never multiply, and
    repaired flights are not changed again."""
    reasons = flights.sparkSession.createDataFrame(CANCELLATION_REASONS, CANCELLATION_REASONS_SCHEMA)
    checked = {
        "airline": airlines["iata_code"],
        "origin_airport": airports["iata_code"],
        "destination_airport": airports["iata_code"],
        "cancellation_reason": reasons["code"],
    }
    sources = {"airline": airlines, "cancellation_reason": reasons}
    repaired = flights
    for column, code in checked.items():
        codes = sources.get(column, airports).select(code.alias("_code")).where(F.col("_code").isNotNull())
        lookup = bounded_broadcast(codes.groupBy(plain_code("_code").alias("_plain")).agg(F.collect_set("_code").alias("_codes")))
        respelled = F.when(
            (F.size("_codes") == 1) & ~F.array_contains("_codes", F.col(column)), F.element_at("_codes", 1)
        ).otherwise(F.col(column))
        repaired = (
            repaired.withColumn("_key", plain_code(column))
            .join(lookup, F.col("_key") == F.col("_plain"), "left")
            .withColumn(column, respelled)
            .select(flights.columns)
        )
    return repaired


def _routes(flights: DataFrame, numeric: bool) -> DataFrame:
    """Routes between two different airports whose codes are both numbers or
    both not, seen from either end: ``here``, ``there``, ``distance`` and ``flights``."""
    ends = [F.col("origin_airport"), F.col("destination_airport")]
    of_kind = [end.rlike(r"^[0-9]+\z") == F.lit(numeric) for end in ends]
    one_way = (
        flights.where(of_kind[0] & of_kind[1] & (ends[0] != ends[1]) & F.col("distance").isNotNull())
        .groupBy(ends[0].alias("here"), ends[1].alias("there"), "distance")
        .agg(F.count(F.lit(1)).alias("flights"))
    )
    both = F.array(F.struct("here", "there"), F.struct(F.col("there").alias("here"), F.col("here").alias("there")))
    return (
        one_way.select("distance", "flights", F.inline(both))
        .groupBy("here", "there", "distance")
        .agg(F.sum("flights").alias("flights"))
    )


def _shares(routes: DataFrame) -> DataFrame:
    """Each airport's share of all flights of its kind of codes."""
    total = routes.agg(F.sum("flights").alias("_all"))
    return routes.groupBy("here").agg(F.sum("flights").alias("_own")).join(F.broadcast(total)).select(
        "here", (F.col("_own") / F.col("_all")).alias("share")
    )


def recover_numeric_airport_codes(flights: DataFrame, airports: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """Which airport each numeric airport code stands for, found by comparing
    the route networks of the two kinds of codes.

    A route keeps its distance whatever its ends are called. So a route between
    two numbers could be any known route of that distance. At first, a number
    looks like the airports with a similar share of the traffic. Then each round
    rates it anew by its routes: an airport gains from a route as much as the
    other end looks like the airport there. Busy airports are recognised first,
    and those with routes to them follow.

    One row for each numeric code: ``numeric_code``; ``iata_code`` and
    ``airport``, NULL if no known route fits; its ``flights`` on comparable
    routes; ``likelihood`` (0 to 1) against other airports; and ``confirmed``, the
    share of those flights whose distance agrees, within 1% and 2 miles, with the
    places of the two airports found (NULL if unknown). A code found for several
    numbers goes to the one with the most agreeing flights; the others get NULL.

    After the first count of flights, the work depends on the number of routes.
    Each round is written to the checkpoint folder."""
    checkpoint_root(flights.sparkSession)
    codes = airports.where(F.col("iata_code").isNotNull()).groupBy("iata_code").agg(
        F.min_by(F.struct("airport", "latitude", "longitude"), F.struct("airport", "latitude", "longitude")).alias("_place")
    )
    numbered = _routes(flights, numeric=True).checkpoint()
    known = _routes(flights, numeric=False)
    for end in ("here", "there"):
        known = known.join(codes.select(F.col("iata_code").alias(end)), end, "left_semi")
    known = known.checkpoint()
    fits = (
        numbered.select(F.col("here").alias("number"), F.col("there").alias("other_number"), "distance", "flights")
        .join(known.select(F.col("here").alias("code"), F.col("there").alias("other_code"), "distance"), "distance")
        .checkpoint()
    )
    traffic = F.abs(F.ln("_number_share") - F.ln("_code_share"))
    looks = (
        fits.select("number", "code")
        .distinct()
        .join(_shares(numbered).select(F.col("here").alias("number"), F.col("share").alias("_number_share")), "number")
        .join(_shares(known).select(F.col("here").alias("code"), F.col("share").alias("_code_share")), "code")
        .select("number", "code", F.exp(-traffic).alias("rating"))
    )
    for _ in range(rounds):
        looks = _rated(looks)
        other = looks.select(F.col("number").alias("other_number"), F.col("code").alias("other_code"), "likelihood")
        looks = (
            fits.join(other, ["other_number", "other_code"])
            .groupBy("number", "code", "other_number")
            .agg(F.max("likelihood").alias("_route"))
            .groupBy("number", "code")
            # Squared, so that one airport stands out more with each round.
            .agg(F.pow(F.sum("_route"), 2).alias("rating"))
            .checkpoint()
        )
    best = (
        _rated(looks)
        .groupBy("number")
        .agg(F.max(F.struct("likelihood", "code")).alias("_best"))
        .select("number", "_best.code", "_best.likelihood")
        .join(codes.select(F.col("iata_code").alias("code"), "_place"), "code")
        .checkpoint()
    )
    agreeing = _agreeing_flights(numbered, best)
    found = best.join(agreeing, "number", "left")
    winners = found.groupBy("code").agg(
        F.max_by("number", F.struct(F.coalesce("_agree", F.lit(0)), "likelihood", "number")).alias("number")
    )
    return (
        numbered.groupBy(F.col("here").alias("number"))
        .agg(F.sum("flights").alias("flights"))
        .join(found.join(winners, ["code", "number"]), "number", "left")
        .select(
            F.col("number").alias("numeric_code"),
            F.col("code").alias("iata_code"),
            F.col("_place.airport").alias("airport"),
            "flights",
            "likelihood",
            (F.col("_agree") / F.col("_placed")).alias("confirmed"),
        )
    )


def _rated(looks: DataFrame) -> DataFrame:
    """The ratings of each number's airports as shares of their sum."""
    sums = looks.groupBy("number").agg(F.sum("rating").alias("_sum")).where(F.col("_sum") > 0)
    return looks.join(sums, "number").select("number", "code", (F.col("rating") / F.col("_sum")).alias("likelihood"))


def _agreeing_flights(numbered: DataFrame, best: DataFrame) -> DataFrame:
    """Per number, its flights on routes whose ends have known places
    (``_placed``), and those whose distance agrees with the places (``_agree``)."""
    here = best.select(F.col("number").alias("here"), F.col("_place").alias("_here"))
    there = best.select(F.col("number").alias("there"), F.col("_place").alias("_there"))
    miles = great_circle_miles(
        F.col("_here.latitude"), F.col("_here.longitude"), F.col("_there.latitude"), F.col("_there.longitude")
    )
    agrees = F.abs(miles - F.col("distance")) <= 2 + 0.01 * F.col("distance")
    return (
        numbered.join(here, "here")
        .join(there, "there")
        .where(miles.isNotNull())
        .groupBy(F.col("here").alias("number"))
        .agg(F.sum("flights").alias("_placed"), F.sum(F.when(agrees, F.col("flights")).otherwise(0)).alias("_agree"))
    )


def restore_airport_codes(flights: DataFrame, recovered: DataFrame, min_confirmed: float = 0.5) -> DataFrame:
    """``flights`` with the airports found in place of numeric codes, where at
    least ``min_confirmed`` of a code's flights agree. Other rows stay as they are.

    By chance only a few flights in a hundred agree, and a wrong airport at the
    other end makes flights of a right one disagree, so half is enough."""
    sure = recovered.where(F.col("confirmed") >= min_confirmed)
    restored = flights
    for column in ("origin_airport", "destination_airport"):
        names = bounded_broadcast(sure.select(F.col("numeric_code").alias("_number"), F.col("iata_code").alias("_iata")))
        restored = restored.join(names, F.col(column) == F.col("_number"), "left").withColumn(
            column, F.coalesce("_iata", column)
        ).select(flights.columns)
    return restored
