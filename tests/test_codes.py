"""Mending codes: spelling on codes made up for the test, and numbers in place
of known codes, so that the answers can be checked."""

from __future__ import annotations

from pyspark.sql import functions as F

from flightdeck.plans import codes
from flightdeck.schemas import AIRPORTS_SCHEMA
from flightdeck.sources.tables import read_table
from tests.test_operations import flights


def test_codes_are_respelled_only_if_one_fits(spark):
    airlines = spark.createDataFrame([(c, "x") for c in ("AA", "AA", "Bb", "bB", " CC")], "iata_code string, airline string")
    airports = spark.createDataFrame([(c, *[None] * 6) for c in ("ATL", "jfk", None)], AIRPORTS_SCHEMA)
    given = [
        ("aa ", "\tatl\n", "JFK", "b"), ("bb", "ATL", None, "e"), ("bB", "AT L", "Atl", None), ("cc", "", "jfk", "A"), ("cc", "", "jfk", "A"),
    ]
    names = ("airline", "origin_airport", "destination_airport", "cancellation_reason")
    rows = flights(spark, *[dict(zip(names, g)) for g in given])
    repaired = codes.repair_flight_codes(rows, airlines, airports)
    assert repaired.columns == rows.columns
    expected = sorted(map(str, [
        ("AA", "ATL", "jfk", "B"), ("bb", "ATL", None, "e"), ("bB", "AT L", "ATL", None), (" CC", "", "jfk", "A"), (" CC", "", "jfk", "A"),
    ]))
    found = lambda df: sorted(str(tuple(r)) for r in df.select(*names).collect())
    assert found(repaired) == expected
    assert found(codes.repair_flight_codes(repaired, airlines, airports)) == expected


def test_hidden_codes_are_found_again(spark, sf001):
    airports = read_table(spark, sf001, "airports")
    number = lambda c: F.conv(F.hex(c), 16, 10)
    named = read_table(spark, sf001, "flights").where("not (year = 2015 and month = 10)")
    # Airports of two months of flights get numbers made up from their letters.
    hidden = (F.col("year") == 2015) & F.col("month").isin(6, 7)
    given = named.select(
        *[F.when(hidden, number(c)).otherwise(F.col(c)).alias(c) if c.endswith("_airport") else c for c in named.columns]
    )
    recovered = codes.recover_numeric_airport_codes(given, airports).checkpoint()
    rows = recovered.withColumn("right", F.col("iata_code") == F.unhex(F.conv("numeric_code", 10, 16)).cast("string")).collect()
    assert len({r.numeric_code for r in rows}) == len(rows)
    found = [r.iata_code for r in rows if r.iata_code]
    assert len(set(found)) == len(found)
    right = sum(r.flights for r in rows if r.right)
    assert right >= 0.85 * sum(r.flights for r in rows)
    sure = [r for r in rows if (r.confirmed or 0) >= 0.5]
    assert sum(r.right for r in sure) >= 0.95 * len(sure)
    restored = codes.restore_airport_codes(given, recovered)
    assert restored.count() == given.count()
    left = restored.where(F.col("origin_airport").rlike("^[0-9]+$")).count()
    assert left < 0.3 * given.where(hidden).count()


def test_no_numeric_codes(spark, sf0001):
    nothing = read_table(spark, sf0001, "flights").where("month = 1")
    assert codes.recover_numeric_airport_codes(nothing, read_table(spark, sf0001, "airports")).count() == 0
