"""Sketch and sample queries hold their stated error bounds against exact
answers computed with DuckDB."""

from __future__ import annotations

import math
import os

import pytest

from flightdeck import jobs
from tests.compare import duckdb_rows


@pytest.fixture(scope="module", params=["sf001", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_distinct_routes_within_five_percent(spark, data_dir):
    got = {r.airline: r.routes_estimate for r in jobs.approx_distinct_routes_by_airline(spark, data_dir).collect()}
    _, exact = duckdb_rows(
        data_dir,
        "SELECT airline, COUNT(DISTINCT (origin_airport, destination_airport)) FROM flights "
        "WHERE origin_airport IS NOT NULL AND destination_airport IS NOT NULL GROUP BY airline",
    )
    assert set(got) == {a for a, _ in exact}
    for airline, n in exact:
        assert abs(got[airline] - n) <= 0.05 * n


def test_distinct_tails_within_five_percent(spark, data_dir):
    got = {
        (r.airline, r.year, r.month): r.tails_estimate
        for r in jobs.approx_distinct_tails_by_airline_month(spark, data_dir).collect()
    }
    _, exact = duckdb_rows(
        data_dir,
        "SELECT airline, year, month, COUNT(DISTINCT tail_number) FROM flights "
        "WHERE tail_number IS NOT NULL GROUP BY ALL",
    )
    assert len(got) == len(exact)
    for a, y, m, n in exact:
        assert abs(got[(a, y, m)] - n) <= 0.05 * n


def test_delay_percentiles_rank_within_one_percent(spark, data_dir):
    got = {r.origin_airport: r for r in jobs.approx_delay_percentiles_by_airport(spark, data_dir).collect()}
    _, rows = duckdb_rows(
        data_dir,
        "SELECT origin_airport, list(departure_delay ORDER BY departure_delay) FROM flights "
        "WHERE departure_delay IS NOT NULL GROUP BY origin_airport",
    )
    assert set(got) == {o for o, _ in rows}
    for origin, values in rows:
        n = len(values)
        assert got[origin].flights == n
        for q, v in ((0.5, got[origin].p50), (0.9, got[origin].p90), (0.99, got[origin].p99)):
            target = math.ceil(q * n)
            low = sum(1 for x in values if x < v) + 1
            high = sum(1 for x in values if x <= v)
            assert high >= low, f"{v} is not a value of {origin}"
            assert low - 0.01 * n <= target + 1e-9 and high + 0.01 * n >= target - 1e-9


def test_heavy_hitters(spark, data_dir):
    got = {(r.origin_airport, r.destination_airport): r.est_flights for r in jobs.heavy_hitter_routes(spark, data_dir).collect()}
    _, rows = duckdb_rows(
        data_dir,
        "SELECT origin_airport, destination_airport, COUNT(*) FROM flights "
        "WHERE origin_airport IS NOT NULL AND destination_airport IS NOT NULL GROUP BY ALL",
    )
    total = sum(c for _, _, c in rows)
    for o, d, c in rows:
        if c >= 0.005 * total:
            assert (o, d) in got
        if c < 0.0025 * total:
            assert (o, d) not in got
        if (o, d) in got:
            assert abs(got[(o, d)] - c) <= 0.0025 * total


def test_stratified_sample_size_per_airline(spark, sf001):
    sample = jobs.stratified_flight_sample(spark, sf001)
    got = dict(sample.groupBy("airline").count().collect())
    _, rows = duckdb_rows(sf001, "SELECT airline, COUNT(*) FROM flights GROUP BY airline")
    for airline, n in rows:
        k = got.get(airline, 0)
        assert abs(k - 0.01 * n) <= 4 * math.sqrt(0.01 * n) + 2
    assert sample.columns == spark.read.parquet(os.path.join(sf001, "flights.parquet")).columns


def test_sampled_on_time_within_two_points(spark, test_data_root):
    data_dir = os.path.join(test_data_root, "sf0.1")
    got = {r.airline: r.estimated_on_time_percentage for r in jobs.sampled_on_time_estimate(spark, data_dir).collect()}
    _, rows = duckdb_rows(
        data_dir,
        "SELECT airline, COUNT(*), COUNT(*) FILTER (WHERE NOT (COALESCE(departure_delay > 0, false) "
        "OR COALESCE(TRY_CAST(trim(arrival_delay) AS DOUBLE) > 0, false))) FROM flights "
        "WHERE year = 2015 GROUP BY airline",
    )
    assert set(got) == {a for a, _, _ in rows}
    for airline, n, on_time in rows:
        if n >= 2000:
            assert abs(got[airline] - 100.0 * on_time / n) <= 2.0
