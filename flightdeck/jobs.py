"""Runnable jobs: one function per query, taking ``(spark, data_dir)``.

``data_dir`` is a folder holding the input tables as ``<name>.parquet``. Each
job reads the tables it needs and returns the lazy result DataFrame; nothing
is collected. Jobs that write (ingest, refresh, streaming) write under a fresh
folder in the session's checkpoint root and return what they read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flightdeck.plans import (
    aircraft,
    approximate,
    codes,
    models,
    network,
    operations,
    punctuality,
    quality,
    reports,
    traffic,
)
from flightdeck.sources.catalog import database_profile, provision_database
from flightdeck.sources.tables import new_work_dir, read_table
from flightdeck.sources.warehouse import Warehouse


def _report(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    _, inputs = reports.REPORTS[name]
    return reports.build_report(name, {t: read_table(spark, data_dir, t) for t in inputs})


def num_flights_by_airline_airport(spark: SparkSession, data_dir: str) -> DataFrame:
    return _report(spark, data_dir, "num_flights_by_airline_airport")


def num_flights_by_airline(spark: SparkSession, data_dir: str) -> DataFrame:
    return _report(spark, data_dir, "num_flights_by_airline")


def on_time_percentage_by_airline(spark: SparkSession, data_dir: str) -> DataFrame:
    return _report(spark, data_dir, "on_time_percentage_by_airline")


def largest_num_of_delays_by_airline(spark: SparkSession, data_dir: str) -> DataFrame:
    return _report(spark, data_dir, "largest_num_of_delays_by_airline")


def cancellation_reasons_by_airport(spark: SparkSession, data_dir: str) -> DataFrame:
    return _report(spark, data_dir, "cancellation_reasons_by_airport")


def cancellations_by_reasons_and_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    return _report(spark, data_dir, "cancellations_by_reasons_and_airports")


def delay_reasons_by_airport(spark: SparkSession, data_dir: str) -> DataFrame:
    return _report(spark, data_dir, "delay_reasons_by_airport")


def delay_reason_counts_by_airport(spark: SparkSession, data_dir: str) -> DataFrame:
    return _report(spark, data_dir, "delay_reason_counts_by_airport")


def airline_most_unique_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    return _report(spark, data_dir, "airline_most_unique_routes")


def airline_unique_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    return _report(spark, data_dir, "airline_unique_routes")


def airport_daily_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.airport_daily_movements(read_table(spark, data_dir, "flights"))


def busiest_routes_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.busiest_routes_by_year(read_table(spark, data_dir, "flights"))


def airline_share_by_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.airline_share_by_origin(read_table(spark, data_dir, "flights"))


def airport_route_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.airport_route_degree(read_table(spark, data_dir, "flights"))


def year_over_year_airport_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.year_over_year_airport_traffic(read_table(spark, data_dir, "flights"))


def airport_departure_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.airport_departure_peaks(read_table(spark, data_dir, "flights"))


def route_seasonality_index(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.route_seasonality_index(read_table(spark, data_dir, "flights"))


def airline_hub_dependence(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.airline_hub_dependence(read_table(spark, data_dir, "flights"))


def airline_route_changes_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.airline_route_changes_by_year(read_table(spark, data_dir, "flights"))


def cumulative_flights_by_airline(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.cumulative_flights_by_airline(read_table(spark, data_dir, "flights"))


def hub_concentration_index(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.hub_concentration_index(read_table(spark, data_dir, "flights"))


def tail_daily_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.tail_daily_utilization(read_table(spark, data_dir, "flights"))


def tail_multi_airline(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.tail_multi_airline(read_table(spark, data_dir, "flights"))


def route_airline_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.route_airline_overlap(read_table(spark, data_dir, "flights"))


def taxi_out_congestion_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.taxi_out_congestion_by_hour(read_table(spark, data_dir, "flights"))


def taxi_times_by_airport(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.taxi_times_by_airport(read_table(spark, data_dir, "flights"))


def diversion_rate_by_route(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.diversion_rate_by_route(read_table(spark, data_dir, "flights"))


def cancellation_rate_by_airline_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return punctuality.cancellation_rate_by_airline_month(read_table(spark, data_dir, "flights"))


def on_time_by_route(spark: SparkSession, data_dir: str) -> DataFrame:
    return punctuality.on_time_by_route(read_table(spark, data_dir, "flights"))


def delay_by_departure_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return punctuality.delay_by_departure_hour(read_table(spark, data_dir, "flights"))


def route_delay_by_hour_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    return punctuality.route_delay_by_hour_heatmap(read_table(spark, data_dir, "flights"))


def route_schedule_padding(spark: SparkSession, data_dir: str) -> DataFrame:
    return punctuality.route_schedule_padding(read_table(spark, data_dir, "flights"))


def delay_by_day_of_week(spark: SparkSession, data_dir: str) -> DataFrame:
    return punctuality.delay_by_day_of_week(read_table(spark, data_dir, "flights"))


def delay_minutes_by_cause_airline_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return punctuality.delay_minutes_by_cause_airline_month(read_table(spark, data_dir, "flights"))


def airline_delay_cause_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return punctuality.airline_delay_cause_share(read_table(spark, data_dir, "flights"))


def delay_histogram_by_airline(spark: SparkSession, data_dir: str) -> DataFrame:
    return punctuality.delay_histogram_by_airline(read_table(spark, data_dir, "flights"))


def worst_delays_per_airline(spark: SparkSession, data_dir: str) -> DataFrame:
    return punctuality.worst_delays_per_airline(read_table(spark, data_dir, "flights"))


def airline_rank_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return punctuality.airline_rank_by_month(read_table(spark, data_dir, "flights"))


def rolling_on_time_by_airline(spark: SparkSession, data_dir: str) -> DataFrame:
    return punctuality.rolling_on_time_by_airline(read_table(spark, data_dir, "flights"))


def delay_anomaly_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return punctuality.delay_anomaly_days(read_table(spark, data_dir, "flights"))


def delay_recovery_by_airline(spark: SparkSession, data_dir: str) -> DataFrame:
    return punctuality.delay_recovery_by_airline(read_table(spark, data_dir, "flights"))


def delay_percentiles_by_airline(spark: SparkSession, data_dir: str) -> DataFrame:
    return punctuality.delay_percentiles_by_airline(read_table(spark, data_dir, "flights"))


def flight_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.flight_key_conflicts(read_table(spark, data_dir, "flights"))


def delay_cause_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.delay_cause_consistency(read_table(spark, data_dir, "flights"))


def cancellation_flag_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.cancellation_flag_mismatch(read_table(spark, data_dir, "flights"))


def column_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.column_null_profile(read_table(spark, data_dir, "flights"))


def invalid_clock_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.invalid_clock_values(read_table(spark, data_dir, "flights"))


def aircraft_rotations(spark: SparkSession, data_dir: str) -> DataFrame:
    return aircraft.aircraft_rotations(read_table(spark, data_dir, "flights"))


def late_aircraft_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    return aircraft.late_aircraft_propagation(read_table(spark, data_dir, "flights"))


def tail_turnaround_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    return aircraft.tail_turnaround_minutes(read_table(spark, data_dir, "flights"))


def chronically_late_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    return punctuality.chronically_late_flights(read_table(spark, data_dir, "flights"))


def airline_punctuality_vs_expected(spark: SparkSession, data_dir: str) -> DataFrame:
    return punctuality.airline_punctuality_vs_expected(read_table(spark, data_dir, "flights"))


def delay_notice_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    return punctuality.delay_notice_accuracy(read_table(spark, data_dir, "flight_events"))


def fleet_overnight_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    return aircraft.fleet_overnight_positions(read_table(spark, data_dir, "flights"))


def delay_chain_origins(spark: SparkSession, data_dir: str) -> DataFrame:
    return aircraft.delay_chain_origins(read_table(spark, data_dir, "flights"))


def tail_idle_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    return aircraft.tail_idle_spells(read_table(spark, data_dir, "flights"))


def rebooking_after_cancellation(spark: SparkSession, data_dir: str) -> DataFrame:
    return operations.rebooking_after_cancellation(read_table(spark, data_dir, "flights"))


def taxi_out_queue_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    return operations.taxi_out_queue_peaks(read_table(spark, data_dir, "flights"))


def repair_flight_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the flights with repaired codes to a fresh warehouse and reads them back."""
    tables = [read_table(spark, data_dir, t) for t in ("flights", "airlines", "airports")]
    warehouse = Warehouse(spark, new_work_dir(spark, "repaired-codes"))
    return warehouse.overwrite("flights", codes.repair_flight_codes(*tables))


def recover_numeric_airport_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return codes.recover_numeric_airport_codes(
        read_table(spark, data_dir, "flights"), read_table(spark, data_dir, "airports")
    )


def provision_reporting_database(spark: SparkSession, data_dir: str, database: str = "flight_reporting") -> DataFrame:
    """Creates the reporting database over a fresh folder and profiles it."""
    tables = {t: read_table(spark, data_dir, t) for t in ("flights", "airlines", "airports")}
    provision_database(spark, database, new_work_dir(spark, "database"), tables)
    return database_profile(spark, database)


def connection_opportunities(spark: SparkSession, data_dir: str) -> DataFrame:
    return aircraft.connection_opportunities(read_table(spark, data_dir, "flights"))


def departures_by_state_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.departures_by_state_month(read_table(spark, data_dir, "flights"), read_table(spark, data_dir, "airports"))


def on_time_percentage_by_airline_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return punctuality.on_time_percentage_by_airline_month(read_table(spark, data_dir, "flights"), read_table(spark, data_dir, "airlines"))


def orphan_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.orphan_codes(read_table(spark, data_dir, "flights"), read_table(spark, data_dir, "airlines"), read_table(spark, data_dir, "airports"))


def dimension_key_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.dimension_key_duplicates(read_table(spark, data_dir, "airlines"), read_table(spark, data_dir, "airports"))


def route_distance_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.route_distance_check(read_table(spark, data_dir, "flights"), read_table(spark, data_dir, "airports"))


def flights_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the deduplicated flights table under a fresh work folder and
    returns it as read back."""
    path = f"{new_work_dir(spark, 'flights-dedup')}/flights"
    quality.deduplicate_flights(read_table(spark, data_dir, "flights")).write.mode(
        "errorifexists"
    ).parquet(path)
    return spark.read.parquet(path)


def approx_distinct_routes_by_airline(spark: SparkSession, data_dir: str) -> DataFrame:
    return approximate.approx_distinct_routes_by_airline(read_table(spark, data_dir, "flights"))


def approx_distinct_tails_by_airline_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return approximate.approx_distinct_tails_by_airline_month(read_table(spark, data_dir, "flights"))


def approx_delay_percentiles_by_airport(spark: SparkSession, data_dir: str) -> DataFrame:
    return approximate.approx_delay_percentiles_by_airport(read_table(spark, data_dir, "flights"))


def heavy_hitter_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    return approximate.heavy_hitter_routes(read_table(spark, data_dir, "flights"))


def stratified_flight_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    return approximate.stratified_flight_sample(read_table(spark, data_dir, "flights"))


def sampled_on_time_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    return approximate.sampled_on_time_estimate(read_table(spark, data_dir, "flights"))


def two_hop_reachability(spark: SparkSession, data_dir: str) -> DataFrame:
    return network.two_hop_reachability(read_table(spark, data_dir, "flights"))


def min_hops_from_hub(spark: SparkSession, data_dir: str) -> DataFrame:
    return network.min_hops_from_hub(read_table(spark, data_dir, "flights"))


def route_connected_components(spark: SparkSession, data_dir: str) -> DataFrame:
    return network.route_connected_components(read_table(spark, data_dir, "flights"))


def airport_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    return network.airport_pagerank(read_table(spark, data_dir, "flights"))


def load_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    from flightdeck.plans.ingest import load_row_counts as counts

    return counts({t: read_table(spark, data_dir, t) for t in ("airlines", "airports", "flights")})


def arrival_delay_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.arrival_delay_classifier(read_table(spark, data_dir, "flights"))


def cancellation_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.cancellation_classifier(read_table(spark, data_dir, "flights"))


def arrival_delay_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.arrival_delay_regression(read_table(spark, data_dir, "flights"))


def airport_delay_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.airport_delay_clusters(read_table(spark, data_dir, "flights"))


def departure_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.departure_volume_forecast(read_table(spark, data_dir, "flights"))
