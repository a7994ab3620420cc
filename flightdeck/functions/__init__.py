"""Column expressions shared by the reports. All are built-in Spark SQL
expressions, so they stay inside whole-stage code generation."""

from flightdeck.functions.columns import (
    arrival_delay_minutes,
    clock_minutes,
    flight_date,
    great_circle_miles,
    is_delayed,
    number_clock_minutes,
    percent_half_up,
    ratio,
)

__all__ = [
    "arrival_delay_minutes",
    "clock_minutes",
    "flight_date",
    "great_circle_miles",
    "is_delayed",
    "number_clock_minutes",
    "percent_half_up",
    "ratio",
]
