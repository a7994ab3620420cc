"""Reshaping the fact table in a single scan.

A ``UNION ALL`` of projections of one table scans it once per branch. The
same rows come from one scan when each flight row is expanded in place:
``explode`` for the two endpoints, ``unpivot`` for the five delay causes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightdeck.schemas import CAUSE_GUARD_COLUMN, DELAY_CAUSES


def flight_endpoints(flights: DataFrame, keep: list[str], airport_alias: str = "airport") -> DataFrame:
    """Two rows per flight row: one for its origin and one for its
    destination, even when both are the same airport or one is NULL."""
    endpoints = F.explode(F.array(F.col("origin_airport"), F.col("destination_airport")))
    return flights.select(*keep, endpoints.alias(airport_alias))


def positive_causes(
    flights: DataFrame,
    keep: list[str],
    label_alias: str = "delay_reason",
    minutes_alias: str = "minutes",
) -> DataFrame:
    """One row per flight row and delay cause with more than zero minutes,
    labelled with the cause's name. Rows whose guard column
    (``air_system_delay``) is NULL yield nothing, even if another cause is
    set."""
    guarded = flights.where(F.col(CAUSE_GUARD_COLUMN).isNotNull())
    labelled = guarded.select(
        *keep, *[F.col(column).alias(label) for column, label in DELAY_CAUSES]
    )
    long = labelled.unpivot(
        ids=keep,
        values=[label for _, label in DELAY_CAUSES],
        variableColumnName=label_alias,
        valueColumnName=minutes_alias,
    )
    return long.where(F.col(minutes_alias) > 0)
