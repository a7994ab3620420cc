"""Restating the published reports after corrections of flights.

Corrections change numbers that readers may have copied already. The job merges
them into the flights table, publishes the ten reports anew, and says for each
report how many of its rows were withdrawn or added, and which."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightdeck.plans.ingest import ReportViews, upsert_flight_corrections
from flightdeck.plans.reports import REPORT_NAMES
from flightdeck.sources.warehouse import Warehouse

BEFORE, AFTER = "_rows_before", "_rows_after"


def compare_rows(before: DataFrame, after: DataFrame) -> DataFrame:
    """Each distinct row of two tables with the same columns, with how often it
    occurs in either (``_rows_before``, ``_rows_after``). Rows are equal if all
    columns are, NULL being equal to NULL.

    One aggregation, combined before the shuffle; the tables are not joined."""
    sides = before.withColumn("_is_after", F.lit(0)).unionByName(after.withColumn("_is_after", F.lit(1)))
    return sides.groupBy(*before.columns).agg(
        F.sum(1 - F.col("_is_after")).alias(BEFORE), F.sum("_is_after").alias(AFTER)
    )


def changed_rows(compared: DataFrame) -> DataFrame:
    """The rows without a partner on the other side, one by one, with their
    ``change``: ``withdrawn`` or ``added``."""
    fewer = F.greatest(F.col(BEFORE) - F.col(AFTER), F.lit(0)).cast("int")
    more = F.greatest(F.col(AFTER) - F.col(BEFORE), F.lit(0)).cast("int")
    changes = F.concat(F.array_repeat(F.lit("withdrawn"), fewer), F.array_repeat(F.lit("added"), more))
    return compared.where(F.col(BEFORE) != F.col(AFTER)).withColumn("change", F.explode(changes)).drop(BEFORE, AFTER)


def change_counts(compared: DataFrame, name: str) -> DataFrame:
    """One row: how many rows report ``name`` had and has, and how many of them
    are unchanged, withdrawn and added."""

    def total(column) -> F.Column:
        return F.coalesce(F.sum(column), F.lit(0))

    same = F.least(BEFORE, AFTER)
    return compared.agg(
        F.lit(name).alias("report"),
        total(BEFORE).alias("rows_before"),
        total(AFTER).alias("rows_after"),
        total(same).alias("unchanged"),
        total(F.col(BEFORE) - same).alias("withdrawn"),
        total(F.col(AFTER) - same).alias("added"),
    )


def _run_id(spark: SparkSession, warehouse: Warehouse, step: str) -> str | None:
    path = warehouse.path(f"restatement/{step}")
    return spark.read.parquet(path).first()["run"] if path else None


def restate_reports(spark: SparkSession, warehouse: Warehouse, landing_root: str) -> DataFrame:
    """Merge the delivered corrections and return the ten reports' change
    counts, as (report, rows_before, rows_after, unchanged, withdrawn, added).

    The reports over the tables as they are get written first, under
    ``restatement/before``. Only then are flights changed. A run that stopped
    after that is resumed with the same reports, since those over the corrected
    tables would show no change. The new reports are published under
    ``reports``, and their withdrawn and added rows under ``report_changes``.
    Another run without new corrections finds no changes."""
    views = ReportViews(spark, warehouse)
    run = _run_id(spark, warehouse, "started")
    if run is None or run == _run_id(spark, warehouse, "finished"):
        for name in REPORT_NAMES:
            warehouse.replace(f"restatement/before/{name}", views.get_report(name))
        run = uuid.uuid4().hex
        warehouse.replace("restatement/started", spark.createDataFrame([(run,)], "run string"))
    upsert_flight_corrections(spark, warehouse, landing_root)
    counts = None
    for name in REPORT_NAMES:
        warehouse.replace(f"reports/{name}", views.get_report(name))
        compared = compare_rows(
            spark.read.parquet(warehouse.path(f"restatement/before/{name}")),
            spark.read.parquet(warehouse.path(f"reports/{name}")),
        )
        warehouse.replace(f"report_changes/{name}", changed_rows(compared))
        found = change_counts(compared, name)
        counts = found if counts is None else counts.unionByName(found)
    warehouse.replace("restatement/counts", counts)
    warehouse.replace("restatement/finished", spark.createDataFrame([(run,)], "run string"))
    return spark.read.parquet(warehouse.path("restatement/counts"))
