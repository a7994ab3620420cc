"""Setting up the reporting database for SQL users."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightdeck.schemas import CANCELLATION_REASONS, CANCELLATION_REASONS_SCHEMA, TABLE_COMMENTS, TABLE_SCHEMAS
from flightdeck.sources.warehouse import Warehouse


def provision_database(spark: SparkSession, database: str, root: str, tables: dict[str, DataFrame]) -> None:
    """Create ``database`` with the typed tables flights, airlines, airports
    and cancellation_reasons, and fill them.

    ``tables`` has the rows of the first three; the reasons are seeded. Data is
    written as new files under ``root`` before a table's definition changes to
    them, so a load that fails leaves the old table as it was, and running the
    job again replaces the rows. Flights lie together by month, which lets
    queries skip files. A table of the same name that isn't external, or a view,
    is left alone, with an error before anything is written."""
    for table in TABLE_SCHEMAS:
        name = f"{database}.{table}"
        if spark.catalog.tableExists(name) and spark.catalog.getTable(name).tableType != "EXTERNAL":
            raise ValueError(f"{name} exists and is not an external table")
    store = Warehouse(spark, root)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{store.root}/database'")
    seeded = {"cancellation_reasons": spark.createDataFrame(CANCELLATION_REASONS, CANCELLATION_REASONS_SCHEMA)}
    for table, schema in TABLE_SCHEMAS.items():
        rows = (tables | seeded)[table].select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
        if table == "flights":
            rows = rows.hint("rebalance", F.col("year"), F.col("month"))
        store.replace(f"database/{table}", rows)
        spark.sql(f"DROP TABLE IF EXISTS `{database}`.`{table}`")
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
        spark.sql(
            f"CREATE TABLE `{database}`.`{table}` ({columns}) USING parquet "
            f"COMMENT '{TABLE_COMMENTS[table]}' LOCATION '{store.path(f'database/{table}')}'"
        )


def database_profile(spark: SparkSession, database: str) -> DataFrame:
    """What the database holds, read from its own tables: one row per table and
    column with its type, the table's rows and those where it is not NULL.

    Each table is read once, with one count per column."""
    profile = None
    for table in TABLE_SCHEMAS:
        rows = spark.table(f"`{database}`.`{table}`")
        counts = rows.agg(
            F.count(F.lit(1)).alias("row_count"),
            F.array(
                *[
                    F.struct(
                        F.lit(f.name.lower()).alias("column_name"),
                        F.lit(f.dataType.simpleString()).alias("data_type"),
                        F.count(f.name).alias("filled"),
                    )
                    for f in rows.schema.fields
                ]
            ).alias("columns"),
        )
        found = counts.select(F.lit(table).alias("table_name"), "row_count", F.inline("columns")).select(
            "table_name", "column_name", "data_type", "row_count", "filled"
        )
        profile = found if profile is None else profile.unionByName(found)
    return profile
