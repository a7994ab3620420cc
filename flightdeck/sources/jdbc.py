"""Exchanging tables with an outside SQL database over JDBC.

The caller supplies one connection-options map (``url``, ``user``,
``password``, ``driver`` and any other JDBC option), shared by every write
and read. Credentials are never read from the environment or from files by
this module.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Rows per JDBC batch insert and rows per fetch round trip.
WRITE_BATCH_SIZE = 10_000
FETCH_SIZE = 10_000


def overwrite_external_table(df: DataFrame, options: dict[str, str], table: str, partitions: int | None = None) -> None:
    """Replaces ``table`` in the outside database with the rows of ``df``
    (NULLs kept). Each Spark partition writes over its own connection, so
    ``partitions`` bounds the connections opened against the database."""
    rows = df.coalesce(partitions) if partitions else df
    (
        rows.write.format("jdbc")
        .options(**options)
        .option("dbtable", table)
        .option("batchsize", WRITE_BATCH_SIZE)
        .option("truncate", "true")
        .mode("overwrite")
        .save()
    )


def export_tables(tables: dict[str, DataFrame], options: dict[str, str], partitions: int | None = None) -> None:
    """Overwrites one outside table per entry of ``tables`` (same name)."""
    for name, df in tables.items():
        overwrite_external_table(df, options, name, partitions)


def read_external_query(spark: SparkSession, options: dict[str, str], query: str) -> DataFrame:
    """The result of ``query`` run inside the outside database. The whole
    query is pushed down; its result arrives over one connection, so use it
    for results of report size."""
    return (
        spark.read.format("jdbc")
        .options(**options)
        .option("query", query)
        .option("fetchsize", FETCH_SIZE)
        .load()
    )


def external_row_counts(spark: SparkSession, options: dict[str, str], tables: list[str]) -> DataFrame:
    """(table_name, row_count) per outside table, each counted inside the
    database."""
    counts = [
        read_external_query(spark, options, f"SELECT COUNT(*) AS row_count FROM {name}").select(
            F.lit(name).alias("table_name"), F.col("row_count").cast("long").alias("row_count")
        )
        for name in tables
    ]
    result = counts[0]
    for c in counts[1:]:
        result = result.unionByName(c)
    return result


# Distinct (origin, destination, airline) code triples per airline name, as
# one query for the outside database.
UNIQUE_ROUTES_QUERY = """
SELECT al.airline, COUNT(*) AS routes
FROM (SELECT DISTINCT origin_airport, destination_airport, airline FROM flights) r
JOIN airlines al ON al.iata_code = r.airline
GROUP BY al.airline
"""
