"""Reading the input tables and resolving where jobs may write.

Tables are Parquet datasets named ``<name>.parquet`` under one folder. Reads
go through ``spark.read.parquet`` so filters and column pruning reach the
scan. Jobs that write (ingest, refresh, streaming state) write under a work
folder on the cluster's shared storage: the ``spark.checkpoint.dir`` of the
session. Only a local-mode session without that setting gets a private
temporary folder, which then also becomes its checkpoint folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from flightdeck.schemas import FLIGHT_EVENTS_SCHEMA, TABLE_SCHEMAS


# File streams skip files much older than the newest one unless told otherwise.
NO_AGE_LIMIT = "36500d"


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One input table by name, with its declared column order and types
    when the table has a declared schema."""
    df = spark.read.parquet(table_path(data_dir, name))
    schema = TABLE_SCHEMAS.get(name) or ({"flight_events": FLIGHT_EVENTS_SCHEMA}.get(name))
    if schema is None:
        return df
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


def read_tables(spark: SparkSession, data_dir: str, names) -> dict[str, DataFrame]:
    return {name: read_table(spark, data_dir, name) for name in names}


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    On a cluster this must be set (``spark.checkpoint.dir``) to shared
    storage. A local-mode session without one gets a fresh private folder,
    registered as its checkpoint folder."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage so that "
            "checkpoints and job outputs survive the loss of an executor"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="flightdeck-checkpoints-"))
    return sc.getCheckpointDir()


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, uniquely named folder for one job run under the shared
    checkpoint root. It is created lazily by the first write into it."""
    root = checkpoint_root(spark)
    return f"{root.rstrip('/')}/flightdeck-{label}-{uuid.uuid4().hex[:12]}"
