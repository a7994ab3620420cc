"""Flight records from the status feed, before a day's flights file is delivered.

A streaming query takes in each new message once. Spark's state store keeps the
first copy of every message id, so a copy that is delivered again, with other
content even, changes nothing. Per flight, the job keeps the latest message of
each type. These are maxima, so a batch only has to be merged into the flights
of the months it has messages for, and merging one twice does no harm.

``<root>/records/batch=<id>`` has the flights of those months after a batch. A
month's current flights are in the newest finished batch that has the month, so
a batch that fails on the way leaves them as they were, and its replay starts
from the same state."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flightdeck.schemas import FEED_FLIGHT_KEY
from flightdeck.sources.tables import checkpoint_root
from flightdeck.streaming.feed import event_kind, feed_stream, first_copies, month_of

KINDS = ("DEPARTED", "WHEELS_OFF", "WHEELS_ON", "ARRIVED", "DIVERTED", "CANCELLED")
# Messages that say nothing about what a flight did.
PLANS = ("SCHEDULED", "DELAYED")
# The first copies of all messages are kept on the executors' disks. The default
# store has them all in memory, which they outgrow.
STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
}
MONTH = "flight_month"


def latest_messages(messages: DataFrame) -> DataFrame:
    """Per flight, the latest message of each type and of all, later ones having
    the later ``event_ts`` and then the larger ``event_id``; and whether there is
    any message but those about plans (``is_record``)."""
    message = F.struct("event_ts", "event_id", "delay_minutes", "detail")
    return messages.groupBy(*FEED_FLIGHT_KEY).agg(
        *[F.max(F.when(event_kind() == kind, message)).alias(kind) for kind in KINDS],
        F.max(F.struct("event_ts", "event_id", "destination_airport", "tail_number")).alias("latest"),
        F.max(~event_kind().isin(*PLANS)).alias("is_record"),
    )


def merge_flights(flights: DataFrame) -> DataFrame:
    """One row per flight from several of :func:`latest_messages`."""
    kept = [c for c in flights.columns if c not in FEED_FLIGHT_KEY]
    return flights.groupBy(*FEED_FLIGHT_KEY).agg(*[F.max(c).alias(c) for c in kept])


def flight_records(flights: DataFrame) -> DataFrame:
    """Records with the columns of the flights table that the feed can tell.
    What lacks a message is NULL."""

    def minutes(start: str, end: str) -> Column:
        micros = F.unix_micros(F.col(f"{end}.event_ts")) - F.unix_micros(F.col(f"{start}.event_ts"))
        return F.floor(micros / 60_000_000).cast("int")

    def happened(kind: str) -> Column:
        return F.col(kind).isNotNull().cast("int")

    return flights.where("is_record").select(
        F.year("flight_date").alias("year"),
        F.month("flight_date").alias("month"),
        F.dayofmonth("flight_date").alias("day"),
        "airline",
        "flight_number",
        "origin_airport",
        "latest.destination_airport",
        "latest.tail_number",
        F.col("DEPARTED.delay_minutes").alias("departure_delay"),
        minutes("DEPARTED", "WHEELS_OFF").alias("taxi_out"),
        minutes("WHEELS_OFF", "WHEELS_ON").alias("air_time"),
        minutes("WHEELS_ON", "ARRIVED").alias("taxi_in"),
        F.col("ARRIVED.delay_minutes").cast("string").alias("arrival_delay"),
        happened("DIVERTED").alias("diverted"),
        happened("CANCELLED").alias("cancelled"),
        F.col("CANCELLED.detail").alias("cancellation_reason"),
    )


class FlightRecords:
    """The flights that the feed has told of so far, kept under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        checkpoint_root(spark)
        self.spark = spark
        self.root = f"{root.rstrip('/')}/records"
        empty = spark.createDataFrame([], "event_id long, flight_date date, airline string, flight_number string, "
                                      "origin_airport string, destination_airport string, tail_number string, "
                                      "event_type string, event_ts timestamp, delay_minutes int, detail string")
        self._schema = latest_messages(empty).schema
        self._written: dict[str, list[str]] = {}

    def _fs(self, path: str):
        jvm_path = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        return jvm_path.getFileSystem(self.spark._jsc.hadoopConfiguration()), jvm_path

    def _list(self, path: str) -> list[str]:
        fs, folder = self._fs(path)
        return [s.getPath().getName() for s in fs.listStatus(folder)] if fs.exists(folder) else []

    def _current(self, before: int | None = None) -> dict[str, str]:
        """The folder of each month's flights, as of a batch."""
        found: dict[str, str] = {}
        batches = [int(name.split("=")[1]) for name in self._list(self.root) if name.startswith("batch=")]
        for batch in sorted(b for b in batches if before is None or b < before):
            names = self._list(f"{self.root}/batch={batch}")
            if "_SUCCESS" in names:
                found |= {n: f"{self.root}/batch={batch}/{n}" for n in names if n.startswith(MONTH)}
        return found

    def _read(self, folders: list[str]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], self._schema)
        return self.spark.read.schema(self._schema).parquet(*folders)

    def apply_batch(self, messages: DataFrame, batch_id: int) -> None:
        """Merge a batch of messages, each once, into their flights."""
        changed = latest_messages(messages).withColumn(MONTH, month_of("flight_date")).checkpoint()
        # A batch's months are as many as the days it tells of span.
        months = [r[0] for r in changed.select(MONTH).distinct().collect()]
        current = self._current(before=batch_id)
        names = [f"{MONTH}={m or '__HIVE_DEFAULT_PARTITION__'}" for m in months]
        stored = self._read([current[n] for n in names if n in current])
        merged = merge_flights(stored.unionByName(changed.drop(MONTH)))
        (
            merged.withColumn(MONTH, month_of("flight_date"))
            .hint("rebalance", F.col(MONTH))
            .write.mode("overwrite")
            .partitionBy(MONTH)
            .parquet(f"{self.root}/batch={batch_id}")
        )
        self._drop_old(names, batch_id)

    def _drop_old(self, names: list[str], batch_id: int) -> None:
        """Deletes what this object wrote for a month two batches ago. The
        batch before stays for queries that still read it."""
        for name in names:
            own = self._written.setdefault(name, [])
            own.append(f"{self.root}/batch={batch_id}/{name}")
            while len(own) > 2:
                fs, old = self._fs(own.pop(0))
                fs.delete(old, True)

    def read(self) -> DataFrame:
        """The flight records as they are now."""
        return flight_records(self._read(list(self._current().values())))


def run_flight_records(
    spark: SparkSession, feed_dir: str, state_root: str, checkpoint_location: str, max_files_per_trigger: int = 8
) -> FlightRecords:
    """Takes in every message file in ``feed_dir`` not taken in before and
    stops; a later call resumes from the checkpoint. Files must arrive in the
    order their messages were received in."""
    records = FlightRecords(spark, state_root)
    stream = (
        first_copies(feed_stream(spark, feed_dir, max_files_per_trigger))
        .writeStream.outputMode("update")
        .foreachBatch(records.apply_batch)
        .option("checkpointLocation", checkpoint_location)
        .trigger(availableNow=True)
    )
    # A query keeps the settings that it starts with; the session gets its own back.
    before = {name: spark.conf.get(name, None) for name in STATE_STORE}
    try:
        for name, value in STATE_STORE.items():
            spark.conf.set(name, value)
        query = stream.start()
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
    query.awaitTermination()
    return records
