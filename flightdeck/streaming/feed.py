"""The flight-status feed as a Structured Streaming job.

Messages arrive as Parquet files in a feed folder, in the order received. One
streaming query (file source, ``foreachBatch`` sink) keeps these tables under
a state root, every one of them a Parquet dataset:

* ``events``: each message once, as its first copy (earliest ``received_ts``);
* ``copies``: the receipt of every delivered copy, in its message's month;
* ``status``: one row per flight key, its current status;
* ``board``: departure and arrival punctuality per flight date and airline;
* ``cancellations``: the cancelled flights and their reason codes;
* ``departures``: departures per origin and event-time hour;
* ``lateness``: delivery lag per received hour and event type.

Exactly once across restarts: the file source records the files of each
micro-batch in the checkpoint, so a restart resumes after the last committed
batch. ``events`` and ``copies`` are partitioned by (flight month, batch) and
written with dynamic partition overwrite, so a batch replayed after a failure
rewrites its own files instead of adding rows twice. The result tables are
recomputed from ``events`` and ``copies`` for just the month partitions a
batch touched (flight months, event-time months or received months), which is
idempotent as well. Reads of the stores are pruned to those partitions, except
that a batch compares its event ids with those of all stored events, as a
message can be delivered again with another flight date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightdeck.functions.columns import flight_date
from flightdeck.sources.tables import NO_AGE_LIMIT, checkpoint_root
from flightdeck.schemas import FEED_FLIGHT_KEY, FLIGHT_EVENTS_SCHEMA

EVENT_COLUMNS = [f.name for f in FLIGHT_EVENTS_SCHEMA.fields]

# Departures received more than this many seconds after they happened are
# too late for the hourly departure windows.
DEPARTURE_LATENESS_LIMIT_SECONDS = 2 * 3600


def event_kind() -> F.Column:
    """The upper-cased event type; types compare ignoring case."""
    return F.upper(F.col("event_type"))


def feed_stream(spark: SparkSession, feed_dir: str, max_files_per_trigger: int = 8) -> DataFrame:
    """The feed folder as a stream of messages."""
    return (
        spark.readStream.schema(FLIGHT_EVENTS_SCHEMA)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .option("maxFileAge", NO_AGE_LIMIT)
        .parquet(feed_dir)
    )


def first_copies(messages: DataFrame) -> DataFrame:
    """One row per event_id: the copy received first (all columns as
    delivered). A partial aggregation, so an id delivered many times is
    combined per task before the shuffle."""
    others = [c for c in EVENT_COLUMNS if c != "event_id"]
    return messages.groupBy("event_id").agg(
        F.min_by(F.struct(*others), F.struct("received_ts", "event_type", "detail")).alias("_m")
    ).select("event_id", "_m.*")


# --- result tables, each recomputed from the stores for some partitions ---


def flight_status(events: DataFrame, copies: DataFrame) -> DataFrame:
    """Per flight key: status (upper-cased type of the message with the
    latest event_ts, ties to the larger event_id), its event_ts, the latest
    non-NULL delay, the number of messages and the latest receipt of any copy.
    Copies belong to their message's flight, whatever flight they name."""
    received = copies.groupBy("event_id").agg(F.max("received_ts").alias("_last_copy"))
    per_key = events.join(received, "event_id", "left").groupBy(*FEED_FLIGHT_KEY).agg(
        F.max_by(F.struct(event_kind().alias("status"), F.col("event_ts").alias("status_ts")),
                 F.struct("event_ts", "event_id")).alias("_s"),
        F.max_by(F.col("delay_minutes"), F.when(F.col("delay_minutes").isNotNull(), F.struct("event_ts", "event_id")))
        .alias("last_delay_minutes"),
        F.count(F.lit(1)).alias("messages"),
        F.max("_last_copy").alias("last_received_ts"),
    )
    return per_key.select(
        *FEED_FLIGHT_KEY,
        "_s.status",
        "_s.status_ts",
        "last_delay_minutes",
        "messages",
        "last_received_ts",
    )


def _first_of_kind(events: DataFrame, kind: str, alias: str) -> DataFrame:
    """Per flight key, the delay of its earliest-received message of a kind
    (ties to the smaller event_id)."""
    return (
        events.where(event_kind() == kind)
        .groupBy(*FEED_FLIGHT_KEY)
        .agg(F.min_by("delay_minutes", F.struct("received_ts", "event_id")).alias(alias), F.lit(True).alias(f"_{alias}_seen"))
    )


def on_time_board(events: DataFrame) -> DataFrame:
    """Per flight date and airline: flights with a DEPARTED message and how
    many of those left late (delay > 0); flights with an ARRIVED message and
    how many arrived 15 or more minutes late."""
    departed = _first_of_kind(events, "DEPARTED", "dep_delay")
    arrived = _first_of_kind(events, "ARRIVED", "arr_delay")
    flights = departed.join(arrived, FEED_FLIGHT_KEY, "full_outer")
    return flights.groupBy("flight_date", "airline").agg(
        F.count_if(F.col("_dep_delay_seen").isNotNull()).alias("departed"),
        F.count_if(F.col("dep_delay") > 0).alias("departed_late"),
        F.count_if(F.col("_arr_delay_seen").isNotNull()).alias("arrived"),
        F.count_if(F.col("arr_delay") >= 15).alias("arrived_late_15"),
    )


def cancelled_flights(events: DataFrame) -> DataFrame:
    """Per cancelled flight key: its origin and the detail of its
    earliest-received CANCELLED message (ties to the smaller event_id)."""
    return (
        events.where(event_kind() == "CANCELLED")
        .groupBy(*FEED_FLIGHT_KEY)
        .agg(F.min_by("detail", F.struct("received_ts", "event_id")).alias("reason"))
    )


def departure_windows(events: DataFrame, limit_seconds: int = DEPARTURE_LATENESS_LIMIT_SECONDS) -> DataFrame:
    """DEPARTED messages per origin and one-hour tumbling event-time window,
    dropping messages received more than ``limit_seconds`` after their
    event time; with ``window_date`` for partitioning."""
    latest = F.col("event_ts") + F.make_dt_interval(secs=F.lit(limit_seconds))
    on_time = events.where((event_kind() == "DEPARTED") & (F.col("received_ts") <= latest))
    return (
        on_time.groupBy("origin_airport", F.window("event_ts", "1 hour").alias("w"))
        .agg(F.count_distinct("event_id").alias("departures"))
        .select(
            "origin_airport",
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            "departures",
            F.to_date(F.col("w.start")).alias("window_date"),
        )
    )


def lateness_by_hour(events: DataFrame) -> DataFrame:
    """Messages per received hour and upper-cased type: count, those more
    than an hour late, and the largest lag in whole seconds."""
    lag = F.floor(
        (F.unix_micros(F.col("received_ts")) - F.unix_micros(F.col("event_ts"))) / 1_000_000
    ).cast("long")
    return (
        events.select(F.date_trunc("hour", "received_ts").alias("received_hour"), event_kind().alias("event_type"), lag.alias("lag"))
        .groupBy("received_hour", "event_type")
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.count_if(F.col("lag") > 3600).alias("late_1h"),
            F.max("lag").alias("max_lag_seconds"),
        )
        .withColumn("received_date", F.to_date("received_hour"))
    )


def incomplete_timelines(events: DataFrame) -> DataFrame:
    """Flight keys whose messages do not form a complete departure-to-outcome
    sequence, one row per issue."""
    kinds = events.groupBy(*FEED_FLIGHT_KEY).agg(
        *[F.max(event_kind() == k).alias(f"_{k}") for k in ("DEPARTED", "ARRIVED", "DIVERTED", "CANCELLED")]
    )

    def has(kind: str) -> F.Column:
        return F.col(f"_{kind}")

    issues = F.array(
        F.when(has("DEPARTED") & ~has("ARRIVED") & ~has("DIVERTED") & ~has("CANCELLED"), F.lit("departed_no_outcome")),
        F.when(has("ARRIVED") & ~has("DEPARTED"), F.lit("arrived_not_departed")),
        F.when(has("CANCELLED") & has("DEPARTED"), F.lit("cancelled_and_departed")),
    )
    return kinds.select(*FEED_FLIGHT_KEY, F.explode(issues).alias("issue")).where(F.col("issue").isNotNull())


def reconcile_with_flights(events: DataFrame, flights: DataFrame) -> DataFrame:
    """Flight keys present in both the feed and the flights table whose
    cancellation differs: the feed has a CANCELLED message, or a flights row
    of the key has cancelled = 1."""
    feed = events.groupBy(*FEED_FLIGHT_KEY).agg(
        F.max(event_kind() == "CANCELLED").alias("feed_cancelled")
    )
    table = flights.select(
        flight_date().alias("flight_date"),
        "airline",
        "flight_number",
        "origin_airport",
        (F.col("cancelled") == 1).alias("_c"),
    ).groupBy(*FEED_FLIGHT_KEY).agg(F.coalesce(F.max("_c"), F.lit(False)).alias("table_cancelled"))
    return feed.join(table, FEED_FLIGHT_KEY, "inner").where(F.col("feed_cancelled") != F.col("table_cancelled"))


# --- the streaming job ---


class FeedState:
    """The tables kept by the feed job under ``root``."""

    TABLES = ("events", "copies", "status", "board", "cancellations", "departures", "lateness")

    RESULTS = ("status", "board", "cancellations", "departures", "lateness")

    def __init__(self, spark: SparkSession, root: str, results=RESULTS):
        checkpoint_root(spark)
        self.spark = spark
        self.root = root.rstrip("/")
        self.results = set(results)

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def exists(self, table: str) -> bool:
        jvm_path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path(table))
        return jvm_path.getFileSystem(self.spark._jsc.hadoopConfiguration()).exists(jvm_path)

    def read(self, table: str) -> DataFrame | None:
        return self.spark.read.parquet(self.path(table)) if self.exists(table) else None

    def _write(self, df: DataFrame, table: str, partition_by: list[str]) -> None:
        (
            df.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*partition_by)
            .parquet(self.path(table))
        )

    def _stored(self, table: str, in_months: F.Column) -> DataFrame:
        """Rows of ``events`` or ``copies`` in the ``flight_month``
        partitions that ``in_months`` selects (a filter on the partition
        column, so only those folders are read)."""
        return self.read(table).where(in_months).drop("batch", "flight_month")

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Applies one micro-batch of delivered messages.

        The event stores and the per-flight results are partitioned by flight
        month; a batch rewrites the months it touches, recomputed from the
        stores of those months only. Departure windows and lateness are sums
        over distinct events, so each batch writes partial aggregates of its
        own new events under a ``batch`` partition, and readers add them up.
        Every write replaces only partitions of this batch or of the months
        it touches, so a replayed batch leaves the same state."""
        first = first_copies(batch.select(*EVENT_COLUMNS)).withColumn("flight_month", month_of("flight_date"))
        stored = self.read("events")
        if stored is None:
            matched = first.withColumn("_known", F.lit(False)).checkpoint()
        else:
            known = stored.where(F.col("batch") < batch_id).select("event_id", F.struct("flight_month").alias("_stored"))
            month = F.when(F.col("_stored").isNotNull(), F.col("_stored.flight_month")).otherwise(F.col("flight_month"))
            matched = (
                first.join(known, "event_id", "left")
                .withColumn("flight_month", month)
                .withColumn("_known", F.col("_stored").isNotNull())
                .drop("_stored")
                .checkpoint()
            )
        # The months of the messages in one batch: a handful of values, bounded
        # by the calendar span of the feed, not by its volume.
        months = [r[0] for r in matched.select("flight_month").distinct().collect()]
        in_months = F.col("flight_month").isin([m for m in months if m is not None])
        if None in months:
            in_months = in_months | F.col("flight_month").isNull()
        fresh = matched.where(~F.col("_known")).drop("_known")
        copies = batch.select("event_id", "received_ts").join(matched.select("event_id", "flight_month"), "event_id")
        self._write(fresh.withColumn("batch", F.lit(batch_id)), "events", ["flight_month", "batch"])
        self._write(copies.withColumn("batch", F.lit(batch_id)), "copies", ["flight_month", "batch"])

        touched = self._stored("events", in_months)
        if "status" in self.results:
            copies = self._stored("copies", in_months)
            status = flight_status(touched, copies).withColumn("flight_month", month_of("flight_date"))
            self._write(status, "status", ["flight_month"])
        if "board" in self.results:
            board = on_time_board(touched).withColumn("flight_month", month_of("flight_date"))
            self._write(board, "board", ["flight_month"])
        if "cancellations" in self.results:
            cancelled = cancelled_flights(touched).withColumn("flight_month", month_of("flight_date"))
            self._write(cancelled, "cancellations", ["flight_month"])

        new_events = self.read("events").where(in_months & (F.col("batch") == batch_id)).drop("batch", "flight_month")
        if "departures" in self.results:
            departures = departure_windows(new_events).withColumn("window_month", month_of("window_start"))
            self._write(
                departures.drop("window_date").withColumn("batch", F.lit(batch_id)), "departures", ["window_month", "batch"]
            )
        if "lateness" in self.results:
            lateness = lateness_by_hour(new_events).withColumn("received_month", month_of("received_hour"))
            self._write(
                lateness.drop("received_date").withColumn("batch", F.lit(batch_id)), "lateness", ["received_month", "batch"]
            )


def month_of(col) -> F.Column:
    """The calendar month of a date or timestamp, as ``yyyy-MM`` text."""
    return F.date_format(F.col(col) if isinstance(col, str) else col, "yyyy-MM")


def run_feed(
    spark: SparkSession,
    feed_dir: str,
    state_root: str,
    checkpoint_location: str,
    max_files_per_trigger: int = 8,
    results=FeedState.RESULTS,
) -> FeedState:
    """Processes every message file in ``feed_dir`` not processed before and
    stops; a later call resumes from the checkpoint. ``results`` names the
    result tables to keep up to date (the event stores are always kept)."""
    state = FeedState(spark, state_root, results)
    query = (
        feed_stream(spark, feed_dir, max_files_per_trigger)
        .writeStream.foreachBatch(state.apply_batch)
        .option("checkpointLocation", checkpoint_location)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return state


# --- reading the results ---


def clean_events(state: FeedState) -> DataFrame:
    return state.read("events").select(*EVENT_COLUMNS)


def status_table(state: FeedState) -> DataFrame:
    return state.read("status").select(
        *FEED_FLIGHT_KEY, "status", "status_ts", "last_delay_minutes", "messages", "last_received_ts"
    )


def board_table(state: FeedState) -> DataFrame:
    return state.read("board").select(
        "flight_date", "airline", "departed", "departed_late", "arrived", "arrived_late_15"
    )


def cancellations_by_airport(state: FeedState) -> DataFrame:
    return state.read("cancellations").groupBy("origin_airport", "reason").agg(
        F.count(F.lit(1)).alias("cancelled_flights")
    )


def departures_table(state: FeedState) -> DataFrame:
    """Departures per origin and hourly window: the per-batch partial counts
    added up (each event is counted in exactly one batch)."""
    return (
        state.read("departures")
        .groupBy("origin_airport", "window_start", "window_end")
        .agg(F.sum("departures").alias("departures"))
    )


def lateness_table(state: FeedState) -> DataFrame:
    """Lateness per received hour and type, from the per-batch partials."""
    return (
        state.read("lateness")
        .groupBy("received_hour", "event_type")
        .agg(
            F.sum("messages").alias("messages"),
            F.sum("late_1h").alias("late_1h"),
            F.max("max_lag_seconds").alias("max_lag_seconds"),
        )
    )
