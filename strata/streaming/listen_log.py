"""Structured Streaming jobs over the event log as it arrives.

Arriving log files are read with the file stream source under the declared
schema. Results go to sinks that survive restarts exactly once:

* landing uses the Parquet file sink, whose commit log makes every
  micro-batch land once;
* running counts use an upsert sink: each micro-batch writes the keys it
  changed into its own ``batch_id=<n>`` folder (overwritten if the batch is
  replayed after a failure), and the current table is the newest row per key.

State is bounded where the question allows it: the hourly counts keep
de-duplication and window state only within the event-time allowance.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from strata.functions.time import date_from_millis
from strata.plans.listen_log import LISTEN_LOG_SCHEMA, PLAY, known_user_events

DAY_MS = 86_400_000
EVENT_KEY = ["sessionId", "itemInSession", "ts"]
STATE_STORE_KEY = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
DEFAULT_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (on local disk, checkpointed to the
    shared folder) unless the session already chose a provider, so large
    de-duplication state does not have to fit in executor memory. A query
    restarted from a checkpoint keeps the provider it started with."""
    current = spark.conf.get(STATE_STORE_KEY, DEFAULT_STATE_STORE)
    if current == DEFAULT_STATE_STORE:
        spark.conf.set(STATE_STORE_KEY, ROCKSDB_STATE_STORE)


def arrivals(spark: SparkSession, source: str, files_per_batch: int = 1) -> DataFrame:
    """The log as a stream of Parquet files under ``source``, oldest first."""
    return (
        spark.readStream.schema(LISTEN_LOG_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source)
    )


def _run(writer, available_now: bool) -> StreamingQuery:
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 second")
    return writer.start()


# --------------------------------------------------------------------------
# Landing

def land_log(stream: DataFrame, table: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append every arriving row, unchanged, to a Parquet table partitioned
    by ``event_date`` (the UTC date of ts). The sink's commit log and the
    checkpoint make each micro-batch land exactly once across restarts."""
    out = stream.withColumn("event_date", date_from_millis("ts"))
    writer = (out.writeStream.format("parquet").option("path", table).option("checkpointLocation", checkpoint)
              .partitionBy("event_date").outputMode("append"))
    return _run(writer, available_now)


# --------------------------------------------------------------------------
# Upsert sink for running results

def upsert_sink(result: DataFrame, sink: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Write each micro-batch's updated rows into ``<sink>/batch_id=<n>``.

    A replayed batch overwrites its own folder, so output is exactly once."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{sink}/batch_id={batch_id}")

    use_rocksdb_state(result.sparkSession)
    writer = result.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(write_batch)
    return _run(writer, available_now)


def read_upsert_sink(spark: SparkSession, sink: str, keys: Sequence[str]) -> DataFrame:
    """The current table of an upsert sink: the newest row for each key,
    chosen with ``max_by`` so rows are reduced map-side without a sort."""
    rows = spark.read.parquet(sink)
    values = [c for c in rows.columns if c not in keys and c != "batch_id"]
    newest = F.max_by(F.struct(*values), F.col("batch_id")).alias("__v")
    return rows.groupBy(*keys).agg(newest).select(*keys, *[F.col(f"__v.{c}").alias(c) for c in values])


# --------------------------------------------------------------------------
# Running counts

def hourly_play_counts(stream: DataFrame, allowance_ms: int = 4 * DAY_MS) -> DataFrame:
    """Plays per UTC event-time hour, counting a re-sent event once and
    ignoring rows received more than ``allowance_ms`` after they happened.

    A watermark of the same allowance bounds both the de-duplication and the
    window state; since the log arrives in receive order, no row within the
    allowance is ever behind the watermark."""
    plays = stream.where(
        (F.col("page") == PLAY) & (F.col("receivedTs") - F.col("ts") <= F.lit(allowance_ms))
    ).withColumn("event_time", F.timestamp_millis("ts"))
    delay = f"{allowance_ms // 1000} seconds"
    once = plays.withWatermark("event_time", delay).dropDuplicates(["sessionId", "itemInSession", "event_time"])
    counts = once.groupBy(F.window("event_time", "1 hour")).agg(F.count(F.lit(1)).alias("plays"))
    return counts.select(F.col("window.start").alias("window_start"), "plays")


def artist_play_counts(stream: DataFrame) -> DataFrame:
    """Running plays per artist, each event (sessionId, itemInSession, ts)
    counted once however often it is re-sent. Exact de-duplication keeps one
    key per event in state, which is why the upsert sink runs stateful
    queries on the RocksDB state store."""
    plays = stream.where((F.col("page") == PLAY) & F.col("artist").isNotNull())
    once = plays.dropDuplicates(EVENT_KEY)
    return once.groupBy("artist").agg(F.count(F.lit(1)).alias("plays"))


# --------------------------------------------------------------------------
# Visits

VISIT_SCHEMA = "userId string, visit_start timestamp, visit_end timestamp, events long, plays long"
# Account of the closing event; no visit of it is ever reported.
LOG_END = "log-end"


def visits(log: DataFrame, pause_ms: int = 1_800_000, allowance_ms: int = 4 * DAY_MS) -> DataFrame:
    """Each user's activity cut wherever it pauses for ``pause_ms`` or longer, for a stream or a stored log.

    Re-sent events count once, and rows received before they happened or more than
    ``allowance_ms`` after are left out. On a stream a watermark of the same allowance bounds the state:
    a visit is reported once no event within the allowance can change it."""
    late = F.col("receivedTs") - F.col("ts")
    rows = known_user_events(log).where(late.between(0, allowance_ms)).withColumn("time", F.timestamp_millis("ts"))
    # Session windows join events up to and including the gap.
    window = F.session_window("time", f"{pause_ms - 1} milliseconds")
    once = rows.withWatermark("time", f"{allowance_ms} milliseconds").dropDuplicates(
        ["userId", "sessionId", "itemInSession", "page", "time"])
    found = once.groupBy("userId", window).agg(
        F.min("time").alias("visit_start"), F.max("time").alias("visit_end"), F.count(F.lit(1)).alias("events"),
        F.count(F.when(F.col("page") == PLAY, 1)).alias("plays"))
    return found.where(F.col("userId") != LOG_END).drop("session_window")


def close_log(spark: SparkSession, source: str, allowance_ms: int = 4 * DAY_MS) -> None:
    """Add a last event to a folder of arrived files whose log has ended, late enough to complete every visit.

    A live stream needs none: its later events do the same."""
    last = spark.read.schema(LISTEN_LOG_SCHEMA).parquet(source).agg(F.max("ts")).first()[0] or 0
    at = last + allowance_ms + DAY_MS
    row = {"ts": at, "receivedTs": at, "userId": LOG_END, "sessionId": 0, "itemInSession": 0, "page": "End"}
    spark.createDataFrame([row], LISTEN_LOG_SCHEMA).coalesce(1).write.mode("append").parquet(source)


def write_visits(stream: DataFrame, table: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append every finished visit of a stream of events to the Parquet table ``table``, exactly once across restarts."""
    use_rocksdb_state(stream.sparkSession)
    writer = (visits(stream).writeStream.format("parquet").option("path", table).option("checkpointLocation", checkpoint)
              .outputMode("append"))
    return _run(writer, available_now)
