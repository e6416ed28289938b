"""Hourly play counts and listening sessions over the log stream, with late rows.

Event time stands at the largest ``ts`` of the files that came before a
micro-batch, minus seven days. A play behind it is too late and is left out;
an hour or session that it has passed can no longer change and is written,
once. Each job is a chain of two streaming queries:

1. ``take_in_*`` reads one log file per batch, drops what is too late and
   every repeated delivery of an event, and appends the rest to ``events``.
   Its state holds the events of the last seven days.
2. ``count_hours`` and ``count_sessions`` read ``events`` and count by Spark's
   own time windows, whose state holds only what is still open.

The second query sees the batches of the first whole, so its event time is
never ahead of theirs and it drops nothing. Both keep their progress in a
checkpoint, so a restart changes nothing.

Event time stops with the log, and the last hours and sessions stay open. For
a finished log, ``end_log`` adds a file with a single row far in the future,
which is no play and closes them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from songlake.functions import calendar as cal
from songlake.operators.events import PLAY_PAGE, is_user
from songlake.schemas import EVENT_COLUMNS, LISTEN_EVENTS_SCHEMA
from songlake.session import join_path, use_utc
from songlake.streaming.jobs import large_state, read_log_stream, start

LATE = "7 days"
#: Spark drops rows and closes sessions up to and including event time; a play exactly at the limit is in time.
LATE_PLAY = "7 days 1 millisecond"
GAP = "30 minutes"
END_OF_LOG_MS = 253_402_300_799_000  # 9999-12-31 23:59:59 UTC

#: Whether late rows are told by the event time of the current batch (false) or of the one before it.
LATE_BY_PREVIOUS_BATCH = "spark.sql.streaming.statefulOperator.allowMultiple"

_EVENTS = T.StructType([LISTEN_EVENTS_SCHEMA[c] for c in EVENT_COLUMNS])


def end_log(spark: SparkSession, landing: str) -> None:
    """Add the file that tells the jobs that no more log files will come."""
    values = [F.lit(END_OF_LOG_MS if f.name == "ts" else None).cast(f.dataType).alias(f.name) for f in _EVENTS]
    spark.range(0, 1, 1, numPartitions=1).select(*values).write.parquet(join_path(landing, "log_file=end"))


def _timed(events: DataFrame, late: str) -> DataFrame:
    timed = events.where(F.col("ts").isNotNull()).withColumn("time", cal.epoch_ms_to_timestamp("ts"))
    return timed.withWatermark("time", late)


def _take_in(events: DataFrame, time_key: str, root: str, available_now: bool) -> StreamingQuery:
    """Append to ``events`` the first delivery of every event whose ``time_key`` event time has not passed."""
    spark = events.sparkSession
    use_utc(spark)
    large_state(spark)
    first = events.dropDuplicates([*EVENT_COLUMNS, time_key]).select(*EVENT_COLUMNS)
    writer = first.writeStream.format("parquet").option("path", join_path(root, "events"))
    before = spark.conf.get(LATE_BY_PREVIOUS_BATCH)
    spark.conf.set(LATE_BY_PREVIOUS_BATCH, "false")
    try:
        return start(writer, join_path(root, "checkpoints", "events"), available_now)
    finally:
        spark.conf.set(LATE_BY_PREVIOUS_BATCH, before)


def _count(windows: DataFrame, name: str, root: str, available_now: bool) -> StreamingQuery:
    writer = windows.writeStream.format("parquet").option("path", join_path(root, name)).outputMode("append")
    return start(writer, join_path(root, "checkpoints", name), available_now)


def _events_taken_in(spark: SparkSession, root: str, late: str) -> DataFrame:
    use_utc(spark)
    large_state(spark)
    return _timed(read_log_stream(spark, join_path(root, "events"), files_per_batch=None, schema=_EVENTS), late)


def _is_play() -> Column:
    return F.coalesce(F.col("page") == PLAY_PAGE, F.lit(False))


# ---------------------------------------------------------------- hours


def take_in_hourly(log_stream: DataFrame, root: str, available_now: bool = True) -> StreamingQuery:
    """Take in the events whose clock hour is not yet complete."""
    events = _timed(log_stream, LATE).withColumn("hour", F.window("time", "1 hour"))
    return _take_in(events, "hour", root, available_now)


def count_hours(spark: SparkSession, root: str, available_now: bool = True) -> StreamingQuery:
    """Plays per clock hour (UTC), each hour written once it can no longer change."""
    # Other events count as zero instead of being filtered out, since they move event time on too.
    events = _events_taken_in(spark, root, LATE)
    per_hour = events.groupBy(F.window("time", "1 hour")).agg(F.count_if(_is_play()).alias("plays"))
    hours = per_hour.where(F.col("plays") > 0).select(F.col("window.start").alias("hour_start"), "plays")
    return _count(hours, "hours", root, available_now)


def read_hours(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema("hour_start timestamp, plays long").parquet(join_path(root, "hours"))


# ---------------------------------------------------------------- sessions


def take_in_sessions(log_stream: DataFrame, root: str, available_now: bool = True) -> StreamingQuery:
    """Take in the events that are at most seven days behind the files before theirs."""
    return _take_in(_timed(log_stream, LATE_PLAY), "time", root, available_now)


def count_sessions(spark: SparkSession, root: str, available_now: bool = True) -> StreamingQuery:
    """Listening sessions per user, split where more than 30 minutes pass without a play."""
    # Spark leaves out events with an empty window, after they moved event time on.
    gap = F.when(_is_play() & is_user(), F.lit(GAP)).otherwise(F.lit("0 seconds"))
    sessions = (
        _events_taken_in(spark, root, LATE_PLAY)
        .groupBy(F.session_window("time", gap), "userId")
        .agg(F.count(F.lit(1)).alias("plays"), F.size(F.collect_set("sessionId")).cast("long").alias("log_sessions"))
        .select(
            F.col("userId").alias("user_id"),
            F.col("session_window.start").alias("session_start"),
            F.col("session_window.end").alias("session_end"),
            "plays",
            "log_sessions",
        )
    )
    return _count(sessions, "sessions", root, available_now)


def read_sessions(spark: SparkSession, root: str) -> DataFrame:
    schema = "user_id string, session_start timestamp, session_end timestamp, plays long, log_sessions long"
    return spark.read.schema(schema).parquet(join_path(root, "sessions"))
