"""Structured Streaming jobs over the activity log as daily files arrive.

The log stream is a file source over a landing folder (``read_log_stream``);
each trigger takes the next file(s) in arrival order. Every job keeps its
progress in a checkpoint folder, so a stopped job restarts where it left off.

Two kinds of jobs:

* Duplicate removal is a native stateful operator (``dropDuplicates`` with
  the first arrival kept), and so are the hourly counts and sessions of
  ``streaming.windows``.
* ``foreachBatch`` jobs keep stored tables current: the song-play fact, the
  users table and daily active users. Every write of a micro-batch is keyed
  by its batch id, so a batch that is replayed after a failure replaces its
  own earlier, partial output instead of adding to it. Together with the
  checkpointed offsets this gives exactly-once results.

Repeated deliveries of an event (equal in every column but ``log_file``) are
removed by a streaming ``dropDuplicates`` before the batch function sees the
rows. Its state is versioned with the micro-batches, so a replayed batch sees
exactly the state its first attempt saw. Jobs whose state keeps one key per
distinct event use the RocksDB state store, which keeps state on local disk
and checkpoints changed files, instead of executor memory.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from songlake.functions import calendar as cal
from songlake.operators.events import is_user, play_rows
from songlake.operators.matching import resolve_songs
from songlake.schemas import EVENT_COLUMNS, FACT_COLUMNS, FACT_SCHEMA, LISTEN_EVENTS_SCHEMA
from songlake.session import join_path
from songlake.sources.folders import local_folder

ROCKSDB_STATE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
PARTITIONS = "spark.sql.shuffle.partitions"
CHECKPOINT_FILES = "spark.sql.streaming.checkpointFileManagerClass"
PLAIN_RENAMES = "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
# Ids of fact rows: batch id in the high bits, a per-batch row id below.
_BATCH_SHIFT = 43
_MAX_BATCH_PARTITIONS = 1024  # row ids hold the partition number above 33 bits


def read_log_stream(
    spark: SparkSession, folder: str, files_per_batch: int | None = 1, schema=LISTEN_EVENTS_SCHEMA
) -> DataFrame:
    """Log rows of the files landing in ``folder``, oldest file first.

    A file counts as new however old it is: by default Spark skips files
    changed a week or more before the newest one.
    """
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def start(df_writer, checkpoint: str, available_now: bool) -> StreamingQuery:
    """Start a query with at most one partition per task slot.

    Every batch commits the state of every partition, even of those it has no
    rows for, so with many partitions a small log file takes seconds. The
    number is fixed by the query's checkpoint; the session keeps its own.

    On a local or mounted file system Spark's usual way to rename checkpoint
    files starts several processes for each, so they are renamed plainly there.
    """
    w = df_writer.option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    spark = SparkSession.active()
    before = spark.conf.get(PARTITIONS)
    spark.conf.set(PARTITIONS, min(int(before), spark.sparkContext.defaultParallelism))
    plain = spark.conf.get(CHECKPOINT_FILES, None) is None and local_folder(spark, checkpoint) is not None
    if plain:
        spark.conf.set(CHECKPOINT_FILES, PLAIN_RENAMES)
    try:
        return w.start()
    finally:
        spark.conf.set(PARTITIONS, before)
        if plain:
            spark.conf.unset(CHECKPOINT_FILES)


def read_or_none(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    """A stored table; None where there is none."""
    try:
        reader = spark.read if schema is None else spark.read.schema(schema)
        return reader.parquet(path)
    except AnalysisException as e:
        if "PATH_NOT_FOUND" in str(e) or "UNABLE_TO_INFER_SCHEMA" in str(e):
            return None
        raise


def _write_batch(df: DataFrame, path: str, partition_by: list[str]) -> None:
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


# ---------------------------------------------------------------- duplicate removal


def dedup_events(
    log_stream: DataFrame, out_path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Write each distinct event once, with the file that first carried it.

    The state holds one key per distinct event seen so far.
    """
    large_state(log_stream.sparkSession)
    first = first_deliveries(log_stream, plays_only=False)
    return start(
        first.writeStream.format("parquet").option("path", out_path).outputMode("append"),
        checkpoint,
        available_now,
    )


def large_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (set before a query starts; fixed by its checkpoint)."""
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_STATE)
    # A batch stores its changes only; Spark stores the whole state in the background.
    spark.conf.set("spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled", "true")


def first_deliveries(log_stream: DataFrame, plays_only: bool) -> DataFrame:
    """The stream's rows (or plays) with repeated deliveries of an event removed."""
    rows = play_rows(log_stream) if plays_only else log_stream
    return rows.dropDuplicates(EVENT_COLUMNS)


# ---------------------------------------------------------------- song-play fact


def fact_rows(plays: DataFrame, lookup: DataFrame, batch_id: int) -> DataFrame:
    """Fact rows of new plays; ids are unique across batches."""
    # After the join, since the row ids count the partitions they are made in.
    resolved = resolve_songs(plays, lookup).coalesce(_MAX_BATCH_PARTITIONS)
    d = cal.utc_date("ts")
    return resolved.select(
        (F.lit(batch_id).cast("long") * F.lit(1 << _BATCH_SHIFT) + F.monotonically_increasing_id()).alias(
            "songplay_id"
        ),
        cal.epoch_ms_to_timestamp("ts").alias("start_time"),
        F.col("userId").alias("user_id"),
        "level",
        "song_id",
        "artist_id",
        F.col("sessionId").alias("session_id"),
        "location",
        F.col("userAgent").alias("user_agent"),
        F.year(d).alias("year"),
        F.month(d).alias("month"),
    )


def append_plays_to_fact(plays: DataFrame, batch_id: int, lookup: DataFrame, root: str) -> None:
    """Append the first deliveries of plays in a micro-batch to the fact."""
    out = fact_rows(plays, lookup, batch_id).withColumn("batch_id", F.lit(batch_id))
    _write_batch(out, join_path(root, "fact_songplays"), ["year", "month", "batch_id"])


def fact_append(
    log_stream: DataFrame, lookup: DataFrame, root: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Keep the song-play fact under ``root`` current as log files arrive.

    ``lookup`` is the catalog lookup of ``operators.matching.song_lookup``,
    fixed for the life of the query.
    """
    large_state(log_stream.sparkSession)
    lookup = lookup.persist()

    def process(batch: DataFrame, batch_id: int) -> None:
        append_plays_to_fact(batch, batch_id, lookup, root)

    plays = first_deliveries(log_stream, plays_only=True)
    return start(plays.writeStream.foreachBatch(process), checkpoint, available_now)


def read_fact(spark: SparkSession, root: str) -> DataFrame:
    """The stored fact (without the batch level of its folders)."""
    path = join_path(root, "fact_songplays")
    df = read_or_none(spark, path)
    if df is None:
        return spark.createDataFrame([], FACT_SCHEMA)
    return df.select(*[F.col(f.name).cast(f.dataType) for f in FACT_SCHEMA.fields]).select(*FACT_COLUMNS)


# ---------------------------------------------------------------- users table

USER_COLUMNS = ["user_id", "first_name", "last_name", "gender", "level"]


def _latest_per_user(rows: DataFrame) -> DataFrame:
    """Each user's row with the latest ts (null is earliest); ties go to the
    greatest level, then names and gender."""
    latest = F.max(F.struct("ts", "level", "first_name", "last_name", "gender")).alias("u")
    return rows.groupBy("user_id").agg(latest).select("user_id", "u.*")


def upsert_users_batch(batch: DataFrame, batch_id: int, users_path: str) -> None:
    """Store the latest play of each user in a micro-batch.

    Stored rows are never rewritten: a batch adds a folder of its own, and
    ``read_users`` takes each user's latest row over all of them. So a batch
    costs as much as its own users, a crash at any point loses nothing, and a
    replayed batch replaces its own folder.
    """
    incoming = play_rows(batch).where(is_user()).select(
        F.col("userId").alias("user_id"),
        "ts",
        "level",
        F.col("firstName").alias("first_name"),
        F.col("lastName").alias("last_name"),
        "gender",
    )
    _latest_per_user(incoming).write.mode("overwrite").parquet(join_path(users_path, f"batch_id={batch_id}"))


def users_upsert(
    log_stream: DataFrame, users_path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Keep a users table (one row per user, latest attributes) current."""
    return start(
        log_stream.writeStream.foreachBatch(lambda b, i: upsert_users_batch(b, i, users_path)),
        checkpoint,
        available_now,
    )


def read_users(spark: SparkSession, users_path: str) -> DataFrame:
    """The users table: the latest attributes of every user stored so far."""
    return _latest_per_user(spark.read.parquet(users_path)).select(*USER_COLUMNS)


# ---------------------------------------------------------------- daily active users


def daily_users_batch(plays: DataFrame, batch_id: int, root: str) -> None:
    """Record the new plays' (day, user) counts and refresh the days they touch."""
    spark = plays.sparkSession
    pairs = (
        plays.where(is_user() & F.col("ts").isNotNull())
        .groupBy(cal.utc_date("ts").alias("day"), "userId")
        .agg(F.count(F.lit(1)).alias("plays"))
        .withColumn("batch_id", F.lit(batch_id))
    ).persist()
    try:
        days = [r.day for r in pairs.select("day").distinct().collect()]
        if not days:
            return
        pairs_path = join_path(root, "day_user_plays")
        _write_batch(pairs, pairs_path, ["day", "batch_id"])
        # Late rows update the rows of past days: recount every touched day.
        touched = spark.read.parquet(pairs_path).where(F.col("day").isin(days))
        daily = touched.groupBy("day").agg(
            F.count_distinct("userId").alias("listeners"), F.sum("plays").alias("plays")
        )
        _write_batch(daily.select("listeners", "plays", "day"), join_path(root, "daily"), ["day"])
    finally:
        pairs.unpersist()


def daily_active_users(
    log_stream: DataFrame, root: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Distinct listeners and plays per UTC day, updated as (late) files arrive."""
    large_state(log_stream.sparkSession)
    plays = first_deliveries(log_stream, plays_only=True)
    return start(
        plays.writeStream.foreachBatch(lambda b, i: daily_users_batch(b, i, root)),
        checkpoint,
        available_now,
    )


def read_daily_active_users(spark: SparkSession, root: str) -> DataFrame:
    df = spark.read.parquet(join_path(root, "daily"))
    return df.select(F.col("day").cast("date").alias("day"), "listeners", F.col("plays").cast("long"))
