"""The star schema: users, time and song-play tables, and the jobs that store them.

Two versions of each log-side table exist:

* Compatibility rules (``users_as_coded``, ``time_as_coded``,
  ``log_tables_load``): users are distinct attribute tuples, time has one row
  per play, and song plays join the log to the as-coded catalog on the artist
  name alone, so a play of an artist with n catalog rows gives n rows.
* As documented (``dim_users``, ``dim_time``, ``star_schema_refresh``): one
  row per user, per distinct play time and per distinct play; plays resolve
  to one song by artist name and title.

Jobs write every table to its own folder and replace it as a whole; errors
propagate. Each pipeline persists its projected input for its duration so
that the source is scanned once for all of its outputs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from songlake.functions import calendar as cal
from songlake.operators.events import is_user, play_rows, user_or_null
from songlake.operators.matching import resolve_songs, song_lookup
from songlake.operators.play_ids import identified_plays
from songlake.plans import catalog, quality
from songlake.schemas import (
    ARTISTS_SCHEMA,
    FACT_COLUMNS,
    FACT_SCHEMA,
    LISTEN_EVENTS_SCHEMA,
    SONG_META_SCHEMA,
    SONGPLAYS_COLUMNS,
    SONGPLAYS_SCHEMA,
    SONGS_COLUMNS,
    SONGS_SCHEMA,
    USERS_COLUMNS,
)
from songlake.session import fresh_dir, join_path, use_utc
from songlake.sources import tables
from songlake.sources.folders import read_folders
from songlake.sources.sinks import (
    append_json_lines,
    read_table_back,
    write_everywhere,
    write_snapshot,
    write_table,
)

# ---------------------------------------------------------------- as-coded log tables


def users_table_as_coded(log: DataFrame) -> DataFrame:
    return play_rows(log).select(*USERS_COLUMNS).distinct()


def time_table_as_coded(log: DataFrame) -> DataFrame:
    p = play_rows(log)
    return p.select(cal.epoch_ms_to_timestamp("ts").alias("timestamp"), *cal.calendar_parts("ts"))


def songplays_as_coded(log: DataFrame, songs: DataFrame, artists: DataFrame) -> DataFrame:
    """Plays joined to the as-coded catalog on the artist name only.

    Every play row pairs with every catalog row of its artist name: the result
    grows with plays times catalog rows per name. It keeps the compatibility
    layout of the table; use ``fact_songplays`` to count plays.
    """
    cat = catalog.catalog_as_coded(songs, artists)
    p = play_rows(log).select(
        "ts", "userId", "sessionId", "location", "userAgent", "level", "artist"
    )
    joined = p.join(cat, p.artist == cat.artist_name)
    return joined.select(
        cal.epoch_ms_to_timestamp("ts").alias("timestamp"),
        "userId",
        "song_id",
        cat.artist_id,
        "sessionId",
        "location",
        "userAgent",
        "level",
        F.month(cal.utc_date("ts")).alias("month"),
        F.year(cal.utc_date("ts")).alias("year"),
        F.monotonically_increasing_id().alias("songplay_id"),
    )


def users_as_coded(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Distinct user attribute tuples among plays (a level change gives two rows)."""
    return users_table_as_coded(tables.listen_events(spark, lake_dir))


def time_as_coded(spark: SparkSession, lake_dir: str) -> DataFrame:
    """One row per play row with its timestamp and calendar parts."""
    use_utc(spark)
    return time_table_as_coded(tables.listen_events(spark, lake_dir))


USERS_AS_CODED_SQL = """
SELECT DISTINCT userId, firstName, lastName, gender, level FROM listen_events WHERE page = 'NextSong'
"""


def _calendar_sql(t: str) -> str:
    return (
        f"CAST(hour({t}) AS INTEGER) AS hour, CAST(day({t}) AS INTEGER) AS day, "
        f"CAST(week({t}) AS INTEGER) AS week, CAST(month({t}) AS INTEGER) AS month, "
        f"CAST(year({t}) AS INTEGER) AS year, CAST(isodow({t}) - 1 AS INTEGER) AS weekday"
    )


TIME_AS_CODED_SQL = f"""
SELECT epoch_ms(ts) AS timestamp, {_calendar_sql("epoch_ms(ts)")}
FROM listen_events WHERE page = 'NextSong'
"""

# ---------------------------------------------------------------- documented dimensions


def users_dimension(log: DataFrame) -> DataFrame:
    """One row per user with a play, from the latest play (ties: greatest text)."""
    p = play_rows(log).where(is_user())
    latest = F.max(F.struct("ts", "level", "firstName", "lastName", "gender"))
    return (
        p.groupBy("userId")
        .agg(latest.alias("u"))
        .select(
            F.col("userId").alias("user_id"),
            F.col("u.firstName").alias("first_name"),
            F.col("u.lastName").alias("last_name"),
            F.col("u.gender").alias("gender"),
            F.col("u.level").alias("level"),
        )
    )


def time_dimension(log: DataFrame) -> DataFrame:
    ts = play_rows(log).where(F.col("ts").isNotNull()).select("ts").distinct()
    return ts.select(cal.epoch_ms_to_timestamp("ts").alias("start_time"), *cal.calendar_parts("ts"))


def dim_users(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Users dimension: one row per user who played, with their latest play's attributes."""
    return users_dimension(tables.listen_events(spark, lake_dir))


def dim_time(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Time dimension: one row per distinct play time with calendar parts."""
    use_utc(spark)
    return time_dimension(tables.listen_events(spark, lake_dir))


DIM_USERS_SQL = """
SELECT userId AS user_id, firstName AS first_name, lastName AS last_name, gender, level
FROM listen_events WHERE page = 'NextSong' AND userId <> ''
QUALIFY row_number() OVER (PARTITION BY userId ORDER BY ts DESC NULLS LAST,
    level DESC NULLS LAST, firstName DESC NULLS LAST, lastName DESC NULLS LAST,
    gender DESC NULLS LAST) = 1
"""

DIM_TIME_SQL = f"""
SELECT epoch_ms(ts) AS start_time, {_calendar_sql("epoch_ms(ts)")}
FROM (SELECT DISTINCT ts FROM listen_events WHERE page = 'NextSong' AND ts IS NOT NULL)
"""

# ---------------------------------------------------------------- documented fact


def fact_rows(log: DataFrame, lookup: DataFrame) -> DataFrame:
    """One row per distinct play, resolved to at most one song and artist, with artist and song as logged.

    ``songplay_id`` depends on the play alone, see ``operators.play_ids``.
    """
    d = cal.utc_date("ts")
    return resolve_songs(identified_plays(log), lookup).select(
        "songplay_id",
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
        "artist",
        "song",
    )


def fact_songplays(log: DataFrame, dim_s: DataFrame, dim_a: DataFrame) -> DataFrame:
    """The song-play fact of a log and a catalog."""
    return fact_rows(log, song_lookup(dim_s, dim_a)).select(*FACT_COLUMNS)


# The fact without its ids, for reference checks.
FACT_WITHOUT_ID_SQL = f"""
WITH p AS (SELECT DISTINCT ts, artist, auth, firstName, gender, itemInSession, lastName, length,
                  level, location, method, page, registration, sessionId, song, status,
                  userAgent, userId
           FROM listen_events WHERE page = 'NextSong'),
lk AS ({catalog.SONG_LOOKUP_SQL})
SELECT epoch_ms(p.ts) AS start_time, p.userId AS user_id, p.level, lk.song_id, lk.artist_id,
       p.sessionId AS session_id, p.location, p.userAgent AS user_agent,
       CAST(year(epoch_ms(p.ts)) AS INTEGER) AS year, CAST(month(epoch_ms(p.ts)) AS INTEGER) AS month
FROM p LEFT JOIN lk ON p.artist = lk.artist_name AND p.song = lk.title
"""


def monthly_report(fact: DataFrame) -> DataFrame:
    f = fact.where(F.col("year").isNotNull())
    paid = F.col("level") == "paid"
    return f.groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("plays"),
        F.count_distinct(user_or_null("user_id")).alias("listeners"),
        F.count_distinct(F.when(paid, user_or_null("user_id"))).alias("paid_listeners"),
        F.count("song_id").alias("matched_plays"),
        (F.count(F.when(paid, 1)) / F.count(F.lit(1))).alias("paid_share"),
    )


def monthly_level_report(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Plays, listeners and paid share per month, from the song-play fact."""
    sm = tables.song_meta(spark, lake_dir)
    fact = fact_songplays(
        tables.listen_events(spark, lake_dir),
        catalog.songs_dimension(sm),
        catalog.artists_dimension(sm),
    )
    return monthly_report(fact)


MONTHLY_LEVEL_REPORT_SQL = f"""
WITH f AS ({FACT_WITHOUT_ID_SQL})
SELECT year, month, count(*) AS plays,
       count(DISTINCT CASE WHEN user_id <> '' THEN user_id END) AS listeners,
       count(DISTINCT CASE WHEN user_id <> '' AND level = 'paid' THEN user_id END) AS paid_listeners,
       count(song_id) AS matched_plays,
       (count(*) FILTER (WHERE level = 'paid'))::DOUBLE / count(*) AS paid_share
FROM f WHERE year IS NOT NULL GROUP BY 1, 2
"""

# ---------------------------------------------------------------- stored pipelines


def load_song_tables(song_files: DataFrame, out_root: str) -> dict[str, str]:
    """Song job with the compatibility rules: songs and artists with the first-variant rule.

    Songs are written partitioned by year and artist_id, artists unpartitioned;
    both replace any previous table. Returns the table paths.
    """
    src = song_files.select("file_path", *SONGS_COLUMNS, "artist_name", "artist_location",
                            "artist_latitude", "artist_longitude").persist()
    try:
        paths = {
            "songs": join_path(out_root, "songs_table"),
            "artists": join_path(out_root, "artists_table"),
        }
        write_table(
            catalog.songs_table_as_coded(src), paths["songs"], ["year", "artist_id"], many_folders=True
        )
        write_table(catalog.artists_table_as_coded(src), paths["artists"])
        return paths
    finally:
        src.unpersist()


def read_stored_songs(spark: SparkSession, path: str) -> DataFrame:
    """The songs table stored by year and artist, with its original types and column order."""
    return read_folders(spark, path, SONGS_SCHEMA, ["year", "artist_id"]).select(*SONGS_COLUMNS)


def song_tables_load(spark: SparkSession, lake_dir: str, out_root: str | None = None) -> DataFrame:
    """Run the song job into ``out_root`` and return the stored songs table."""
    out_root = out_root or fresh_dir(spark, "song-tables")
    song_files = tables.read_table(spark, lake_dir, "song_meta", SONG_META_SCHEMA)
    paths = load_song_tables(song_files, out_root)
    return read_stored_songs(spark, paths["songs"])


def store_songs(song_files: DataFrame, path: str) -> None:
    """Write the compatibility songs table partitioned by year and artist_id."""
    songs = catalog.songs_table_as_coded(song_files.select("file_path", *SONGS_COLUMNS))
    write_table(songs, path, ["year", "artist_id"], many_folders=True)


def songs_partitioned_readback(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Store the songs table partitioned by year and artist_id, then read it back
    with declared types and the original column order."""
    path = join_path(fresh_dir(spark, "songs-readback"), "songs_table")
    store_songs(tables.read_table(spark, lake_dir, "song_meta", SONG_META_SCHEMA), path)
    return read_stored_songs(spark, path)


# Stored partition values: an empty artist_id folder reads back as null.
SONGS_STORED_SQL = f"""
SELECT song_id, title, NULLIF(artist_id, '') AS artist_id, year, duration
FROM ({catalog.SONGS_AS_CODED_SQL})
"""


def load_log_tables(spark: SparkSession, log: DataFrame, out_root: str) -> dict[str, str]:
    """Log job with the compatibility rules, reading songs and artists stored under ``out_root``.

    Writes users, time (partitioned by year, month) and song plays
    (partitioned by year, month, in its own folder). Returns the table paths.
    """
    plays = play_rows(log).persist()
    try:
        paths = {
            "users": join_path(out_root, "users_table"),
            "time": join_path(out_root, "time_table"),
            "songplays": join_path(out_root, "songplays_table"),
        }
        write_table(users_table_as_coded(plays), paths["users"])
        write_table(time_table_as_coded(plays), paths["time"], ["year", "month"])
        songs = read_stored_songs(spark, join_path(out_root, "songs_table"))
        artists = read_table_back(spark, join_path(out_root, "artists_table"), ARTISTS_SCHEMA)
        write_table(songplays_as_coded(plays, songs, artists), paths["songplays"], ["year", "month"])
        return paths
    finally:
        plays.unpersist()


def read_stored_songplays(spark: SparkSession, path: str) -> DataFrame:
    return read_table_back(spark, path, SONGPLAYS_SCHEMA, SONGPLAYS_COLUMNS)


def log_tables_load(spark: SparkSession, lake_dir: str, out_root: str | None = None) -> DataFrame:
    """Run the song job and then the log job; return the stored as-coded song plays."""
    use_utc(spark)
    out_root = out_root or fresh_dir(spark, "log-tables")
    song_files = tables.read_table(spark, lake_dir, "song_meta", SONG_META_SCHEMA)
    load_song_tables(song_files, out_root)
    log = tables.read_table(spark, lake_dir, "listen_events", LISTEN_EVENTS_SCHEMA)
    paths = load_log_tables(spark, log, out_root)
    return read_stored_songplays(spark, paths["songplays"])


def refresh_star_schema(
    spark: SparkSession, song_files: DataFrame, log: DataFrame, out_root: str
) -> dict[str, str]:
    """Full refresh of the documented star schema under ``out_root``.

    Writes dim_songs (partitioned by year, artist_id), dim_artists, dim_users,
    dim_time (partitioned by year, month) and the fact (partitioned by year,
    month); each replaces its previous table. Returns the table paths.
    """
    src = song_files.select(
        "file_path", *SONGS_COLUMNS, "artist_name", "artist_location",
        "artist_latitude", "artist_longitude",
    ).persist()
    plays = play_rows(log).persist()
    try:
        dim_s = catalog.songs_dimension(src)
        dim_a = catalog.artists_dimension(src)
        paths = {
            name: join_path(out_root, name)
            for name in ["dim_songs", "dim_artists", "dim_users", "dim_time", "fact_songplays"]
        }
        write_table(dim_s, paths["dim_songs"], ["year", "artist_id"], many_folders=True)
        write_table(dim_a, paths["dim_artists"])
        write_table(users_dimension(plays), paths["dim_users"])
        write_table(time_dimension(plays), paths["dim_time"], ["year", "month"])
        # Not the stored songs: an empty artist_id reads back from its folder
        # name as null, and the songs of that artist would match no play.
        write_table(fact_songplays(plays, dim_s, dim_a), paths["fact_songplays"], ["year", "month"])
        return paths
    finally:
        src.unpersist()
        plays.unpersist()


def read_stored_fact(spark: SparkSession, path: str) -> DataFrame:
    return read_table_back(spark, path, FACT_SCHEMA, FACT_COLUMNS)


def star_schema_refresh(spark: SparkSession, lake_dir: str, out_root: str | None = None) -> DataFrame:
    """Refresh the five documented tables and return the stored song-play fact."""
    use_utc(spark)
    out_root = out_root or fresh_dir(spark, "star")
    song_files = tables.read_table(spark, lake_dir, "song_meta", SONG_META_SCHEMA)
    log = tables.read_table(spark, lake_dir, "listen_events", LISTEN_EVENTS_SCHEMA)
    paths = refresh_star_schema(spark, song_files, log, out_root)
    return read_stored_fact(spark, paths["fact_songplays"])


SONG_FILES = "song_data/*/*/*/*.json"
LOG_FILES = "log_data/*/*/*.json"


def star_schema_from_files(spark: SparkSession, root: str, out_root: str) -> DataFrame:
    """Build the five documented tables from the raw files below ``root``; return the stored fact.

    Song files hold one JSON object each, log files one per line; anything
    else in them is skipped.
    """
    use_utc(spark)
    songs = quality.read_song_files(spark, root, SONG_FILES)
    log = quality.read_log_files(spark, root, LOG_FILES)
    paths = refresh_star_schema(spark, songs, log, out_root)
    return read_stored_fact(spark, paths["fact_songplays"])


# ---------------------------------------------------------------- run report


def stage_shapes(song_files: DataFrame, log: DataFrame) -> DataFrame:
    """Rows and columns of every stage of the song and log jobs, in one job."""
    songs = catalog.songs_table_as_coded(song_files)
    artists = catalog.artists_table_as_coded(song_files)
    plays = play_rows(log)
    users_before = plays.select(*USERS_COLUMNS)
    users = users_before.distinct()
    time = time_table_as_coded(plays)

    def shape(name: str, df: DataFrame, n_cols: int | None = None) -> DataFrame:
        cols = len(df.columns) if n_cols is None else n_cols
        return df.agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(name).alias("stage"), "n_rows", F.lit(cols).cast("int").alias("n_cols")
        )

    # The as-coded song-play count is a sum of products of per-name counts,
    # so it is computed without producing the pairs.
    per_name_plays = plays.groupBy("artist").agg(F.count(F.lit(1)).alias("n"))
    per_name_rows = (
        catalog.catalog_as_coded(songs, artists).groupBy("artist_name").agg(F.count(F.lit(1)).alias("m"))
    )
    pair_count = (
        per_name_plays.join(per_name_rows, F.col("artist") == F.col("artist_name"))
        .agg(F.coalesce(F.sum(F.col("n") * F.col("m")), F.lit(0)).cast("long").alias("n_rows"))
        .select(
            F.lit("songplays").alias("stage"),
            "n_rows",
            F.lit(len(SONGPLAYS_COLUMNS)).cast("int").alias("n_cols"),
        )
    )
    parts = [
        shape("song_files", song_files),
        shape("songs", songs),
        shape("artists", artists),
        shape("log_events", log),
        shape("plays", plays),
        shape("users_before_distinct", users_before),
        shape("users", users),
        shape("time", time),
        pair_count,
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def table_shape_report(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Rows and columns of each stage of the song and log jobs."""
    return stage_shapes(tables.song_meta(spark, lake_dir), tables.listen_events(spark, lake_dir))


TABLE_SHAPE_REPORT_SQL = f"""
WITH s AS ({catalog.SONGS_AS_CODED_SQL}), a AS ({catalog.ARTISTS_AS_CODED_SQL}),
p AS (SELECT * FROM listen_events WHERE page = 'NextSong'),
c AS (SELECT a.artist_name FROM s JOIN a USING (artist_id))
SELECT 'song_files' AS stage, count(*) AS n_rows, 11 AS n_cols FROM song_meta
UNION ALL SELECT 'songs', count(*), 5 FROM s
UNION ALL SELECT 'artists', count(*), 5 FROM a
UNION ALL SELECT 'log_events', count(*), 19 FROM listen_events
UNION ALL SELECT 'plays', count(*), 19 FROM p
UNION ALL SELECT 'users_before_distinct', count(*), 5 FROM p
UNION ALL SELECT 'users', count(*), 5
          FROM (SELECT DISTINCT userId, firstName, lastName, gender, level FROM p)
UNION ALL SELECT 'time', count(*), 7 FROM p
UNION ALL SELECT 'songplays', coalesce(sum(n * m), 0), 11
          FROM (SELECT artist, count(*) AS n FROM p GROUP BY 1) x
          JOIN (SELECT artist_name, count(*) AS m FROM c GROUP BY 1) y ON x.artist = y.artist_name
"""

# ---------------------------------------------------------------- other sinks


def store_users_twice(log: DataFrame, first: str, second: str) -> None:
    """Write the as-coded users table to two folders, computing it once."""
    write_everywhere(users_table_as_coded(log), [first, second])


def multi_destination_write(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Store the users table in two folders; return the rows of the first."""
    root = fresh_dir(spark, "users-copies")
    first, second = join_path(root, "a"), join_path(root, "b")
    store_users_twice(tables.listen_events(spark, lake_dir), first, second)
    return spark.read.parquet(first).select(*USERS_COLUMNS)


MULTI_DESTINATION_WRITE_SQL = USERS_AS_CODED_SQL

PLAY_EXPORT_COLUMNS = ["ts", "userId", "sessionId", "itemInSession", "level", "artist", "song", "length"]


def export_plays_json(log: DataFrame, folder: str) -> None:
    """Append this run's play rows to a JSON Lines folder (null fields omitted)."""
    append_json_lines(play_rows(log).select(*PLAY_EXPORT_COLUMNS), folder)


def read_play_export(spark: SparkSession, folder: str) -> DataFrame:
    fields = [LISTEN_EVENTS_SCHEMA[c] for c in PLAY_EXPORT_COLUMNS]
    return spark.read.schema(T.StructType(fields)).json(folder)


def plays_json_export(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Append the plays of one run to an empty JSON Lines folder; return its content."""
    folder = fresh_dir(spark, "plays-json")
    export_plays_json(tables.listen_events(spark, lake_dir), folder)
    return read_play_export(spark, folder)


PLAYS_JSON_EXPORT_SQL = """
SELECT ts, userId, sessionId, itemInSession, level, artist, song, length
FROM listen_events WHERE page = 'NextSong'
"""


def export_songs_snapshot(song_files: DataFrame, root: str, at: dt.datetime) -> str:
    """Write all song rows sorted by song_id (nulls first) as a new snapshot folder."""
    rows = song_files.select(*SONGS_COLUMNS).orderBy(F.col("song_id").asc_nulls_first())
    return write_snapshot(rows, root, "songs.parquet", at)


def songs_snapshot_export(
    spark: SparkSession, lake_dir: str, at: dt.datetime | None = None
) -> DataFrame:
    """Write a timestamped songs snapshot and return the rows written, in song_id order."""
    at = at or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    root = fresh_dir(spark, "snapshots")
    path = export_songs_snapshot(tables.song_meta(spark, lake_dir), root, at)
    return read_table_back(spark, path, SONGS_SCHEMA, SONGS_COLUMNS).orderBy(F.col("song_id").asc_nulls_first())


SONGS_SNAPSHOT_EXPORT_SQL = """
SELECT song_id, title, artist_id, year, duration FROM song_meta ORDER BY song_id NULLS FIRST
"""
