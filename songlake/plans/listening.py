"""Reports that resolve plays to catalog songs.

Plays are first counted per (artist, song) text pair -- plus whatever other
key the report groups by -- and only those counts are joined to the
catalog lookup (see ``operators.matching``). The join therefore moves
distinct pairs, not events, and its catalog side is bounded by the catalog,
not by the log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from songlake.functions import calendar as cal
from songlake.operators.events import DISTINCT_PLAYS_SQL, distinct_plays, user_or_null
from songlake.operators.matching import known_artist_names, resolve_songs, song_lookup
from songlake.plans.catalog import (
    DIM_ARTISTS_SQL,
    DIM_SONGS_SQL,
    SONG_LOOKUP_SQL,
    artists_dimension,
    songs_dimension,
)
from songlake.sources import tables


def _catalog(spark: SparkSession, lake_dir: str):
    sm = tables.song_meta(spark, lake_dir)
    return songs_dimension(sm), artists_dimension(sm)


def _with_rank(top: DataFrame, order) -> DataFrame:
    # ``top`` is already cut to the report size, so this window is bounded.
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))


# ---------------------------------------------------------------- top lists


def most_played_songs(log: DataFrame, dim_s: DataFrame, dim_a: DataFrame, n: int = 100) -> DataFrame:
    pairs = distinct_plays(log).groupBy("artist", "song").agg(F.count(F.lit(1)).alias("n"))
    resolved = resolve_songs(pairs, song_lookup(dim_s, dim_a)).where(F.col("song_id").isNotNull())
    per_song = resolved.groupBy("song_id").agg(F.sum("n").alias("plays"))
    order = [F.col("plays").desc(), F.col("song_id").asc()]
    top = _with_rank(per_song.orderBy(*order).limit(n), order)
    named = top.join(dim_s.select("song_id", "title", "artist_id"), "song_id").join(
        dim_a.select("artist_id", F.col("name").alias("artist_name")), "artist_id", "left"
    )
    return named.select("rank", "song_id", "title", "artist_name", "plays")


def top_songs_by_plays(spark: SparkSession, lake_dir: str) -> DataFrame:
    """The hundred most played catalog songs."""
    dim_s, dim_a = _catalog(spark, lake_dir)
    return most_played_songs(tables.listen_events(spark, lake_dir), dim_s, dim_a)


TOP_SONGS_BY_PLAYS_SQL = f"""
WITH p AS ({DISTINCT_PLAYS_SQL}), lk AS ({SONG_LOOKUP_SQL}),
m AS (SELECT lk.song_id, count(*) AS plays FROM p
      JOIN lk ON p.artist = lk.artist_name AND p.song = lk.title GROUP BY 1),
r AS (SELECT song_id, plays, row_number() OVER (ORDER BY plays DESC, song_id) AS rank FROM m)
SELECT CAST(r.rank AS INTEGER) AS rank, r.song_id, s.title, a.name AS artist_name, r.plays
FROM r JOIN ({DIM_SONGS_SQL}) s USING (song_id)
LEFT JOIN ({DIM_ARTISTS_SQL}) a ON a.artist_id = s.artist_id
WHERE r.rank <= 100
"""


def most_played_artists(log: DataFrame, song_meta: DataFrame, n: int = 100) -> DataFrame:
    p = distinct_plays(log).where(F.col("artist").isNotNull())
    per_artist = p.groupBy("artist").agg(
        F.count(F.lit(1)).alias("plays"),
        F.count_distinct(user_or_null()).alias("listeners"),
    )
    order = [F.col("plays").desc(), F.col("artist").asc()]
    top = _with_rank(per_artist.orderBy(*order).limit(n), order)
    # The top list is at most n rows: a semi-join against the catalog names
    # keeps only the names that matter before the final left join.
    names = song_meta.select(F.col("artist_name").alias("artist")).where(F.col("artist").isNotNull())
    known = names.join(F.broadcast(top.select("artist")), "artist", "left_semi").distinct()
    known = known.withColumn("in_catalog", F.lit(True))
    return top.join(known, "artist", "left").select(
        "rank",
        "artist",
        "plays",
        "listeners",
        F.coalesce(F.col("in_catalog"), F.lit(False)).alias("in_catalog"),
    )


def top_artists_by_plays(spark: SparkSession, lake_dir: str) -> DataFrame:
    """The hundred most played artist names as logged, and whether the catalog knows them."""
    return most_played_artists(
        tables.listen_events(spark, lake_dir), tables.song_meta(spark, lake_dir)
    )


TOP_ARTISTS_BY_PLAYS_SQL = f"""
WITH p AS ({DISTINCT_PLAYS_SQL}),
g AS (SELECT artist, count(*) AS plays,
             count(DISTINCT CASE WHEN userId <> '' THEN userId END) AS listeners
      FROM p WHERE artist IS NOT NULL GROUP BY 1),
r AS (SELECT *, row_number() OVER (ORDER BY plays DESC, artist) AS rank FROM g)
SELECT CAST(rank AS INTEGER) AS rank, artist, plays, listeners,
       artist IN (SELECT artist_name FROM song_meta WHERE artist_name IS NOT NULL) AS in_catalog
FROM r WHERE rank <= 100
"""

# ---------------------------------------------------------------- coverage


def match_rate_by_day(log: DataFrame, dim_s: DataFrame, dim_a: DataFrame) -> DataFrame:
    p = distinct_plays(log).where(F.col("ts").isNotNull())
    pairs = p.groupBy(cal.utc_date("ts").alias("day"), "artist", "song").agg(
        F.count(F.lit(1)).alias("n")
    )
    resolved = resolve_songs(pairs, song_lookup(dim_s, dim_a))
    known = known_artist_names(dim_a)
    flagged = resolved.join(known, F.col("artist") == F.col("_known_name"), "left")
    out = flagged.groupBy("day").agg(
        F.sum("n").alias("plays"),
        F.coalesce(F.sum(F.when(F.col("song_id").isNotNull(), F.col("n"))), F.lit(0)).alias("matched"),
        F.coalesce(F.sum(F.when(F.col("_known_name").isNotNull(), F.col("n"))), F.lit(0)).alias(
            "artist_known"
        ),
    )
    return out.select(
        "day",
        F.col("plays").cast("long").alias("plays"),
        F.col("matched").cast("long").alias("matched"),
        F.col("artist_known").cast("long").alias("artist_known"),
        (F.col("matched") / F.col("plays")).alias("match_rate"),
    )


def daily_match_rate(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Daily share of plays resolved to a catalog song."""
    dim_s, dim_a = _catalog(spark, lake_dir)
    return match_rate_by_day(tables.listen_events(spark, lake_dir), dim_s, dim_a)


DAILY_MATCH_RATE_SQL = f"""
WITH p AS ({DISTINCT_PLAYS_SQL}), lk AS ({SONG_LOOKUP_SQL}),
names AS (SELECT DISTINCT name FROM ({DIM_ARTISTS_SQL}) WHERE name IS NOT NULL),
m AS (SELECT CAST(epoch_ms(p.ts) AS DATE) AS day, lk.song_id,
             p.artist IN (SELECT name FROM names) AS known
      FROM p LEFT JOIN lk ON p.artist = lk.artist_name AND p.song = lk.title
      WHERE p.ts IS NOT NULL)
SELECT day, count(*) AS plays, count(song_id) AS matched,
       count(*) FILTER (WHERE known) AS artist_known, count(song_id)::DOUBLE / count(*) AS match_rate
FROM m GROUP BY 1
"""


def listening_by_release_year(log: DataFrame, dim_s: DataFrame, dim_a: DataFrame) -> DataFrame:
    p = distinct_plays(log)
    pairs = p.groupBy("artist", "song", "userId").agg(
        F.count(F.lit(1)).alias("n"), F.sum("length").alias("secs")
    )
    resolved = resolve_songs(pairs, song_lookup(dim_s, dim_a)).where(F.col("song_id").isNotNull())
    with_year = resolved.join(dim_s.select("song_id", "year"), "song_id")
    return with_year.groupBy("year").agg(
        F.sum("n").cast("long").alias("plays"),
        F.count_distinct("song_id").alias("distinct_songs"),
        F.count_distinct(user_or_null()).alias("listeners"),
        F.sum("secs").alias("listen_seconds"),
    )


def plays_by_release_year(spark: SparkSession, lake_dir: str) -> DataFrame:
    """How much listening goes to songs of each release year (0 = unknown)."""
    dim_s, dim_a = _catalog(spark, lake_dir)
    return listening_by_release_year(tables.listen_events(spark, lake_dir), dim_s, dim_a)


PLAYS_BY_RELEASE_YEAR_SQL = f"""
WITH p AS ({DISTINCT_PLAYS_SQL}), lk AS ({SONG_LOOKUP_SQL}),
m AS (SELECT lk.song_id, p.userId, p.length FROM p
      JOIN lk ON p.artist = lk.artist_name AND p.song = lk.title)
SELECT s.year, count(*) AS plays, count(DISTINCT m.song_id) AS distinct_songs,
       count(DISTINCT CASE WHEN m.userId <> '' THEN m.userId END) AS listeners,
       sum(m.length) AS listen_seconds
FROM m JOIN ({DIM_SONGS_SQL}) s USING (song_id) GROUP BY 1
"""


def unmatched_plays(log: DataFrame, dim_s: DataFrame, dim_a: DataFrame) -> DataFrame:
    pairs = distinct_plays(log).groupBy("artist", "song").agg(F.count(F.lit(1)).alias("n"))
    missed = resolve_songs(pairs, song_lookup(dim_s, dim_a)).where(F.col("song_id").isNull())
    exact = known_artist_names(dim_a)
    loose = (
        dim_a.select(F.lower(F.trim("name")).alias("_loose_name"))
        .where(F.col("_loose_name").isNotNull())
        .distinct()
    )
    flagged = missed.join(exact, F.col("artist") == F.col("_known_name"), "left").join(
        loose, F.lower(F.trim("artist")) == F.col("_loose_name"), "left"
    )
    reason = (
        F.when(F.col("artist").isNull(), "no_artist")
        .when(F.col("_known_name").isNull(), "unknown_artist")
        .otherwise("unknown_title")
    )
    return flagged.groupBy("artist", reason.alias("reason")).agg(
        F.sum("n").cast("long").alias("plays"),
        F.count_distinct("song").alias("distinct_songs"),
        F.max(F.col("_loose_name").isNotNull()).alias("near_match"),
    )


def unmatched_plays_report(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Logged artists and songs that fail to match the catalog, and why."""
    dim_s, dim_a = _catalog(spark, lake_dir)
    return unmatched_plays(tables.listen_events(spark, lake_dir), dim_s, dim_a)


UNMATCHED_PLAYS_REPORT_SQL = f"""
WITH p AS ({DISTINCT_PLAYS_SQL}), lk AS ({SONG_LOOKUP_SQL}), a AS ({DIM_ARTISTS_SQL}),
u AS (SELECT p.artist, p.song FROM p
      LEFT JOIN lk ON p.artist = lk.artist_name AND p.song = lk.title WHERE lk.song_id IS NULL)
SELECT artist,
       CASE WHEN artist IS NULL THEN 'no_artist'
            WHEN artist NOT IN (SELECT name FROM a WHERE name IS NOT NULL) THEN 'unknown_artist'
            ELSE 'unknown_title' END AS reason,
       count(*) AS plays, count(DISTINCT song) AS distinct_songs,
       coalesce(lower(trim(artist)) IN (SELECT lower(trim(name)) FROM a WHERE name IS NOT NULL),
                false) AS near_match
FROM u GROUP BY 1, 2
"""


def songs_never_played(log: DataFrame, dim_s: DataFrame, dim_a: DataFrame) -> DataFrame:
    pairs = distinct_plays(log).select("artist", "song").distinct()
    played = (
        resolve_songs(pairs, song_lookup(dim_s, dim_a))
        .where(F.col("song_id").isNotNull())
        .select("song_id")
    )
    unplayed = dim_s.join(played, "song_id", "left_anti")
    return unplayed.join(
        dim_a.select("artist_id", F.col("name").alias("artist_name")), "artist_id", "left"
    ).select("song_id", "title", "artist_id", "artist_name", "year", "duration")


def unplayed_songs(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Catalog songs that nobody played."""
    dim_s, dim_a = _catalog(spark, lake_dir)
    return songs_never_played(tables.listen_events(spark, lake_dir), dim_s, dim_a)


UNPLAYED_SONGS_SQL = f"""
WITH p AS ({DISTINCT_PLAYS_SQL}), lk AS ({SONG_LOOKUP_SQL}),
played AS (SELECT DISTINCT lk.song_id FROM p JOIN lk ON p.artist = lk.artist_name AND p.song = lk.title)
SELECT s.song_id, s.title, s.artist_id, a.name AS artist_name, s.year, s.duration
FROM ({DIM_SONGS_SQL}) s LEFT JOIN ({DIM_ARTISTS_SQL}) a ON a.artist_id = s.artist_id
WHERE s.song_id NOT IN (SELECT song_id FROM played)
"""

# ---------------------------------------------------------------- other spellings


def alias_matches(log: DataFrame, song_meta: DataFrame) -> DataFrame:
    """Unmatched (artist, song) pairs that some song file spells alike, case and outer blanks aside."""
    exact = song_lookup(songs_dimension(song_meta), artists_dimension(song_meta))
    pairs = distinct_plays(log).groupBy("artist", "song").agg(F.count(F.lit(1)).alias("plays"))
    missing = resolve_songs(pairs, exact).where(
        F.col("song_id").isNull() & F.col("artist").isNotNull() & F.col("song").isNotNull()
    )

    def plain(column: str):
        return F.trim(F.lower(column))

    files = song_meta.where(F.col("song_id").isNotNull())
    aliases = files.groupBy(plain("artist_name").alias("_artist"), plain("title").alias("_song")).agg(
        F.count_distinct("song_id").alias("candidates"), F.min("song_id").alias("song_id")
    )
    spelled = files.select(F.col("artist_name").alias("artist"), F.col("title").alias("song")).distinct()
    found = missing.select("artist", "song", "plays", plain("artist").alias("_artist"), plain("song").alias("_song"))
    return (
        found.join(aliases, ["_artist", "_song"])
        .join(spelled.withColumn("_same", F.lit(True)), ["artist", "song"], "left")
        .select("artist", "song", "plays", "candidates", "song_id", F.col("_same").isNotNull().alias("same_text"))
    )


def song_alias_matches(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Catalog songs for unmatched plays, through every spelling in the song files."""
    return alias_matches(tables.listen_events(spark, lake_dir), tables.song_meta(spark, lake_dir))


SONG_ALIAS_MATCHES_SQL = f"""
WITH p AS (SELECT artist, song, count(*) AS plays FROM ({DISTINCT_PLAYS_SQL})
           WHERE artist IS NOT NULL AND song IS NOT NULL GROUP BY 1, 2),
lk AS ({SONG_LOOKUP_SQL}),
u AS (SELECT * FROM p WHERE NOT EXISTS
      (SELECT 1 FROM lk WHERE lk.artist_name = p.artist AND lk.title = p.song))
SELECT u.artist, u.song, u.plays, count(DISTINCT s.song_id) AS candidates, min(s.song_id) AS song_id,
       bool_or(s.artist_name = u.artist AND s.title = u.song) AS same_text
FROM u JOIN song_meta s ON trim(lower(s.artist_name)) = trim(lower(u.artist))
  AND trim(lower(s.title)) = trim(lower(u.song)) AND s.song_id IS NOT NULL
GROUP BY u.artist, u.song, u.plays
"""
