"""Catalog cleanup: songs that differ only in spelling, and what catalog updates do to the matches of plays."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from songlake.functions import calendar as cal
from songlake.operators.events import distinct_plays
from songlake.operators.matching import changed_matches, current_files, song_lookup
from songlake.operators.near_texts import near_pairs
from songlake.plans import catalog
from songlake.schemas import SONG_META_SCHEMA
from songlake.session import use_utc
from songlake.sources import tables


def current_catalog(spark: SparkSession, lake_dir: str) -> DataFrame:
    """The song files after all updates."""
    earlier, updates = (tables.read_table(spark, lake_dir, name, SONG_META_SCHEMA) for name in ("song_meta", "song_updates"))
    return current_files(updates, earlier)


def near_duplicates(songs: DataFrame, artists: DataFrame) -> DataFrame:
    """Pairs of songs whose titles and whose artists' names are near, except those spelt exactly alike.

    Near names are found first. Titles are then compared only within pairs of near names, so a frequent
    title is not compared between all artists who have it.
    """
    named = songs.join(artists.select("artist_id", "name"), "artist_id").where("title IS NOT NULL AND name IS NOT NULL")
    # Blanks (U+0020) at either end and case don't matter.
    named = named.select("song_id", "title", "name", F.trim(F.lower("title")).alias("t"), F.trim(F.lower("name")).alias("n"))
    texts = named.select(F.col("n").alias("name"), F.col("t").alias("text")).distinct()
    names = texts.select(F.col("name").alias("text")).distinct()
    pairs = near_pairs(names, names).select(F.col("text").alias("a"), F.col("other").alias("b"), F.col("edits").alias("artist_edits"))
    # Either artist can have the shorter title.
    pairs = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b"), "artist_edits")).distinct()
    group = ["a", "b", "artist_edits"]
    some = texts.join(pairs, texts["name"] == pairs["a"]).select(*group, "text")
    others = texts.join(pairs, texts["name"] == pairs["b"]).select(*group, "text")
    titles = near_pairs(some, others, group).withColumnRenamed("edits", "title_edits")

    def side(letter: str, text: str) -> DataFrame:
        name = {"song_id": f"song_id_{letter}", "title": f"title_{letter}", "name": f"artist_name_{letter}", "t": text, "n": letter}
        return named.withColumnsRenamed(name)

    found = titles.join(side("a", "text"), ["a", "text"]).join(side("b", "other"), ["b", "other"])
    other_text = (F.col("title_a") != F.col("title_b")) | (F.col("artist_name_a") != F.col("artist_name_b"))
    columns = ["song_id", "title", "artist_name"]
    ordered = F.col("song_id_a") < F.col("song_id_b")
    sides = [
        F.when(ordered, F.col(f"{c}_{x}")).otherwise(F.col(f"{c}_{y}")).alias(f"{c}_{x}") for c in columns for x, y in (("a", "b"), ("b", "a"))
    ]
    different = found.where((F.col("song_id_a") != F.col("song_id_b")) & other_text)
    return different.select(*sides, F.col("title_edits").cast("int"), F.col("artist_edits").cast("int")).distinct()


def near_duplicate_songs(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Pairs of catalog songs whose title and artist differ only in spelling."""
    song_files = current_catalog(spark, lake_dir)
    return near_duplicates(catalog.songs_dimension(song_files), catalog.artists_dimension(song_files))


def corrected_plays(log: DataFrame, before: DataFrame, after: DataFrame) -> DataFrame:
    """Plays whose song or artist differs between two states of the song files.

    The two lookups are compared, not the plays: only plays of titles that changed are read on.
    """

    def lookup(song_files: DataFrame) -> DataFrame:
        return song_lookup(catalog.songs_dimension(song_files), catalog.artists_dimension(song_files))

    changed = changed_matches(lookup(before), lookup(after))
    same = (F.col("artist") == F.col("_lk_artist")) & (F.col("song") == F.col("_lk_title"))
    return distinct_plays(log).join(changed, same).select(
        cal.epoch_ms_to_timestamp("ts").alias("start_time"), F.col("userId").alias("user_id"), F.col("sessionId").alias("session_id"), "artist", "song",
        *[F.col(f"{state}.{c}").alias(f"{state}_{c}") for state in ("old", "new") for c in ("song_id", "artist_id")],
    )


def play_corrections(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Plays whose song match changes with the song updates."""
    use_utc(spark)
    before = tables.read_table(spark, lake_dir, "song_meta", SONG_META_SCHEMA)
    return corrected_plays(tables.listen_events(spark, lake_dir), before, current_catalog(spark, lake_dir))


_NEW_LOOKUP_SQL = catalog.SONG_LOOKUP_SQL.replace("song_meta", "current_meta")

PLAY_CORRECTIONS_SQL = f"""
WITH current_meta AS (
    SELECT * FROM song_updates UNION ALL BY NAME
    SELECT * FROM song_meta WHERE file_path NOT IN (SELECT file_path FROM song_updates)),
p AS (SELECT DISTINCT * EXCLUDE (log_file) FROM listen_events WHERE page = 'NextSong'),
o AS ({catalog.SONG_LOOKUP_SQL}), n AS ({_NEW_LOOKUP_SQL})
SELECT epoch_ms(p.ts) AS start_time, p.userId AS user_id, p.sessionId AS session_id, p.artist, p.song,
       o.song_id AS old_song_id, o.artist_id AS old_artist_id, n.song_id AS new_song_id, n.artist_id AS new_artist_id
FROM p LEFT JOIN o ON p.artist = o.artist_name AND p.song = o.title
LEFT JOIN n ON p.artist = n.artist_name AND p.song = n.title
WHERE o.song_id IS DISTINCT FROM n.song_id OR o.artist_id IS DISTINCT FROM n.artist_id
"""
