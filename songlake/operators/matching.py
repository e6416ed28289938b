"""Resolve logged plays to catalog songs.

The log names a play's song only by artist name and title. A play resolves to
the lowest ``song_id`` among catalog songs whose title equals the played song
and whose artist (by ``artist_id``) carries exactly the played artist name;
otherwise it stays unresolved.

The lookup has one row per (artist name, title), so joining it never
multiplies plays. It is catalog-sized, not log-sized: adaptive execution
broadcasts it when its measured size is under the broadcast threshold and
otherwise shuffles both sides on the two join keys. Callers that only count
should pre-aggregate plays by (artist, song) before the join so that the
shuffle moves counts instead of events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def song_lookup(dim_songs: DataFrame, dim_artists: DataFrame) -> DataFrame:
    """(artist_name, title) -> lowest matching (song_id, artist_id)."""
    pairs = dim_songs.select("song_id", "title", "artist_id").join(
        dim_artists.select("artist_id", F.col("name").alias("artist_name")), "artist_id"
    )
    pairs = pairs.where(F.col("artist_name").isNotNull() & F.col("title").isNotNull())
    best = pairs.groupBy("artist_name", "title").agg(
        F.min(F.struct("song_id", "artist_id")).alias("m")
    )
    return best.select(
        F.col("artist_name").alias("_lk_artist"),
        F.col("title").alias("_lk_title"),
        F.col("m.song_id").alias("song_id"),
        F.col("m.artist_id").alias("artist_id"),
    )


def resolve_songs(plays: DataFrame, lookup: DataFrame, artist="artist", song="song") -> DataFrame:
    """Plays with ``song_id`` and ``artist_id`` of their catalog song (or nulls)."""
    cond = (F.col(artist) == F.col("_lk_artist")) & (F.col(song) == F.col("_lk_title"))
    return plays.join(lookup, cond, "left").drop("_lk_artist", "_lk_title")


def known_artist_names(dim_artists: DataFrame) -> DataFrame:
    """Distinct non-null artist names of the catalog, as column ``_known_name``."""
    return (
        dim_artists.select(F.col("name").alias("_known_name"))
        .where(F.col("_known_name").isNotNull())
        .distinct()
    )


def join_per_key(rows: DataFrame, per_key: DataFrame, key: str, spread_by: list[str], parts: int = 32) -> DataFrame:
    """Inner join of many rows per key with one row per key, spread over ``parts`` tasks a key.

    The row of ``per_key`` is repeated for every part, so a key with a large
    share of all rows is not joined in one task. The rows of a part are those
    with the same hash of ``spread_by``.
    """
    part = F.pmod(F.xxhash64(*spread_by), F.lit(parts))
    repeated = per_key.withColumn("_part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long"))))
    return rows.withColumn("_part", part).join(repeated, [key, "_part"]).drop("_part")


def changed_matches(before: DataFrame, after: DataFrame) -> DataFrame:
    """Titles whose song differs between two lookups: ``_lk_artist``, ``_lk_title``, and the ids ``old`` and ``new``, null for no match."""
    names = ["_lk_artist", "_lk_title"]
    old = before.select(*names, F.struct("song_id", "artist_id").alias("old"))
    new = after.select(*names, F.struct("song_id", "artist_id").alias("new"))
    return old.join(new, names, "full").where(~F.col("old").eqNullSafe(F.col("new")))


def current_files(arrived: DataFrame, earlier: DataFrame) -> DataFrame:
    """All song files: those that arrived replace earlier ones of the same path."""
    return arrived.unionByName(earlier.join(arrived.select("file_path"), "file_path", "left_anti"))
