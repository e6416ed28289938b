"""Song catalog tables and reports built from the song metadata files.

Two families of tables come out of ``song_meta`` (one row per song file):

* Compatibility rules (``*_as_coded``): keep every record carrying its key's first
  title or name (``songs_as_coded``, ``artists_as_coded``). Exact copies stay,
  so a song or artist can appear several times.
* As documented: keyed dimensions with exactly one row per ``song_id`` or
  ``artist_id``, taken from the record with the smallest file path
  (``dim_songs``, ``dim_artists``).

"First" is always by ``file_path``, which is unique per record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from songlake.operators import dedup
from songlake.schemas import ARTISTS_COLUMNS, SONGS_COLUMNS
from songlake.sources import tables

ORDER = "file_path"

# ---------------------------------------------------------------- keyed dimensions


def songs_dimension(song_meta: DataFrame) -> DataFrame:
    return dedup.one_row_per_key(song_meta.select(ORDER, *SONGS_COLUMNS), "song_id", ORDER).select(
        *SONGS_COLUMNS
    )


def artists_dimension(song_meta: DataFrame) -> DataFrame:
    first = dedup.one_row_per_key(song_meta.select(ORDER, *ARTISTS_COLUMNS), "artist_id", ORDER)
    return first.select(
        "artist_id",
        F.col("artist_name").alias("name"),
        F.col("artist_location").alias("location"),
        F.col("artist_latitude").alias("latitude"),
        F.col("artist_longitude").alias("longitude"),
    )


def dim_songs(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Songs dimension: one row per song_id, from its first file."""
    return songs_dimension(tables.song_meta(spark, lake_dir))


def dim_artists(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Artists dimension: one row per artist_id, from its first file."""
    return artists_dimension(tables.song_meta(spark, lake_dir))


DIM_SONGS_SQL = """
SELECT song_id, title, artist_id, year, duration FROM song_meta WHERE song_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY song_id ORDER BY file_path) = 1
"""

DIM_ARTISTS_SQL = """
SELECT artist_id, artist_name AS name, artist_location AS location,
       artist_latitude AS latitude, artist_longitude AS longitude
FROM song_meta WHERE artist_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY artist_id ORDER BY file_path) = 1
"""

# (artist name, title) -> lowest song_id and its artist_id, over the dimensions.
SONG_LOOKUP_SQL = f"""
SELECT a.name AS artist_name, s.title, min(s.song_id) AS song_id,
       first(s.artist_id ORDER BY s.song_id) AS artist_id
FROM ({DIM_SONGS_SQL}) s JOIN ({DIM_ARTISTS_SQL}) a USING (artist_id)
WHERE a.name IS NOT NULL AND s.title IS NOT NULL
GROUP BY 1, 2
"""

# ---------------------------------------------------------------- the first-variant rule


def first_title_per_song(spark: SparkSession, lake_dir: str) -> DataFrame:
    """One title per song_id (null song_id is a group): its first record's title."""
    sm = tables.song_meta(spark, lake_dir)
    return (
        sm.groupBy("song_id")
        .agg(
            F.min(F.struct(ORDER, "title")).alias("f"),
            F.count(F.lit(1)).alias("n_records"),
        )
        .select("song_id", F.col("f.title").alias("title"), "n_records")
    )


FIRST_TITLE_PER_SONG_SQL = """
SELECT song_id, first(title ORDER BY file_path) AS title, count(*) AS n_records
FROM song_meta GROUP BY song_id
"""


def song_rows_with_first_title(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Every record with a song_id, beside its song's first title."""
    sm = tables.song_meta(spark, lake_dir).select(ORDER, "song_id", "title")
    tagged = dedup.attach_first(sm, "song_id", "title", ORDER, "first_title")
    return tagged.select(
        ORDER,
        "song_id",
        "title",
        "first_title",
        (F.col("title") == F.col("first_title")).alias("same_title"),
    )


SONG_ROWS_WITH_FIRST_TITLE_SQL = """
WITH t AS (
  SELECT file_path, song_id, title,
         first_value(title) OVER (PARTITION BY song_id ORDER BY file_path
             ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS first_title
  FROM song_meta WHERE song_id IS NOT NULL)
SELECT file_path, song_id, title, first_title, title = first_title AS same_title FROM t
"""


def songs_table_as_coded(song_meta: DataFrame) -> DataFrame:
    kept = dedup.keep_first_variant(song_meta.select(ORDER, *SONGS_COLUMNS), "song_id", "title", ORDER)
    return kept.select(*SONGS_COLUMNS)


def artists_table_as_coded(song_meta: DataFrame) -> DataFrame:
    kept = dedup.keep_first_variant(
        song_meta.select(ORDER, *ARTISTS_COLUMNS), "artist_id", "artist_name", ORDER
    )
    return kept.select(*ARTISTS_COLUMNS)


def songs_as_coded(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Every song record carrying its song's first title (copies stay)."""
    return songs_table_as_coded(tables.song_meta(spark, lake_dir))


def artists_as_coded(spark: SparkSession, lake_dir: str) -> DataFrame:
    """One row per song record carrying its artist's first name."""
    return artists_table_as_coded(tables.song_meta(spark, lake_dir))


SONGS_AS_CODED_SQL = """
WITH t AS (
  SELECT *, first_value(title) OVER (PARTITION BY song_id ORDER BY file_path
             ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS f
  FROM song_meta WHERE song_id IS NOT NULL)
SELECT song_id, title, artist_id, year, duration FROM t WHERE title = f
"""

ARTISTS_AS_CODED_SQL = """
WITH t AS (
  SELECT *, first_value(artist_name) OVER (PARTITION BY artist_id ORDER BY file_path
             ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS f
  FROM song_meta WHERE artist_id IS NOT NULL)
SELECT artist_id, artist_name, artist_location, artist_latitude, artist_longitude
FROM t WHERE artist_name = f
"""


def catalog_as_coded(songs: DataFrame, artists: DataFrame) -> DataFrame:
    """Pair as-coded songs and artists rows on artist_id (n x m per artist)."""
    return songs.join(artists, "artist_id").select("artist_id", "song_id", "title", "artist_name")


def song_artist_catalog(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Each as-coded song beside the name of every as-coded row of its artist."""
    sm = tables.song_meta(spark, lake_dir)
    return catalog_as_coded(songs_table_as_coded(sm), artists_table_as_coded(sm))


SONG_ARTIST_CATALOG_SQL = f"""
SELECT s.artist_id, s.song_id, s.title, a.artist_name
FROM ({SONGS_AS_CODED_SQL}) s JOIN ({ARTISTS_AS_CODED_SQL}) a USING (artist_id)
"""

# ---------------------------------------------------------------- listings


def songs_sorted(spark: SparkSession, lake_dir: str) -> DataFrame:
    """All song records through SQL over a named view, sorted by song_id (nulls first)."""
    tables.song_meta(spark, lake_dir).createOrReplaceTempView("song_files")
    return spark.sql(
        "SELECT song_id, title, artist_id, year, duration FROM song_files "
        "ORDER BY song_id ASC NULLS FIRST"
    )


SONGS_SORTED_SQL = """
SELECT song_id, title, artist_id, year, duration FROM song_meta ORDER BY song_id ASC NULLS FIRST
"""


def first_songs_by_id(spark: SparkSession, lake_dir: str, n: int = 20) -> DataFrame:
    """The first ``n`` song records in song_id order (a top-k, not a full sort)."""
    sm = tables.song_meta(spark, lake_dir)
    order = [F.col("song_id").asc_nulls_first(), F.col(ORDER).asc()]
    top = sm.select(ORDER, "song_id", "title", "artist_id", "year", "duration").orderBy(*order).limit(n)
    # The window runs over at most n rows.
    pos = F.row_number().over(Window.orderBy(*order))
    return top.select(
        pos.alias("pos"), ORDER, "song_id", "title", "artist_id", "year", "duration"
    )


FIRST_SONGS_BY_ID_SQL = """
SELECT CAST(row_number() OVER (ORDER BY song_id ASC NULLS FIRST, file_path) AS INTEGER) AS pos,
       file_path, song_id, title, artist_id, year, duration
FROM song_meta ORDER BY pos LIMIT 20
"""

# ---------------------------------------------------------------- catalog reports


def artist_stats(dim_s: DataFrame, dim_a: DataFrame) -> DataFrame:
    per_artist = dim_s.groupBy("artist_id").agg(
        F.count(F.lit(1)).alias("songs"),
        F.sum("duration").alias("total_duration"),
        F.min(F.when(F.col("year") != 0, F.col("year"))).alias("first_year"),
        F.max(F.when(F.col("year") != 0, F.col("year"))).alias("last_year"),
    )
    return dim_a.join(per_artist, "artist_id", "left").select(
        "artist_id",
        "name",
        F.coalesce(F.col("songs"), F.lit(0)).alias("songs"),
        F.coalesce(F.col("total_duration"), F.lit(0.0)).alias("total_duration"),
        "first_year",
        "last_year",
    )


def artist_catalog_stats(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Per-artist catalog summary: songs, total duration, release-year range."""
    sm = tables.song_meta(spark, lake_dir)
    return artist_stats(songs_dimension(sm), artists_dimension(sm))


ARTIST_CATALOG_STATS_SQL = f"""
SELECT a.artist_id, a.name, count(s.song_id) AS songs,
       coalesce(sum(s.duration), 0.0) AS total_duration,
       min(s.year) FILTER (WHERE s.year <> 0) AS first_year,
       max(s.year) FILTER (WHERE s.year <> 0) AS last_year
FROM ({DIM_ARTISTS_SQL}) a LEFT JOIN ({DIM_SONGS_SQL}) s USING (artist_id)
GROUP BY a.artist_id, a.name
"""


def shared_artist_names(song_meta: DataFrame) -> DataFrame:
    rows = song_meta.where(F.col("artist_id").isNotNull() & F.col("artist_name").isNotNull())
    out = rows.groupBy("artist_name").agg(
        F.count_distinct("artist_id").alias("n_ids"),
        F.sort_array(F.collect_set("artist_id")).alias("artist_ids"),
        F.count_distinct("song_id").alias("n_songs"),
    )
    return out.where(F.col("n_ids") >= 2)


def namesake_artists(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Artist names carried by several artist ids (ambiguous for name matching)."""
    return shared_artist_names(tables.song_meta(spark, lake_dir))


NAMESAKE_ARTISTS_SQL = """
SELECT artist_name, count(DISTINCT artist_id) AS n_ids,
       list_sort(list(DISTINCT artist_id)) AS artist_ids, count(DISTINCT song_id) AS n_songs
FROM song_meta WHERE artist_id IS NOT NULL AND artist_name IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT artist_id) >= 2
"""


def conflicting_songs(song_meta: DataFrame) -> DataFrame:
    rows = song_meta.where(F.col("song_id").isNotNull())
    variant = F.struct("title", "artist_id", "artist_name", "year", "duration")
    out = rows.groupBy("song_id").agg(
        F.count(F.lit(1)).alias("n_files"),
        F.count_distinct(variant).alias("n_variants"),
        F.sort_array(F.collect_set("title")).alias("titles"),
    )
    return out.where(F.col("n_files") > 1).select(
        "song_id",
        "n_files",
        "n_variants",
        (F.col("n_files") - F.col("n_variants")).alias("exact_copies"),
        "titles",
        (F.col("n_variants") > 1).alias("conflicting"),
    )


def song_conflicts_report(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Song ids whose files disagree, with their variants and titles."""
    return conflicting_songs(tables.song_meta(spark, lake_dir))


SONG_CONFLICTS_REPORT_SQL = """
WITH g AS (
  SELECT song_id, count(*) AS n_files,
         count(DISTINCT row(title, artist_id, artist_name, year, duration)) AS n_variants,
         coalesce(list_sort(list(DISTINCT title) FILTER (WHERE title IS NOT NULL)), []) AS titles
  FROM song_meta WHERE song_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
SELECT song_id, n_files, n_variants, n_files - n_variants AS exact_copies, titles,
       n_variants > 1 AS conflicting
FROM g
"""
