"""The songs table in few files, clustered by year and artist.

Folders by year and artist would make thousands of tiny files. Here the
number of files follows the number of songs. Songs are dealt to a few stripes
of years that hold about equally many, and each stripe is cut into ranges of artists,
so a file covers a small area of years and artists. A small table says which
years and artists each file holds, and a search opens only the files whose area it meets.

The borders only shape the files; what a file holds is measured after writing.
Songs without a year or artist are stored like others. A rerun replaces the table as a
whole, as a new version, while readers keep the old one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from songlake.plans import catalog
from songlake.schemas import SONGS_COLUMNS, SONGS_SCHEMA
from songlake.session import fresh_dir
from songlake.sources import tables
from songlake.sources.versions import VersionedTables

SONGS, AREAS = "songs", "song_areas"
SONGS_PER_FILE = 1_000_000
AREAS_SCHEMA = T.StructType(
    [
        T.StructField("area", T.IntegerType()),
        T.StructField("first_year", T.LongType()),
        T.StructField("last_year", T.LongType()),
        T.StructField("first_artist", T.StringType()),
        T.StructField("last_artist", T.StringType()),
    ]
)


def store_clustered(store: VersionedTables, songs: DataFrame, songs_per_file: int = SONGS_PER_FILE) -> int:
    """Write the songs, ``songs_per_file`` in each file or somewhat more or less; returns the new version."""
    n_files = max(-(-songs.count() // songs_per_file), 1)
    n_stripes = round(n_files**0.5)
    borders = songs.agg(F.percentile_approx("year", [i / n_stripes for i in range(1, n_stripes)] or [0.5])).first()[0] or []
    stripe = F.size(F.filter(F.lit(sorted(set(borders))), lambda border: border < F.coalesce("year", F.lit(-1))))
    # Spark samples the rows to cut each stripe into ranges of artists; the year parts the songs of a very busy artist.
    spread = songs.select(*SONGS_COLUMNS).repartitionByRange(n_files, stripe, "artist_id", "year", "song_id")
    folders = store.write(spread.withColumn("area", F.spark_partition_id()), SONGS, ["area"], spread=False)
    measured = store.read_folders(SONGS, T.StructType([*SONGS_SCHEMA.fields, AREAS_SCHEMA["area"]]), folders).groupBy("area").agg(
        F.min("year").alias("first_year"), F.max("year").alias("last_year"), F.min("artist_id").alias("first_artist"), F.max("artist_id").alias("last_artist")
    )
    return store.replace({SONGS: folders, AREAS: store.write(measured.coalesce(1), AREAS)})


def find_songs(store: VersionedTables, year: int | None = None, artist_id: str | None = None) -> DataFrame:
    """Songs of a year, of an artist, or of both; all songs without either. Opens only files that can hold some."""
    folders = store.folders()
    wanted, areas = F.lit(True), store.read_folders(AREAS, AREAS_SCHEMA, folders[AREAS])
    for column, value, first, last in (("year", year, "first_year", "last_year"), ("artist_id", artist_id, "first_artist", "last_artist")):
        if value is not None:
            wanted = wanted & (F.col(column) == value)
            areas = areas.where(F.lit(value).between(F.col(first), F.col(last)))
    chosen = folders[SONGS]
    if year is not None or artist_id is not None:
        met = {row["area"] for row in areas.select("area").collect()}
        chosen = [f for f in chosen if int(f.rsplit("=", 1)[1]) in met]
    return store.read_folders(SONGS, SONGS_SCHEMA, chosen).where(wanted).select(*SONGS_COLUMNS)


def songs_clustered_store(spark: SparkSession, lake_dir: str, root: str | None = None) -> DataFrame:
    """Store the songs clustered by year and artist, and read them back."""
    store = VersionedTables(spark, root or fresh_dir(spark, "clustered-songs"))
    store_clustered(store, catalog.songs_dimension(tables.song_meta(spark, lake_dir)))
    return find_songs(store)
