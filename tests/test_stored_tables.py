"""Stored tables under skew and odd keys, and the quarantines of raw lines."""

from __future__ import annotations

import glob
import os

from pyspark.sql import types as T

from songlake.plans import star
from songlake.schemas import LISTEN_EVENTS_SCHEMA, SONG_META_SCHEMA
from songlake.sources.folders import read_folders


def test_empty_artist_id_still_matches_plays(spark, scratch):
    def frame(schema, **values):
        return spark.createDataFrame([tuple(values.get(n) for n in schema.fieldNames())], schema)

    song = frame(SONG_META_SCHEMA, file_path="a", song_id="S1", artist_id="", title="T", artist_name="A", year=0)
    play = frame(LISTEN_EVENTS_SCHEMA, log_file="f", ts=1, page="NextSong", artist="A", song="T", userId="7")
    paths = star.refresh_star_schema(spark, song, play, scratch)
    assert [r.song_id for r in star.read_stored_fact(spark, paths["fact_songplays"]).collect()] == ["S1"]


def _folders(root: str) -> list[str]:
    return sorted(os.path.relpath(os.path.dirname(f), root) for f in glob.glob(f"{root}/*/*/*.parquet"))
