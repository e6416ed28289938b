"""Catalog tables and play-matching reports agree with their reference SQL."""

from __future__ import annotations

import pytest

from songlake.plans import catalog as C
from songlake.plans import listening as L
from tests.oracle import assert_matches_sql

CASES = [
    (C.dim_songs, C.DIM_SONGS_SQL),
    (C.dim_artists, C.DIM_ARTISTS_SQL),
    (C.first_title_per_song, C.FIRST_TITLE_PER_SONG_SQL),
    (C.song_rows_with_first_title, C.SONG_ROWS_WITH_FIRST_TITLE_SQL),
    (C.songs_as_coded, C.SONGS_AS_CODED_SQL),
    (C.artists_as_coded, C.ARTISTS_AS_CODED_SQL),
    (C.song_artist_catalog, C.SONG_ARTIST_CATALOG_SQL),
    (C.songs_sorted, C.SONGS_SORTED_SQL),
    (C.first_songs_by_id, C.FIRST_SONGS_BY_ID_SQL),
    (C.artist_catalog_stats, C.ARTIST_CATALOG_STATS_SQL),
    (C.namesake_artists, C.NAMESAKE_ARTISTS_SQL),
    (C.song_conflicts_report, C.SONG_CONFLICTS_REPORT_SQL),
    (L.top_songs_by_plays, L.TOP_SONGS_BY_PLAYS_SQL),
    (L.top_artists_by_plays, L.TOP_ARTISTS_BY_PLAYS_SQL),
    (L.daily_match_rate, L.DAILY_MATCH_RATE_SQL),
    (L.plays_by_release_year, L.PLAYS_BY_RELEASE_YEAR_SQL),
    (L.unmatched_plays_report, L.UNMATCHED_PLAYS_REPORT_SQL),
    (L.unplayed_songs, L.UNPLAYED_SONGS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_sql(spark, lake, query, sql):
    assert_matches_sql(query(spark, lake), lake, sql)


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_sql_on_odd_rows(spark, lake_odd, query, sql):
    assert_matches_sql(query(spark, lake_odd), lake_odd, sql)


def test_sorted_listings_keep_order(spark, lake):
    rows = C.songs_sorted(spark, lake).collect()
    keys = [r.song_id for r in rows]
    assert keys == sorted(keys, key=lambda k: (k is not None, k or ""))
    assert_matches_sql(C.first_songs_by_id(spark, lake).orderBy("pos"), lake,
                       C.FIRST_SONGS_BY_ID_SQL, ordered=True)


def test_dimensions_have_unique_keys(spark, lake_odd):
    for q, key in [(C.dim_songs, "song_id"), (C.dim_artists, "artist_id")]:
        df = q(spark, lake_odd)
        assert df.count() == df.select(key).distinct().count()
        assert df.where(df[key].isNull()).count() == 0
