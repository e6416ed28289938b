"""Hand-sized inputs with known answers: duplicate rules, joins and calendar parts.

All rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from songlake.functions import calendar as cal
from songlake.operators.matching import song_lookup
from songlake.plans import catalog, star
from songlake.schemas import LISTEN_EVENTS_SCHEMA, SONG_META_SCHEMA

# (order, song_id, title, artist_id, artist_name, location, lat, lon, year, duration)
SONGS = [
    (1, "S1", "Alpha", "A1", "Ann", "Oslo", 59.9, 10.7, 2001, 100.5),
    (2, "S2", "Beta", "A1", "Ann", "Oslo", 59.9, 10.7, 0, 200.0),
    (3, "S3", "Gamma", "A2", "Bo", "", None, None, 1999, 300.0),
    (4, "S3", "Gamma", "A2", "Bo", "", None, None, 1999, 300.0),
    (5, "S3", "Gamma (live)", "A2", "Bo feat. Cy", "", None, None, 1999, 310.0),
    (6, "S4", None, "A3", "Di", "Rome", 41.9, 12.5, 2010, 150.0),
    (7, None, "Omega", None, "Ed", "", None, None, 2010, 160.0),
    (8, "S5", "Delta", "A4", "Ann", "Kyiv", 50.5, 30.5, 2015, 170.0),
]

# (order, page, ts, userId, level, sessionId, artist, song)
EVENTS = [
    (1, "NextSong", 1546214399999, "1", "free", 10, "Ann", "Alpha"),
    (2, "NextSong", 1546214400000, "1", "paid", 10, "Bo", "Gamma"),
    (3, "NextSong", 1546214400000, "2", "free", 20, "Ann", "Unknown"),
    (4, "NextSong", 1609459200000, "2", "free", 21, "ann", "Alpha"),
    (5, "NextSong", 1609459260000, "2", "free", 21, None, None),
    (6, "Home", 1609459320000, "3", "free", 30, None, None),
    (7, None, 1609459380000, "", "free", 40, None, None),
]


@pytest.fixture(scope="module")
def song_files(spark):
    rows = [
        (f"song_data/A/B/C/TR{o:03d}.json", 1, aid, lat, lon, loc, name, sid, title, dur, year)
        for o, sid, title, aid, name, loc, lat, lon, year, dur in SONGS
    ]
    return spark.createDataFrame(rows, SONG_META_SCHEMA)


@pytest.fixture(scope="module")
def log(spark):
    rows = [
        ("log_data/2018/12/2018-12-30-events.json", ts, artist, "Logged In", "F" + uid, "X", o,
         "L" + uid, 200.0, level, "Town", "PUT", page, 1.0e12, sid, song, 200, "agent/1", uid)
        for o, page, ts, uid, level, sid, artist, song in EVENTS
    ]
    return spark.createDataFrame(rows, LISTEN_EVENTS_SCHEMA)


def _ids(df, col):
    return sorted(r[col] for r in df.collect())


def test_songs_and_artists_both_ways(song_files):
    assert _ids(catalog.songs_table_as_coded(song_files), "song_id") == ["S1", "S2", "S3", "S3", "S5"]
    assert _ids(catalog.songs_dimension(song_files), "song_id") == ["S1", "S2", "S3", "S4", "S5"]
    assert _ids(catalog.artists_table_as_coded(song_files), "artist_id") == ["A1", "A1", "A2", "A2", "A3", "A4"]
    assert _ids(catalog.artists_dimension(song_files), "artist_id") == ["A1", "A2", "A3", "A4"]
    pairs = catalog.catalog_as_coded(
        catalog.songs_table_as_coded(song_files), catalog.artists_table_as_coded(song_files)
    )
    names = [r.artist_name for r in pairs.collect()]
    assert len(names) == 9 and names.count("Ann") == 5 and names.count("Bo") == 4


def test_users_time_and_plays_both_ways(song_files, log):
    users = star.users_table_as_coded(log).collect()
    assert sorted((u.userId, u.level) for u in users) == [("1", "free"), ("1", "paid"), ("2", "free")]
    dim = {u.user_id: u.level for u in star.users_dimension(log).collect()}
    assert dim == {"1": "paid", "2": "free"}
    assert star.time_table_as_coded(log).count() == 5
    assert star.time_dimension(log).count() == 4
    songs = catalog.songs_table_as_coded(song_files)
    artists = catalog.artists_table_as_coded(song_files)
    coded = star.songplays_as_coded(log, songs, artists)
    assert coded.count() == 14
    assert coded.select("songplay_id").distinct().count() == 14
    fact = star.fact_songplays(log, catalog.songs_dimension(song_files), catalog.artists_dimension(song_files))
    rows = fact.collect()
    assert len(rows) == 5
    assert sum(1 for r in rows if r.song_id is not None) == 2
    first = fact.where(F.col("user_id") == "1").orderBy("start_time").collect()
    assert [(r.song_id, r.artist_id) for r in first] == [("S1", "A1"), ("S3", "A2")]


def test_lookup_takes_lowest_song_id_among_namesakes(spark):
    # Two songs titled alike by two artists sharing a name.
    songs = spark.createDataFrame(
        [("S9", "Same", "A9", 0, 1.0), ("S7", "Same", "A8", 0, 1.0)],
        "song_id string, title string, artist_id string, year long, duration double",
    )
    artists = spark.createDataFrame(
        [("A9", "Nam", "", None, None), ("A8", "Nam", "", None, None)],
        "artist_id string, name string, location string, latitude double, longitude double",
    )
    (row,) = song_lookup(songs, artists).collect()
    assert (row.song_id, row.artist_id) == ("S7", "A8")


# Epoch milliseconds and their UTC timestamp and parts:
# hour, day, ISO week, month, calendar year, weekday (Monday 0).
GOLDEN = [
    (-1, dt.datetime(1969, 12, 31, 23, 59, 59, 999000), 23, 31, 1, 12, 1969, 2),
    (0, dt.datetime(1970, 1, 1), 0, 1, 1, 1, 1970, 3),
    (1541980800123, dt.datetime(2018, 11, 12, 0, 0, 0, 123000), 0, 12, 46, 11, 2018, 0),
    (1546214399999, dt.datetime(2018, 12, 30, 23, 59, 59, 999000), 23, 30, 52, 12, 2018, 6),
    (1546214400000, dt.datetime(2018, 12, 31), 0, 31, 1, 12, 2018, 0),
    (1582934400000, dt.datetime(2020, 2, 29), 0, 29, 9, 2, 2020, 5),
    (1609459200000, dt.datetime(2021, 1, 1), 0, 1, 53, 1, 2021, 4),
]


def test_calendar_golden_values(spark):
    df = spark.createDataFrame([(g[0],) for g in GOLDEN] + [(None,)], "ts long")
    got = df.select(
        "ts", cal.epoch_ms_to_timestamp("ts").alias("t"), *cal.calendar_parts("ts")
    ).collect()
    by_ts = {r.ts: tuple(r)[1:] for r in got}
    for g in GOLDEN:
        assert by_ts[g[0]] == g[1:]
    assert all(v is None for v in by_ts[None])


def test_display_formats(spark):
    df = spark.createDataFrame([(1541980800123,), (-1,)], "ts long")
    got = {r.ts: r for r in df.select(
        "ts", cal.format_date("ts").alias("d"), cal.format_month_first("ts").alias("s"),
        cal.format_as_seconds_date("ts").alias("x")).collect()}
    assert (got[1541980800123].d, got[1541980800123].s) == ("2018-11-12", "11-12-2018 00:00:00")
    assert got[-1].s == "12-31-1969 23:59:59"
    # The millisecond value read as seconds lands in the year 50833.
    assert got[1541980800123].x == "50833-06-05"
    assert got[-1].x == "1969-12-31"
