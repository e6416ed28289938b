"""Star-schema tables and the jobs that store them."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from songlake.plans import star as S
from songlake.schemas import FACT_COLUMNS, SONGPLAYS_COLUMNS
from tests.oracle import assert_matches_sql

CASES = [
    (S.users_as_coded, S.USERS_AS_CODED_SQL),
    (S.time_as_coded, S.TIME_AS_CODED_SQL),
    (S.dim_users, S.DIM_USERS_SQL),
    (S.dim_time, S.DIM_TIME_SQL),
    (S.monthly_level_report, S.MONTHLY_LEVEL_REPORT_SQL),
    (S.table_shape_report, S.TABLE_SHAPE_REPORT_SQL),
    (S.multi_destination_write, S.MULTI_DESTINATION_WRITE_SQL),
    (S.plays_json_export, S.PLAYS_JSON_EXPORT_SQL),
    (S.songs_snapshot_export, S.SONGS_SNAPSHOT_EXPORT_SQL),
    (S.song_tables_load, S.SONGS_STORED_SQL),
    (S.songs_partitioned_readback, S.SONGS_STORED_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_sql(spark, lake, query, sql):
    assert_matches_sql(query(spark, lake), lake, sql)


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_sql_on_odd_rows(spark, lake_odd, query, sql):
    assert_matches_sql(query(spark, lake_odd), lake_odd, sql)


def test_star_schema_refresh_writes_five_tables(spark, lake_odd, scratch):
    fact = S.star_schema_refresh(spark, lake_odd, out_root=scratch)
    assert fact.columns == FACT_COLUMNS
    for name in ["dim_songs", "dim_artists", "dim_users", "dim_time", "fact_songplays"]:
        assert os.path.isdir(os.path.join(scratch, name)), name
    assert fact.select("songplay_id").distinct().count() == fact.count()
    assert_matches_sql(fact.drop("songplay_id"), lake_odd, S.FACT_WITHOUT_ID_SQL)
    # A rerun replaces every table and gives the same rows apart from ids.
    first = sorted(map(tuple, fact.drop("songplay_id").collect()), key=repr)
    again = S.star_schema_refresh(spark, lake_odd, out_root=scratch)
    assert sorted(map(tuple, again.drop("songplay_id").collect()), key=repr) == first


def test_log_tables_load_keeps_name_only_join(spark, lake_small, scratch):
    plays = S.log_tables_load(spark, lake_small, out_root=scratch)
    assert plays.columns == SONGPLAYS_COLUMNS
    n = plays.count()
    assert plays.select("songplay_id").distinct().count() == n
    shapes = {r.stage: r.n_rows for r in S.table_shape_report(spark, lake_small).collect()}
    assert n == shapes["songplays"]
    # The fact went to its own folder; the time table is intact.
    for name in ["songs_table", "artists_table", "users_table", "time_table", "songplays_table"]:
        assert os.path.isdir(os.path.join(scratch, name)), name
    time = spark.read.parquet(os.path.join(scratch, "time_table"))
    assert "songplay_id" not in time.columns
    assert time.count() == shapes["time"]


def test_snapshot_refuses_existing_folder(spark, lake_small, scratch):
    at = dt.datetime(2019, 1, 2, 3, 4, 5, 6)
    sm = spark.read.parquet(f"{lake_small}/song_meta.parquet")
    path = S.export_songs_snapshot(sm, scratch, at)
    assert path.endswith("songs.parquet_2019-01-02-03-04-05-000006")
    with pytest.raises(Exception):
        S.export_songs_snapshot(sm, scratch, at)
    later = S.export_songs_snapshot(sm, scratch, at + dt.timedelta(microseconds=1))
    assert later != path
    assert spark.read.parquet(path).count() == sm.count()


def test_json_export_appends(spark, lake_small, scratch):
    log = spark.read.parquet(f"{lake_small}/listen_events.parquet")
    S.export_plays_json(log, scratch)
    S.export_plays_json(log, scratch)
    back = S.read_play_export(spark, scratch)
    plays = log.where(F.col("page") == "NextSong").select(*S.PLAY_EXPORT_COLUMNS)
    assert back.count() == 2 * plays.count()
    assert back.exceptAll(plays.unionAll(plays)).count() == 0
    text = spark.read.text(scratch).where(F.col("value").contains("null")).count()
    assert text == 0


def test_both_destinations_hold_identical_rows(spark, lake_small, scratch):
    log = spark.read.parquet(f"{lake_small}/listen_events.parquet")
    S.store_users_twice(log, f"{scratch}/a", f"{scratch}/b")
    a = spark.read.parquet(f"{scratch}/a")
    b = spark.read.parquet(f"{scratch}/b")
    assert a.count() == b.count() == S.users_table_as_coded(log).count() > 0
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    n = b.count()
    # A second run replaces both copies instead of adding to them.
    S.store_users_twice(log, f"{scratch}/a", f"{scratch}/b")
    assert spark.read.parquet(f"{scratch}/b").count() == n
