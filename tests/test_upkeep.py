"""Checks and erasure on a stored star schema, churn snapshots and song aliases."""

from __future__ import annotations

import pytest

from songlake.plans import listening, snapshots, star, upkeep
from tests.oracle import assert_matches_sql


@pytest.mark.parametrize("folder", ["lake", "lake_odd"])
def test_churn_snapshots(spark, request, folder):
    lake = request.getfixturevalue(folder)
    assert_matches_sql(snapshots.churn_snapshots(spark, lake), lake, snapshots.CHURN_SNAPSHOTS_SQL)


@pytest.mark.parametrize("folder", ["lake", "lake_odd"])
def test_song_alias_matches(spark, request, folder):
    lake = request.getfixturevalue(folder)
    assert_matches_sql(listening.song_alias_matches(spark, lake), lake, listening.SONG_ALIAS_MATCHES_SQL)


def failures(checks):
    return {(r.table_name, r.column_name, r.kind): r.n_failed for r in checks.collect() if r.n_failed}


def test_checks_report_damage(spark, lake_small, scratch):
    star.star_schema_refresh(spark, lake_small, out_root=scratch)
    checks = upkeep.check_star_schema(spark, scratch)
    assert checks.count() == 10
    assert not [k for k in failures(checks) if k[2] == "key"]
    stored = upkeep.stored_tables(spark, scratch)
    gone = stored["users"].orderBy("user_id").first().user_id
    stored["users"] = stored["users"].where(f"user_id <> '{gone}'")
    stored["artists"] = stored["artists"].unionByName(stored["artists"].orderBy("artist_id").limit(1))
    found = failures(upkeep.check_tables(stored))
    plays = stored["songplays"].where(f"user_id = '{gone}'").count()
    before = failures(checks).get(("songplays", "user_id", "reference"), 0)
    assert found["songplays", "user_id", "reference"] == before + plays
    assert found["artists", "artist_id", "key"] == 2
