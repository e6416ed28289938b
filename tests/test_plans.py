"""Physical plans: filters reach the scan, reports stay in the JVM, partitions prune."""

from __future__ import annotations

import contextlib
import io

import pytest

from songlake.plans import activity, catalog, listening, star


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize(
    "query",
    [
        activity.listening_by_weekday_hour_level,
        activity.daily_plays_and_users,
        listening.top_songs_by_plays,
        star.dim_time,
    ],
)
def test_play_filter_is_pushed_to_the_scan(spark, lake, query):
    text = _plan(query(spark, lake))
    assert "EqualTo(page,NextSong)" in text


@pytest.mark.parametrize(
    "query",
    [
        activity.listening_by_weekday_hour_level,
        activity.plays_per_user,
        activity.play_date_strings,
        catalog.songs_as_coded,
        listening.daily_match_rate,
        star.time_as_coded,
        star.dim_users,
    ],
)
def test_reports_run_without_python(spark, lake, query):
    text = _plan(query(spark, lake))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert marker not in text


def test_scan_reads_only_used_columns(spark, lake):
    text = _plan(catalog.namesake_artists(spark, lake))
    schemas = [line for line in text.splitlines() if line.startswith("ReadSchema")]
    assert schemas
    for line in schemas:
        assert "artist_latitude" not in line and "duration" not in line


def test_year_filter_prunes_fact_partitions(spark, lake_small, scratch):
    fact = star.star_schema_refresh(spark, lake_small, out_root=scratch)
    text = _plan(fact.where("year = 2018"))
    filters = [line for line in text.splitlines() if line.startswith("PartitionFilters")]
    assert filters and "year" in filters[0] and "2018" in filters[0]
