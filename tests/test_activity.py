"""Activity reports agree with their DuckDB reference SQL on the stored tables."""

from __future__ import annotations

import pytest

from songlake.plans import activity as A
from tests.oracle import assert_matches_sql

CASES = [
    (A.listening_by_weekday_hour_level, A.LISTENING_BY_WEEKDAY_HOUR_LEVEL_SQL),
    (A.daily_plays_and_users, A.DAILY_PLAYS_AND_USERS_SQL),
    (A.plays_per_user, A.PLAYS_PER_USER_SQL),
    (A.session_summary, A.SESSION_SUMMARY_SQL),
    (A.session_length_by_level, A.SESSION_LENGTH_BY_LEVEL_SQL),
    (A.page_auth_counts, A.PAGE_AUTH_COUNTS_SQL),
    (A.plays_by_location_month, A.PLAYS_BY_LOCATION_MONTH_SQL),
    (A.churned_users, A.CHURNED_USERS_SQL),
    (A.paid_conversions, A.PAID_CONVERSIONS_SQL),
    (A.new_listeners_per_day, A.NEW_LISTENERS_PER_DAY_SQL),
    (A.hourly_play_series, A.HOURLY_PLAY_SERIES_SQL),
    (A.weekly_retention_cohorts, A.WEEKLY_RETENTION_COHORTS_SQL),
    (A.song_plays, A.SONG_PLAYS_SQL),
    (A.play_calendar_parts, A.PLAY_CALENDAR_PARTS_SQL),
    (A.play_date_strings, A.PLAY_DATE_STRINGS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_report_matches_sql(spark, lake, query, sql):
    assert_matches_sql(query(spark, lake), lake, sql)


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_report_matches_sql_on_odd_rows(spark, lake_odd, query, sql):
    assert_matches_sql(query(spark, lake_odd), lake_odd, sql)


def test_listening_parts_in_range(spark, lake):
    rows = A.listening_by_weekday_hour_level(spark, lake).collect()
    assert rows
    assert all(0 <= r.weekday <= 6 and 0 <= r.hour <= 23 for r in rows)
    assert all(r.listeners <= r.plays for r in rows)
