"""Estimates stay inside their error bands; models give well-formed, useful output."""

from __future__ import annotations

import numpy as np
import pytest

from songlake.operators.events import DISTINCT_PLAYS_SQL
from songlake.plans import estimates as E
from tests.oracle import duckdb_over


@pytest.mark.parametrize("which", ["lake", "lake_odd"])
def test_daily_listener_estimates_within_five_percent(spark, request, which):
    lake_dir = request.getfixturevalue(which)
    exact = dict(
        ((d, (u, n)) for d, u, n in duckdb_over(lake_dir).sql(f"""
        SELECT CAST(epoch_ms(ts) AS DATE), count(DISTINCT userId), count(*)
        FROM ({DISTINCT_PLAYS_SQL}) WHERE ts IS NOT NULL AND userId <> '' GROUP BY 1""").fetchall())
    )
    got = E.approx_daily_listeners(spark, lake_dir).collect()
    assert {r.day for r in got} == set(exact)
    for r in got:
        users, plays = exact[r.day]
        assert r.plays == plays
        assert abs(r.listeners_est - users) <= 0.05 * users


@pytest.mark.parametrize("which", ["lake", "lake_odd"])
def test_session_quantiles_within_rank_band(spark, request, which):
    lake_dir = request.getfixturevalue(which)
    rows = duckdb_over(lake_dir).sql(f"""
        SELECT level, count(*) AS n FROM ({DISTINCT_PLAYS_SQL})
        WHERE sessionId IS NOT NULL AND level IS NOT NULL GROUP BY sessionId, level""").fetchall()
    by_level = {}
    for level, n in rows:
        by_level.setdefault(level, []).append(n)
    got = {r.level: r for r in E.approx_session_length_quantiles(spark, lake_dir).collect()}
    assert set(got) == set(by_level)
    for level, ns in by_level.items():
        ns.sort()
        s = len(ns)
        assert got[level].sessions == s
        for q, v in [(0.5, got[level].p50), (0.9, got[level].p90), (0.99, got[level].p99)]:
            lo = sum(1 for x in ns if x < v)
            hi = sum(1 for x in ns if x <= v)
            target = q * s
            # Some rank held by the value v lies within 1% of s of the target rank.
            assert lo - 0.01 * s <= target <= hi + 0.01 * s


@pytest.mark.parametrize("which", ["lake", "lake_odd"])
def test_heavy_hitters_meet_thresholds(spark, request, which):
    lake_dir = request.getfixturevalue(which)
    counts = duckdb_over(lake_dir).sql(f"""
        SELECT artist, song, count(*) FROM ({DISTINCT_PLAYS_SQL})
        WHERE artist IS NOT NULL AND song IS NOT NULL GROUP BY 1, 2""").fetchall()
    total = sum(c for _, _, c in counts)
    exact = {(a, s): c for a, s, c in counts}
    got = {(r.artist, r.song): r.plays_est for r in E.approx_top_songs(spark, lake_dir).collect()}
    must = {k for k, c in exact.items() if c >= 0.001 * total}
    assert must <= set(got)
    for k, est in got.items():
        assert exact[k] >= 0.0005 * total
        assert abs(est - exact[k]) <= 0.0005 * total
