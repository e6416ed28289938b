"""Ordered scans, level periods, artist flow ranking and shared audiences."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from songlake.operators.ordered import sequence_numbers
from songlake.operators.ranking import page_rank
from songlake.plans import journeys as JR
from tests.oracle import assert_matches_sql, duckdb_over


def test_sequence_numbers_equal_a_plain_window(spark):
    rng = np.random.default_rng(7)
    rows = [(int(k), int(t), int(i)) for k, t, i in zip(
        rng.integers(0, 4, 3000), rng.integers(0, 10_000, 3000), rng.permutation(3000))]
    rows[:1000] = [(0, t, i) for _, t, i in rows[:1000]]  # one hot key
    df = spark.createDataFrame(rows, "k long, t long, i long")
    got = sequence_numbers(df, ["k"], ["t", "i"], F.floor(F.col("t") / 500))
    want = df.withColumn("pos", F.row_number().over(Window.partitionBy("k").orderBy("t", "i")))
    assert got.exceptAll(want.select(*got.columns)).count() == 0
    assert got.count() == df.count()


@pytest.mark.parametrize("which", ["lake", "lake_odd"])
def test_level_history_matches_sql(spark, request, which):
    lake_dir = request.getfixturevalue(which)
    assert_matches_sql(JR.level_history(spark, lake_dir), lake_dir, JR.LEVEL_HISTORY_SQL)


@pytest.mark.parametrize("which", ["lake", "lake_odd"])
def test_artist_pairs_match_sql(spark, request, which):
    lake_dir = request.getfixturevalue(which)
    assert_matches_sql(JR.artist_pair_listeners(spark, lake_dir), lake_dir, JR.ARTIST_PAIR_LISTENERS_SQL)


@pytest.mark.parametrize("which", ["lake", "lake_odd"])
def test_artist_transitions_match_sql(spark, request, which):
    lake_dir = request.getfixturevalue(which)
    log = spark.read.parquet(f"{lake_dir}/listen_events.parquet")
    assert_matches_sql(JR.artist_transitions(log), lake_dir, JR.ARTIST_TRANSITIONS_SQL)


def _exact_rank(edges, damping=0.85):
    nodes = sorted({s for s, _, _ in edges} | {d for _, d, _ in edges})
    idx = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for s, d, x in edges:
        w[idx[s], idx[d]] += x
    out = w.sum(axis=1)
    p = np.zeros((n, n))
    for i in range(n):
        p[i] = w[i] / out[i] if out[i] > 0 else 1.0 / n
    # r = (1-d)/n + d * P^T r  ->  (I - d P^T) r = (1-d)/n
    r = np.linalg.solve(np.eye(n) - damping * p.T, np.full(n, (1 - damping) / n))
    return {nodes[i]: r[i] for i in range(n)}, {nodes[i]: int(out[i]) for i in range(n)}


@pytest.mark.parametrize("nodes_per_relay", [2, 100])
def test_page_rank_matches_exact_solution_on_built_graph(spark, nodes_per_relay):
    edges = [("a", "b", 3), ("b", "c", 1), ("c", "a", 2), ("a", "c", 1), ("d", "a", 5), ("c", "e", 1)]
    df = spark.createDataFrame(edges, "src string, dst string, weight long")
    got = {r.node: (r.rank, r.out_weight) for r in page_rank(spark, df, nodes_per_relay=nodes_per_relay).collect()}
    want, outs = _exact_rank(edges)
    assert set(got) == set(want)
    for k in want:
        assert abs(got[k][0] - want[k]) <= 1e-6 * want[k]
        assert got[k][1] == outs[k]
    assert abs(sum(v for v, _ in got.values()) - 1.0) < 1e-9


def test_artist_transition_rank_matches_exact_solution(spark, lake):
    con = duckdb_over(lake)
    edges = con.sql(JR.ARTIST_TRANSITIONS_SQL).fetchall()
    want, outs = _exact_rank(edges)
    got = JR.artist_transition_rank(spark, lake).collect()
    assert len(got) == len(want)
    for r in got:
        assert abs(r.rank - want[r.artist]) <= 1e-6 * want[r.artist]
        assert r.out_weight == outs[r.artist]


def test_chunked_pairs_equal_plain_pairs_on_a_heavy_user(spark):
    # Made-up plays: one user plays 40 artists, others a few; chunks of 7 force many pieces.
    rows = [("u0", f"A{i:02d}") for i in range(40)]
    rows += [(f"u{j}", f"A{i:02d}") for j in range(1, 9) for i in range(j, j + 6)]
    log = spark.createDataFrame(
        [(r[0], r[1], "NextSong", 1000 + k) for k, r in enumerate(rows)],
        "userId string, artist string, page string, ts long",
    )
    from songlake.schemas import LISTEN_EVENTS_SCHEMA

    full = log.select(*[
        (F.col(f.name) if f.name in log.columns else F.lit(None).cast(f.dataType)).alias(f.name)
        for f in LISTEN_EVENTS_SCHEMA.fields
    ])
    small = {tuple(r) for r in JR.shared_listeners(full, min_common=2, chunk=7).collect()}
    whole = {tuple(r) for r in JR.shared_listeners(full, min_common=2, chunk=10_000).collect()}
    assert small == whole and len(small) > 0


def test_pairs_of_artists_are_counted_before_any_shuffle(spark, lake, capsys):
    JR.artist_pair_listeners(spark, lake).explain()
    assert "hashpartitioning(artist_a" not in capsys.readouterr().out


@pytest.mark.parametrize("which", ["lake", "lake_odd"])
def test_listening_sessions_match_sql(spark, request, which):
    lake_dir = request.getfixturevalue(which)
    assert_matches_sql(JR.listening_sessions(spark, lake_dir), lake_dir, JR.LISTENING_SESSIONS_SQL)


def test_running_total_equals_a_plain_window(spark):
    rng = np.random.default_rng(3)
    rows = [(int(k), int(t), int(v)) for k, t, v in zip(
        rng.integers(0, 3, 2000), rng.permutation(2000), rng.integers(0, 5, 2000))]
    df = spark.createDataFrame(rows, "k long, t long, v long")
    from songlake.operators.ordered import running_total

    got = running_total(df, ["k"], ["t"], F.floor(F.col("t") / 100), F.col("v"), "acc")
    w = Window.partitionBy("k").orderBy("t").rowsBetween(Window.unboundedPreceding, 0)
    want = df.withColumn("acc", F.sum("v").over(w))
    assert got.exceptAll(want.select(*got.columns)).count() == 0 and got.count() == 2000


def test_related_artists(spark, lake):
    assert_matches_sql(JR.related_artists_top10(spark, lake), lake, JR.RELATED_ARTISTS_TOP10_SQL)


def test_related_artists_compute_the_pairs_once(spark, lake_small, capsys):
    JR.related_artists_top10(spark, lake_small).explain()
    assert capsys.readouterr().out.count("MapInArrow") == 1
