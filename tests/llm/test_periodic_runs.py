"""Runs of repeated words, against a search over all periods."""

from __future__ import annotations

import hashlib
import random
from fractions import Fraction

import numpy as np

from songlake.llm.periodic_runs import find_runs, run_digests, runs_of


def all_runs(words: list) -> list[tuple[int, int, int]]:
    """Every stretch with period q that can't be extended, for the smallest q of each."""
    found: dict[tuple[int, int], int] = {}
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j > i and j - i + q >= max(6, 4 * q):
                found.setdefault((i, j - i + q), q)
            i = max(j, i + 1)
    return sorted(((start, length, q) for (start, length), q in found.items()), key=lambda r: (r[0], r[2]))


def made_up(rng: random.Random) -> list[int]:
    """Short loops of few different words, one after another."""
    words: list[int] = []
    for _ in range(rng.randrange(8)):
        words += [rng.randrange(3) for _ in range(rng.randrange(1, 7))] * rng.randrange(1, 8)
    return words


def test_runs_equal_search_over_all_periods():
    rng = random.Random(5)
    for _ in range(400):
        texts = [made_up(rng) for _ in range(rng.randrange(1, 5))]
        assert runs_of([np.array(t, np.int64) for t in texts]) == [all_runs(t) for t in texts]


def test_long_loops():
    period = list(range(10_000))
    texts = [[7] * 100_000, period * 5, period * 3]
    assert runs_of([np.array(t) for t in texts]) == [[(0, 100_000, 1)], [(0, 50_000, 10_000)], []]


def test_digests_of_odd_documents(spark, odd_docs):
    rows = {row["doc_id"]: row for row in run_digests(odd_docs.unionByName(odd_docs.where("doc_id = 14"))).collect()}
    texts = {row["doc_id"]: row["text"] or "" for row in odd_docs.collect()}
    assert set(rows) == set(texts)
    for doc_id, text in texts.items():
        words = text.split() if len(text) < 10_000 else []
        runs = all_runs(words)
        repeated = {i for start, length, period in runs for i in range(start + period, start + length)}
        row = rows[doc_id]
        assert row["n_runs"] == len(runs)
        if len(text) < 10_000:
            left = " ".join(w for i, w in enumerate(words) if i not in repeated)
            assert row["collapsed_sha256"] == hashlib.sha256(left.encode()).hexdigest()
        assert row["runs_sha256"] == hashlib.sha256("".join("%d,%d,%d\n" % r for r in runs).encode()).hexdigest()
        top = min(runs, key=lambda r: (-Fraction(r[1], r[2]), r[0], r[2]), default=(None, None, None))
        assert (row["start"], row["length"], row["period"]) == top
        assert row["exponent_milli"] == (1000 * top[1] // top[2] if runs else None)
    assert rows[14]["n_runs"] == 1


def test_collapses_to_one_period(spark):
    # Made-up text that repeats itself.
    docs = spark.createDataFrame([(1, "so buy now\tbuy now\nbuy now buy now then")], "doc_id int, text string")
    row = find_runs(docs).first()
    assert [tuple(r) for r in row["runs"]] == [(1, 8, 2)]
    assert row["collapsed"] == "so buy now then"


def test_no_documents(spark, no_docs):
    assert run_digests(no_docs).count() == 0
