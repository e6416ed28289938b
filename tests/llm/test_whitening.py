"""Whitened components, against an eigenvalue decomposition of the covariance."""

from __future__ import annotations

import numpy as np
import pytest

from songlake.llm.whitening import whiten_embeddings

SCHEMA = "vec_id long, embedding array<float>, component string, n string"


def reference(vectors: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Whitened vectors, shares of variance, and squared deviations times n * n."""
    x = np.floor(64 * vectors.astype(float)).astype(np.int64) + 1_000_000
    fitted = np.unique(x, axis=0)
    n, sums = len(fitted), fitted.sum(axis=0)
    centred = (n * fitted - sums) / n
    values, components = np.linalg.eigh(centred.T @ centred / n)
    values, components = values[::-1], components[:, ::-1]
    kept = np.flatnonzero(values > 1e-9 * values[0])[:most]
    scaled = n * x - sums
    return scaled / n @ components[:, kept] / np.sqrt(values[kept]), values[kept] / values.sum(), np.square(scaled).sum(axis=1)


def whitened(spark, rows, most=16):
    found = sorted(whiten_embeddings(spark.createDataFrame(rows, SCHEMA), most).collect(), key=lambda r: (r["vec_id"], r["component"]))
    return found, len({r["component"] for r in found})


@pytest.mark.parametrize("kind", ["plain", "copied dimension", "fewer rows than dimensions"])
def test_equals_eigenvalue_decomposition(spark, kind):
    rng = np.random.default_rng(3)
    vectors = (rng.standard_normal((7 if kind.startswith("fewer") else 150, 10)) * np.arange(1, 11)).astype(np.float32)
    if kind == "copied dimension":
        vectors[:, 3], vectors[:, 4] = vectors[:, 5], 1.5
    vectors = np.vstack([vectors, vectors[:5]])  # repeated vectors count once in the fit
    found, size = whitened(spark, [(i, v.tolist(), "x", None) for i, v in enumerate(vectors)])
    want, explained, deviation = reference(vectors, 16)
    assert size == want.shape[1]
    got = np.array([r["whitened"] for r in found]).reshape(-1, size)
    assert np.abs(got * np.sign((got * want).sum(axis=0)) - want).max() < 1e-8
    assert np.allclose([r["explained"] for r in found[:size]], explained)
    assert [r["deviation"] for r in found[::size]] == deviation.tolist()
    assert found[0]["identity_error"] < 1e-9


def test_odd_vectors_are_left_out(spark):
    good = [(i, [float(i), float(i * i % 7)], "x", None) for i in range(6)]
    odd = [None, [], [1.0], [None, 1.0], [float("nan"), 1.0], [1.0, float("inf")], [1.0, 2.0, 3.0]]
    found, size = whitened(spark, good + [(100 + i, v, None, None) for i, v in enumerate(odd)] + good[:1], most=1)
    assert size == 1 and [r["vec_id"] for r in found] == [0, 0, 1, 2, 3, 4, 5]


def test_nothing_to_whiten(spark):
    assert whitened(spark, [])[0] == []
    assert whitened(spark, [(1, [1.0, 2.0], "x", None), (2, [1.0, 2.0], "x", None)])[0] == []
