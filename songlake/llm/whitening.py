"""Whiten embedding vectors: uncorrelated components of variance one, the most telling first.

The components are the right singular vectors of the centred rows, found by
Golub-Kahan-Lanczos bidiagonalisation. Each step multiplies the rows by a
direction v and the result u by the rows again; both products are sums over
rows, so Spark forms them in each task and adds them up. New directions are made
orthogonal to all earlier ones, on both sides. After as many steps as there are
dimensions, the singular value decomposition of a small bidiagonal matrix gives
all components and their deviations, those of equal or no variance included.

A vector u has an entry per row, so it is never gathered or stored: every u is
the rows times a known short vector, and each task forms its part when needed.
The driver holds short vectors only. Rows are stored once, and each step reads
them again, so a lost executor costs no more than its running tasks.

Entries are whole numbers, which keeps centring exact. Vectors that are null,
empty, or hold null or non-finite entries are left out, and so are those of
another length than most (of equally frequent lengths, the longest stays).
Components without variance can't be whitened and give no rows; without two
different vectors there are none. Repeated vectors are fitted once, but each row is
whitened. Extra columns are ignored, and an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from songlake.llm.common import stored

#: A direction is made orthogonal again if less than this share of its length was left.
REPEAT_BELOW = 0.1
#: Shorter than this share of the longest product, a vector is zero but for rounding.
NOTHING = 1e-12
ROWS_AT_ONCE = 4096


def on_grid(rows: DataFrame, steps: int = 64, zero: int = 1_000_000) -> DataFrame:
    """vec_id and ``x``: the entries of ``embedding`` as whole numbers, ``floor(steps * c) + zero``."""
    bad = F.exists("embedding", lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    good = rows.where(F.col("embedding").isNotNull() & (F.size("embedding") > 0) & ~bad)
    x = F.transform("embedding", lambda c: F.floor(c.cast("double") * steps).cast("long") + zero)
    found = good.select("vec_id", x.alias("x"))
    lengths = found.groupBy(F.size("x").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    return found.where(F.size("x") == (lengths["length"] if lengths else 0))


@dataclass
class Centre:
    """Number of fitted vectors and the sum of each dimension."""

    n: int
    sums: np.ndarray

    def scaled(self, x: pa.Array) -> np.ndarray:
        """``n * x - sums``, exact."""
        return self.n * x.flatten().to_numpy().reshape(len(x), -1) - self.sums


def slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, ROWS_AT_ONCE):
            yield batch.slice(at, ROWS_AT_ONCE)


def squared_lengths(scaled: np.ndarray) -> pa.Array:
    """Exact sums of squares, null where 64 bits can't hold one."""
    fits = np.square(scaled.astype(float)).sum(axis=1) < 2.0**62
    return pa.array(np.square(scaled).sum(axis=1), mask=~fits)


def summed(fitted: DataFrame, centre: Centre, part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of ``part`` over blocks of centred rows; it returns a short vector for each block."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(part(centre.scaled(batch["x"]) / centre.n) for batch in slices(batches))
        if isinstance(total, np.ndarray):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["place", "part"])

    rows = fitted.select("x").mapInArrow(run, "place long, part double").groupBy("place").agg(F.sum("part").alias("total"))
    return np.array([row["total"] for row in sorted(rows.collect())])


def centre_of(fitted: DataFrame) -> Centre:
    sums = fitted.select(F.posexplode("x")).groupBy("pos").agg(F.sum("col").alias("total"), F.count(F.lit(1)).alias("n")).collect()
    return Centre(sums[0]["n"], np.array([row["total"] for row in sorted(sums)], np.int64))


def orthogonal(v: np.ndarray, earlier: list[np.ndarray]) -> np.ndarray:
    """``v`` without its parts along the earlier unit vectors."""
    for _ in range(2 if earlier else 0):
        basis = np.array(earlier)
        v = v - basis.T @ (basis @ v)
    return v


def bidiagonalise(fitted: DataFrame, centre: Centre) -> tuple[np.ndarray, np.ndarray]:
    """Directions V (rows) and the bidiagonal matrix B, so that the centred rows X have X V' = U B.

    ``shapes`` holds for every u the short vector w with u = X w, and ``images`` its product X' u.
    """
    size = len(centre.sums)
    rng = np.random.default_rng(0)
    directions: list[np.ndarray] = []
    shapes, images = np.zeros((0, size)), np.zeros((0, size))
    diagonal, above = np.zeros(size), np.zeros(size)
    longest = 0.0
    v = rng.standard_normal(size)
    for step in range(size):
        v = v / np.linalg.norm(v)
        directions.append(v)
        w = v
        while True:
            def products(x: np.ndarray, w: np.ndarray = w) -> np.ndarray:
                u = x @ w
                return np.concatenate([[u @ u], x.T @ u, (x @ shapes.T).T @ u])

            sums = summed(fitted, centre, products)
            length, image, along = np.sqrt(sums[0]), sums[1 : size + 1], sums[size + 1 :]
            longest = max(longest, length)
            left = np.sqrt(max(length**2 - along @ along, 0.0))
            w, image = w - along @ shapes, image - along @ images
            if left >= REPEAT_BELOW * length or left <= NOTHING * longest:
                break
        if left > NOTHING * longest:
            diagonal[step] = left
            w, image = w / left, image / left
        else:
            w, image = np.zeros(size), np.zeros(size)
        shapes, images = np.vstack([shapes, w]), np.vstack([images, image])
        if step + 1 < size:
            v = orthogonal(image, directions)
            above[step] = np.linalg.norm(v)
            if above[step] <= NOTHING * longest:
                # The directions so far keep to themselves: go on with any other.
                above[step] = 0
                v = orthogonal(rng.standard_normal(size), directions)
    return np.array(directions), np.diag(diagonal) + np.diag(above[:-1], 1)


@dataclass
class Whitening:
    """Unit components (rows) with their variances, the greatest first, and the variance of all dimensions."""

    centre: Centre
    components: np.ndarray
    variances: np.ndarray
    total: float

    def whiten(self, scaled: np.ndarray) -> np.ndarray:
        return (scaled / self.centre.n) @ self.components.T / np.sqrt(self.variances)


def fit_whitening(fitted: DataFrame, most: int = 16) -> Whitening | None:
    """The ``most`` leading components of the different vectors ``x``; None if no dimension varies."""
    if fitted.isEmpty():
        return None
    centre = centre_of(fitted)
    directions, small = bidiagonalise(fitted, centre)
    _, deviations, turned = np.linalg.svd(small)
    varying = deviations > NOTHING * len(deviations) * deviations[0]
    if not varying.any():
        return None
    variances = deviations**2 / centre.n
    kept = np.flatnonzero(varying)[:most]
    return Whitening(centre, (turned @ directions)[kept], variances[kept], float(variances.sum()))


def identity_error(fitted: DataFrame, model: Whitening) -> float:
    """How far the whitened vectors' covariance is from the identity, at its worst entry."""
    size = len(model.variances)

    def products(x: np.ndarray) -> np.ndarray:
        white = model.whiten(x * model.centre.n)
        return np.concatenate([white.sum(axis=0), (white.T @ white).ravel()])

    sums = summed(fitted, model.centre, products) / model.centre.n
    means = sums[:size]
    return float(np.abs(sums[size:].reshape(size, size) - np.outer(means, means) - np.eye(size)).max())


RESULT = "component int, n long, deviation long, whitened double, explained double, identity_error double"


def whiten_embeddings(rows: DataFrame, most: int = 16) -> DataFrame:
    """One row per vector and component, with figures on the fit.

    ``deviation`` is the vector's squared distance from the centre, times n * n, and null from 2^62 on;
    ``explained`` is the component's share of all variance.
    """
    grid = stored(on_grid(rows), "grid")
    fitted = stored(grid.select("x").distinct(), "different-vectors")
    model = fit_whitening(fitted, most)
    kind = dict(rows.dtypes)["vec_id"]
    schema = f"vec_id {kind}, {RESULT}"
    if model is None:
        return rows.sparkSession.createDataFrame([], schema)
    error = identity_error(fitted, model)
    size = len(model.variances)
    explained = model.variances / model.total

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            scaled = model.centre.scaled(batch["x"])
            own = np.repeat(np.arange(batch.num_rows), size)
            yield pa.RecordBatch.from_arrays(
                [
                    batch["vec_id"].take(pa.array(own)),
                    pa.array(np.tile(np.arange(1, size + 1, dtype=np.int32), batch.num_rows)),
                    pa.array(np.full(len(own), model.centre.n)),
                    squared_lengths(scaled).take(pa.array(own)),
                    pa.array(model.whiten(scaled).ravel()),
                    pa.array(np.tile(explained, batch.num_rows)),
                    pa.array(np.full(len(own), error)),
                ],
                ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"],
            )

    return grid.mapInArrow(run, schema)
