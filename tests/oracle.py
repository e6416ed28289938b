"""Compare a Spark result with DuckDB SQL over the same stored tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb


def duckdb_over(lake_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(lake_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, bool):
        return (1, v)
    if isinstance(v, float):
        if math.isnan(v):
            return (2, "nan")
        return (2, float(f"{v:.9g}"))
    if isinstance(v, int):
        return (2, float(v)) if abs(v) < 2**53 else (2, v)
    if isinstance(v, dt.datetime):
        return (3, v.replace(tzinfo=None).isoformat())
    if isinstance(v, dt.date):
        return (3, v.isoformat())
    if isinstance(v, (list, tuple)):
        return (4, tuple(_norm(x) for x in v))
    if isinstance(v, dict):
        return (4, tuple(sorted((k, _norm(x)) for k, x in v.items())))
    if isinstance(v, (bytes, bytearray)):
        return (5, bytes(v))
    return (6, str(v))


def canonical(rows, ordered: bool = False):
    out = [tuple(_norm(v) for v in r) for r in rows]
    return out if ordered else sorted(out, key=_sort_key)


def _coarse(x):
    if isinstance(x, tuple) and len(x) == 2 and x[0] == 2 and isinstance(x[1], float):
        return (2, float(f"{x[1]:.5g}"))
    if isinstance(x, tuple):
        return tuple(_coarse(y) for y in x)
    return x


def _sort_key(row):
    return tuple(_coarse(v) for v in row)


def _close(a, b) -> bool:
    if a == b:
        return True
    if isinstance(a, tuple) and isinstance(b, tuple) and len(a) == len(b):
        if len(a) == 2 and a[0] == b[0] == 2 and isinstance(a[1], float) and isinstance(b[1], float):
            return math.isclose(a[1], b[1], rel_tol=1e-7, abs_tol=1e-9)
        return all(_close(x, y) for x, y in zip(a, b))
    return False


def assert_matches_sql(df, lake_dir: str, sql: str, ordered: bool = False, columns=None):
    con = duckdb_over(lake_dir)
    rel = con.sql(sql)
    want_cols = rel.columns
    want = rel.fetchall()
    got_cols = df.columns
    if columns is not None:
        assert got_cols == columns, (got_cols, columns)
    assert [c.lower() for c in got_cols] == [c.lower() for c in want_cols], (got_cols, want_cols)
    got = [tuple(r) for r in df.collect()]
    assert len(got) == len(want), (len(got), len(want))
    g, w = canonical(got, ordered), canonical(want, ordered)
    if not all(_close(a, b) for a, b in zip(g, w)):
        diff = [(a, b) for a, b in zip(g, w) if not _close(a, b)][:5]
        raise AssertionError(f"{len(got)} rows differ; first differences: {diff}")
