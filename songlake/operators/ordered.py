"""Skew-safe ordered scans: positions, previous and next rows within a key.

A window ``partitionBy(user).orderBy(ts)`` sends every row of a user to one
task; the busiest user of the log holds about a tenth of all rows, and any key
may hold a third. These operators never hold a whole key in one task:

1. Rows are cut into (key, bucket) pieces, where the bucket is a coarse,
   order-preserving function of the sort key (for example the quarter hour of
   the event time). A window numbers rows inside each piece.
2. Pieces are counted; a window over the per-piece counts of a key (one row
   per bucket, so bounded by the time span, not by the data) gives each
   piece its offset.
3. Position = offset + number within the piece.

With a position, "the previous row" is an equi-join on (key, position - 1),
which hashes on both columns and spreads a hot key over all reducers.
Keys must be non-null (callers filter them).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def sequence_numbers(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    bucket: Column,
    name: str = "pos",
) -> DataFrame:
    """Add ``name``: the 1-based position of each row within its key in ``order``.

    ``bucket`` must be non-null and non-decreasing along ``order`` within a key.
    """
    keys = list(keys)
    b = df.withColumn("_bucket", bucket)
    within = F.row_number().over(Window.partitionBy(*keys, "_bucket").orderBy(*order))
    numbered = b.withColumn("_local", within)
    counts = b.groupBy(*keys, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*keys, "_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    out = numbered.join(offsets, [*keys, "_bucket"])
    return out.withColumn(name, (F.col("_local") + F.col("_off")).cast("long")).drop(
        "_local", "_off", "_bucket"
    )


def running_total(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    bucket: Column,
    value: Column,
    name: str,
) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the rows of the key up to this one.

    Same piecewise scheme as ``sequence_numbers``: a window sums inside each
    (key, bucket) piece and a window over per-piece totals adds the offset.
    """
    keys = list(keys)
    b = df.withColumn("_bucket", bucket).withColumn("_v", value)
    upto = Window.partitionBy(*keys, "_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    local = b.withColumn("_local", F.sum("_v").over(upto))
    totals = b.groupBy(*keys, "_bucket").agg(F.sum("_v").alias("_n"))
    before = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*keys, "_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    out = local.join(offsets, [*keys, "_bucket"])
    return out.withColumn(name, F.col("_local") + F.col("_off")).drop("_local", "_off", "_bucket", "_v")


def with_previous(
    df: DataFrame, keys: Sequence[str], pos: str, columns: Sequence[str], prefix: str = "prev_"
) -> DataFrame:
    """Attach the named columns of the row at ``pos - 1`` of the same key (null for the first)."""
    prev = df.select(
        *keys, (F.col(pos) + 1).alias(pos), *[F.col(c).alias(f"{prefix}{c}") for c in columns]
    )
    return df.join(prev, [*keys, pos], "left")


def with_next(
    df: DataFrame, keys: Sequence[str], pos: str, columns: Sequence[str], prefix: str = "next_"
) -> DataFrame:
    """Attach the named columns of the row at ``pos + 1`` of the same key (null for the last)."""
    nxt = df.select(
        *keys, (F.col(pos) - 1).alias(pos), *[F.col(c).alias(f"{prefix}{c}") for c in columns]
    )
    return df.join(nxt, [*keys, pos], "left")
