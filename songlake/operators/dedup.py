"""Duplicate rules: one value or one row per key, chosen by an explicit order.

Song metadata arrives as one file per record, and the same song can sit in
several files, as exact copies or as conflicting variants. "First" always
means first by an order column (the file path for song files), so results
never depend on partitioning.

All rules are aggregations of ``min(struct(order, values...))``: Spark
aggregates partially on the map side, so a key carried by a third of all rows
still shuffles one partial row per task, and no window ever holds a whole
key group. Attaching a per-key value back to its rows is an equi-join on the
key; adaptive execution broadcasts the per-key side when it is small and
splits skewed keys otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _as_list(x) -> list[str]:
    return [x] if isinstance(x, str) else list(x)


def first_per_key(
    df: DataFrame, key: str, values: str | Sequence[str], order: str | Sequence[str]
) -> DataFrame:
    """One row per key value (a null key forms its own group) with the values
    of the key's first row by ``order``; null values are kept as they are."""
    values, order = _as_list(values), _as_list(order)
    pick = F.min(F.struct(*[F.col(o).alias(f"_o{i}") for i, o in enumerate(order)], *values))
    out = df.groupBy(key).agg(pick.alias("_first"))
    return out.select(key, *[F.col(f"_first.{v}").alias(v) for v in values])


def one_row_per_key(df: DataFrame, key: str, order: str | Sequence[str]) -> DataFrame:
    """The first row of each non-null key by ``order``, all columns kept."""
    others = [c for c in df.columns if c != key]
    firsts = first_per_key(df.where(F.col(key).isNotNull()), key, others, order)
    return firsts.select(*df.columns)


def attach_first(
    df: DataFrame, key: str, value: str, order: str | Sequence[str], name: str
) -> DataFrame:
    """Every row with a non-null key, plus its key's first ``value`` as ``name``."""
    firsts = first_per_key(df.where(F.col(key).isNotNull()), key, value, order)
    return df.join(firsts.withColumnRenamed(value, name), key)


def keep_first_variant(
    df: DataFrame, key: str, value: str, order: str | Sequence[str]
) -> DataFrame:
    """Every row whose ``value`` equals its key's first value, exactly.

    Exact copies of the first record all stay; a null first value removes the
    whole key, and rows with a null key never qualify.
    """
    tagged = attach_first(df, key, value, order, "_first_value")
    return tagged.where(F.col(value) == F.col("_first_value")).drop("_first_value")
