"""Checks of keys and references of a star schema.

They work on the tables that ``plans.star.refresh_star_schema`` writes below
one root folder, or on any five tables with the same columns.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from songlake.plans.star import read_stored_fact, read_stored_songs
from songlake.session import join_path, use_utc

KEYS = {
    "songs": "song_id",
    "artists": "artist_id",
    "users": "user_id",
    "time": "start_time",
    "songplays": "songplay_id",
}
REFERENCES = [
    ("songs", "artist_id", "artists"),
    ("songplays", "song_id", "songs"),
    ("songplays", "artist_id", "artists"),
    ("songplays", "user_id", "users"),
    ("songplays", "start_time", "time"),
]


def stored_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {
        "songs": read_stored_songs(spark, join_path(root, "dim_songs")),
        "artists": spark.read.parquet(join_path(root, "dim_artists")),
        "users": spark.read.parquet(join_path(root, "dim_users")),
        "time": spark.read.parquet(join_path(root, "dim_time")),
        "songplays": read_stored_fact(spark, join_path(root, "fact_songplays")),
    }


def _check(values: DataFrame, failed: Column, table: str, column: str, kind: str) -> DataFrame:
    counts = values.agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("n_rows"),
        F.coalesce(F.sum(F.when(failed, F.col("n"))), F.lit(0)).alias("n_failed"),
    )
    names = {"table_name": table, "column_name": column, "kind": kind}
    return counts.select(*[F.lit(v).alias(k) for k, v in names.items()], "n_rows", "n_failed")


def check_tables(stored: dict[str, DataFrame]) -> DataFrame:
    """One row per key and per reference, with the rows checked and the rows that fail.

    A key fails where it is null or repeated, a reference where the other
    table lacks its value. Rows are counted per value first, so a frequent
    value is one row in the join.
    """

    def counted(table: str, column: str) -> DataFrame:
        value = F.col(column)
        if (table, column) == ("songs", "artist_id"):
            value = F.nullif(value, F.lit(""))
        return stored[table].groupBy(value.alias("v")).agg(F.count(F.lit(1)).alias("n"))

    checks = [
        _check(counted(t, c), F.col("v").isNull() | (F.col("n") > 1), t, c, "key") for t, c in KEYS.items()
    ]
    for table, column, other in REFERENCES:
        known = stored[other].select(F.col(KEYS[other]).alias("v"), F.lit(True).alias("known")).distinct()
        values = counted(table, column).where(F.col("v").isNotNull()).join(known, "v", "left")
        checks.append(_check(values, F.col("known").isNull(), table, column, "reference"))
    return reduce(DataFrame.unionByName, checks)


def check_star_schema(spark: SparkSession, root: str) -> DataFrame:
    """Check keys and references of the five tables stored below ``root``."""
    use_utc(spark)
    return check_tables(stored_tables(spark, root))
