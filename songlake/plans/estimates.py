"""Cheap estimates for dashboards: distinct listeners, session-depth quantiles, heavy hitters.

Sketches keep the per-group state small and mergeable, so the map side ships
one sketch per group and task instead of every distinct value: HyperLogLog++
for distinct counts and a quantile summary for percentiles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from songlake.functions import calendar as cal
from songlake.operators.events import distinct_plays, is_user
from songlake.sources import tables

# HyperLogLog++ relative standard deviation; 1% keeps daily estimates well
# inside a 5% error band.
DISTINCT_RSD = 0.01
# Quantile summary accuracy: rank error of at most 1/accuracy of the group count.
QUANTILE_ACCURACY = 10_000


def daily_listeners_estimate(log: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    p = distinct_plays(log).where(F.col("ts").isNotNull() & is_user())
    return p.groupBy(cal.utc_date("ts").alias("day")).agg(
        F.approx_count_distinct("userId", rsd).alias("listeners_est"),
        F.count(F.lit(1)).alias("plays"),
    )


def approx_daily_listeners(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Estimated distinct listeners per UTC day (HyperLogLog++), with exact plays."""
    return daily_listeners_estimate(tables.listen_events(spark, lake_dir))


def session_depth_quantiles(log: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    p = distinct_plays(log).where(F.col("sessionId").isNotNull() & F.col("level").isNotNull())
    per_session = p.groupBy("sessionId", "level").agg(F.count(F.lit(1)).alias("n"))
    q = F.percentile_approx("n", [0.5, 0.9, 0.99], accuracy)
    out = per_session.groupBy("level").agg(F.count(F.lit(1)).alias("sessions"), q.alias("q"))
    return out.select(
        "level",
        "sessions",
        F.col("q")[0].cast("long").alias("p50"),
        F.col("q")[1].cast("long").alias("p90"),
        F.col("q")[2].cast("long").alias("p99"),
    )


def approx_session_length_quantiles(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Approximate median and tail of plays per session, by level."""
    return session_depth_quantiles(tables.listen_events(spark, lake_dir))


def heavy_hitter_songs(log: DataFrame, share: float = 0.001) -> DataFrame:
    """(artist, song) pairs taking at least ``share`` of all plays.

    Counting per pair is a partial (map-side) aggregation whose state is one
    counter per distinct pair, so exact counts cost no more than a sketch
    here; the reported counts are exact.
    """
    p = distinct_plays(log).where(F.col("artist").isNotNull() & F.col("song").isNotNull())
    counts = p.groupBy("artist", "song").agg(F.count(F.lit(1)).alias("plays_est")).persist()
    total = counts.agg(F.sum("plays_est")).first()[0] or 0
    return counts.where(F.col("plays_est") >= F.lit(share * total))


def approx_top_songs(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Songs (artist, title as logged) with at least a thousandth of all plays."""
    return heavy_hitter_songs(tables.listen_events(spark, lake_dir))
