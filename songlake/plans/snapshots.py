"""Weekly snapshots of every user: the last 28 days of activity, and whether they cancel in the next 28.

A churn model trained on them sees, for each user and Monday, only what was
known on that day; the label comes from the days after it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from songlake.functions import calendar as cal
from songlake.operators.events import DISTINCT_EVENTS_SQL, PLAY_PAGE, distinct_events, is_user
from songlake.sources import tables

CANCEL_PAGE = "Cancellation Confirmation"
WEEKS = 4


def weekly_snapshots(log: DataFrame) -> DataFrame:
    """One row per Monday and user with events in the four weeks before it and no earlier cancellation.

    ``churned`` is null where the log ends before the four weeks after the Monday do.
    """
    log_end = log.agg(F.max("ts")).first()[0]
    events = distinct_events(log).where(is_user() & F.col("ts").isNotNull())
    # Events shrink to one row per user, day and session before they count for four Mondays.
    daily = events.groupBy("userId", cal.utc_date("ts").alias("day"), cal.week_start("ts").alias("week"), "sessionId").agg(
        F.count(F.lit(1)).alias("events"),
        F.count(F.when(F.col("page") == PLAY_PAGE, 1)).alias("plays"),
        F.count(F.when(F.col("page") == "Thumbs Down", 1)).alias("thumbs_down"),
        F.max(F.struct("ts", "level")).alias("latest"),
        F.min(F.when(F.col("page") == CANCEL_PAGE, F.col("ts"))).alias("cancel"),
    )
    mondays = F.explode(F.array(*[F.date_add("week", 7 * (n + 1)) for n in range(WEEKS)]))
    past = daily.withColumn("snapshot", mondays).groupBy("userId", "snapshot").agg(
        F.sum("events").alias("events"),
        F.sum("plays").alias("plays"),
        F.count_distinct("day").alias("active_days"),
        F.count_distinct("sessionId").alias("sessions"),
        F.sum("thumbs_down").alias("thumbs_down"),
        F.max("latest").alias("latest"),
    )
    cancels = daily.groupBy("userId").agg(F.min("cancel").alias("cancel")).where(F.col("cancel").isNotNull())
    at = F.unix_date("snapshot").cast("long") * cal.MS_PER_DAY
    label_end = at + 7 * WEEKS * cal.MS_PER_DAY
    known = past.where(at <= F.lit(log_end)).join(cancels, "userId", "left")
    return known.where(F.col("cancel").isNull() | (F.col("cancel") >= at)).select(
        F.col("userId").alias("user_id"),
        "snapshot",
        "events",
        "plays",
        "active_days",
        "sessions",
        "thumbs_down",
        F.col("latest.level").alias("level"),
        F.when(label_end <= F.lit(log_end), F.coalesce(F.col("cancel") < label_end, F.lit(False))).alias("churned"),
    )


def churn_snapshots(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Weekly user snapshots with past activity and later cancellation."""
    return weekly_snapshots(tables.listen_events(spark, lake_dir))


CHURN_SNAPSHOTS_SQL = f"""
WITH e AS (SELECT *, epoch_ms(ts) AS t FROM ({DISTINCT_EVENTS_SQL}) WHERE userId <> '' AND ts IS NOT NULL),
last AS (SELECT epoch_ms(max(ts)) AS log_end FROM listen_events),
monday AS (SELECT CAST(g AS TIMESTAMP) AS m, log_end
           FROM last, generate_series(TIMESTAMP '2018-01-01', log_end, INTERVAL 7 DAY) AS s(g)),
cancel AS (SELECT userId, min(t) AS c FROM e WHERE page = 'Cancellation Confirmation' GROUP BY 1)
SELECT e.userId AS user_id, CAST(m AS DATE) AS snapshot, count(*) AS events,
       count(*) FILTER (WHERE page = 'NextSong') AS plays, count(DISTINCT CAST(t AS DATE)) AS active_days,
       count(DISTINCT sessionId) AS sessions, count(*) FILTER (WHERE page = 'Thumbs Down') AS thumbs_down,
       first(level ORDER BY ts DESC, level DESC NULLS LAST) AS level,
       CASE WHEN log_end >= m + INTERVAL 28 DAY THEN coalesce(c < m + INTERVAL 28 DAY, false) END AS churned
FROM e JOIN monday ON t < m AND t >= m - INTERVAL 28 DAY LEFT JOIN cancel ON cancel.userId = e.userId
WHERE c IS NULL OR c >= m GROUP BY e.userId, m, log_end, c
"""
