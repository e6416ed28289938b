"""Listening-activity reports over the de-duplicated activity log.

Every report starts from distinct events (see ``operators.events``), groups
them and counts. Aggregations are partial (map-side) before their shuffle, so
a heavy user or a hot day does not land whole in one task; distinct counts
are planned by Spark as a two-level aggregation keyed by (group, value).

Each report has a DuckDB SQL constant stating the same result over the stored
tables, used by the test-suite as an independent reference.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from songlake.functions import calendar as cal
from songlake.operators.events import (
    DISTINCT_EVENTS_SQL,
    DISTINCT_PLAYS_SQL,
    distinct_events,
    distinct_plays,
    is_user,
    play_rows,
    user_or_null,
)
from songlake.operators.matching import join_per_key
from songlake.session import use_utc
from songlake.sources import tables

# ---------------------------------------------------------------- when people listen


def plays_by_weekday_hour_level(log: DataFrame) -> DataFrame:
    p = distinct_plays(log).where(F.col("ts").isNotNull())
    return p.groupBy(
        F.weekday(cal.utc_date("ts")).alias("weekday"),
        cal.utc_hour("ts").alias("hour"),
        "level",
    ).agg(
        F.count(F.lit(1)).alias("plays"),
        F.count_distinct(user_or_null()).alias("listeners"),
    )


def listening_by_weekday_hour_level(spark: SparkSession, lake_dir: str) -> DataFrame:
    """When do free and paid users listen: plays and listeners per weekday, hour, level."""
    return plays_by_weekday_hour_level(tables.listen_events(spark, lake_dir))


LISTENING_BY_WEEKDAY_HOUR_LEVEL_SQL = f"""
WITH p AS ({DISTINCT_PLAYS_SQL})
SELECT CAST(isodow(epoch_ms(ts)) - 1 AS INTEGER) AS weekday,
       CAST(hour(epoch_ms(ts)) AS INTEGER) AS hour, level,
       count(*) AS plays,
       count(DISTINCT CASE WHEN userId <> '' THEN userId END) AS listeners
FROM p WHERE ts IS NOT NULL GROUP BY 1, 2, 3
"""


def daily_activity(log: DataFrame) -> DataFrame:
    p = distinct_plays(log).where(F.col("ts").isNotNull())
    return p.groupBy(cal.utc_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("plays"),
        F.count_distinct(user_or_null()).alias("listeners"),
        F.count_distinct("sessionId").alias("sessions"),
        F.count(F.when(F.col("level") == "paid", 1)).alias("paid_plays"),
    )


def daily_plays_and_users(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Daily plays, listeners, sessions and paid plays per UTC day of the event."""
    return daily_activity(tables.listen_events(spark, lake_dir))


DAILY_PLAYS_AND_USERS_SQL = f"""
WITH p AS ({DISTINCT_PLAYS_SQL})
SELECT CAST(epoch_ms(ts) AS DATE) AS day, count(*) AS plays,
       count(DISTINCT CASE WHEN userId <> '' THEN userId END) AS listeners,
       count(DISTINCT sessionId) AS sessions,
       count(*) FILTER (WHERE level = 'paid') AS paid_plays
FROM p WHERE ts IS NOT NULL GROUP BY 1
"""


def plays_per_user_summary(log: DataFrame) -> DataFrame:
    p = distinct_plays(log).where(is_user())
    return p.groupBy(F.col("userId").alias("user_id")).agg(
        F.count(F.lit(1)).alias("plays"),
        F.count_distinct("sessionId").alias("sessions"),
        F.count_distinct("artist", "song").alias("distinct_songs"),
        cal.epoch_ms_to_timestamp(F.min("ts")).alias("first_play"),
        cal.epoch_ms_to_timestamp(F.max("ts")).alias("last_play"),
        (F.count(F.when(F.col("level") == "paid", 1)) / F.count(F.lit(1))).alias("paid_share"),
    )


def plays_per_user(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Per-user listening summary over the whole log."""
    use_utc(spark)
    return plays_per_user_summary(tables.listen_events(spark, lake_dir))


PLAYS_PER_USER_SQL = f"""
WITH p AS ({DISTINCT_PLAYS_SQL})
SELECT userId AS user_id, count(*) AS plays, count(DISTINCT sessionId) AS sessions,
       count(DISTINCT row(artist, song)) FILTER (WHERE artist IS NOT NULL AND song IS NOT NULL)
           AS distinct_songs,
       epoch_ms(min(ts)) AS first_play, epoch_ms(max(ts)) AS last_play,
       (count(*) FILTER (WHERE level = 'paid'))::DOUBLE / count(*) AS paid_share
FROM p WHERE userId <> '' GROUP BY 1
"""

# ---------------------------------------------------------------- sessions and traffic


def sessions_of_log(log: DataFrame) -> DataFrame:
    e = distinct_events(log).where(F.col("sessionId").isNotNull())
    is_play = F.col("page") == "NextSong"
    return e.groupBy(F.col("sessionId").alias("session_id")).agg(
        F.min(user_or_null()).alias("user_id"),
        cal.epoch_ms_to_timestamp(F.min("ts")).alias("start_time"),
        cal.epoch_ms_to_timestamp(F.max("ts")).alias("end_time"),
        F.count(F.lit(1)).alias("events"),
        F.count(F.when(is_play, 1)).alias("plays"),
        F.coalesce(F.sum(F.when(is_play, F.col("length"))), F.lit(0.0)).alias("listen_seconds"),
        F.max("itemInSession").alias("max_item"),
    )


def session_summary(spark: SparkSession, lake_dir: str) -> DataFrame:
    """One row per listening session: user, span, events, plays, time listened."""
    use_utc(spark)
    return sessions_of_log(tables.listen_events(spark, lake_dir))


SESSION_SUMMARY_SQL = f"""
WITH e AS ({DISTINCT_EVENTS_SQL})
SELECT sessionId AS session_id, min(CASE WHEN userId <> '' THEN userId END) AS user_id,
       epoch_ms(min(ts)) AS start_time, epoch_ms(max(ts)) AS end_time,
       count(*) AS events, count(*) FILTER (WHERE page = 'NextSong') AS plays,
       coalesce(sum(length) FILTER (WHERE page = 'NextSong'), 0.0) AS listen_seconds,
       max(itemInSession) AS max_item
FROM e WHERE sessionId IS NOT NULL GROUP BY 1
"""


def session_depth_by_level(log: DataFrame) -> DataFrame:
    p = distinct_plays(log)
    out = p.groupBy("level").agg(
        F.count(F.lit(1)).alias("plays"),
        F.count_distinct("sessionId").alias("sessions"),
        F.sum("length").alias("listen_seconds"),
    )
    return out.select(
        "level",
        "plays",
        "sessions",
        F.when(F.col("sessions") > 0, F.col("plays") / F.col("sessions")).alias("plays_per_session"),
        "listen_seconds",
    )


def session_length_by_level(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Compare session depth of free and paid listening."""
    return session_depth_by_level(tables.listen_events(spark, lake_dir))


SESSION_LENGTH_BY_LEVEL_SQL = f"""
WITH p AS ({DISTINCT_PLAYS_SQL}),
g AS (SELECT level, count(*) AS plays, count(DISTINCT sessionId) AS sessions,
             sum(length) AS listen_seconds FROM p GROUP BY 1)
SELECT level, plays, sessions,
       CASE WHEN sessions > 0 THEN plays::DOUBLE / sessions END AS plays_per_session,
       listen_seconds
FROM g
"""


def traffic_by_page_auth(log: DataFrame) -> DataFrame:
    e = distinct_events(log)
    return e.groupBy("page", "auth", "method", "status").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct(user_or_null()).alias("users"),
        F.count_distinct("sessionId").alias("sessions"),
    )


def page_auth_counts(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Traffic by page, authentication state, method and status."""
    return traffic_by_page_auth(tables.listen_events(spark, lake_dir))


PAGE_AUTH_COUNTS_SQL = f"""
WITH e AS ({DISTINCT_EVENTS_SQL})
SELECT page, auth, method, status, count(*) AS events,
       count(DISTINCT CASE WHEN userId <> '' THEN userId END) AS users,
       count(DISTINCT sessionId) AS sessions
FROM e GROUP BY 1, 2, 3, 4
"""


def plays_by_location_and_month(log: DataFrame) -> DataFrame:
    p = distinct_plays(log).where(F.col("ts").isNotNull())
    d = cal.utc_date("ts")
    return p.groupBy(
        "location", F.year(d).alias("year"), F.month(d).alias("month")
    ).agg(
        F.count(F.lit(1)).alias("plays"),
        F.count_distinct(user_or_null()).alias("listeners"),
    )


def plays_by_location_month(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Plays and listeners per user location and month."""
    return plays_by_location_and_month(tables.listen_events(spark, lake_dir))


PLAYS_BY_LOCATION_MONTH_SQL = f"""
WITH p AS ({DISTINCT_PLAYS_SQL})
SELECT location, CAST(year(epoch_ms(ts)) AS INTEGER) AS year,
       CAST(month(epoch_ms(ts)) AS INTEGER) AS month, count(*) AS plays,
       count(DISTINCT CASE WHEN userId <> '' THEN userId END) AS listeners
FROM p WHERE ts IS NOT NULL GROUP BY 1, 2, 3
"""

# ---------------------------------------------------------------- user lifecycle


def cancellations(log: DataFrame) -> DataFrame:
    e = distinct_events(log).where(is_user())
    cancel = e.where((F.col("page") == "Cancellation Confirmation") & F.col("ts").isNotNull())
    # Earliest cancellation; among ties the smallest non-null level.
    first_cancel = cancel.groupBy("userId").agg(
        F.min(F.struct("ts", F.col("level").isNull().alias("no_level"), "level")).alias("c")
    )
    per_user = (
        join_per_key(e, first_cancel, "userId", spread_by=["ts"])
        .groupBy("userId", "c")
        .agg(
            F.count(
                F.when((F.col("page") == "NextSong") & (F.col("ts") <= F.col("c.ts")), 1)
            ).alias("plays"),
            F.max("ts").alias("last_ts"),
        )
    )
    return per_user.select(
        F.col("userId").alias("user_id"),
        cal.epoch_ms_to_timestamp(F.col("c.ts")).alias("cancel_time"),
        F.col("c.level").alias("level"),
        "plays",
        cal.epoch_ms_to_timestamp("last_ts").alias("last_event"),
    )


def churned_users(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Users who cancelled: when, at which level, and how much they had listened."""
    use_utc(spark)
    return cancellations(tables.listen_events(spark, lake_dir))


CHURNED_USERS_SQL = f"""
WITH e AS ({DISTINCT_EVENTS_SQL}),
u AS (SELECT * FROM e WHERE userId <> ''),
c AS (SELECT userId, min(ts) AS cts FROM u
      WHERE page = 'Cancellation Confirmation' AND ts IS NOT NULL GROUP BY 1),
cl AS (SELECT c.userId, c.cts, min(u.level) AS level FROM c JOIN u
       ON u.userId = c.userId AND u.ts = c.cts AND u.page = 'Cancellation Confirmation'
       GROUP BY 1, 2)
SELECT cl.userId AS user_id, epoch_ms(cl.cts) AS cancel_time, cl.level,
       count(*) FILTER (WHERE u.page = 'NextSong' AND u.ts <= cl.cts) AS plays,
       epoch_ms(max(u.ts)) AS last_event
FROM cl JOIN u ON u.userId = cl.userId GROUP BY cl.userId, cl.cts, cl.level
"""


def upgrades(log: DataFrame) -> DataFrame:
    p = distinct_plays(log).where(is_user() & F.col("ts").isNotNull())
    # Pre-aggregate to (user, level, ts) so that the joins below move counts,
    # not play rows.
    by_ts = p.groupBy("userId", "level", "ts").agg(F.count(F.lit(1)).alias("n"))
    free = by_ts.where(F.col("level") == "free")
    paid = by_ts.where(F.col("level") == "paid")
    first_free = free.groupBy("userId").agg(F.min("ts").alias("first_free"))
    upgrade = (
        join_per_key(paid, first_free, "userId", spread_by=["ts"])
        .where(F.col("ts") > F.col("first_free"))
        .groupBy("userId", "first_free")
        .agg(F.min("ts").alias("upgrade"))
    )
    before = (
        join_per_key(free, upgrade, "userId", spread_by=["ts"])
        .where(F.col("ts") < F.col("upgrade"))
        .groupBy("userId")
        .agg(F.sum("n").alias("free_plays_before"))
    )
    return upgrade.join(before, "userId", "left").select(
        F.col("userId").alias("user_id"),
        cal.epoch_ms_to_timestamp("first_free").alias("first_free"),
        cal.epoch_ms_to_timestamp("upgrade").alias("upgrade_time"),
        F.coalesce(F.col("free_plays_before"), F.lit(0)).cast("long").alias("free_plays_before"),
    )


def paid_conversions(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Users who upgraded from free to paid, when, and their free plays before it."""
    use_utc(spark)
    return upgrades(tables.listen_events(spark, lake_dir))


PAID_CONVERSIONS_SQL = f"""
WITH p AS (SELECT * FROM ({DISTINCT_PLAYS_SQL}) WHERE userId <> '' AND ts IS NOT NULL),
ff AS (SELECT userId, min(ts) AS first_free FROM p WHERE level = 'free' GROUP BY 1),
up AS (SELECT p.userId, ff.first_free, min(p.ts) AS upgrade FROM p JOIN ff USING (userId)
       WHERE p.level = 'paid' AND p.ts > ff.first_free GROUP BY 1, 2)
SELECT up.userId AS user_id, epoch_ms(up.first_free) AS first_free,
       epoch_ms(up.upgrade) AS upgrade_time,
       (SELECT count(*) FROM p WHERE p.userId = up.userId AND p.level = 'free'
          AND p.ts < up.upgrade) AS free_plays_before
FROM up
"""


def first_play_days(log: DataFrame) -> DataFrame:
    p = distinct_plays(log).where(F.col("ts").isNotNull())
    first = (
        p.where(is_user())
        .groupBy("userId")
        .agg(F.min("ts").alias("first_ts"))
        .groupBy(cal.utc_date("first_ts").alias("day"))
        .agg(F.count(F.lit(1)).alias("new_listeners"))
    )
    span = p.agg(F.min("ts").alias("lo"), F.max("ts").alias("hi"))
    days = span.select(
        F.explode(F.sequence(cal.utc_date("lo"), cal.utc_date("hi"))).alias("day")
    )
    # One row per calendar day of the log: a window over it holds days, not events.
    running = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    out = days.join(first, "day", "left").select(
        "day", F.coalesce(F.col("new_listeners"), F.lit(0)).alias("new_listeners")
    )
    return out.select(
        "day",
        "new_listeners",
        F.sum("new_listeners").over(running).cast("long").alias("total_listeners"),
    )


def new_listeners_per_day(spark: SparkSession, lake_dir: str) -> DataFrame:
    """First-time listeners and the running total of listeners per day."""
    return first_play_days(tables.listen_events(spark, lake_dir))


NEW_LISTENERS_PER_DAY_SQL = f"""
WITH p AS (SELECT * FROM ({DISTINCT_PLAYS_SQL}) WHERE ts IS NOT NULL),
f AS (SELECT CAST(epoch_ms(min(ts)) AS DATE) AS day FROM p WHERE userId <> '' GROUP BY userId),
n AS (SELECT day, count(*) AS c FROM f GROUP BY 1),
d AS (SELECT CAST(g AS DATE) AS day FROM (SELECT min(ts) AS lo, max(ts) AS hi FROM p),
      generate_series(CAST(epoch_ms(lo) AS DATE), CAST(epoch_ms(hi) AS DATE), INTERVAL 1 DAY) AS t(g))
SELECT d.day, coalesce(n.c, 0) AS new_listeners,
       CAST(sum(coalesce(n.c, 0)) OVER (ORDER BY d.day) AS BIGINT) AS total_listeners
FROM d LEFT JOIN n USING (day)
"""


def hourly_series(log: DataFrame) -> DataFrame:
    p = distinct_plays(log).where(F.col("ts").isNotNull())
    p = p.withColumn("h", cal.hour_start_ms("ts"))
    per_hour = p.groupBy("h").agg(
        F.count(F.lit(1)).alias("plays"),
        F.count_distinct(user_or_null()).alias("listeners"),
    )
    span = p.agg(F.min("h").alias("lo"), F.max("h").alias("hi"))
    # One row per clock hour of the log's span: bounded by time, not by data.
    hours = span.select(
        F.explode(F.sequence("lo", "hi", F.lit(cal.MS_PER_HOUR).cast("long"))).alias("h")
    )
    return hours.join(per_hour, "h", "left").select(
        cal.epoch_ms_to_timestamp("h").alias("hour_start"),
        F.coalesce(F.col("plays"), F.lit(0)).alias("plays"),
        F.coalesce(F.col("listeners"), F.lit(0)).alias("listeners"),
    )


def hourly_play_series(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Gap-free hourly series of plays and listeners, zero-filled."""
    use_utc(spark)
    return hourly_series(tables.listen_events(spark, lake_dir))


HOURLY_PLAY_SERIES_SQL = f"""
WITH p AS (SELECT * FROM ({DISTINCT_PLAYS_SQL}) WHERE ts IS NOT NULL),
g AS (SELECT date_trunc('hour', epoch_ms(ts)) AS h, count(*) AS plays,
             count(DISTINCT CASE WHEN userId <> '' THEN userId END) AS listeners
      FROM p GROUP BY 1),
d AS (SELECT g AS h FROM (SELECT min(h) AS lo, max(h) AS hi FROM g),
      generate_series(lo, hi, INTERVAL 1 HOUR) AS t(g))
SELECT d.h AS hour_start, coalesce(g.plays, 0) AS plays, coalesce(g.listeners, 0) AS listeners
FROM d LEFT JOIN g USING (h)
"""


def concurrent_plays(log: DataFrame) -> DataFrame:
    """Most plays at one instant of each UTC day, and the first such instant.

    Starts and ends are summed per instant. Running totals are formed within
    clock hours, on top of the total of all hours before, so no task gets more than
    the instants of one hour, however many plays they have.
    """
    seconds = F.when(~F.isnan("length") & (F.abs("length") != float("inf")), F.floor("length"))
    p = distinct_plays(log).select("ts", (F.col("ts") + seconds * 1000).alias("end")).where(seconds >= 1)
    changes = p.select(F.explode(F.array(F.struct(F.col("ts").alias("at"), F.lit(1).alias("n")), F.struct(F.col("end").alias("at"), F.lit(-1).alias("n")))).alias("c"))
    instants = changes.groupBy("c.at").agg(F.sum("c.n").alias("n")).withColumn("h", cal.hour_start_ms("at"))
    per_hour = instants.groupBy("h").agg(F.sum("n").alias("n"))
    span = per_hour.agg(F.min("h").alias("lo"), F.max("h").alias("hi"))
    # One row per clock hour of the log's span: bounded by time, not by data.
    hours = span.select(F.explode(F.sequence("lo", "hi", F.lit(cal.MS_PER_HOUR).cast("long"))).alias("h"))
    earlier = Window.orderBy("h").rowsBetween(Window.unboundedPreceding, -1)
    hours = hours.join(per_hour, "h", "left").select("h", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("n"))
    # Each hour starts with the plays that still run.
    steps = instants.select("h", "at", "n").unionByName(hours.select("h", F.col("h").alias("at"), "n")).groupBy("h", "at").agg(F.sum("n").alias("n"))
    so_far = Window.partitionBy("h").orderBy("at")
    running = steps.select("at", F.sum("n").over(so_far).alias("plays")).where("plays > 0")
    peak = F.max(F.struct("plays", (-F.col("at")).alias("before"))).alias("peak")
    return running.groupBy(cal.utc_date("at").alias("day")).agg(peak).select(
        "day", F.col("peak.plays").alias("peak_plays"), cal.epoch_ms_to_timestamp(-F.col("peak.before")).alias("peak_time")
    )


def peak_concurrent_plays(spark: SparkSession, lake_dir: str) -> DataFrame:
    """How many songs play at once at each day's peak."""
    use_utc(spark)
    return concurrent_plays(tables.listen_events(spark, lake_dir))


PEAK_CONCURRENT_PLAYS_SQL = f"""
WITH p AS (SELECT ts AS a, ts + 1000 * CAST(floor(length) AS BIGINT) AS b FROM ({DISTINCT_PLAYS_SQL})
           WHERE ts IS NOT NULL AND isfinite(length) AND length >= 1),
c AS (SELECT a AS t, 1 AS n FROM p UNION ALL SELECT b, -1 FROM p UNION ALL
      SELECT unnest(range((SELECT min(a) FROM p) // 86400000 * 86400000, (SELECT max(b) FROM p), 86400000)), 0),
r AS (SELECT t, sum(sum(n)) OVER (ORDER BY t) AS plays FROM c GROUP BY t)
SELECT CAST(epoch_ms(t) AS DATE) AS day, CAST(plays AS BIGINT) AS peak_plays, epoch_ms(t) AS peak_time
FROM r WHERE plays > 0 QUALIFY row_number() OVER (PARTITION BY t // 86400000 ORDER BY plays DESC, t) = 1
"""


def retention_cohorts(log: DataFrame) -> DataFrame:
    p = distinct_plays(log).where(is_user() & F.col("ts").isNotNull())
    active = p.select("userId", cal.week_start("ts").alias("week")).distinct()
    cohort = active.groupBy("userId").agg(F.min("week").alias("cohort_week"))
    sizes = cohort.groupBy("cohort_week").agg(F.count(F.lit(1)).alias("cohort_size"))
    offsets = (
        active.join(cohort, "userId")
        .groupBy(
            "cohort_week",
            (F.datediff("week", "cohort_week") / 7).cast("int").alias("week_offset"),
        )
        .agg(F.count(F.lit(1)).alias("active_users"))
    )
    return offsets.join(sizes, "cohort_week").select(
        "cohort_week",
        "week_offset",
        "cohort_size",
        "active_users",
        (F.col("active_users") / F.col("cohort_size")).alias("retention"),
    )


def weekly_retention_cohorts(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Weekly listener retention by cohort of first-play week (weeks start Monday)."""
    return retention_cohorts(tables.listen_events(spark, lake_dir))


WEEKLY_RETENTION_COHORTS_SQL = f"""
WITH p AS (SELECT * FROM ({DISTINCT_PLAYS_SQL}) WHERE userId <> '' AND ts IS NOT NULL),
a AS (SELECT DISTINCT userId,
             CAST(epoch_ms(ts) AS DATE) - CAST(isodow(epoch_ms(ts)) - 1 AS INTEGER) AS week FROM p),
c AS (SELECT userId, min(week) AS cohort_week FROM a GROUP BY 1),
s AS (SELECT cohort_week, count(*) AS cohort_size FROM c GROUP BY 1),
o AS (SELECT c.cohort_week, CAST((a.week - c.cohort_week) / 7 AS INTEGER) AS week_offset,
             count(*) AS active_users FROM a JOIN c USING (userId) GROUP BY 1, 2)
SELECT o.cohort_week, o.week_offset, s.cohort_size, o.active_users,
       o.active_users::DOUBLE / s.cohort_size AS retention
FROM o JOIN s USING (cohort_week)
"""

# ---------------------------------------------------------------- plays and calendar rows


def song_plays(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Every play row of the log, all columns unchanged, duplicates kept."""
    return play_rows(tables.listen_events(spark, lake_dir))


SONG_PLAYS_SQL = "SELECT * FROM listen_events WHERE page = 'NextSong'"


def calendar_of_events(log: DataFrame) -> DataFrame:
    e = log.where(F.col("ts").isNotNull())
    return e.select(
        "ts",
        "sessionId",
        "itemInSession",
        cal.epoch_ms_to_timestamp("ts").alias("event_time"),
        *cal.calendar_parts("ts"),
    )


def play_calendar_parts(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Each timed event's epoch-millisecond time as a timestamp and calendar parts."""
    use_utc(spark)
    return calendar_of_events(tables.listen_events(spark, lake_dir))


def _calendar_sql(t: str) -> str:
    return (
        f"CAST(hour({t}) AS INTEGER) AS hour, CAST(day({t}) AS INTEGER) AS day, "
        f"CAST(week({t}) AS INTEGER) AS week, CAST(month({t}) AS INTEGER) AS month, "
        f"CAST(year({t}) AS INTEGER) AS year, CAST(isodow({t}) - 1 AS INTEGER) AS weekday"
    )


PLAY_CALENDAR_PARTS_SQL = f"""
SELECT ts, sessionId, itemInSession, epoch_ms(ts) AS event_time, {_calendar_sql("epoch_ms(ts)")}
FROM listen_events WHERE ts IS NOT NULL
"""


def display_strings(log: DataFrame) -> DataFrame:
    p = play_rows(log).where(F.col("ts").isNotNull())
    return p.select(
        "ts",
        cal.format_date("ts").alias("date"),
        cal.format_month_first("ts").alias("stamp"),
        cal.format_as_seconds_date("ts").alias("seconds_reading"),
    )


def play_date_strings(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Display strings of each play time, including the seconds-for-milliseconds reading."""
    return display_strings(tables.listen_events(spark, lake_dir))


PLAY_DATE_STRINGS_SQL = """
SELECT ts, strftime(epoch_ms(ts), '%Y-%m-%d') AS date,
       strftime(epoch_ms(ts), '%m-%d-%Y %H:%M:%S') AS stamp,
       strftime(make_timestamp(ts * 1000000), '%Y-%m-%d') AS seconds_reading
FROM listen_events WHERE page = 'NextSong' AND ts IS NOT NULL
"""
