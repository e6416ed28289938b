"""How listeners move: level periods, artist-to-artist flow, shared audiences.

These jobs need each user's or session's events in order. They use the
skew-safe ordered scans of ``operators.ordered`` rather than windows over a
whole user or session, because one user can hold a large share of the log.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from songlake.functions import calendar as cal
from songlake.operators.events import DISTINCT_EVENTS_SQL, DISTINCT_PLAYS_SQL
from songlake.operators.events import distinct_events, distinct_plays, is_user
from songlake.operators.indexing import dense_index
from songlake.operators.ordered import running_total, sequence_numbers, with_next, with_previous
from songlake.operators.ranking import page_rank
from songlake.session import use_utc
from songlake.sources import tables

# Ordered scans cut a key's events into pieces of this much event time.
BUCKET_MS = 15 * 60 * 1000


def level_periods(log: DataFrame, bucket_ms: int = BUCKET_MS) -> DataFrame:
    """Maximal runs of a user's consecutive events at the same level."""
    e = distinct_events(log).where(
        F.col("ts").isNotNull() & F.col("level").isNotNull() & is_user()
    ).select("userId", "level", "ts", "sessionId", "itemInSession")
    order = [
        F.col("ts").asc(),
        F.col("sessionId").asc_nulls_first(),
        F.col("itemInSession").asc_nulls_first(),
        F.col("level").asc(),
    ]
    bucket = cal.floor_div("ts", bucket_ms)
    e = sequence_numbers(e, ["userId"], order, bucket).persist()
    flagged = with_previous(e, ["userId"], "pos", ["level"])
    starts = flagged.where(
        F.col("prev_level").isNull() | (F.col("prev_level") != F.col("level"))
    ).select("userId", "level", "ts", "pos")
    starts = sequence_numbers(starts, ["userId"], [F.col("pos").asc()], cal.floor_div("ts", bucket_ms), "k")
    periods = with_next(starts, ["userId"], "k", ["ts", "pos"])
    totals = e.groupBy("userId").agg(F.count(F.lit(1)).alias("total"))
    return periods.join(totals, "userId").select(
        F.col("userId").alias("user_id"),
        "level",
        cal.epoch_ms_to_timestamp("ts").alias("valid_from"),
        cal.epoch_ms_to_timestamp("next_ts").alias("valid_to"),
        F.col("next_ts").isNull().alias("is_current"),
        (F.coalesce(F.col("next_pos"), F.col("total") + 1) - F.col("pos")).alias("events"),
    )


def level_history(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Periods during which each user stayed free or paid (a slowly changing dimension)."""
    use_utc(spark)
    return level_periods(tables.listen_events(spark, lake_dir))


LEVEL_HISTORY_SQL = f"""
WITH e AS (SELECT * FROM ({DISTINCT_EVENTS_SQL})
           WHERE ts IS NOT NULL AND level IS NOT NULL AND userId <> ''),
o AS (SELECT userId, level, ts, row_number() OVER w AS pos, lag(level) OVER w AS prev FROM e
      WINDOW w AS (PARTITION BY userId ORDER BY ts, sessionId NULLS FIRST,
                   itemInSession NULLS FIRST, level)),
t AS (SELECT userId, count(*) AS total FROM o GROUP BY 1),
s AS (SELECT userId, level, ts, pos FROM o WHERE prev IS NULL OR prev <> level),
n AS (SELECT *, lead(ts) OVER (PARTITION BY userId ORDER BY pos) AS next_ts,
             lead(pos) OVER (PARTITION BY userId ORDER BY pos) AS next_pos FROM s)
SELECT userId AS user_id, level, epoch_ms(ts) AS valid_from, epoch_ms(next_ts) AS valid_to,
       next_ts IS NULL AS is_current, coalesce(next_pos, total + 1) - pos AS events
FROM n JOIN t USING (userId)
"""

# ---------------------------------------------------------------- gap sessions

SESSION_GAP_MS = 30 * 60 * 1000


def gap_sessions(log: DataFrame, gap_ms: int = SESSION_GAP_MS, bucket_ms: int = BUCKET_MS) -> DataFrame:
    """Listening sessions per user: a new session starts after more than ``gap_ms`` idle.

    Each play is compared with the user's previous play (a join on position),
    a running total of session starts numbers the sessions, and plays are
    then grouped by (user, session number), which spreads a heavy user's
    sessions over all reducers.
    """
    p = distinct_plays(log).where(is_user() & F.col("ts").isNotNull()).select(
        "userId", "ts", "sessionId"
    )
    bucket = cal.floor_div("ts", bucket_ms)
    order = [F.col("ts").asc(), F.col("sessionId").asc_nulls_first()]
    p = sequence_numbers(p, ["userId"], order, bucket)
    p = with_previous(p, ["userId"], "pos", ["ts"])
    starts = F.when(
        F.col("prev_ts").isNull() | (F.col("ts") - F.col("prev_ts") > F.lit(gap_ms)), 1
    ).otherwise(0)
    p = running_total(p, ["userId"], [F.col("pos").asc()], bucket, starts, "session_no")
    return p.groupBy("userId", "session_no").agg(
        cal.epoch_ms_to_timestamp(F.min("ts")).alias("session_start"),
        cal.epoch_ms_to_timestamp(F.max("ts") + F.lit(gap_ms)).alias("session_end"),
        F.count(F.lit(1)).alias("plays"),
        F.count_distinct("sessionId").alias("log_sessions"),
    ).select(F.col("userId").alias("user_id"), "session_start", "session_end", "plays", "log_sessions")


def listening_sessions(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Thirty-minute gap sessions of every user over the whole stored log."""
    use_utc(spark)
    return gap_sessions(tables.listen_events(spark, lake_dir))


LISTENING_SESSIONS_SQL = f"""
WITH p AS (SELECT * FROM ({DISTINCT_PLAYS_SQL}) WHERE userId <> '' AND ts IS NOT NULL),
o AS (SELECT userId, ts, sessionId,
             CASE WHEN lag(ts) OVER w IS NULL OR ts - lag(ts) OVER w > {SESSION_GAP_MS}
                  THEN 1 ELSE 0 END AS new
      FROM p WINDOW w AS (PARTITION BY userId ORDER BY ts, sessionId NULLS FIRST)),
s AS (SELECT *, sum(new) OVER (PARTITION BY userId ORDER BY ts, sessionId NULLS FIRST
                               ROWS UNBOUNDED PRECEDING) AS n FROM o)
SELECT userId AS user_id, epoch_ms(min(ts)) AS session_start,
       epoch_ms(max(ts) + {SESSION_GAP_MS}) AS session_end, count(*) AS plays,
       count(DISTINCT sessionId) AS log_sessions
FROM s GROUP BY userId, n
"""

# ---------------------------------------------------------------- artist flow


def artist_transitions(log: DataFrame) -> DataFrame:
    """Weighted edges a -> b: consecutive plays of a session with different artists."""
    p = distinct_plays(log).where(
        F.col("artist").isNotNull() & F.col("sessionId").isNotNull() & F.col("ts").isNotNull()
    ).select("sessionId", "artist", "ts", "itemInSession")
    order = [F.col("itemInSession").asc_nulls_first(), F.col("ts").asc(), F.col("artist").asc()]
    bucket = F.coalesce(cal.floor_div("itemInSession", 256), F.lit(-1).cast("long"))
    p = sequence_numbers(p, ["sessionId"], order, bucket)
    pairs = with_previous(p, ["sessionId"], "pos", ["artist"])
    moves = pairs.where(F.col("prev_artist").isNotNull() & (F.col("prev_artist") != F.col("artist")))
    return moves.groupBy(F.col("prev_artist").alias("src"), F.col("artist").alias("dst")).agg(
        F.count(F.lit(1)).alias("weight")
    )


def artist_transition_rank(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Artists ranked by a stationary random walk over within-session transitions."""
    edges = artist_transitions(tables.listen_events(spark, lake_dir))
    ranks = page_rank(spark, edges)
    return ranks.select(F.col("node").alias("artist"), "rank", "out_weight")


# The edge list of the walk, for reference checks of the transitions.
ARTIST_TRANSITIONS_SQL = f"""
WITH p AS (SELECT * FROM ({DISTINCT_PLAYS_SQL})
           WHERE artist IS NOT NULL AND sessionId IS NOT NULL AND ts IS NOT NULL),
o AS (SELECT artist, lag(artist) OVER (PARTITION BY sessionId
          ORDER BY itemInSession NULLS FIRST, ts, artist) AS prev FROM p)
SELECT prev AS src, artist AS dst, count(*) AS weight FROM o
WHERE prev IS NOT NULL AND prev <> artist GROUP BY 1, 2
"""

# ---------------------------------------------------------------- shared audiences


# Artists of a block. Listeners are counted for two blocks at once, in a table of this many rows and columns.
PAIR_CHUNK = 2048


def _count_common(size: int, min_common: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Count common listeners in rows ordered by pair of blocks; each row holds one user's artists of both."""

    def frequent(blocks: tuple[int, int], common: np.ndarray) -> pa.RecordBatch:
        if blocks[0] == blocks[1]:
            common = np.triu(common, 1)
        a, b = np.nonzero(common >= min_common)
        columns = [np.full(len(a), blocks[0]), a, np.full(len(a), blocks[1]), b, common[a, b]]
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["block_a", "a", "block_b", "b", "common"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, common = None, None
        for batch in batches:
            lists = [(c.offsets.to_numpy(), c.values.to_numpy()) for c in (batch.column("in_a"), batch.column("in_b"))]
            (start_a, in_a), (start_b, in_b) = lists
            pairs = zip(batch.column("block_a").to_pylist(), batch.column("block_b").to_pylist())
            for i, blocks in enumerate(pairs):
                if blocks != current:
                    if current is not None:
                        yield frequent(current, common)
                    current, common = blocks, np.zeros((size, size), np.int32)
                a, b = in_a[start_a[i] : start_a[i + 1]], in_b[start_b[i] : start_b[i + 1]]
                common[a[:, None], b] += 1
        if current is not None:
            yield frequent(current, common)

    return count


def shared_listeners(log: DataFrame, min_common: int = 5, chunk: int = PAIR_CHUNK) -> DataFrame:
    """Artist pairs with at least ``min_common`` common listeners, with Jaccard similarity.

    Artists with fewer than ``min_common`` listeners cannot qualify and are
    dropped first. The others are dealt into blocks of at most ``chunk``, and
    each pair of blocks is counted by one task. A user's artists travel as one
    list per block, so what is shuffled grows with the lists and the number of
    blocks, not with the pairs that a user's artists form.
    """
    listens = (
        distinct_plays(log)
        .where(is_user() & F.col("artist").isNotNull())
        .select("userId", "artist")
        .distinct()
        .persist()
    )
    audience = listens.groupBy("artist").agg(F.count(F.lit(1)).alias("listeners"))
    numbered = dense_index(audience.where(F.col("listeners") >= min_common), "id").persist()
    n_artists = numbered.count()
    n_blocks = max(1, -(-n_artists // chunk))
    artists = numbered.select(
        "artist", "listeners", F.pmod("id", F.lit(n_blocks)).alias("block"), cal.floor_div("id", n_blocks).alias("place")
    )
    lists = (
        listens.join(artists, "artist")
        .groupBy("userId", "block")
        .agg(F.collect_list(F.col("place").cast("int")).alias("places"))
    )
    a = lists.select("userId", F.col("block").alias("block_a"), F.col("places").alias("in_a"))
    b = lists.select("userId", F.col("block").alias("block_b"), F.col("places").alias("in_b"))
    both = a.join(b, "userId").where(F.col("block_a") <= F.col("block_b")).drop("userId")
    counted = (
        both.repartition(n_blocks * (n_blocks + 1) // 2, "block_a", "block_b")
        .sortWithinPartitions("block_a", "block_b")
        .mapInArrow(_count_common(-(-n_artists // n_blocks), min_common), "block_a long, a long, block_b long, b long, common long")
    )
    first = artists.select(F.col("block").alias("block_a"), F.col("place").alias("a"), F.col("artist").alias("x"), F.col("listeners").alias("nx"))
    second = artists.select(F.col("block").alias("block_b"), F.col("place").alias("b"), F.col("artist").alias("y"), F.col("listeners").alias("ny"))
    return counted.join(first, ["block_a", "a"]).join(second, ["block_b", "b"]).select(
        F.least("x", "y").alias("artist_a"),
        F.greatest("x", "y").alias("artist_b"),
        "common",
        (F.col("common") / (F.col("nx") + F.col("ny") - F.col("common"))).alias("jaccard"),
    )


def artist_pair_listeners(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Artist pairs sharing at least five listeners, for related-artist lists."""
    return shared_listeners(tables.listen_events(spark, lake_dir))


def related_artists(pairs: DataFrame, places: int) -> DataFrame:
    """The ``places`` artists most alike each artist of the pairs, by Jaccard similarity, common listeners and name."""
    # Both directions in one pass, so that the pairs are computed once.
    ways = [
        F.struct(F.col(of).alias("artist"), F.col(other).alias("related_artist"))
        for of, other in [("artist_a", "artist_b"), ("artist_b", "artist_a")]
    ]
    both = pairs.select(F.inline(F.array(*ways)), "common", "jaccard")
    order = Window.partitionBy("artist").orderBy(F.desc("jaccard"), F.desc("common"), "related_artist")
    ranked = both.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= places)
    return ranked.select("artist", "rank", "related_artist", "common", "jaccard")


def related_artists_top10(spark: SparkSession, lake_dir: str) -> DataFrame:
    """For each artist the ten artists that share the most of its listeners."""
    return related_artists(artist_pair_listeners(spark, lake_dir), 10)


ARTIST_PAIR_LISTENERS_SQL = f"""
WITH l AS (SELECT DISTINCT userId, artist FROM ({DISTINCT_PLAYS_SQL})
           WHERE userId <> '' AND artist IS NOT NULL),
n AS (SELECT artist, count(*) AS listeners FROM l GROUP BY 1),
pr AS (SELECT a.artist AS artist_a, b.artist AS artist_b, count(*) AS common
       FROM l a JOIN l b ON a.userId = b.userId AND a.artist < b.artist GROUP BY 1, 2
       HAVING count(*) >= 5)
SELECT artist_a, artist_b, common,
       common::DOUBLE / (na.listeners + nb.listeners - common) AS jaccard
FROM pr JOIN n na ON na.artist = artist_a JOIN n nb ON nb.artist = artist_b
"""

RELATED_ARTISTS_TOP10_SQL = f"""
WITH pairs AS ({ARTIST_PAIR_LISTENERS_SQL}),
both_ways AS (SELECT artist_a AS artist, artist_b AS related_artist, common, jaccard FROM pairs
              UNION ALL SELECT artist_b, artist_a, common, jaccard FROM pairs)
SELECT artist, rank::INT AS rank, related_artist, common, jaccard
FROM (SELECT *, row_number() OVER (PARTITION BY artist ORDER BY jaccard DESC, common DESC, related_artist) AS rank
      FROM both_ways)
WHERE rank <= 10
"""
