"""Rules that turn raw log rows into events and plays.

* A play is an event whose ``page`` is exactly ``'NextSong'`` (case and blanks
  matter; a null page is not a play).
* Rows equal in every column but ``log_file`` are the same event delivered
  twice (the same event can sit in two daily files) and count once.
* A user is a ``userId`` that is neither null nor empty; logged-out events
  carry an empty one.

De-duplication is an exact ``DISTINCT`` over all event columns; hashing all
columns spreads even the heaviest user's rows over every reducer. Rows are
shuffled before they are compared: few are repeated, and a task that compared
the rows of its part of a file first would hold nearly all of them in memory.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from songlake.schemas import EVENT_COLUMNS

PLAY_PAGE = "NextSong"


def play_rows(log: DataFrame) -> DataFrame:
    """Rows that are song plays, duplicates kept."""
    return log.where(F.col("page") == F.lit(PLAY_PAGE))


def distinct_events(log: DataFrame) -> DataFrame:
    """One row per distinct event (all columns but ``log_file``)."""
    return log.select(*EVENT_COLUMNS).repartition(*EVENT_COLUMNS).distinct()


def distinct_plays(log: DataFrame) -> DataFrame:
    """One row per distinct play."""
    return distinct_events(play_rows(log))


def is_user(c: str | Column = "userId") -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return c.isNotNull() & (c != F.lit(""))


def user_or_null(c: str = "userId") -> Column:
    """The user id, or null for anonymous events (for distinct counts)."""
    return F.when(is_user(c), F.col(c))


# DuckDB SQL fragments stating the same rules, for the reference queries.
DISTINCT_PLAYS_SQL = (
    "SELECT DISTINCT " + ", ".join(EVENT_COLUMNS) + " FROM listen_events WHERE page = 'NextSong'"
)
DISTINCT_EVENTS_SQL = "SELECT DISTINCT " + ", ".join(EVENT_COLUMNS) + " FROM listen_events"
