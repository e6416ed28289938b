"""Find texts within two edits of each other without comparing all pairs.

An edit inserts, deletes or replaces one character. Two texts are near if
their edits are at most two and at most a fifth of the shorter one's length.
The shorter text is cut into one segment more than the edits allowed. Edits
can't touch all segments, so one of them stands in the longer text, moved by
no more places than there are edits. These segments are the keys of an
ordinary join; only texts that share one are compared.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MOST_EDITS = 2


def allowed_edits(length: str) -> str:
    return f"least({MOST_EDITS}, {length} div 5)"


def own_segments(text: str) -> Column:
    """Segments of a text as the shorter one: its length, the segment's number and characters."""
    n, parts = f"length({text})", f"({allowed_edits(f'length({text})')} + 1)"
    return F.expr(
        f"transform(sequence(0, int({parts} - 1)), k -> struct({n} AS n, k AS k,"
        f" substring({text}, int(k * {n} div {parts}) + 1, int((k + 1) * {n} div {parts} - k * {n} div {parts})) AS part))"
    )


def possible_segments(text: str) -> Column:
    """What the segments of a near text that is not longer can be, in the same form."""
    shorter = f"filter(sequence(greatest(length({text}) - {MOST_EDITS}, 0), length({text})), n -> length({text}) - n <= {allowed_edits('n')})"
    at = "k * n div (e + 1)"
    return F.expr(
        f"array_distinct(flatten(flatten(transform(transform({shorter}, n -> struct(n, int({allowed_edits('n')}) AS e)), s ->"
        f" transform(sequence(0, s.e), k -> transform(filter(sequence(-s.e, s.e), d ->"
        f" {at.replace('n div', 's.n div').replace('(e', '(s.e')} + d >= 0), d -> struct(s.n AS n, k AS k, substring({text},"
        f" int(k * s.n div (s.e + 1)) + d + 1, int((k + 1) * s.n div (s.e + 1) - k * s.n div (s.e + 1))) AS part)))))))"
    )


def near_pairs(some: DataFrame, others: DataFrame, group: Sequence[str] = ()) -> DataFrame:
    """``group``, ``text``, ``other`` and their ``edits``, for near texts of ``some`` and ``others`` with equal group, ``text`` not the longer one.

    Both inputs have the columns of ``group`` and ``text``, each row once.
    """
    short = some.select(*group, "text", F.explode(own_segments("text")).alias("key"))
    long = others.select(*group, F.col("text").alias("other"), F.explode(possible_segments("text")).alias("key"))
    found = short.join(long, [*group, "key"]).select(*group, "text", "other").distinct()
    edits = F.levenshtein("text", "other", MOST_EDITS)
    return found.withColumn("edits", edits).where(f"edits BETWEEN 0 AND {allowed_edits('length(text)')}")
