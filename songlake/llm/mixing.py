"""Mix sources to target weights: how many words to take of every document.

Sources are ranked by name (code point order, null last) and weigh 5, 2, 1,
5, 2, 1, ... Together they share ``share`` times all words. A source is
repeated ``max_repeat`` times at most; what it cannot use is shared again by
weight among the others.

Inside a source the documents stand in a random but reproducible order, by a
hash of their id. The source's budget is cut from that order: whole epochs
first, then the documents at the front until the budget is used up, the last
of them in part.

No task holds a whole source. The hash range of a source is cut into slices
of about ``SLICE_ROWS`` documents; a window adds up each slice, and a window
over the slice totals gives each slice its offset.

Null texts have no words. Rows that repeat an id are separate documents.
Sources without words get target 0. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from songlake.llm.common import WORD, stored, text_or_empty

SLICE_ROWS = 4_000


def word_counts(docs: DataFrame) -> DataFrame:
    """doc_id, source and size (words in the text) of every document."""
    return docs.select("doc_id", "source", F.regexp_count(text_or_empty(), F.lit(WORD)).cast("long").alias("size"))


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, max_repeat: float) -> DataFrame:
    """One row per source: source_no, source, source_size, n_docs and its target in words.

    Every source takes ``weight * level`` words unless that is above its cap.
    With the sources in order of cap per weight, the level that would hold if
    all earlier ones were full rises up to the first source that is not full,
    and falls after it: the level wanted is the largest.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_room = Window.orderBy("room", "source_no").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    sources = (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("n_docs"))
        .withColumn("source_no", F.row_number().over(by_name))
        .withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), ((F.col("source_no") - 1) % len(weights) + 1).cast("int")))
        .withColumn("cap", F.col("source_size") * F.lit(float(max_repeat)))
        .withColumn("room", F.col("cap") / F.col("weight"))
    )
    full = F.coalesce(F.sum("cap").over(by_room), F.lit(0.0))
    gone = F.coalesce(F.sum("weight").over(by_room), F.lit(0.0))
    level = (F.sum("source_size").over(everything) * share - full) / (F.sum("weight").over(everything) - gone)
    return sources.withColumn("level", level).select(
        "source_no", "source", "source_size", "n_docs",
        F.least("cap", F.col("weight") * F.max("level").over(everything)).alias("target"),
    )


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = (5, 2, 1),
    share: float = 1.5,
    max_repeat: float = 2.0,
    seed: int = 42,
) -> DataFrame:
    """doc_id, size, source_size, target and taken (words the mix takes, repeats counted)."""
    sizes = stored(word_counts(docs), "mix-sizes")
    targets = stored(source_targets(sizes, weights, share, max_repeat), "mix-targets")
    place = F.xxhash64(F.lit(seed), "doc_id")
    n_slices = F.ceil(F.col("n_docs") / SLICE_ROWS)
    keyed = (
        sizes.join(targets.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")))
        .withColumn("place", place)
        # The upper 31 bits of the place, read as a fraction of their range, pick the slice.
        .withColumn("slice", F.floor(F.shiftrightunsigned("place", 33) * n_slices / F.lit(float(1 << 31))))
        .withColumn("place", F.shiftrightunsigned("place", 1))
    )
    before_slice = Window.partitionBy("source_no").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        keyed.groupBy("source_no", "slice").agg(F.sum("size").alias("_total"))
        .select("source_no", "slice", F.coalesce(F.sum("_total").over(before_slice), F.lit(0)).alias("offset"))
    )
    in_slice = (
        Window.partitionBy("source_no", "slice").orderBy("place", "doc_id", "size")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    budget = F.round("target").cast("long")
    epochs = F.coalesce(F.floor(F.try_divide(budget, F.col("source_size"))), F.lit(0))
    rest = budget - epochs * F.col("source_size")
    before = F.col("offset") + F.col("upto") - F.col("size")
    return (
        keyed.withColumn("upto", F.sum("size").over(in_slice))
        .join(offsets, ["source_no", "slice"])
        .select(
            "doc_id", "size", "source_size", "target",
            (epochs * F.col("size") + F.greatest(F.lit(0), F.least("size", rest - before))).cast("long").alias("taken"),
        )
    )
