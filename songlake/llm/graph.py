"""Connected components of links between ids, as repeated joins and aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from songlake.llm.common import stored


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (smallest id that it reaches) of every node of the links (a, b).

    Each round ties the neighbours of a node, and the node itself, to the
    smallest of them. Paths shorten by about half per round; the rounds end when every
    component is a star around its smallest id and the links stay the same.
    """
    links = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    mark = None
    while True:
        size = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if size == mark:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        mark = size
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
        tied = both.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = stored(tied.union(least.select("a", "least")).where("a <> b").distinct(), "links")
