"""Stationary random-walk score (PageRank) of a weighted directed graph.

The walk follows an out-edge of the current node with probability ``d``,
proportionally to edge weight, and otherwise jumps to a uniformly random
node; a node without out-edges jumps uniformly at random::

    r(v) = (1 - d) / N + d * ( sum_{u -> v} r(u) * w(u, v) / out(u)  +  D / N )

with D the rank mass of the nodes without out-edges.

Power iteration runs as DataFrame joins and aggregations only. The mass of
the nodes without out-edges is routed through extra nodes: each such node
sends ``d * r(u)`` to the sink, the sink sends an N-th of its mass to every
relay, and a relay passes what it holds to each node of its own range of ids.
At the fixed point the sink holds exactly ``d * D`` and every real node
receives ``d * D / N``, so the real nodes' ranks solve the equation above.
A relay serves a bounded number of nodes, so no extra node gathers the edges
of a whole large graph in one task. No per-step scalar has to go through the
driver, so several steps chain lazily into one job; lineage is cut with a
reliable checkpoint in the session's checkpoint folder after every block,
where convergence is also checked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from songlake.operators.indexing import dense_index
from songlake.session import checkpoint_root

_SINK = 0  # real nodes get ids 1..N, relays -1, -2, ...
NODES_PER_RELAY = 100_000
EDGES_PER_PARTITION = 2_000_000


def page_rank(
    spark: SparkSession,
    edges: DataFrame,
    damping: float = 0.85,
    tol: float = 1e-8,
    max_steps: int = 1000,
    steps_per_block: int = 15,
    nodes_per_relay: int = NODES_PER_RELAY,
) -> DataFrame:
    """Ranks of the nodes of ``edges(src, dst, weight)``; they sum to 1.

    Stops when no rank changed by more than ``tol`` (relative) in the last
    step of a block; since each step shrinks the error by about ``d``, the
    remaining relative error is then below ``tol * d / (1 - d)``. Returns
    ``node, rank, out_weight``.
    """
    checkpoint_root(spark)
    out_w = edges.groupBy(F.col("src").alias("node")).agg(F.sum("weight").alias("out_weight"))
    names = edges.select(F.col("src").alias("node")).union(edges.select(F.col("dst").alias("node")))
    nodes = (
        names.distinct()
        .join(out_w, "node", "left")
        .select("node", F.coalesce("out_weight", F.lit(0)).cast("long").alias("out_weight"))
    )
    # Dense integer ids 1..N keep the iterated tables narrow.
    nodes = dense_index(nodes, "id").withColumn("id", F.col("id") + 1).checkpoint()
    n = nodes.count()
    if n == 0:
        return nodes.select("node", F.lit(0.0).alias("rank"), "out_weight")
    ids = nodes.select("node", "id")
    real = (
        edges.join(ids.withColumnRenamed("node", "src").withColumnRenamed("id", "s"), "src")
        .join(ids.withColumnRenamed("node", "dst").withColumnRenamed("id", "t"), "dst")
        .join(out_w.withColumnRenamed("node", "src"), "src")
        .select("s", "t", (F.lit(damping) * F.col("weight") / F.col("out_weight")).alias("p"))
    )
    to_sink = nodes.where(F.col("out_weight") == 0).select(
        F.col("id").alias("s"), F.lit(_SINK).cast("long").alias("t"), F.lit(damping).alias("p")
    )
    relays = spark.range(-n // nodes_per_relay, 0).withColumnRenamed("id", "relay")
    to_relays = relays.select(F.lit(_SINK).cast("long").alias("s"), F.col("relay").alias("t"), F.lit(1.0 / n).alias("p"))
    relay_of = -F.ceil(F.col("id") / F.lit(nodes_per_relay)).cast("long")
    from_relays = nodes.select(relay_of.alias("s"), F.col("id").alias("t"), F.lit(1.0).alias("p"))
    trans = real.unionByName(to_sink).unionByName(to_relays).unionByName(from_relays).checkpoint()
    # Size the iterated edge table to its rows: a small graph runs every step
    # in one task (per-task overhead dominates), a large one spreads out.
    parts = max(1, -(-trans.count() // EDGES_PER_PARTITION))
    trans = trans.repartition(parts, "s").checkpoint()
    teleport = (1.0 - damping) / n
    extra = relays.select(F.col("relay").alias("id")).unionByName(spark.range(_SINK, _SINK + 1))
    targets = nodes.select(F.col("id").alias("t"), F.lit(teleport).alias("base")).unionByName(
        extra.select(F.col("id").alias("t"), F.lit(0.0).alias("base"))
    ).checkpoint()

    base = targets.select("t", F.col("base").alias("x"))

    def step(r: DataFrame, keep_previous: bool = False) -> DataFrame:
        # One shuffle per step: the flow along edges and the teleport share
        # of every node are summed by a single aggregation.
        moved = trans.join(r.select(F.col("id").alias("s"), "rank"), "s").select(
            "t", (F.col("p") * F.col("rank")).alias("x")
        )
        out = moved.unionByName(base).groupBy(F.col("t").alias("id")).agg(F.sum("x").alias("rank"))
        if keep_previous:
            out = out.join(r.select("id", F.col("rank").alias("previous")), "id")
        return out

    ranks = nodes.select("id", F.lit(1.0 / n).alias("rank")).unionByName(
        extra.select("id", F.lit(0.0).alias("rank"))
    ).checkpoint()
    done = 0
    while done < max_steps:
        new = ranks
        for i in range(steps_per_block):
            new = step(new, keep_previous=i == steps_per_block - 1)
        # Persist first so that writing the checkpoint does not recompute the block.
        cached = new.persist()
        new = cached.checkpoint()
        cached.unpersist()
        done += steps_per_block
        delta = (
            new.where(F.col("id") > _SINK)
            .agg(F.max(F.abs(F.col("rank") - F.col("previous")) / F.col("rank")))
            .first()[0]
        )
        ranks = new.select("id", "rank")
        if delta is not None and delta < tol:
            break
    # Mass still in transit through the extra nodes is a few parts in 1e8;
    # rescale the real nodes so that the ranks sum to exactly 1.
    real_ranks = ranks.join(nodes, "id")
    total = real_ranks.agg(F.sum("rank")).first()[0]
    return real_ranks.select("node", (F.col("rank") / F.lit(total)).alias("rank"), "out_weight")
