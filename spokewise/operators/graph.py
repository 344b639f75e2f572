"""Graph algorithms on edge DataFrames, iterated as Spark jobs.

Each round is a join plus an aggregation over the edge table; only one or two scalars per
round come back to the driver to decide when to stop. Ranks and labels are checkpointed to
the shared checkpoint folder (every block of rounds for ranks, every round for labels),
which cuts the lineage so a lost executor recomputes at most that much.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

ROUNDS_PER_BLOCK = 5


def pagerank(
    nodes: DataFrame,
    edges: DataFrame,
    damping: float = 0.85,
    rel_tol: float = 1e-7,
) -> DataFrame:
    """PageRank of a directed, weighted graph.

    ``nodes`` has ``node``; ``edges`` has ``src``, ``dst``, ``weight`` (parallel edges are
    summed, self-loops count). Rank mass of dangling nodes (no outgoing weight) is spread
    evenly over all nodes, like the teleport, so ranks sum to 1. Returns (node, rank).

    With teleport and dangling mass both uniform, the rank vector is proportional to the
    solution of ``x = v + d M x`` where ``v = 1/N`` and ``M`` simply loses the mass of
    dangling nodes (Del Corso, Gulli and Romani, 2005). Rounds of that iteration need no
    global sum, so they are chained lazily in blocks of ``ROUNDS_PER_BLOCK``; each block
    is checkpointed and compared with the previous one, and the vector is normalised once
    at the end. Every node carries a zero-weight self row in the transition table, so each
    round is one join and one aggregation and keeps every node.
    """
    spark = nodes.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    nodes = nodes.select("node").distinct().checkpoint(eager=True)
    n = nodes.count()
    if n == 0:
        return nodes.withColumn("rank", F.lit(None).cast("double"))
    edges = edges.groupBy("src", "dst").agg(F.sum("weight").cast("double").alias("weight"))
    out_w = edges.groupBy("src").agg(F.sum("weight").alias("out"))
    moves = edges.join(out_w, "src").select(
        F.col("src").alias("node"), "dst", (F.col("weight") / F.col("out")).alias("p")
    )
    stays = nodes.select("node", F.col("node").alias("dst"), F.lit(0.0).alias("p"))
    trans = moves.unionByName(stays).repartition(parts, "node").checkpoint(eager=True)

    v = 1.0 / n
    x = nodes.select("node", F.lit(v).alias("x")).repartition(parts, "node").checkpoint(eager=True)
    shrink = damping**ROUNDS_PER_BLOCK
    tol = rel_tol * v * (1.0 - shrink) / shrink
    deltas: list[float] = []
    extrapolated = False
    while True:
        block = x
        for _ in range(ROUNDS_PER_BLOCK):
            block = (
                block.join(trans, "node")
                .groupBy(F.col("dst").alias("node"))
                .agg((F.lit(v) + F.lit(damping) * F.sum(F.col("x") * F.col("p"))).alias("x"))
            )
        block = block.checkpoint(eager=True)
        pair = block.alias("b").join(x.alias("a"), "node")
        delta = pair.agg(F.sum(F.abs(F.col("b.x") - F.col("a.x")))).first()[0] or 0.0
        if delta < tol:
            x = block
            break
        if deltas and delta >= deltas[-1]:
            raise RuntimeError("ranks stopped converging; rel_tol is below rounding error")
        deltas.append(delta)
        ratio = _steady_ratio(deltas)
        if ratio is not None and not extrapolated:
            # The error shrinks by a steady factor per block, so it lies along one
            # direction; step to where the geometric series of changes ends.
            step = ratio / (1.0 - ratio)
            block = pair.select(
                "node", (F.col("b.x") + F.lit(step) * (F.col("b.x") - F.col("a.x"))).alias("x")
            ).repartition(parts, "node").checkpoint(eager=True)
            deltas.clear()
            extrapolated = True
        else:
            extrapolated = False
        x = block
    total = x.agg(F.sum("x")).first()[0]
    return x.select("node", (F.col("x") / F.lit(total)).alias("rank"))


def _steady_ratio(deltas: list[float]) -> float | None:
    """The per-block shrink factor of the changes, once two successive factors agree."""
    if len(deltas) < 3 or deltas[-2] == 0 or deltas[-3] == 0:
        return None
    r1, r2 = deltas[-2] / deltas[-3], deltas[-1] / deltas[-2]
    if 0 < r2 < 1 and abs(r1 - r2) <= 0.02 * r2:
        return r2
    return None


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Connected components of an undirected graph by min-label propagation.

    Each round gives every node the smallest label among itself and its neighbours, then
    jumps each label to its own label's label, which roughly halves long chains. Labels
    are node ids, so a node's final label is the smallest node id (bytewise for strings)
    of its component. ``nodes`` has ``node``, ``edges`` has ``src``, ``dst``, both of them
    nodes. Returns (node, component).
    """
    if not isinstance(nodes.schema["node"].dataType, StringType):
        return _spread_smallest(nodes, edges)
    # Numbers in the order of the texts stand for them in the rounds: they are compared and
    # combined before the shuffle much faster.
    texts = nodes.select("node").distinct().orderBy("node").withColumn("id", F.monotonically_increasing_id())
    texts = texts.checkpoint(eager=True)
    srcs = texts.select(F.col("node").alias("src"), F.col("id").alias("src_id"))
    dsts = texts.select(F.col("node").alias("dst"), F.col("id").alias("dst_id"))
    numbered = edges.join(srcs, "src").join(dsts, "dst").select(F.col("src_id").alias("src"), F.col("dst_id").alias("dst"))
    found = _spread_smallest(texts.select(F.col("id").alias("node")), numbered)
    found = found.select(F.col("node").alias("id"), F.col("component").alias("first_id"))
    firsts = texts.select(F.col("id").alias("first_id"), F.col("node").alias("component"))
    return found.join(texts, "id").join(firsts, "first_id").select("node", "component")


def _spread_smallest(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """The rounds of :func:`connected_components`."""
    edges = edges.where(F.col("src") != F.col("dst")).select("src", "dst").distinct()
    both = edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    both = both.checkpoint(eager=True)
    labels = nodes.select("node").distinct().withColumn("label", F.col("node"))
    labels = labels.checkpoint(eager=True)
    while True:
        offers = both.join(labels, both["src"] == labels["node"]).select(
            F.col("dst").alias("node"), "label"
        )
        # The jump reads the merged labels twice; the edges are joined once.
        merged = labels.unionByName(offers).groupBy("node").agg(F.min("label").alias("label")).checkpoint(eager=True)
        parent = merged.select(F.col("node").alias("p"), F.col("label").alias("plabel"))
        jumped = merged.join(parent, merged["label"] == parent["p"], "left").select(
            "node", F.least("label", F.coalesce("plabel", "label")).alias("label")
        )
        # Each round reads the previous labels twice (offers and the jump), so an uncut
        # lineage doubles every round; checkpointing to the shared folder cuts it and
        # lets a lost executor recompute one round at most.
        jumped = jumped.checkpoint(eager=True)
        changed = (
            jumped.alias("n").join(labels.alias("o"), "node")
            .where(F.col("n.label") != F.col("o.label"))
            .limit(1)
            .count()
        )
        labels = jumped
        if changed == 0:
            break
    return labels.select("node", F.col("label").alias("component"))
