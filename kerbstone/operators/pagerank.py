"""Weighted PageRank with one join and one shuffle per iteration.

A node's score has two terms: the rank received over incoming edges, and a uniform term from
teleportation and dangling nodes. The uniform term is stored in a virtual pool node, which collects
all rank not propagated over an edge and contributes to every edge. As a result, no iteration has
to collect a global sum to the driver.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbstone.operators.skew import HeavyKeys
from kerbstone.scratch import materialize, materialize_measured

_POOL_NODE_ID = -1
_ITERATIONS_PER_PLAN = 10


def page_rank(
    edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Return each `node` with its `weight_in`, `weight_out` and `score` after exactly `iterations`.

    `edges` must have one row per non-null `source` and `target` pair, with a positive `weight`.
    """
    edges = materialize(edges, "edges")
    nodes, metrics = materialize_measured(
        _build_indexed_nodes(edges), "nodes", nodes=F.count("*")
    )
    uniform_prob = 1 / max(metrics["nodes"], 1)
    transitions = materialize(
        _build_transitions(edges, nodes, damping, uniform_prob), "links"
    )
    heavy_keys = HeavyKeys(transitions.groupBy("id").count(), ["id"], "count")

    ranks = edges.sparkSession.range(_POOL_NODE_ID, _POOL_NODE_ID + 1, 1, 1).withColumn(
        "held", F.lit(uniform_prob)
    )
    for iteration in range(1, iterations + 1):
        # The sums are already partitioned by the next join key; the transitions shuffle is reused.
        ranks = (
            heavy_keys.join(
                transitions, ranks.hint("shuffle_hash"), spread_by=["receiver"]
            )
            .groupBy(F.col("receiver").alias("id"))
            .agg(F.expr("sum(share * held) AS held"))
        )
        if iteration % _ITERATIONS_PER_PLAN == 0 or iteration == iterations:
            ranks = materialize(ranks, "scores")

    uniform_term = ranks.filter(F.col("id") == _POOL_NODE_ID).select("held").scalar()
    return nodes.join(ranks, "id", "left").select(
        "node",
        "weight_in",
        "weight_out",
        (F.zeroifnull("held") + uniform_term).alias("score"),
    )


def _build_indexed_nodes(edges: DataFrame) -> DataFrame:
    endpoints = edges.selectExpr(
        "stack(2, source, NULL, weight, target, weight, NULL) AS (node, weight_in, weight_out)"
    )
    totals = [
        F.zeroifnull(F.sum(weight)).alias(weight)
        for weight in ("weight_in", "weight_out")
    ]
    return (
        endpoints.groupBy("node")
        .agg(*totals)
        .withColumn("id", F.monotonically_increasing_id())
    )


def _build_transitions(
    edges: DataFrame, nodes: DataFrame, damping: float, uniform_prob: float
) -> DataFrame:
    """Build the transition matrix: the `share` of rank sent from `id` to `receiver` per iteration."""
    senders = nodes.select(
        F.col("node").alias("source"), F.col("id").alias("sender"), "weight_out"
    )
    receivers = nodes.select(
        F.col("node").alias("target"), F.col("id").alias("receiver")
    )
    indexed_edges = edges.join(senders, "source").join(receivers, "target")
    edge_prob = damping * F.col("weight") / F.col("weight_out")
    edge_transitions = indexed_edges.select(
        "sender", "receiver", edge_prob.alias("share")
    )
    teleport_prob = F.when(F.col("weight_out") > 0, 1 - damping).otherwise(1.0)
    pool_transitions = senders.select(
        "sender", F.lit(_POOL_NODE_ID), teleport_prob * uniform_prob
    )
    return (
        edge_transitions.union(pool_transitions)
        .withColumn("id", F.explode(F.array("sender", F.lit(_POOL_NODE_ID))))
        .groupBy("id", "receiver")
        .agg(F.sum("share").alias("share"))
    )
