"""Trust and distrust propagation over the host link graph.

Trust is personalised PageRank from the trusted seeds, propagated along outgoing links
(Gyöngyi et al., "TrustRank"). Distrust is propagated from the blocked seeds along reversed links.
It penalises hosts that link to a bad host, so third parties cannot harm a host by linking to it
(Krishnan and Raj, "Anti-Trust Rank").

Each seed starts with a mass of 1 rather than 1 / number of seeds. Scores are therefore PageRank
scaled by a constant, and thresholds are independent of the number of seeds.
"""

from collections.abc import Iterator
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbstone.operators.skew import PART, HeavyKeys
from kerbstone.scratch import materialize, materialize_measured, temporary_tables

DAMPING = 0.85
ITERATIONS = 20

_SENDER_KEY = ["is_trust", "host"]
_SALTED_SENDER_KEY = [*_SENDER_KEY, PART]


def propagate_trust(
    links: DataFrame,
    seeds: DataFrame,
    damping: float = DAMPING,
    iterations: int = ITERATIONS,
) -> DataFrame:
    """Compute `trust` and `distrust` for every `host` within `iterations` hops of a seed.

    `links` has one row per (`source`, `target`) and `seeds` one per (`host`, `is_trust`). Both
    scores are computed together, and each iteration propagates only the previous iteration's delta.
    """
    edges = links.selectExpr(
        "stack(2, true, source, target, false, target, source) AS (is_trust, host, receiver)"
    )
    with temporary_tables() as keep:
        mass_by_hop = list(
            _iter_mass_by_hop(materialize(edges, "routes"), seeds, damping, iterations)
        )
        scores = (
            reduce(DataFrame.unionByName, mass_by_hop)
            .groupBy("host")
            .agg(
                F.expr("sum(if(is_trust, mass, 0)) AS trust"),
                F.expr("sum(if(is_trust, 0, mass)) AS distrust"),
            )
        )
        return keep(materialize(scores, "host-scores"))


def _iter_mass_by_hop(
    edges: DataFrame, seeds: DataFrame, damping: float, iterations: int
) -> Iterator[DataFrame]:
    """Yield a materialized DataFrame of the `mass` reaching each host per hop, starting at hop 0.

    Edges are salted for high-degree hosts, then repartitioned, sorted and cached once. If an
    executor is lost, its cached partitions are recomputed from the materialized `edges`.
    """
    degrees = materialize(edges.groupBy(*_SENDER_KEY).count(), "degrees")
    heavy_hosts = HeavyKeys(degrees, _SENDER_KEY, "count")
    salted_edges = heavy_hosts.dealt(edges, spread_by=["receiver"]).repartition(
        *_SALTED_SENDER_KEY
    )
    salted_edges = salted_edges.sortWithinPartitions(*_SALTED_SENDER_KEY).persist()
    contribution = (damping * F.col("mass") / F.col("count")).alias("share")
    try:
        frontier = materialize(
            seeds.select(*_SENDER_KEY, F.lit(1.0).alias("mass")), "wave"
        )
        yield frontier
        for _ in range(iterations):
            outgoing = heavy_hosts.copied(
                frontier.join(degrees, _SENDER_KEY).select(*_SENDER_KEY, contribution)
            )
            incoming = (
                salted_edges.join(outgoing, _SALTED_SENDER_KEY)
                .groupBy("is_trust", F.col("receiver").alias("host"))
                .agg(F.sum("share").alias("mass"))
            )
            frontier, metrics = materialize_measured(
                incoming, "wave", hosts=F.count("*")
            )
            if not metrics["hosts"]:
                return
            yield frontier
    finally:
        salted_edges.unpersist()
