"""Connected components by iterative graph contraction.

Each iteration distributes the edges evenly across tasks, and every task contracts its subgraph to
local roots. A node assigned different roots in different tasks connects those roots, and these
connections become the next iteration's edges. Roots are chosen by a new hash in each iteration, so
the graph shrinks by a constant factor regardless of its topology: even a path graph converges in a
number of iterations that is logarithmic in its length.
"""

from collections.abc import Iterator
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbstone.scratch import materialize, materialize_measured, temporary_tables

# Larger than a balanced partition; oversized partitions are contracted in chunks.
EDGE_BATCH_SIZE = 4_000_000


def connected_components(
    edges: DataFrame, edges_at_once: int = EDGE_BATCH_SIZE
) -> DataFrame:
    """Return a materialized `node` to `component` mapping for a two-column undirected edge list.

    Nodes must be non-null integers or strings. `component` is a representative node shared by all
    members of the component, and may vary between runs. Each task buffers at most `edges_at_once`
    edges plus one Arrow batch, regardless of the session's partitioning.
    """
    with temporary_tables() as keep:
        levels = _contract_graph(edges.toDF("x", "y"), edges_at_once)
        labels = materialize(levels.pop(), "components")
        for level in reversed(levels):
            merged = level.join(labels.toDF("component", "wider"), "component", "left")
            merged = merged.select(
                "node", F.coalesce("wider", "component").alias("component")
            )
            labels = materialize(merged, "components")
        return keep(labels)


def find_component_roots(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the lowest node id in each node's component, for nodes 0 to `num_nodes` - 1."""
    roots = np.arange(num_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(roots, compressed := roots[roots]):
            roots = compressed
        roots_differ = roots[src] != roots[dst]
        src = roots[src[roots_differ]]
        dst = roots[dst[roots_differ]]
    return roots


def _contract_graph(edges: DataFrame, edges_at_once: int) -> list[DataFrame]:
    """Contract the graph to convergence and return a `node` to `component` mapping per iteration."""
    levels = []
    for iteration in count():
        # A node has at most one root per chunk of a task, which bounds the window partition size.
        min_root = F.min("root").over(Window.partitionBy("node"))
        needs_merge = F.col("root") != F.col("leader")
        roots = _find_local_roots(edges, iteration, edges_at_once).withColumn(
            "leader", min_root
        )
        roots, metrics = materialize_measured(
            roots, "roots", ties=F.count_if(needs_merge)
        )
        levels.append(
            roots.select("node", F.col("leader").alias("component")).distinct()
        )
        if not metrics["ties"]:
            return levels
        edges = (
            roots.filter(needs_merge).select("root", "leader").distinct().toDF("x", "y")
        )


def _find_local_roots(
    edges: DataFrame, iteration: int, edges_at_once: int
) -> DataFrame:
    """Within each task's subgraph, map every node to the connected node with the lowest hash."""
    x, y = (
        F.struct(
            F.xxhash64(endpoint, F.lit(iteration)).alias("rank"),
            F.col(endpoint).alias("node"),
        )
        for endpoint in ("x", "y")
    )
    endpoints = edges.select(F.least(x, y).alias("low"), F.greatest(x, y).alias("high"))
    endpoints = endpoints.selectExpr("low.node", "high.node", "low.rank", "high.rank")
    # Co-locate edges by their higher-hash endpoint; rebalancing splits a hub's edges by size.
    rebalanced = endpoints.toDF("low", "high", "low_rank", "high_rank").hint(
        "rebalance", "high"
    )
    rebalanced = rebalanced.sortWithinPartitions("high_rank")
    node_type = edges.schema["x"].dataType.simpleString()
    contract_partition = partial(_contract_batches, edges_at_once=edges_at_once)
    return rebalanced.mapInArrow(
        contract_partition, f"node {node_type}, root {node_type}"
    )


def _contract_batches(
    batches: Iterator[pa.RecordBatch], edges_at_once: int
) -> Iterator[pa.RecordBatch]:
    buffer, num_edges = [], 0
    for batch in batches:
        buffer.append(batch)
        num_edges += batch.num_rows
        if num_edges >= edges_at_once:
            yield _contract_edges(pa.Table.from_batches(buffer))
            buffer, num_edges = [], 0
    if buffer:
        yield _contract_edges(pa.Table.from_batches(buffer))


def _contract_edges(edges: pa.Table) -> pa.RecordBatch:
    endpoints = pa.chunked_array(edges["low"].chunks + edges["high"].chunks)
    ranks = pa.chunked_array(edges["low_rank"].chunks + edges["high_rank"].chunks)
    nodes = pc.unique(endpoints.take(pc.sort_indices(ranks)))
    roots = find_component_roots(
        len(nodes), *np.split(pc.index_in(endpoints, nodes).to_numpy(), 2)
    )
    return pa.record_batch({"node": nodes, "root": nodes.take(roots)})
