"""Exact Hamming-distance similarity join on 64-bit fingerprints, using a covering code.

The anchors are the codewords of the Hamming code of length 31. Its covering radius is 1: every
31-bit word is within one bit of exactly one anchor, its nearest anchor (the `home` column). Each
fingerprint is replicated as a probe to every anchor within that radius plus the threshold, and
compared with the fingerprints assigned to that anchor. By the triangle inequality, this finds
every pair within the threshold.

A code over all 64 bits would need over 100,000 probes per fingerprint at a threshold of 4. Instead,
two disjoint halves are covered and the threshold is split between them: fingerprints within 4 bits
are within 2 in the first half or within 1 in the second. On average this puts 171 of 134 million
anchors in range. Each pair only needs to be compared in one direction, so probes to anchors
numerically below the fingerprint's nearest anchor are filtered out before the shuffle.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import combinations
from operator import xor

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbstone.operators.components import find_component_roots
from kerbstone.scratch import materialize

# Larger distances would replicate each fingerprint many thousands of times.
MAX_DISTANCE = 7
FINGERPRINTS_PER_BLOCK = 512

_CHECK_BITS = 5
_CODE_BITS = 2**_CHECK_BITS - 1
_EDGES_PER_FOREST = 2_000_000
# Replication multiplies the rows, so tasks get far fewer fingerprints than a file split holds.
_FINGERPRINTS_PER_TASK = 250_000


def find_spanning_edges(
    fingerprints: DataFrame,
    max_distance: int,
    homes_per_block: int = FINGERPRINTS_PER_BLOCK,
) -> DataFrame:
    """Return edges (`x`, `y`) spanning the connected components of pairs within `max_distance` bits.

    `fingerprints` is a materialized table of distinct `fingerprint` values. A dense cluster has far
    more edges than nodes, so each task reduces the edges it finds to a spanning forest.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"the distance must be between 0 and {MAX_DISTANCE} bits")
    thresholds = [max_distance // 2, (max_distance - 1) // 2]
    spark = fingerprints.sparkSession
    num_partitions = (
        fingerprints.count() // _FINGERPRINTS_PER_TASK
        + spark.sparkContext.defaultParallelism
    )
    # Safe to broadcast: this table has 5,489 rows at a distance of 4, and never more than 72,914.
    flip_masks = F.broadcast(_build_anchor_flip_masks(spark, thresholds))
    probes = (
        _split_fingerprints(fingerprints.repartition(num_partitions, "fingerprint"))
        .join(flip_masks, ["half", "syndrome"])
        .withColumn("anchor", F.col("bits").bitwiseXOR(F.col("step")))
        .filter(F.col("anchor") >= F.col("home"))
        .select("anchor", "fingerprint")
    )

    def is_neighbor(candidate: Column) -> Column:
        return F.bit_count(candidate.bitwiseXOR(F.col("fingerprint"))).between(
            1, max_distance
        )

    # Both sides come directly from a shuffle, so AQE can split partitions for skewed anchors.
    candidates = probes.join(
        _build_anchor_blocks(fingerprints, homes_per_block), "anchor"
    )
    matches = candidates.select(
        "fingerprint", F.filter("homes", is_neighbor).alias("near")
    )
    return matches.mapInArrow(_iter_spanning_forests, "x bigint, y bigint")


def _split_fingerprints(fingerprints: DataFrame) -> DataFrame:
    """Split each fingerprint into two rows, one per `half`.

    `bits` holds the half's bits prefixed with its index, and `home` is the nearest anchor. Each set
    bit i XORs i + 1 into the `syndrome`. Codewords have syndrome 0, and any other syndrome
    identifies the single bit in which the word differs from its nearest anchor.
    """
    bits = F.expr(
        f"shiftrightunsigned(fingerprint, 32 * half) & {2**_CODE_BITS - 1}"
        f" | shiftleft(bigint(half), {_CODE_BITS})"
    )
    parities = []
    for check_bit in range(_CHECK_BITS):
        parity_mask = sum(
            1 << bit for bit in range(_CODE_BITS) if (bit + 1) >> check_bit & 1
        )
        parities.append(
            F.bit_count(F.col("bits").bitwiseAND(parity_mask)) % 2 * 2**check_bit
        )
    return (
        fingerprints.select(
            "fingerprint", F.explode(F.array(F.lit(0), F.lit(1))).alias("half")
        )
        .withColumn("bits", bits)
        .withColumn("syndrome", sum(parities))
        .withColumn("home", F.expr("bits ^ shiftright(shiftleft(1L, syndrome), 1)"))
    )


def _build_anchor_flip_masks(spark: SparkSession, thresholds: list[int]) -> DataFrame:
    """Build every XOR mask (`step`) that maps a word to an anchor in range, by half and syndrome."""
    flip_masks = [
        {
            "half": half,
            "syndrome": reduce(xor, (bit + 1 for bit in flipped_bits), 0),
            "step": sum(1 << bit for bit in flipped_bits),
        }
        for half, threshold in enumerate(thresholds)
        for distance in range(1 + threshold + 1)
        for flipped_bits in combinations(range(_CODE_BITS), distance)
    ]
    return spark.createDataFrame(pa.Table.from_pylist(flip_masks))


def _build_anchor_blocks(fingerprints: DataFrame, homes_per_block: int) -> DataFrame:
    """Group fingerprints by nearest `anchor`, hashing them into arrays of about `homes_per_block`."""
    assignments = _split_fingerprints(fingerprints).select(
        F.col("home").alias("anchor"), "fingerprint"
    )
    skewed_anchors = (
        assignments.groupBy("anchor").count().filter(F.col("count") > homes_per_block)
    )
    block_id = F.pmod(F.hash("fingerprint"), F.ceil(F.col("count") / homes_per_block))
    blocks = (
        assignments.join(
            materialize(skewed_anchors, "crowded-anchors"), "anchor", "left"
        )
        .repartition("anchor", block_id)
        .groupBy("anchor", block_id)
        .agg(F.collect_list("fingerprint").alias("homes"))
    )
    return materialize(blocks.select("anchor", "homes"), "home-blocks")


def _iter_spanning_forests(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    edge_buffer, edge_count = [], 0
    for batch in batches:
        neighbors = batch["near"]
        source_nodes = np.repeat(
            batch["fingerprint"].to_numpy(), neighbors.value_lengths().to_numpy()
        )
        edge_buffer.append(np.stack([source_nodes, neighbors.flatten().to_numpy()]))
        edge_count += len(source_nodes)
        if edge_count >= _EDGES_PER_FOREST:
            yield _build_spanning_forest(np.hstack(edge_buffer))
            edge_buffer, edge_count = [], 0
    if edge_count:
        yield _build_spanning_forest(np.hstack(edge_buffer))


def _build_spanning_forest(edges: np.ndarray) -> pa.RecordBatch:
    nodes, endpoint_indices = np.unique(edges.ravel(), return_inverse=True)
    roots = nodes[find_component_roots(len(nodes), *endpoint_indices.reshape(2, -1))]
    is_non_root = nodes != roots
    return pa.record_batch({"x": nodes[is_non_root], "y": roots[is_non_root]})
