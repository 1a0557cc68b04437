"""Sharding with Maglev consistent hashing (Eisenbud et al., "Maglev", 2016).

Each shard has its own preference order over the slots of a prime-sized lookup table, and shards
claim their next free slot round-robin. This balances slots across shards, and adding or removing a
shard moves few documents between the others. Assigning a document takes one hash and one lookup.
"""

import hashlib
import heapq
import json
import math
from collections.abc import Iterator, Mapping
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHARDS = 64
TABLE_SIZE = 65_537
# Caps the broadcast lookup table at about two million (slot, shard) rows.
MAX_TABLE_SIZE = 2**21

# Either the number of equally weighted shards or a mapping from shard id to weight.
Shards = int | Mapping[int, float]


def build_lookup_table(shards: Shards, size: int = TABLE_SIZE) -> list[int]:
    """Build the slot-to-shard lookup table, allocating slots in proportion to shard weight.

    With at least 100 slots per shard, each shard is within 1% of its target share. Keep `size`
    fixed when changing the shards, or all documents are reassigned.
    """
    weights = (
        dict.fromkeys(range(shards), 1.0) if isinstance(shards, int) else dict(shards)
    )
    if not weights or min(weights.values()) <= 0:
        raise ValueError(
            "there must be at least one shard, and every weight must be positive"
        )
    if not len(weights) <= size <= MAX_TABLE_SIZE or not _is_prime(size):
        raise ValueError(
            f"the table size must be a prime from {len(weights)} to {MAX_TABLE_SIZE}"
        )

    preferences = {shard: _iter_preferred_slots(shard, size) for shard in weights}
    heap = sorted((0.5 / weight, shard) for shard, weight in weights.items())
    table = [None] * size
    for _ in range(size):
        priority, shard = heap[0]
        table[next(slot for slot in preferences[shard] if table[slot] is None)] = shard
        heapq.heapreplace(heap, (priority + 1 / weights[shard], shard))
    return table


def assign_shards(
    docs: DataFrame,
    shards: Shards = SHARDS,
    table_size: int = TABLE_SIZE,
    key: str = "doc_id",
) -> DataFrame:
    """Add or replace the `shard` column, without a shuffle.

    The shard depends only on `key` cast to a string, so rows with equal keys go to the same shard,
    as do all rows with a null key. Other columns are unchanged, and empty input stays empty.
    """
    return _join_lookup_table(docs, shards, table_size, key).select(
        "document.*", "shard"
    )


def write_shards(
    docs: DataFrame,
    path: str,
    shards: Shards = SHARDS,
    table_size: int = TABLE_SIZE,
    key: str = "doc_id",
) -> DataFrame:
    """Write the `assign_shards` output to a new directory as `shard=N/` partitions and read it back.

    Rows within a file are in a deterministic pseudo-random order. A shard too large for one task is
    split across several tasks, each writing its own file.
    """
    sharded_docs = _join_lookup_table(docs, shards, table_size, key).hint(
        "rebalance", "shard"
    )
    sorted_docs = sharded_docs.sortWithinPartitions("shard", "hash").select(
        "document.*", "shard"
    )
    sorted_docs.write.partitionBy("shard").parquet(path)
    return docs.sparkSession.read.schema(sorted_docs.schema).parquet(path)


def _join_lookup_table(
    docs: DataFrame, shards: Shards, table_size: int, key: str
) -> DataFrame:
    shard_ids = F.from_json(
        F.lit(json.dumps(build_lookup_table(shards, table_size))), "array<int>"
    )
    lookup = docs.sparkSession.range(0, 1, 1, 1).select(
        F.posexplode(shard_ids).alias("slot", "shard")
    )
    hashed = docs.drop("shard").select(
        F.struct("*").alias("document"),
        F.xxhash64(F.col(key).cast("string")).alias("hash"),
    )
    return hashed.join(
        F.broadcast(lookup), F.pmod("hash", F.lit(table_size)) == F.col("slot")
    )


def _iter_preferred_slots(shard: int, size: int) -> Iterator[int]:
    """Cycle through all slots using an offset and stride derived from the shard id."""
    digest = hashlib.sha256(str(shard).encode()).digest()
    offset = int.from_bytes(digest[:8], "big")
    stride = int.from_bytes(digest[8:16], "big") % (size - 1) + 1
    return (position % size for position in count(offset, stride))


def _is_prime(number: int) -> bool:
    return number > 1 and all(
        number % factor for factor in range(2, math.isqrt(number) + 1)
    )
