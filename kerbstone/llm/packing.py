"""Pack documents into training sequences using sum-of-squares bin packing.

Let N(g) be the number of open sequences with a gap of exactly g free tokens. Pieces are placed
longest first, each minimising the sum of N(g) squared (Csirik et al., "On the Sum-of-Squares
Algorithm for Bin Packing"). This keeps a few sequences open at every gap size, so later pieces can
fit exactly.

Pieces are hash-partitioned into pools of bounded size, which are packed independently. This step
shuffles only lengths, and a pool of the default size packs to within a few sequences of optimal.
"""

import math
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbstone.llm.text import let
from kerbstone.llm.token_ids import ID_TYPE, tokenize_documents
from kerbstone.scratch import materialize_measured

SEQUENCE_TOKENS = 2048
PIECES_PER_POOL = 40_000

_SEQUENCE_BITS = 32


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = SEQUENCE_TOKENS,
    eos_id: int = 0,
) -> DataFrame:
    """Tokenize each document, append `eos_id` and split the token ids into pieces.

    The result has `doc_id`, `piece`, `start`, `length` and `ids`. Only documents longer than
    `capacity` are split, and only the first piece may be shorter than `capacity`. Null or empty
    text produces one piece containing just `eos_id`. Duplicate rows are processed separately, null
    document ids pass through, other columns are ignored, and empty input produces an empty result.
    """

    def split_into_pieces(ids: Column) -> Column:
        n_tokens = F.floor(F.length(ids) / ID_TYPE.itemsize)
        first_length = (n_tokens - 1) % capacity + 1

        def build_piece(end: Column, index: Column) -> Column:
            start = F.greatest(end - capacity, F.lit(0))
            ids_slice = F.substring(
                ids, start * ID_TYPE.itemsize + 1, (end - start) * ID_TYPE.itemsize
            )
            fields = {
                "piece": index,
                "start": start,
                "length": end - start,
                "ids": ids_slice,
            }
            return F.struct(*(value.alias(name) for name, value in fields.items()))

        return F.transform(
            F.sequence(first_length, n_tokens, F.lit(capacity)), build_piece
        )

    ids_with_eos = F.concat("ids", F.lit(np.array(eos_id, ID_TYPE).tobytes()))
    return tokenize_documents(docs, tokenizer_path).select(
        "doc_id", F.inline(let(ids_with_eos, split_into_pieces))
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    pieces_per_pool: int = PIECES_PER_POOL,
) -> DataFrame:
    """Assign each piece a `sequence_id` and `offset`, overwriting those columns if present.

    `pieces` must have a `doc_id`, a `piece` index and a `length` from 1 to `capacity`. Pieces in a
    sequence are contiguous from offset 0. Ties between placements go to the tightest fit, and
    pieces of equal length are placed in id order.
    """
    keyed_pieces = pieces.select(
        F.monotonically_increasing_id().alias("row"), F.struct("*").alias("given")
    )
    has_valid_length = F.coalesce(
        F.col("given.length").between(1, capacity), F.lit(False)
    )
    keyed_pieces, metrics = materialize_measured(
        keyed_pieces,
        "pieces",
        pieces=F.count("*"),
        misfits=F.count_if(~has_valid_length),
    )
    if metrics["misfits"]:
        raise ValueError(
            f"{metrics['misfits']} pieces have no length from 1 to {capacity}"
        )

    def pack_pool(pool: pa.Table) -> pa.Table:
        tie_breakers = [(name, "ascending") for name in ("doc_id", "piece", "row")]
        pool = pool.sort_by([("length", "descending"), *tie_breakers])
        sequence_indices, offsets = assign_to_sequences(
            pool["length"].to_pylist(), capacity
        )
        base_id = pool["pool"][0].as_py() << _SEQUENCE_BITS
        return pa.table(
            {
                "row": pool["row"],
                "sequence_id": base_id + sequence_indices,
                "offset": offsets,
            }
        )

    n_pools = max(math.ceil(metrics["pieces"] / pieces_per_pool), 1)
    assignments = (
        keyed_pieces.select("row", "given.doc_id", "given.piece", "given.length")
        .withColumn("pool", F.pmod(F.hash("row"), F.lit(n_pools)))
        .repartitionById(n_pools, "pool")
        .groupBy("pool")
        .applyInArrow(pack_pool, "row bigint, sequence_id bigint, offset bigint")
    )
    added_cols = ("sequence_id", "offset")
    input_cols = [
        F.col("given")[name].alias(name)
        for name in pieces.columns
        if name not in added_cols
    ]
    return keyed_pieces.join(assignments, "row").select(*input_cols, *added_cols)


def build_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per `sequence_id` with its `ids` and its pieces' `doc_ids` and `offsets`."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("parts")
    concatenated_ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select(
            "sequence_id",
            concatenated_ids.alias("ids"),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.offset").alias("offsets"),
        )
    )


def assign_to_sequences(
    lengths: list[int], capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Pack `lengths` in input order and return the sequence index and offset of each.

    The algorithm may open a new sequence even when another has room, anticipating later pieces.
    This can waste space in a finite pool, so packing is run both with and without early opening,
    and the result with fewer sequences is returned.
    """
    packings = (
        _pack_sum_of_squares(lengths, capacity, allow_early_open)
        for allow_early_open in (True, False)
    )
    return min(packings, key=lambda packing: packing[0].max(initial=0))


def _pack_sum_of_squares(
    lengths: list[int], capacity: int, allow_early_open: bool
) -> tuple[np.ndarray, np.ndarray]:
    # Full sequences are not counted, so `gap_counts[0]` stays 0.
    gap_counts = np.zeros(capacity, np.int64)
    open_by_gap = defaultdict(list)
    sequence_indices, offsets, n_sequences = [], [], 0
    for length in lengths:
        gap = capacity
        residual_gaps = gap_counts[length:].nonzero()[0]
        if len(residual_gaps):
            # Change in the sum of squares when a sequence moves to a smaller gap or becomes full.
            deltas = (
                2 * (gap_counts[residual_gaps] - gap_counts[residual_gaps + length])
                + 1
                + (residual_gaps > 0)
            )
            best = deltas.argmin()
            if (
                not allow_early_open
                or deltas[best] <= 2 * gap_counts[capacity - length] + 1
            ):
                gap = int(residual_gaps[best]) + length

        if gap == capacity:
            sequence_idx = n_sequences
            n_sequences = n_sequences + 1
        else:
            sequence_idx = open_by_gap[gap].pop()
            gap_counts[gap] -= 1
        if gap > length:
            open_by_gap[gap - length].append(sequence_idx)
            gap_counts[gap - length] += 1
        sequence_indices.append(sequence_idx)
        offsets.append(capacity - gap)
    return np.array(sequence_indices, np.int64), np.array(offsets, np.int64)
