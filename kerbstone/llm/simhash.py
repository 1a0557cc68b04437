"""Near-duplicate detection using SimHash fingerprints.

A fingerprint is the bitwise majority of the hashes of a text's word shingles, so similar texts have
fingerprints with a small Hamming distance. Fingerprints are deduplicated, then linked through
anchor points (see `anchors`). The connected components are the near-duplicate groups.
"""

from collections.abc import Iterator
from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from kerbstone.llm.anchors import find_spanning_edges
from kerbstone.llm.batches import limit_arrow_batch_size
from kerbstone.llm.rows import join_decisions, with_row_keys
from kerbstone.llm.text import text_or_empty
from kerbstone.operators.components import connected_components
from kerbstone.operators.skew import HeavyKeys, with_group_totals
from kerbstone.scratch import materialize, temporary_tables

SHINGLE_WORDS = 4
MAX_DISTANCE = 4

_HASH_SEED = 42
_SHINGLE_BATCH_SIZE = 65_536


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return `doc_id`, `fingerprint` (signed 64-bit), `component_id` and `kept` for each document.

    Fingerprints within Hamming distance `max_distance` are linked. `component_id` is the smallest
    `doc_id` in the connected component (nulls first). Exactly one row with that id is kept, even if
    the input has duplicate rows. Null and blank texts have fingerprint 0 and are linked like any
    other. Other columns are ignored, and empty input gives an empty result.
    """
    return _assign_groups(with_row_keys(docs), shingle_words, max_distance).drop("row")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return the rows that `find_near_duplicate_groups` marks as kept, with all input columns."""
    keyed_docs = with_row_keys(docs)
    duplicates = _assign_groups(keyed_docs, shingle_words, max_distance).filter(
        ~F.col("kept")
    )
    return join_decisions(keyed_docs, duplicates.select("row"), "left_anti").select(
        "document.*"
    )


def fingerprint(text: bytes, shingle_words: int) -> bytes:
    """Compute the SimHash of a text as eight little-endian bytes.

    A bit is set if it is set in more than half of the shingle hashes. Only A-Z are lowercased, and
    words are split on ASCII whitespace only. A text shorter than `shingle_words` words forms a
    single shingle, and repeated shingles count once per occurrence.
    """
    words = text.lower().split()
    shifted = (
        islice(words, start, None) for start in range(min(shingle_words, len(words)))
    )
    shingles = map(b" ".join, zip(*shifted))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_HASH_SEED)), "<u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.int32)
    return np.packbits(2 * bit_counts > len(hashes)).tobytes()


def _assign_groups(
    keyed_docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    if shingle_words < 1:
        raise ValueError("a shingle must have at least one word")
    texts = keyed_docs.select(
        "row",
        F.col("document.doc_id").cast("bigint").alias("doc_id"),
        text_or_empty("document.text").cast("binary").alias("text"),
    )
    fingerprints = limit_arrow_batch_size(texts).mapInArrow(
        partial(_with_fingerprints, shingle_words=shingle_words),
        "row bigint, doc_id bigint, fingerprint bigint",
    )
    with temporary_tables() as keep:
        fingerprints = materialize(fingerprints, "fingerprints")
        distinct = fingerprints.groupBy("fingerprint").agg(
            F.count("*").alias("documents"),
            F.min(F.struct("row", "doc_id")).alias("first"),
        )
        distinct = materialize(distinct, "distinct-fingerprints")
        representatives = materialize(
            _find_representatives(distinct, max_distance), "leaders"
        )
        joined = HeavyKeys(distinct, ["fingerprint"], "documents").join(
            fingerprints, representatives, ["row"]
        )
        groups = joined.select(
            "row",
            "doc_id",
            "fingerprint",
            F.col("leader.doc_id").alias("component_id"),
            (F.col("leader.row") == F.col("row")).alias("kept"),
        )
        return keep(materialize(groups, "near-duplicates"))


def _find_representatives(distinct: DataFrame, max_distance: int) -> DataFrame:
    """Map each distinct `fingerprint` to `leader`, the first document in its connected component."""
    edges = find_spanning_edges(distinct.select("fingerprint"), max_distance)
    components = connected_components(edges).toDF("fingerprint", "component")
    members = materialize(components.join(distinct, "fingerprint"), "linked")
    representatives = with_group_totals(
        members,
        ["component"],
        "members",
        F.min("first").alias("leader"),
        spread_by=["fingerprint"],
    )
    joined = distinct.join(
        representatives.select("fingerprint", "leader"), "fingerprint", "left"
    )
    return joined.select("fingerprint", F.coalesce("leader", "first").alias("leader"))


def _with_fingerprints(
    batches: Iterator[pa.RecordBatch], shingle_words: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        buffer = b"".join(
            fingerprint(text.as_py(), shingle_words) for text in batch["text"]
        )
        fingerprints = pa.array(np.frombuffer(buffer, "<i8"))
        yield batch.drop_columns("text").append_column("fingerprint", fingerprints)
