"""Exact deduplication by most-significant-digit radix partitioning.

All documents start in one group. Each iteration splits the groups by the next chunk of bytes (the
radix digit) and excludes singletons, which are unique. A group whose texts are fully consumed holds
exact duplicates. Every byte is compared directly, so there is no risk of hash collisions.

Text length serves as the first digit, so the first iteration shuffles only 64 bytes per document
and eliminates nearly all unique documents. The chunk width then grows 16x per iteration. Group
sizes use partial aggregation and large groups are salted, so none is processed by a single task.
"""

from collections.abc import Iterator
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbstone.llm.rows import join_decisions, with_row_keys
from kerbstone.llm.text import text_or_empty
from kerbstone.operators.skew import with_group_totals
from kerbstone.scratch import (
    materialize,
    materialize_measured,
    release,
    temporary_tables,
)

FIRST_CHUNK_BYTES = 64
_CHUNK_GROWTH_FACTOR = 16
_MAX_CHUNK_BYTES = 4 * 2**20


def find_duplicate_groups(
    docs: DataFrame, first_chunk_bytes: int = FIRST_CHUNK_BYTES
) -> DataFrame:
    """Return one row per document with `doc_id`, `keep_id`, `group_size`, `kept` and `text`.

    Texts are compared byte for byte, with null treated as empty. Each group keeps the row with the
    largest `doc_id` (nulls sort lowest). Exactly one row is kept, even if several share that id.
    Other columns are ignored, and empty input produces an empty result.
    """
    keyed_docs = with_row_keys(docs)
    texts = keyed_docs.select(
        "row", "document.doc_id", text_or_empty("document.text").alias("text")
    )
    is_unique = F.isnull("group")
    return join_decisions(
        texts, _find_duplicates(keyed_docs, first_chunk_bytes), "left"
    ).select(
        "doc_id",
        F.when(is_unique, F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        (is_unique | (F.col("group") == F.col("row"))).alias("kept"),
        "text",
    )


def drop_exact_duplicates(
    docs: DataFrame, first_chunk_bytes: int = FIRST_CHUNK_BYTES
) -> DataFrame:
    """Return the rows that `find_duplicate_groups` marks as kept, preserving all columns."""
    keyed_docs = with_row_keys(docs)
    duplicates = _find_duplicates(keyed_docs, first_chunk_bytes).filter(
        F.col("row") != F.col("group")
    )
    return join_decisions(keyed_docs, duplicates.select("row"), "left_anti").select(
        "document.*"
    )


def _find_duplicates(keyed_docs: DataFrame, first_chunk_bytes: int) -> DataFrame:
    """Return `row`, `group`, `keep_id` and `group_size` for each document with non-unique text.

    A group is identified by its largest row key, which belongs to the row to keep.
    """
    widths = _iter_chunk_widths(first_chunk_bytes)
    text_bytes = text_or_empty("document.text").cast("binary")
    full_texts = keyed_docs.select(
        "row",
        "document.doc_id",
        F.length(text_bytes).alias("group"),
        text_bytes.alias("rest"),
    )
    is_consumed = F.length("rest") == 0

    with temporary_tables() as keep:
        first_chunks = _with_next_chunk(full_texts, next(widths))
        candidates = _split_groups(
            materialize(first_chunks.drop("rest"), "first-digits")
        )
        candidates = join_decisions(first_chunks.select("row", "rest"), candidates)
        confirmed, previous = [], full_texts
        while True:
            current, metrics = materialize_measured(
                candidates, "radix", open=F.count_if(~is_consumed)
            )
            release(previous)
            confirmed.append(
                materialize(current.filter(is_consumed).drop("doc_id", "rest"), "ended")
            )
            if not metrics["open"]:
                return keep(
                    materialize(reduce(DataFrame.unionByName, confirmed), "copies")
                )
            candidates = _split_groups(
                _with_next_chunk(current.filter(~is_consumed), next(widths))
            )
            previous = current


def _iter_chunk_widths(width: int) -> Iterator[int]:
    if width < 1:
        raise ValueError("a digit must have at least one byte")
    while True:
        yield width
        width = min(width * _CHUNK_GROWTH_FACTOR, _MAX_CHUNK_BYTES)


def _with_next_chunk(candidates: DataFrame, width: int) -> DataFrame:
    """Move the next `width` bytes from `rest` into `digit`."""
    return candidates.select(
        "row",
        "doc_id",
        F.col("group").alias("parent"),
        F.substring("rest", 1, width).alias("digit"),
        F.substr("rest", F.lit(width + 1)).alias("rest"),
    )


def _split_groups(candidates: DataFrame) -> DataFrame:
    """Regroup by `parent` and `digit`, dropping singleton groups."""
    id_aggs = F.max("row").alias("group"), F.max("doc_id").alias("keep_id")
    keys = ["parent", "digit"]
    grouped = with_group_totals(
        candidates, keys, "group_size", *id_aggs, spread_by=["row"], min_size=2
    )
    return grouped.drop(*keys)
