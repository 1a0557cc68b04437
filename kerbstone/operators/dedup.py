"""Deterministic deduplication by key.

`dropDuplicates` keeps an arbitrary row per key, so non-key columns can change from run to run.
All operators here pre-aggregate duplicates within each input partition before the shuffle, however
many there are, and treat null keys as equal.
"""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def deduplicate_by_min_id(df: DataFrame, keys: Sequence[str], id_col: str) -> DataFrame:
    """Keep the row with the lowest `id_col` per key, adding the group size as `source_rows`.

    Rows that share an id must be exact duplicates. This allows each column to be aggregated
    independently, so the optimizer can prune unused columns from the scan and the shuffle.
    """
    min_by_exprs = [
        F.expr(f"min_by(`{column}`, `{id_col}`) AS `{column}`")
        for column in df.columns
        if column not in (*keys, id_col)
    ]
    return df.groupBy(*keys).agg(
        F.min(id_col).alias(id_col), *min_by_exprs, F.count("*").alias("source_rows")
    )


def deduplicate_by_sort_order(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the first row per key, ordered by all other columns (nulls first), with `source_rows`.

    This needs no id column, at the cost of shuffling every column of `df`.
    """
    non_key_struct = F.struct(*(column for column in df.columns if column not in keys))
    return (
        df.groupBy(*keys)
        .agg(F.min(non_key_struct).alias("survivor"), F.count("*").alias("source_rows"))
        .select(*keys, "survivor.*", "source_rows")
    )


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row of a stream once, in the micro-batch where it first arrives.

    Unlike batch `distinct`, streaming `dropDuplicates` shuffles every duplicate of a row to the
    task that holds its state, so each Arrow batch is deduplicated before the shuffle.
    """

    def deduplicate_batches(batches):
        for batch in batches:
            groups = pa.table(batch).group_by(batch.column_names, use_threads=False)
            yield from groups.aggregate([]).to_batches()

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates()
