"""Find pairs of strings at edit distance 1 without an all-pairs comparison.

Two strings differ by a substitution exactly when deleting the same position from both makes them
equal, and by an insertion exactly when deleting some position from one gives the other. Both cases
are equi-joins with no false positives.

To find the few candidates, each string is split into short segments. Two strings that are one edit
apart are identical outside one segment of the longer string. So one row per segment is shuffled,
keyed by its prefix and suffix, and deletion variants are only generated after the shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbstone.scratch import materialize, materialize_measured

_CUT, _REST = "_cut", "_rest"

# Strings with the same shuffle key differ in at most this many characters, which bounds skew
# however many strings share a blocking key, prefix or suffix.
_MAX_SEGMENT_LENGTH = 5
_CUTS_PER_TASK = 250_000


def find_one_edit_pairs(
    df: DataFrame, text_col: str, block_cols: Sequence[str] = (), spanning: bool = False
) -> DataFrame:
    """Return pairs of rows that match on `block_cols` and are one edit apart in `text_col`.

    The rows are returned as structs `a` and `b`, where `a` has the lower string. With `spanning`,
    strings that differ at the same position are paired only with the lowest of them, which gives
    fewer pairs with the same connected components. `df` must be unique on `block_cols` and
    `text_col`, with no nulls in those columns.
    """
    text = F.col(text_col)
    position = F.col(_CUT)
    x = F.col("x")
    y = F.col("y")
    record = F.struct(
        text_col, *(column for column in df.columns if column != text_col)
    )
    variants = _find_shared_deletion_variants(df, text, block_cols)
    # Deduplicate the unmodified strings, which appear once for each segment with a match.
    originals = variants.filter(position == 0).distinct()
    deletions = variants.filter(position > 0)

    def join_pairs(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
        pairs = left.select(*keys, record.alias("x")).join(
            right.select(*keys, record.alias("y")), keys
        )
        return pairs.select(x, y)

    # Deleting any character in a repeated run gives the same string, so keep only the last one.
    is_run_end = F.substring(text, position, 1) != F.substring(text, position + 1, 1)
    insertions = join_pairs(
        deletions.filter(is_run_end), originals, [*block_cols, _REST]
    )

    substitution_keys = [*block_cols, _REST, _CUT]
    if spanning:
        min_record = F.min(record).over(Window.partitionBy(*substitution_keys))
        substitutions = deletions.select(min_record.alias("x"), record.alias("y"))
    else:
        substitutions = join_pairs(deletions, deletions, substitution_keys)
    pairs = insertions.unionByName(substitutions.filter(x[text_col] < y[text_col]))
    return pairs.select(F.least(x, y).alias("a"), F.greatest(x, y).alias("b"))


def _find_shared_deletion_variants(
    df: DataFrame, text: Column, block_cols: Sequence[str]
) -> DataFrame:
    """Return the deletion variants shared by multiple strings (position 0 means no deletion).

    Few variants are shared, so this single shuffle prunes most of the join input. It compares
    hashes, which sort fast; a collision only adds a candidate that later fails to join.
    """
    indexed, metrics = materialize_measured(
        df.withColumn("_id", F.monotonically_increasing_id()),
        "texts",
        cuts=F.sum(F.length(text) + 1),
    )
    # Rows are exploded after the shuffle, so adaptive execution would make partitions too large.
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = max((metrics["cuts"] or 0) // _CUTS_PER_TASK + 1, parallelism)
    position = F.col("place")
    variant_window = Window.partitionBy("_variant", "_hash")
    shared = (
        _split_into_segments(indexed, text, block_cols)
        .repartition(num_partitions, "_hash")
        .withColumn("place", F.explode(F.sequence("first_place", "last_place")))
        .select(
            "_id",
            "_hash",
            F.when(position > 0, F.col("before") + position).otherwise(0).alias(_CUT),
            F.xxhash64("_hash", _delete_char_at(F.col("stretch"), position)).alias(
                "_variant"
            ),
        )
        .withColumn(
            "_shared",
            F.min("_id").over(variant_window) < F.max("_id").over(variant_window),
        )
        .filter("_shared")
    )
    variant = _delete_char_at(text, F.col(_CUT)).alias(_REST)
    return materialize(
        indexed.join(shared, "_id").select(*df.columns, _CUT, variant), "variants"
    )


def _split_into_segments(
    indexed: DataFrame, text: Column, block_cols: Sequence[str]
) -> DataFrame:
    """Return one row per segment (`stretch`) with its range of deletion positions (0 for none).

    `_hash` covers the blocking key, prefix and suffix. Deletions apply within a string's own
    segments; it stays unmodified in the segments of a string one character longer.
    """
    length, number = F.length(text), F.col("_number")
    own = F.col("_own")
    longer = F.col("_longer")
    margins = F.col("_margins")
    distinct_margins = F.when(own == longer, F.array(own)).otherwise(
        F.array(own, longer)
    )
    prefix_len = margins["before"]
    suffix_len = margins["after"]
    segments = (
        indexed.withColumn(
            "_number", F.explode(F.sequence(F.lit(1), _segment_count(length + 1)))
        )
        .withColumns(
            {"_own": _margins(length, number), "_longer": _margins(length + 1, number)}
        )
        .withColumn("_margins", F.explode(distinct_margins))
        # The longer string can have one extra segment, which is out of bounds for this one.
        .filter(suffix_len >= 0)
    )
    segment_len = length - prefix_len - suffix_len
    return segments.select(
        F.hash(*block_cols, F.left(text, prefix_len), F.right(text, suffix_len)).alias(
            "_hash"
        ),
        "_id",
        prefix_len.alias("before"),
        F.when(margins == longer, 0).otherwise(1).alias("first_place"),
        F.when(margins == own, segment_len).otherwise(0).alias("last_place"),
        F.substring(text, prefix_len + 1, segment_len).alias("stretch"),
    )


def _segment_count(length: Column) -> Column:
    return F.floor(length / _MAX_SEGMENT_LENGTH) + 1


def _margins(length: Column, number: Column) -> Column:
    """Return the character counts `before` and `after` 1-based segment `number` of a string."""
    start, end = (
        (n * length / _segment_count(length)).cast("int") for n in (number - 1, number)
    )
    return F.struct(start.alias("before"), (length - end).alias("after"))


def _delete_char_at(text: Column, position: Column) -> Column:
    return F.when(position > 0, F.overlay(text, F.lit(""), position, 1)).otherwise(text)
