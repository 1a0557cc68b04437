"""Lookup joins, and null-safe semi and anti joins that treat null keys as equal."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_BROADCAST_ROWS = 100_000


def left_join_lookup(df: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Left join a narrow `lookup` table, leaving its columns null for unmatched keys.

    A lookup with at most MAX_BROADCAST_ROWS rows is broadcast regardless of the planner's size
    estimate, to avoid shuffling `df`. Larger lookups fall back to an adaptive shuffle join.
    """
    can_broadcast = lookup.limit(MAX_BROADCAST_ROWS + 1).count() <= MAX_BROADCAST_ROWS
    return df.join(F.broadcast(lookup) if can_broadcast else lookup, key, "left")


def semi_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of `left` whose join keys have a null-safe match in `right`."""
    return _null_safe_filter_join(left, right, keys, "left_semi")


def anti_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of `left` whose join keys have no null-safe match in `right`."""
    return _null_safe_filter_join(left, right, keys, "left_anti")


def _null_safe_filter_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    right_keys = right.select(*(F.col(key).alias(f"_other_{key}") for key in keys))
    return left.join(
        right_keys, [F.col(key).eqNullSafe(F.col(f"_other_{key}")) for key in keys], how
    )
