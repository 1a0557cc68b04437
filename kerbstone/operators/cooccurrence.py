"""Count item co-occurrences without enumerating the pairs within each group.

Items are indexed, and each group's items are packed into 64-bit masks. Every membership row is
joined to its group's masks (two for a hundred items), which are then summed per bit. This builds
the co-occurrence matrix 64 cells at a time in a fixed-width aggregate.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbstone.operators.ranking import with_running_total
from kerbstone.scratch import materialize

_MASK_BITS = 64


def count_cooccurrences(
    memberships: DataFrame,
    group_cols: Sequence[str],
    item_col: str,
    min_shared: int = 1,
) -> DataFrame:
    """Return one row per pair of items that co-occur in at least `min_shared` groups.

    The columns are `item_a` < `item_b`, `shared`, and each item's own group count as `groups_a`
    and `groups_b`. `memberships` must be deduplicated, free of nulls, and materialized.
    """
    items = index_frequent_items(memberships, item_col, min_shared)
    item_index = F.col("number")
    members = memberships.join(items, item_col).select(
        *group_cols,
        item_index,
        (item_index - item_index % _MASK_BITS).alias("mask_start"),
    )
    # Each group has one row per item here, regardless of its original size. Repartition once so
    # that the mask aggregation and the join share a shuffle.
    members = members.repartition(*group_cols)
    masks = members.groupBy(*group_cols, "mask_start").agg(
        F.expr("bit_or(shiftleft(1L, CAST(number - mask_start AS INT)))").alias("mask")
    )
    bit_sums = ", ".join(f"sum(getbit(mask, {bit}))" for bit in range(_MASK_BITS))
    pair_counts = (
        members.drop("mask_start")
        .join(masks, list(group_cols))
        .filter(item_index < F.col("mask_start") + _MASK_BITS)
        .groupBy(item_index, "mask_start")
        .agg(F.expr(f"array({bit_sums})").alias("sums"))
        .select(item_index, "mask_start", F.posexplode("sums").alias("bit", "shared"))
        .select(
            item_index.alias("x"),
            (F.col("mask_start") + F.col("bit")).alias("y"),
            "shared",
        )
        .filter((F.col("x") < F.col("y")) & (F.col("shared") >= min_shared))
    )

    lookup = items.select(item_index, F.struct(F.col(item_col).alias("item"), "groups"))
    pairs = pair_counts.join(lookup.toDF("x", "item_x"), "x").join(
        lookup.toDF("y", "item_y"), "y"
    )
    a = F.least("item_x", "item_y")
    b = F.greatest("item_x", "item_y")
    return pairs.select(
        a["item"].alias("item_a"),
        b["item"].alias("item_b"),
        "shared",
        a["groups"].alias("groups_a"),
        b["groups"].alias("groups_b"),
    )


def index_frequent_items(
    memberships: DataFrame, item_col: str, min_groups: int
) -> DataFrame:
    """Return items with at least `min_groups` `groups`, indexed by a dense zero-based `number`."""
    item_counts = memberships.groupBy(item_col).agg(F.count("*").alias("groups"))
    frequent = item_counts.filter(F.col("groups") >= min_groups)
    ranked = with_running_total(frequent, [item_col], "groups", "memberships")
    return materialize(
        ranked.select(item_col, "groups", (F.col("place") - 1).alias("number")), "items"
    )
