"""Ranking and running totals that avoid a single-partition global sort."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbstone.scratch import materialize

SortOrder = Sequence[Column | str]


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order: SortOrder, n: int
) -> DataFrame:
    """Return the top `n` rows of each group, with a 1-based row number in `place`.

    For `n` up to `spark.sql.optimizer.windowGroupLimitThreshold` (1,000), Spark applies the limit
    before the shuffle, so even a skewed group shuffles only `n` rows per input partition.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("place", row_number).filter(F.col("place") <= n)


def top_n_overall(df: DataFrame, order: SortOrder, n: int) -> DataFrame:
    """Return the top `n` rows with a 1-based `place`. The limit is applied before the window."""
    top_df = df.orderBy(*order).limit(n)
    return top_df.withColumn("place", F.row_number().over(Window.orderBy(*order)))


def with_running_total(
    df: DataFrame, order: SortOrder, value_col: str, total_col: str
) -> DataFrame:
    """Add a global row number as `place` and the cumulative sum of `value_col` as `total_col`.

    `order` must have no ties. Rows are range-partitioned, numbered and summed within each
    partition, then offset by the totals of the preceding partitions.
    """
    # Range boundaries are sampled, so materialize to give both reads the same partitioning.
    ranged_df = df.repartitionByRange(*order).withColumn(
        "_range", F.spark_partition_id()
    )
    ranged_df = materialize(ranged_df, "ranges")

    # One row per shuffle partition, which bounds both this window and the broadcast.
    preceding_window = Window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets_df = (
        ranged_df.groupBy("_range")
        .agg(F.count("*").alias("_rows"), F.sum(value_col).alias("_sum"))
        .select(
            "_range",
            F.zeroifnull(F.sum("_rows").over(preceding_window)).alias("_rows_before"),
            F.zeroifnull(F.sum("_sum").over(preceding_window)).alias("_sum_before"),
        )
    )
    window = (
        Window.partitionBy("_range")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return ranged_df.join(F.broadcast(offsets_df), "_range").select(
        *df.columns,
        (F.col("_rows_before") + F.row_number().over(window)).alias("place"),
        (F.col("_sum_before") + F.sum(value_col).over(window)).alias(total_col),
    )
