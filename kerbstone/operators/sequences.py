"""Per-key sequence operators: skew-aware row numbering and lag, and gaps-and-islands detection."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbstone.operators.skew import PARTS, HeavyKeys
from kerbstone.scratch import materialize


def with_position_and_lag(
    df: DataFrame, key: str, order: Sequence[str], carried: Sequence[str]
) -> DataFrame:
    """Add the per-key row number as `position` and the lagged `carried` columns as `previous`.

    Rows of skewed keys are range-partitioned evenly, even when clustered in time. Each partition
    is windowed independently, then adjusted using a one-row summary of the preceding partitions.
    The key must not be null. `df` is read several times, so it should be materialized.
    """

    def with_window_columns(subset_df: DataFrame, *keys: str) -> DataFrame:
        window = Window.partitionBy(*keys).orderBy(*order)
        return subset_df.withColumns(
            {
                "position": F.row_number().over(window).cast("long"),
                "previous": F.lag(F.struct(*carried)).over(window),
            }
        )

    heavy_keys = HeavyKeys(df.groupBy(key).count(), [key], "count")
    if not heavy_keys:
        return with_window_columns(df, key)
    tagged_df = heavy_keys.with_parts(df)
    is_skewed = F.col(PARTS) > 1

    # Range boundaries are sampled, so materialize to give both reads the same partitioning.
    ranged_df = tagged_df.filter(is_skewed).repartitionByRange(
        heavy_keys.total_parts, key, *order
    )
    ranged_df = materialize(
        ranged_df.withColumn("_range", F.spark_partition_id()), "ranges"
    )
    offset_window = Window.partitionBy(key).orderBy("_range")
    offsets_df = (
        ranged_df.groupBy(key, "_range")
        .agg(
            F.count("*").alias("_rows"),
            F.max_by(F.struct(*carried), F.struct(*order)).alias("_last"),
        )
        .select(
            key,
            "_range",
            (F.sum("_rows").over(offset_window) - F.col("_rows")).alias("_rows_before"),
            F.lag("_last").over(offset_window).alias("_last_before"),
        )
    )
    joined_df = ranged_df.join(materialize(offsets_df, "lead-ins"), [key, "_range"])
    skewed_df = (
        with_window_columns(
            joined_df.repartitionById(heavy_keys.total_parts, "_range"), key, "_range"
        )
        .withColumn("position", F.col("position") + F.col("_rows_before"))
        .withColumn("previous", F.coalesce("previous", "_last_before"))
    )
    non_skewed_df = with_window_columns(tagged_df.filter(~is_skewed).drop(PARTS), key)
    return non_skewed_df.unionByName(skewed_df.select(non_skewed_df.columns))


def with_run_start(
    intervals_df: DataFrame,
    keys: Sequence[str],
    first: str,
    last: str,
    gap: int | timedelta,
) -> DataFrame:
    """Add `run_start`, the `first` value of the run each interval belongs to (gaps and islands).

    Intervals must not overlap within a key; for a point, `first` equals `last`. An interval extends
    the run if it starts at most `gap` after the previous one ends. Each key is processed by a
    single task, so callers should pre-aggregate to a few rows per day or include the day in `keys`.
    """
    window = Window.partitionBy(*keys).orderBy(first)
    continues_run = F.col(first) - F.lag(last).over(window) <= F.lit(gap)
    new_run_start = F.when(continues_run, None).otherwise(F.col(first))
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, 0)
    return intervals_df.withColumn("run_start", new_run_start).withColumn(
        "run_start", F.max("run_start").over(cumulative_window)
    )
