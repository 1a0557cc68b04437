"""Approximate frequent items and quantiles."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbstone.plans.tickets import filter_not_null, filter_readable_times

# Per-partition sketches are merged into this many groups before the final merge.
_MERGE_GROUPS = 256


def estimate_frequent_values(
    raw_df: DataFrame, columns: Sequence[str], support: float = 0.002
) -> DataFrame:
    """Find each column's frequent values in a single pass, without a wide shuffle.

    Every value in at least a `support` fraction of the non-null rows is returned, and none below
    `support / 2`. The error in `approx_rows` is less than `support / 4` of those rows.
    """
    # A frequent-items sketch that tracks k values has an error of at most 2.7 / k of the rows.
    max_items = ceil(12 / support)
    values_df = filter_not_null(
        raw_df.unpivot([], list(columns), "attribute", "value"), "value"
    )
    partial_df = (
        values_df.withColumn("group", F.spark_partition_id() % _MERGE_GROUPS)
        .groupBy("attribute", "group")
        .agg(
            F.expr(f"approx_top_k_accumulate(value, {max_items})").alias("sketch"),
            F.count("*").alias("rows"),
        )
    )
    merged_df = partial_df.groupBy("attribute").agg(
        F.expr(f"approx_top_k_combine(sketch, {max_items})").alias("sketch"),
        F.sum("rows").alias("rows"),
    )
    return (
        merged_df.selectExpr(
            "attribute", "rows", f"inline(approx_top_k_estimate(sketch, {max_items}))"
        )
        .filter(F.col("count") >= F.col("rows") * support * 0.75)
        .selectExpr("attribute", "item AS attribute_value", "count AS approx_rows")
    )


def estimate_time_of_day_quantiles(
    tickets_df: DataFrame, percentiles: Sequence[int] = (10, 50, 90)
) -> DataFrame:
    """Estimate percentiles of the issue time, in minutes since midnight, per violation code.

    The relative rank error is at most 0.001.
    """
    minute_of_day = F.hour("issued_at") * 60 + F.minute("issued_at")
    quantiles = F.percentile_approx(
        minute_of_day, [pct / 100 for pct in percentiles], 1000
    )
    return (
        filter_readable_times(tickets_df)
        .groupBy("violation_code")
        .agg(
            F.count("*").alias("ticket_count"),
            *(
                quantiles[i].alias(f"p{pct}_minute")
                for i, pct in enumerate(percentiles)
            ),
        )
    )
