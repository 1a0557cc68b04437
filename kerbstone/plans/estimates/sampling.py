"""Stratified sampling for manual audits."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbstone.operators.ranking import top_n_per_group


def draw_audit_sample(
    tickets_df: DataFrame, sample_size: int = 100, seed: int = 0
) -> DataFrame:
    """Uniformly sample up to `sample_size` tickets per agency and add their sampling `weight`.

    Rows are selected by a hash of seed and summons number, independent of row order and retries.
    """
    sort_key = F.xxhash64(F.lit(seed), "summons_number")
    sample_df = top_n_per_group(
        tickets_df, ["issuing_agency"], [sort_key, "summons_number"], sample_size
    )
    # Counting the column used for sampling lets both branches reuse the deduplication shuffle.
    total = F.count("summons_number").alias("total")
    totals_df = tickets_df.groupBy(F.col("issuing_agency").alias("agency")).agg(total)
    return sample_df.join(
        totals_df, F.col("issuing_agency").eqNullSafe(F.col("agency"))
    ).select(
        "issuing_agency",
        F.col("place").alias("draw_number"),
        "summons_number",
        (F.col("total") / F.least("total", F.lit(sample_size))).alias("weight"),
    )
