"""Approximate distinct plate counts from HyperLogLog sketches, unaffected by duplicate rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbstone.functions import codes, dates
from kerbstone.plans.tickets import filter_usable_plates

# 2^14 registers: a standard error of 0.8% in at most 16 KB, and far less for small groups.
_REGISTER_BITS = 14


def estimate_plates_per_street(raw_df: DataFrame) -> DataFrame:
    """Return the exact count of usable-plate rows and the estimated distinct plates per street."""
    return (
        filter_usable_plates(raw_df)
        .groupBy("street_name")
        .agg(
            F.count("*").alias("row_count"),
            F.hll_sketch_estimate(_plate_sketch()).alias("approx_plates"),
        )
    )


def build_monthly_sketches(raw_df: DataFrame) -> DataFrame:
    """Build one HyperLogLog `sketch` of plates per county and month."""
    county = codes.normalize_county(F.col("violation_county")).alias(
        "county_normalized"
    )
    month = dates.month_start(dates.parse_date(F.col("issue_date"))).alias(
        "issue_month"
    )
    sketches_df = (
        filter_usable_plates(raw_df)
        .groupBy(county, month)
        .agg(_plate_sketch().alias("sketch"))
    )
    return sketches_df.withColumn(
        "issue_month", dates.format_month_or_unknown(F.col("issue_month"))
    )


def estimate_plate_subtotals(sketches_df: DataFrame) -> DataFrame:
    """Merge `build_monthly_sketches` output into estimates by county, month, both and overall."""
    county, month = "county_normalized", "issue_month"
    estimate = F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_plates")
    subtotals_df = sketches_df.groupingSets(
        [[county, month], [county], [month]], county, month
    ).agg(estimate)
    # Unlike a cube, this returns a grand total row even for empty input.
    return subtotals_df.unionByName(sketches_df.agg(estimate), allowMissingColumns=True)


def _plate_sketch() -> Column:
    # Hash the plate first, because the sketch ignores empty strings.
    return F.hll_sketch_agg(F.xxhash64("plate_id"), _REGISTER_BITS)
