"""Entry points that run the approximate reports against a data directory."""

from pyspark.sql import DataFrame, SparkSession

from kerbstone.plans.estimates import distributions, plates, sampling
from kerbstone.plans.tickets import read_clean
from kerbstone.sources.sinks import parquet_sink
from kerbstone.sources.tables import read_tickets


def approx_plates_per_street(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct plates ticketed on each street."""
    return plates.estimate_plates_per_street(read_tickets(spark, data_dir))


def approx_plate_reach(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write plate sketches per county and month, and estimate rolled-up totals from them."""
    sketches_df = plates.build_monthly_sketches(read_tickets(spark, data_dir))
    return plates.estimate_plate_subtotals(
        parquet_sink(spark, output).store("plate_sketches", sketches_df)
    )


def approx_frequent_plates_streets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent plates and streets in the raw data, including placeholders."""
    return distributions.estimate_frequent_values(
        read_tickets(spark, data_dir), ["plate_id", "street_name"]
    )


def approx_offence_time_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate time-of-day quantiles for each violation code."""
    return distributions.estimate_time_of_day_quantiles(read_clean(spark, data_dir))


def audit_sample_by_agency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a deterministic, weighted sample of 100 tickets per agency for manual audit."""
    return sampling.draw_audit_sample(read_clean(spark, data_dir))
