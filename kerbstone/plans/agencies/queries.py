"""Entry points that run the agency reports against a data directory."""

from pyspark.sql import DataFrame, SparkSession

from kerbstone.plans.agencies import strength, territory
from kerbstone.plans.tickets import read_clean
from kerbstone.sources.tables import read_agencies


def agency_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tickets per agency and active day."""
    return strength.count_daily_tickets(read_clean(spark, data_dir))


def agency_daily_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics of each agency's tickets per active day."""
    daily_df = agency_daily_counts(spark, data_dir)
    return strength.compute_daily_stats(daily_df, read_agencies(spark, data_dir))


def agency_calendar_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute agency ticket statistics per fiscal year, with the longest active and idle runs."""
    return strength.compute_calendar_stats(agency_daily_counts(spark, data_dir))


def agency_unusual_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days when an agency's ticket count is far above or below its median for that weekday."""
    return strength.find_outlier_days(agency_daily_counts(spark, data_dir))


def agency_issuer_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each agency's officer count and tickets per officer per day."""
    return strength.compute_issuer_workload(read_clean(spark, data_dir))


def violations_agency_county(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tickets per agency and county, and add agency names."""
    counts_df = territory.count_by_agency_and_county(read_clean(spark, data_dir))
    return strength.with_agency_name(counts_df, read_agencies(spark, data_dir))


def agency_county_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each agency's share of every county's tickets, pivoted to one row per agency."""
    return territory.build_county_share_matrix(
        read_clean(spark, data_dir), read_agencies(spark, data_dir)
    )


def agency_street_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of agencies that ticket the same streets on the same days."""
    return territory.compute_street_overlap(read_clean(spark, data_dir))
