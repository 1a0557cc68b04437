"""Entry points for running the timeline reports on a data directory."""

from pyspark.sql import DataFrame, SparkSession

from kerbstone.plans.tickets import read_clean
from kerbstone.plans.timeline import listings, trends
from kerbstone.sources.tables import read_tickets


def ticket_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date, 24-hour time and ISO timestamp of each raw row."""
    return listings.parse_timestamps(read_tickets(spark, data_dir))


def ticket_time_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the calendar fields, hour bucket and chart labels of each raw row."""
    return listings.build_time_labels(read_tickets(spark, data_dir))


def time_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated tickets with an ISO timestamp."""
    return listings.build_time_table(read_clean(spark, data_dir))


def weekday_hour_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ticket counts for every combination of weekday and hour."""
    return trends.build_weekly_heatmap(read_clean(spark, data_dir))


def daily_ticket_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled daily counts with a 7-day moving average and a running total."""
    return trends.compute_daily_trend(read_clean(spark, data_dir))


def violation_code_monthly_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each violation code's monthly count, share and month-over-month growth."""
    return trends.compute_monthly_change_by_code(read_clean(spark, data_dir))
