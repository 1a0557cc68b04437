"""Row-level tables of dates and times."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbstone.functions import clock, dates
from kerbstone.plans.tickets import iso_timestamp, with_timestamp


def build_time_table(tickets: DataFrame) -> DataFrame:
    """Select each ticket's key with an ISO timestamp, for use in time charts."""
    return tickets.select("plate_id", "street_name", "violation_code", iso_timestamp())


def parse_timestamps(raw_df: DataFrame) -> DataFrame:
    """Parse each raw row's date and time strings into a date, 24-hour time and ISO timestamp."""
    return with_timestamp(raw_df).select(
        "summons_number",
        "issue_day",
        clock.format_time_lenient(F.col("violation_time")).alias("time_24hr"),
        iso_timestamp(),
    )


def build_time_labels(raw_df: DataFrame) -> DataFrame:
    """Derive calendar fields, a strictly parsed hour and chart axis labels for each raw row."""
    day = F.col("issue_day")
    time_str = F.col("violation_time")
    return raw_df.withColumn("issue_day", dates.parse_date(F.col("issue_date"))).select(
        "summons_number",
        F.year(day).alias("year"),
        F.month(day).alias("month"),
        F.dayofmonth(day).alias("day"),
        dates.format_date_label(day).alias("date_str"),
        clock.parse_hour_strict(time_str).alias("hour_24"),
        clock.format_time_strict(time_str).alias("violation_time_24"),
    )
