"""Offender history: time between tickets, bursts and cohort retention."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbstone.functions import dates
from kerbstone.operators.sequences import with_position_and_lag
from kerbstone.plans.offenders.repeat import REPEAT_THRESHOLD
from kerbstone.plans.tickets import count_by, filter_not_null, filter_usable_plates
from kerbstone.scratch import materialize


def with_previous_ticket(tickets: DataFrame) -> DataFrame:
    """Return each offender's timestamped tickets with their `position` and `previous` time and street.

    To limit skew, a fleet plate's tickets are split into ranges that are sorted in separate tasks.
    """
    timestamped = filter_not_null(filter_usable_plates(tickets), "issued_at")
    materialized = materialize(
        timestamped.select("summons_number", "plate_id", "issued_at", "street_name"),
        "timed-tickets",
    )
    return with_position_and_lag(
        materialized,
        key="plate_id",
        order=["issued_at", "summons_number"],
        carried=["issued_at", "street_name"],
    )


def compute_reoffence_gaps(tickets: DataFrame) -> DataFrame:
    """Compute the minutes since each plate's previous ticket and whether the street was the same."""
    same_street = F.coalesce(
        F.col("street_name") == F.col("previous.street_name"), F.lit(False)
    )
    return with_previous_ticket(tickets).select(
        "summons_number",
        "plate_id",
        F.col("position").alias("offence_number"),
        dates.minutes_between(F.col("previous.issued_at"), F.col("issued_at")).alias(
            "gap_minutes"
        ),
        F.when(F.col("position") > 1, same_street).alias("same_street"),
    )


def find_bursts(
    tickets: DataFrame, window_days: int = 30, threshold: int = REPEAT_THRESHOLD
) -> DataFrame:
    """Find plates that reach `threshold` tickets within `window_days`, with the first and peak days."""
    daily_counts = count_by(
        filter_not_null(filter_usable_plates(tickets), "issue_day"),
        "plate_id",
        "issue_day",
    )
    # Window partitions stay small: even a fleet plate has only one row per day.
    rolling_window = (
        Window.partitionBy("plate_id")
        .orderBy(F.unix_date("issue_day"))
        .rangeBetween(1 - window_days, 0)
    )
    rolling_counts = daily_counts.withColumn(
        "load", F.sum("ticket_count").over(rolling_window)
    )
    return (
        rolling_counts.filter(F.col("load") >= threshold)
        .groupBy("plate_id")
        .agg(
            F.min("issue_day").alias("first_day"),
            F.max("load").alias("peak_load"),
            F.min_by("issue_day", F.struct(-F.col("load"), "issue_day")).alias(
                "peak_day"
            ),
        )
    )


def compute_cohort_retention(tickets: DataFrame) -> DataFrame:
    """Compute monthly retention for cohorts of plates, grouped by the month of their first ticket."""
    month, cohort = F.col("month"), F.col("cohort")
    active_counts = (
        filter_not_null(filter_usable_plates(tickets), "issue_day")
        .select("plate_id", dates.month_start(F.col("issue_day")).alias("month"))
        .distinct()
        .withColumn("cohort", F.min(month).over(Window.partitionBy("plate_id")))
        .groupBy(cohort, month)
        .agg(F.count("*").alias("active_plates"))
    )
    # Every plate is active in its cohort's first month, so the maximum is the cohort size.
    cohort_size = F.max("active_plates").over(Window.partitionBy(cohort))
    return active_counts.select(
        dates.format_month(cohort).alias("cohort_month"),
        (dates.month_index(month) - dates.month_index(cohort)).alias("months_later"),
        "active_plates",
        cohort_size.alias("cohort_plates"),
        (F.col("active_plates") / cohort_size).alias("active_share"),
    )
