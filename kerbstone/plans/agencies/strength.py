"""Agency ticket volume by day and by officer.

Tickets are pre-aggregated by day, so even the busiest agency has one row per day downstream.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbstone.functions import codes, dates
from kerbstone.operators.sequences import with_run_start
from kerbstone.plans.tickets import count_by, filter_not_null

AGENCY = "issuing_agency"


def filter_with_agency_and_day(tickets_df: DataFrame) -> DataFrame:
    """Keep tickets with a non-null agency and issue day."""
    return filter_not_null(tickets_df, AGENCY, "issue_day")


def with_agency_name(df: DataFrame, agencies_df: DataFrame) -> DataFrame:
    """Add `agency_name` (null if unmatched). Spark auto-broadcasts the lookup based on file size."""
    return df.join(agencies_df, AGENCY, "left")


def count_daily_tickets(tickets_df: DataFrame) -> DataFrame:
    """Return `ticket_count` per agency and day, omitting days with no tickets."""
    return count_by(filter_with_agency_and_day(tickets_df), AGENCY, "issue_day")


def compute_daily_stats(daily_df: DataFrame, agencies_df: DataFrame) -> DataFrame:
    """Summarize `count_daily_tickets` output per agency, over active days only."""
    stats_df = daily_df.groupBy(AGENCY).agg(
        F.avg("ticket_count").alias("avg_tickets_per_day"),
        F.min("ticket_count").alias("min_tickets_per_day"),
        F.max("ticket_count").alias("max_tickets_per_day"),
        F.stddev("ticket_count").alias("stddev_tickets_per_day"),
        F.count("*").alias("active_days"),
    )
    return with_agency_name(stats_df, agencies_df)


def compute_calendar_stats(daily_df: DataFrame) -> DataFrame:
    """Summarize `count_daily_tickets` output over full fiscal years, counting idle days as 0."""
    year = F.col("fiscal_year")
    day = F.col("day")
    year_length = F.col("year_length")
    year_start = F.make_date(year - 1, F.lit(7), F.lit(1))
    days_df = daily_df.withColumn(
        "fiscal_year", dates.fiscal_year(F.col("issue_day"))
    ).withColumns(
        {
            "day": F.datediff("issue_day", year_start) + 1,
            "year_length": F.datediff(F.add_months(year_start, 12), year_start),
        }
    )
    keys = [AGENCY, "fiscal_year"]
    prev_active_day = F.lag(day, default=0).over(Window.partitionBy(*keys).orderBy(day))
    days_df = days_df.withColumn("idle_before", day - prev_active_day - 1)
    days_df = with_run_start(days_df, keys, first="day", last="day", gap=1)

    # Combine the variance of active days with idle days (all zeros) without generating idle rows.
    active_days = F.count("*")
    count = F.col("ticket_count")
    sum_squares = active_days * (
        F.var_pop(count) + F.avg(count) ** 2 * (year_length - active_days) / year_length
    )
    stats_df = days_df.groupBy(*keys, year_length).agg(
        active_days.cast("int").alias("active_days"),
        (F.sum(count) / year_length).alias("avg_tickets_per_day"),
        F.sqrt(sum_squares / (year_length - 1)).alias("stddev_tickets_per_day"),
        F.max(day - F.col("run_start") + 1).alias("longest_active_run"),
        F.greatest(F.max("idle_before"), year_length - F.max(day)).alias(
            "longest_idle_run"
        ),
    )
    return stats_df.drop("year_length")


def find_outlier_days(
    daily_df: DataFrame, factor: float = 2, min_days: int = 5
) -> DataFrame:
    """Return daily counts more than `factor` times above or below the agency's weekday median.

    Weekdays on which the agency was active fewer than `min_days` times are skipped.
    """
    window = Window.partitionBy(AGENCY, F.weekday("issue_day"))
    count = F.col("ticket_count")
    baseline = F.col("usual_count")
    median = F.when(F.count("*").over(window) >= min_days, F.median(count).over(window))
    direction = F.when(count > baseline * factor, "high").when(
        count < baseline / factor, "low"
    )
    flagged_df = daily_df.withColumn("usual_count", median).withColumn(
        "direction", direction
    )
    return filter_not_null(flagged_df, "direction")


def compute_issuer_workload(tickets_df: DataFrame) -> DataFrame:
    """Compute each agency's officer count, shifts (active officer-days) and tickets per shift."""
    known_issuer_df = filter_with_agency_and_day(tickets_df).filter(
        codes.is_known_issuer(F.col("issuer_code"))
    )
    shifts_df = count_by(known_issuer_df, AGENCY, "issuer_code", "issue_day")
    # The exact median keeps one counter per distinct ticket count, not one entry per shift.
    return shifts_df.groupBy(AGENCY).agg(
        F.count_distinct("issuer_code").alias("issuers"),
        F.count("*").alias("shifts"),
        F.avg("ticket_count").alias("avg_per_shift"),
        F.median("ticket_count").alias("median_per_shift"),
        F.max("ticket_count").alias("max_per_shift"),
    )
