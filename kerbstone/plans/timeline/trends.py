"""Ticket counts by hour of the week, by day and by month."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbstone.functions import dates
from kerbstone.plans.tickets import count_by, filter_not_null


def build_weekly_heatmap(tickets: DataFrame) -> DataFrame:
    """Compute the count and share of the weekday total for all 168 hours (weekday 1 is Monday)."""
    hour_of_week = (F.weekday("issued_at") * 24 + F.hour("issued_at")).alias("id")
    counts = count_by(tickets, hour_of_week)
    grid = tickets.sparkSession.range(0, 7 * 24, 1, 1).join(counts, "id", "left")
    hourly_counts = grid.select(
        (F.floor(F.col("id") / 24) + 1).cast("int").alias("weekday"),
        (F.col("id") % 24).cast("int").alias("hour_of_day"),
        F.zeroifnull("ticket_count").alias("ticket_count"),
    )
    weekday_total = F.sum("ticket_count").over(Window.partitionBy("weekday"))
    return hourly_counts.withColumn(
        "weekday_share", F.try_divide("ticket_count", weekday_total)
    )


def compute_daily_trend(tickets: DataFrame) -> DataFrame:
    """Compute daily counts, zero-filling gaps, with a 7-day moving average and a running total."""
    # An unpartitioned window is safe here: its input is one row per day, whatever the data volume.
    day_window = Window.orderBy("issue_day")
    day = F.col("issue_day")
    daily_counts = count_by(filter_not_null(tickets, "issue_day"), day).withColumn(
        "quiet_until", F.coalesce(F.date_sub(F.lead(day).over(day_window), 1), day)
    )
    filled_counts = daily_counts.select(
        "ticket_count",
        F.posexplode(F.sequence(day, "quiet_until")).alias("offset", "issue_day"),
    ).select(
        day,
        F.when(F.col("offset") == 0, F.col("ticket_count"))
        .otherwise(0)
        .alias("ticket_count"),
    )
    total = F.sum("ticket_count")
    return filled_counts.withColumns(
        {
            "avg_7_days": total.over(day_window.rowsBetween(-6, 0)) / 7,
            "running_total": total.over(
                day_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
        }
    )


def compute_monthly_change_by_code(tickets: DataFrame) -> DataFrame:
    """Compute each violation code's monthly count, share and month-over-month growth."""
    month = F.col("month")
    counts = count_by(
        filter_not_null(tickets, "issue_day"),
        "violation_code",
        dates.month_start(F.col("issue_day")).alias("month"),
    )
    # Small enough to broadcast: one row per calendar month.
    totals = F.broadcast(
        counts.groupBy(month).agg(F.sum("ticket_count").alias("month_total"))
    )

    month_window = Window.partitionBy("violation_code").orderBy(month)
    is_consecutive = F.lag(month).over(month_window) == F.add_months(month, -1)
    count = F.col("ticket_count")
    previous_count = F.col("previous_count")
    return (
        counts.join(totals, "month")
        .select(
            "violation_code",
            dates.format_month(month).alias("issue_month"),
            count,
            (count / F.col("month_total")).alias("month_share"),
            F.when(is_consecutive, F.lag(count).over(month_window))
            .otherwise(0)
            .alias("previous_count"),
        )
        .withColumn("growth", F.try_divide(count - previous_count, previous_count))
    )
