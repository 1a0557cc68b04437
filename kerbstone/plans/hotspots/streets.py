"""Street rankings, peak hours and daily spikes.

Tickets are always aggregated before windowing to limit skew: the busiest street contributes no
more rows to a window than any other street that is ticketed daily.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbstone.functions import dates
from kerbstone.functions.clock import INVALID_HOUR
from kerbstone.operators.counting import most_frequent
from kerbstone.operators.ranking import top_n_per_group, with_running_total
from kerbstone.operators.sequences import with_run_start
from kerbstone.plans.tickets import count_by, filter_not_null
from kerbstone.scratch import materialize_measured

STREET = "street_name"


def top_per_county(tickets: DataFrame, n: int = 10) -> DataFrame:
    """Return each county's `n` most ticketed streets, with their top violation code in that county."""
    code_counts = count_by(
        filter_not_null(tickets, STREET), STREET, "county_normalized", "violation_code"
    )
    street_counts = code_counts.groupBy(STREET, "county_normalized").agg(
        F.sum("ticket_count").alias("ticket_count"),
        most_frequent(F.col("violation_code"), F.col("ticket_count")).alias("top_code"),
    )
    top_streets = top_n_per_group(
        street_counts, ["county_normalized"], [F.desc("ticket_count"), STREET], n
    )
    return top_streets.select(
        "county_normalized", "place", STREET, "ticket_count", "top_code"
    )


def compute_concentration(tickets: DataFrame) -> DataFrame:
    """Rank streets by descending ticket count and compute their cumulative share of tickets."""
    counts, metrics = materialize_measured(
        count_by(filter_not_null(tickets, STREET), STREET),
        "streets",
        total=F.sum("ticket_count"),
    )
    order = [F.desc("ticket_count"), STREET]
    return with_running_total(counts, order, "ticket_count", "cumulative_count").select(
        STREET,
        "place",
        "ticket_count",
        "cumulative_count",
        (F.col("cumulative_count") / metrics["total"]).alias("cumulative_share"),
    )


def count_hourly_tickets(tickets: DataFrame) -> DataFrame:
    """Count each street's tickets with a valid hour, in total and as a 24-element `by_hour` array."""
    hour = F.col("hour_24")
    counts = count_by(
        filter_not_null(tickets, STREET).filter(hour != INVALID_HOUR), STREET, hour
    )
    hourly_sums_sql = ", ".join(
        f"sum(if(hour_24 = {hour}, ticket_count, 0))" for hour in range(24)
    )
    return counts.groupBy(STREET).agg(
        F.sum("ticket_count").alias("ticket_count"),
        F.expr(f"array({hourly_sums_sql})").alias("by_hour"),
    )


def find_peak_hours(tickets: DataFrame, window_hours: int = 3) -> DataFrame:
    """Find each street's busiest window of `window_hours` hours, which may wrap past midnight."""
    window_sums_sql = ", ".join(
        " + ".join(
            f"by_hour[{hour % 24}]" for hour in range(start, start + window_hours)
        )
        for start in range(24)
    )
    peak_count = F.array_max("stretches")
    return (
        count_hourly_tickets(tickets)
        .withColumn("stretches", F.expr(f"array({window_sums_sql})"))
        .select(
            STREET,
            "ticket_count",
            (F.array_position("stretches", peak_count) - 1)
            .cast("int")
            .alias("peak_start"),
            peak_count.alias("peak_tickets"),
            (peak_count / F.col("ticket_count")).alias("peak_share"),
        )
    )


def compute_rank_persistence(
    tickets: DataFrame, n: int = 10, monthly_threshold: int = 100
) -> DataFrame:
    """Compute each street's appearances, best rank and longest streak in the monthly top `n`.

    Months with at most `monthly_threshold` tickets come from mistyped years and are excluded.
    """
    month = dates.month_index(F.col("issue_day")).alias("month")
    counts = count_by(filter_not_null(tickets, STREET, "issue_day"), month, STREET)
    totals = counts.groupBy("month").agg(F.sum("ticket_count").alias("total"))
    # Small enough to broadcast: one row per calendar month.
    valid_months = F.broadcast(totals.filter(F.col("total") > monthly_threshold))
    top_streets = top_n_per_group(
        counts, ["month"], [F.desc("ticket_count"), STREET], n
    )
    streaks = with_run_start(
        top_streets.join(valid_months, "month"), [STREET], "month", "month", 1
    )
    return streaks.groupBy(STREET).agg(
        F.count("*").cast("int").alias("months_in_top"),
        F.min("place").alias("best_place"),
        F.max(F.col("month") - F.col("run_start") + 1).alias("longest_run"),
    )


def find_daily_spikes(
    tickets: DataFrame, window_days: int = 28, factor: int = 5, min_tickets: int = 20
) -> DataFrame:
    """Find days when a street's count exceeds `factor` times its mean over the prior `window_days`."""
    daily_counts = count_by(
        filter_not_null(tickets, STREET, "issue_day"), STREET, "issue_day"
    )
    lookback = (
        Window.partitionBy(STREET)
        .orderBy(F.unix_date("issue_day"))
        .rangeBetween(-window_days, -1)
    )
    count = F.col("ticket_count")
    return daily_counts.withColumn(
        "prior_tickets", F.zeroifnull(F.sum(count).over(lookback))
    ).filter(
        (count >= min_tickets) & (count * window_days > F.col("prior_tickets") * factor)
    )
