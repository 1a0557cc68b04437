"""Repeat offender statistics and comparison with the baseline of all offenders."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbstone.functions import dates
from kerbstone.operators.counting import aggregate_by_each, most_frequent
from kerbstone.operators.ranking import top_n_overall
from kerbstone.operators.skew import with_group_totals
from kerbstone.plans.tickets import iso_timestamp, filter_usable_plates
from kerbstone.scratch import materialize_measured

# Minimum number of tickets for a plate to count as a repeat offender.
REPEAT_THRESHOLD = 5

_ATTRIBUTES = ("plate_type", "vehicle_make", "violation_code", "street_name")


def build_baseline(tickets: DataFrame) -> DataFrame:
    """Select the published columns for every ticket with a usable plate."""
    return filter_usable_plates(tickets).select(
        "plate_id",
        "street_name",
        "violation_code",
        "plate_type",
        "vehicle_make",
        iso_timestamp(),
    )


def filter_repeat_offenders(
    materialized_baseline: DataFrame, threshold: int = REPEAT_THRESHOLD
) -> DataFrame:
    """Filter a materialized baseline to plates with at least `threshold` tickets, adding the count."""
    return _with_repeat_count(materialized_baseline, threshold, "inner")


def compare_with_baseline(
    materialized_baseline: DataFrame, threshold: int = REPEAT_THRESHOLD
) -> DataFrame:
    """Compute repeat offenders' share of tickets by plate type, make, violation code and street.

    `lift` is that share divided by their share of all tickets; above 1, they are overrepresented.
    """
    counts = aggregate_by_each(
        _with_repeat_count(materialized_baseline, threshold, "left"),
        {attribute: [attribute] for attribute in _ATTRIBUTES},
        "attribute",
        F.count("*").alias("all_tickets"),
        F.count("violation_count").alias("repeat_tickets"),
    )
    counts, metrics = materialize_measured(
        counts, "attribute-counts", share=F.sum("repeat_tickets") / F.sum("all_tickets")
    )
    share = F.col("repeat_tickets") / F.col("all_tickets")
    return counts.select(
        "attribute",
        F.coalesce(*_ATTRIBUTES).alias("attribute_value"),
        "all_tickets",
        "repeat_tickets",
        share.alias("repeat_share"),
        F.try_divide(share, F.lit(metrics["share"])).alias("lift"),
    )


def count_by_plate(tickets: DataFrame) -> DataFrame:
    """Count tickets per usable plate as `violation_count`."""
    return (
        filter_usable_plates(tickets)
        .groupBy("plate_id")
        .agg(F.count("*").alias("violation_count"))
    )


def compute_count_distribution(tickets: DataFrame) -> DataFrame:
    """Build a histogram of tickets per plate, with plate and ticket totals at or above each count."""
    histogram = (
        count_by_plate(tickets)
        .groupBy("violation_count")
        .agg(F.count("*").alias("plates"))
    )
    # The unpartitioned window stays small: n tickets yield fewer than sqrt(2n) distinct counts.
    cumulative_window = Window.orderBy(F.desc("violation_count"))
    full_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ticket_sum = F.sum(F.col("violation_count") * F.col("plates"))
    return histogram.withColumns(
        {
            "plates_at_least": F.sum("plates").over(cumulative_window),
            "tickets_at_least": ticket_sum.over(cumulative_window),
            "ticket_share": ticket_sum.over(cumulative_window)
            / ticket_sum.over(full_window),
        }
    )


def leaders(tickets: DataFrame, n: int = 100) -> DataFrame:
    """Return the top `n` plates by ticket count, with their share of all offenders' tickets."""
    counts = count_by_plate(tickets)
    total = counts.select(F.sum("violation_count")).scalar()
    return top_n_overall(counts, [F.desc("violation_count"), "plate_id"], n).select(
        "place",
        "plate_id",
        "violation_count",
        (F.col("violation_count") / total).alias("ticket_share"),
    )


def build_offender_profiles(
    tickets: DataFrame, threshold: int = REPEAT_THRESHOLD
) -> DataFrame:
    """Summarize each repeat offender's ticket count, time range, streets and violation codes."""
    counts = aggregate_by_each(
        filter_usable_plates(tickets),
        {"street": ["plate_id", "street_name"], "code": ["plate_id", "violation_code"]},
        "tallied_by",
        F.count("*").alias("tickets"),
        F.min("issued_at").alias("first"),
        F.max("issued_at").alias("last"),
    )
    ticket_count = F.col("tickets")
    return (
        counts.groupBy("plate_id")
        .agg(
            F.sum(F.when(F.col("tallied_by") == "code", ticket_count)).alias(
                "violation_count"
            ),
            dates.format_iso_timestamp(F.min("first")).alias("first_timestamp"),
            dates.format_iso_timestamp(F.max("last")).alias("last_timestamp"),
            F.count("street_name").alias("street_count"),
            F.count("violation_code").alias("code_count"),
            most_frequent(F.col("street_name"), ticket_count).alias("top_street"),
            most_frequent(F.col("violation_code"), ticket_count).alias("top_code"),
        )
        .filter(F.col("violation_count") >= threshold)
    )


def _with_repeat_count(
    materialized_baseline: DataFrame, threshold: int, how: str
) -> DataFrame:
    return with_group_totals(
        materialized_baseline,
        ["plate_id"],
        "violation_count",
        spread_by=["violation_iso_timestamp", "street_name", "violation_code"],
        min_size=threshold,
        how=how,
    )
