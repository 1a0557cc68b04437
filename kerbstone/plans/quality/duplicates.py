"""Deduplication statistics, conflicting duplicates and near-duplicate detection."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbstone.functions import codes, dates
from kerbstone.operators.sequences import with_run_start
from kerbstone.plans.tickets import (
    TICKET_KEY,
    prepare,
    filter_readable_times,
    filter_usable_plates,
)
from kerbstone.scratch import materialize

# Maps each non-key column used in reports to the alias of its distinct count.
_REPORTED_COLUMNS = {
    "plate_type": "plate_types",
    "vehicle_make": "makes",
    "county_normalized": "counties",
    "issuing_agency": "agency_codes",
    "hour_24": "hour_buckets",
}


def compute_dedup_stats(tickets: DataFrame) -> DataFrame:
    """Count rows before and after deduplication, for all clean tickets and for usable plates."""

    def build_scope_stats(scope: str, condition: Column) -> Column:
        return F.struct(
            F.lit(scope).alias("scope"),
            F.zeroifnull(F.sum(F.when(condition, F.col("source_rows")))).alias(
                "rows_in"
            ),
            F.count_if(condition).alias("rows_out"),
        )

    is_usable = codes.is_usable_plate(F.col("plate_id"))
    scopes = F.array(
        build_scope_stats("all_rows", F.lit(True)),
        build_scope_stats("usable_plates", is_usable),
    )
    return (
        tickets.agg(scopes.alias("scopes"))
        .select(F.inline("scopes"))
        .withColumn("rows_dropped", F.col("rows_in") - F.col("rows_out"))
    )


def find_conflicting_duplicates(raw_tickets: DataFrame) -> DataFrame:
    """Find tickets whose duplicates conflict in a reported column, with distinct counts per column."""
    prepared = prepare(raw_tickets)
    # Six distinct counts would shuffle every row six times, and few tickets need them. Prefilter
    # on the key hash to find tickets entered under more than one summons number.
    key_hash = F.xxhash64(*TICKET_KEY).alias("ticket")
    has_multiple_summonses = (F.min("summons_number") < F.max("summons_number")).alias(
        "rekeyed"
    )
    candidates = (
        prepared.groupBy(key_hash)
        .agg(has_multiple_summonses)
        .filter("rekeyed")
        .select("ticket")
    )
    candidates = materialize(candidates, "rekeyed-tickets")

    # Wrap each column in a struct so that null counts as a distinct value.
    distinct_counts = [
        F.count_distinct(F.struct(column)).alias(name)
        for column, name in _REPORTED_COLUMNS.items()
    ]
    return (
        prepared.select("*", key_hash)
        .join(candidates, "ticket", "left_semi")
        .groupBy(*TICKET_KEY)
        .agg(
            F.min("summons_number").alias("kept_summons"),
            F.count_distinct("summons_number").alias("summons_count"),
            *distinct_counts,
        )
        .filter(F.greatest(*_REPORTED_COLUMNS.values()) > 1)
        .drop(*TICKET_KEY)
    )


def find_near_duplicates(tickets: DataFrame, gap_minutes: int = 10) -> DataFrame:
    """Find runs of tickets with the same plate, street and code, each within `gap_minutes` of the last.

    Tickets are sessionized per day and the runs are then merged across midnight. This avoids skew
    from a key that is ticketed all year ending up in a single task.
    """
    offence_keys = ["plate_id", "street_name", "violation_code"]
    max_gap = timedelta(minutes=gap_minutes)

    def merge_intervals(intervals: DataFrame, keys: list[str]) -> DataFrame:
        return (
            with_run_start(intervals, keys, "first", "last", max_gap)
            .groupBy(*keys, "run_start")
            .agg(
                F.min_by("first_summons", "first").alias("first_summons"),
                F.max("last").alias("last"),
                F.sum("ticket_count").alias("ticket_count"),
            )
            .withColumnRenamed("run_start", "first")
        )

    issued_at, day = F.col("issued_at"), F.col("day")
    ticket_intervals = filter_readable_times(filter_usable_plates(tickets)).select(
        *offence_keys,
        issued_at.cast("date").alias("day"),
        issued_at.alias("first"),
        issued_at.alias("last"),
        F.col("summons_number").alias("first_summons"),
        F.lit(1).alias("ticket_count"),
    )
    is_run = F.col("ticket_count") > 1
    near_day_start = (F.col("first") - F.lit(max_gap)).cast("date") < day
    near_day_end = (F.col("last") + F.lit(max_gap)).cast("date") > day
    daily_runs = merge_intervals(ticket_intervals, [*offence_keys, "day"]).filter(
        is_run | near_day_start | near_day_end
    )
    return (
        merge_intervals(daily_runs, offence_keys)
        .filter(is_run)
        .select(
            "first_summons",
            *offence_keys,
            dates.format_iso_timestamp(F.col("first")).alias("first_timestamp"),
            dates.format_iso_timestamp(F.col("last")).alias("last_timestamp"),
            "ticket_count",
        )
    )
