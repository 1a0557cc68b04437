"""Profiling and validation of raw ticket columns. All rows are counted, including duplicates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbstone.functions import clock, codes, csv_lines, dates
from kerbstone.functions.evaluation import with_pushdown_barrier
from kerbstone.operators.counting import most_frequent, add_missing_keys
from kerbstone.operators.joins import left_join_lookup
from kerbstone.sources.tables import TICKET_TEXT_COLUMNS


def profile_columns(
    raw_tickets: DataFrame, columns: Sequence[str] = TICKET_TEXT_COLUMNS
) -> DataFrame:
    """Compute null, blank and distinct counts, maximum length and mode for each string column."""
    value, row_count = F.col("value"), F.col("count")
    unpivoted = raw_tickets.unpivot([], list(columns), "column_name", "value")
    summary = (
        unpivoted.groupBy("column_name", value)
        .count()
        .groupBy("column_name")
        .agg(
            F.sum(F.when(value.isNull(), row_count)).alias("null_rows"),
            F.sum(F.when(csv_lines.is_blank(value), row_count)).alias("blank_rows"),
            F.count(value).alias("distinct_values"),
            F.max(F.length(value)).alias("max_length"),
            most_frequent(value, row_count).alias("top_value"),
            F.max(F.when(value.isNotNull(), row_count)).alias("top_rows"),
        )
    )
    full_summary = add_missing_keys(summary, "column_name", columns)
    return full_summary.fillna(0, ["null_rows", "blank_rows", "distinct_values"])


def summarize_county_codes(raw_tickets: DataFrame) -> DataFrame:
    """Return each raw county code with its normalized county and row count."""
    county = codes.normalize_county(F.col("violation_county")).alias(
        "county_normalized"
    )
    return _count_rows_by(raw_tickets, "violation_county").select(
        "violation_county", county, "row_count"
    )


def find_clock_disagreements(raw_tickets: DataFrame) -> DataFrame:
    """Find `violation_time` values for which lenient and strict parsing give different hours."""
    raw_time = F.col("violation_time")
    lenient_hour = F.coalesce(
        (clock.minute_of_day(raw_time) / 60).cast("int"), F.lit(clock.INVALID_HOUR)
    )
    strict_hour = clock.parse_hour_strict(raw_time).alias("hour_24")
    return (
        _count_rows_by(raw_tickets, "violation_time")
        .select(
            raw_time,
            with_pushdown_barrier(lenient_hour).alias("timestamp_hour"),
            strict_hour,
            "row_count",
        )
        .filter(F.col("timestamp_hour") != F.col("hour_24"))
    )


def compute_agency_coverage(raw_tickets: DataFrame, agencies: DataFrame) -> DataFrame:
    """Classify each agency code in the tickets or lookup as matched, unused, unlisted or missing."""
    status = (
        F.when(F.col("issuing_agency").isNull(), "missing")
        .when(F.col("agency_name").isNull(), "unlisted")
        .when(F.col("row_count").isNull(), "unused")
        .otherwise("matched")
    )
    return (
        _count_rows_by(raw_tickets, "issuing_agency")
        .join(agencies, "issuing_agency", "full")
        .select(
            "issuing_agency",
            "agency_name",
            status.alias("status"),
            F.zeroifnull("row_count").alias("row_count"),
        )
    )


def with_failed_checks(raw_tickets: DataFrame, agencies: DataFrame) -> DataFrame:
    """Add the failed checks that would make reports drop a row or put it in a fallback bucket.

    `reasons` is a comma-separated list of them and `reason_count` is its length (0 for a valid row).
    """
    raw_time = F.col("violation_time")
    agency = F.col("issuing_agency")
    checks = {
        "unusable_plate": ~codes.is_usable_plate(F.col("plate_id")),
        "bad_date": dates.parse_date(F.col("issue_date")).isNull(),
        "unreadable_clock": ~clock.is_parseable(raw_time),
        "clock_out_of_range": clock.minute_of_day(raw_time).isNull(),
        "no_agency": agency.isNull(),
        "unknown_agency": agency.isNotNull() & F.col("agency_name").isNull(),
        "unmapped_county": codes.normalize_county(F.col("violation_county"))
        == codes.OTHER_COUNTY,
    }
    reasons = F.concat_ws(
        ",", *(F.when(failed, name) for name, failed in checks.items())
    )
    reason_count = F.when(F.col("reasons") == "", 0).otherwise(
        F.size(F.split("reasons", ","))
    )
    return (
        left_join_lookup(raw_tickets, agencies, "issuing_agency")
        .select(*raw_tickets.columns, reasons.alias("reasons"))
        .withColumn("reasons", with_pushdown_barrier(F.col("reasons")))
        .withColumn("reason_count", reason_count)
    )


def _count_rows_by(raw_tickets: DataFrame, column: str) -> DataFrame:
    return raw_tickets.groupBy(column).agg(F.count("*").alias("row_count"))
