"""Entry points that build the data quality reports from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from kerbstone.plans.quality import duplicates, exports, fields, revisions
from kerbstone.plans.tickets import read_clean
from kerbstone.sources import csv_exports
from kerbstone.sources.tables import (
    read_agencies,
    read_corrections,
    read_feed,
    read_ticket_lines,
    read_tickets,
)


def dedup_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows dropped by deduplication, overall and for usable plates."""
    return duplicates.compute_dedup_stats(read_clean(spark, data_dir))


def duplicate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate tickets with conflicting values."""
    return duplicates.find_conflicting_duplicates(read_tickets(spark, data_dir))


def near_duplicate_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tickets reissued within minutes for the same plate, street and violation code."""
    return duplicates.find_near_duplicates(read_clean(spark, data_dir))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute missing and distinct counts, maximum length and mode for each raw string column."""
    return fields.profile_columns(read_tickets(spark, data_dir))


def county_normalization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw county code with its normalized county and row count."""
    return fields.summarize_county_codes(read_tickets(spark, data_dir))


def clock_rule_disagreements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find time values that parse to different hours in the time table and the hourly report."""
    return fields.find_clock_disagreements(read_tickets(spark, data_dir))


def agency_code_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the agency codes on tickets with the agency lookup table."""
    return fields.compute_agency_coverage(
        read_tickets(spark, data_dir), read_agencies(spark, data_dir)
    )


def csv_line_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each CSV export's complete, short, long, badly quoted, blank and header lines."""
    return exports.audit_lines(read_ticket_lines(spark, data_dir))


def csv_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each CSV column's type from all of its values."""
    return exports.infer_column_types(
        csv_exports.parse_records(read_ticket_lines(spark, data_dir))
    )


def correction_audit_trail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each correction's effect on its ticket and the fields it changed."""
    return revisions.build_audit_trail(
        read_tickets(spark, data_dir), read_corrections(spark, data_dir)
    )


def issuer_void_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each officer's void rate with their agency's."""
    return revisions.compute_void_rates(
        read_tickets(spark, data_dir), read_corrections(spark, data_dir)
    )


def feed_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each ticket in the feed as new, matching the yearly file or conflicting with it."""
    return revisions.reconcile_feed(
        read_tickets(spark, data_dir), read_feed(spark, data_dir)
    )
