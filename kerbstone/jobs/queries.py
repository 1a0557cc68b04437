"""Jobs that run on a data directory. Each returns the data it wrote, or a summary of it.

Tables are written under `output`, or by default to a scratch directory kept until the session ends.
"""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbstone.jobs import consolidation, ingest, reports
from kerbstone.jobs.monthly_table import MonthlyTimeTable
from kerbstone.jobs.repeat_list import RepeatOffenderList
from kerbstone.jobs.street_counts import StreetCounts
from kerbstone.jobs.ticket_store import TicketStore
from kerbstone.plans.hotspots.counts import HOTSPOTS
from kerbstone.plans.tickets import iso_timestamp, prepare, read_clean
from kerbstone.plans.timeline.listings import build_time_table
from kerbstone.scratch import new_path
from kerbstone.sources import csv_exports, search, tables
from kerbstone.sources.sinks import Sink, parquet_sink


def repeat_offenders_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the two offender tables from CSV exports and return the repeat offenders' tickets."""
    sink = parquet_sink(spark, output)
    run = reports.refresh(
        _read_export_records(spark, data_dir), sink, "repeat_offenders"
    )
    return run.read("offenders_repeated_new")


def time_total_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the table of deduplicated, timestamped tickets from CSV exports."""
    run = reports.refresh(
        _read_export_records(spark, data_dir), parquet_sink(spark, output), "time_total"
    )
    return run.read("time_total")


def hotspots_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the four hotspot tables from CSV exports and return their union."""
    run = reports.refresh(
        _read_export_records(spark, data_dir), parquet_sink(spark, output), "hotspots"
    )
    report_dfs = [
        run.read(report.name).withColumn("report", F.lit(report.name))
        for report in HOTSPOTS
    ]
    combined_df = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), report_dfs
    )
    return combined_df.select(
        "report", *(key for report in HOTSPOTS for key in report.keys), "count"
    )


def agency_strength_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the two agency tables from CSV exports and return them joined on agency."""
    sink = parquet_sink(spark, output)
    agencies = tables.read_agencies(spark, data_dir)
    run = reports.refresh(
        _read_export_records(spark, data_dir), sink, "agency_strength", agencies
    )
    stats = run.read("agency_daily_stats").drop("agency_name")
    return run.read("violations_agency_county").join(stats, "issuing_agency")


def refresh_all_reports(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rebuild all nine result tables from the loaded tickets and return a summary."""
    return _refresh_all(spark, data_dir, parquet_sink(spark, output)).summary()


def search_index_publish(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the nine result tables as search indexes and return their document counts.

    Documents are sent to the service configured in `spark.es.nodes`. If that is unset, they are
    written as gzipped bulk-load files instead. The `delivery` column records which mode was used.
    """
    if nodes := spark.conf.get(search.NODES_SETTING, None):
        delivery = "service"
        sink = search.SearchServiceSink(spark, nodes)
    else:
        output_dir = output or new_path(spark, "bulk")
        delivery = "bulk_files"
        sink = search.BulkFileSink(spark, output_dir, search.GZIP_BODIES)
    return (
        _refresh_all(spark, data_dir, sink)
        .summary()
        .select(
            F.col("table_name").alias("index_name"),
            F.col("row_count").alias("documents"),
            F.lit(delivery).alias("delivery"),
        )
    )


def undated_ticket_reconciliation(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    missing_day: date = date(1900, 1, 1),
) -> DataFrame:
    """Compare each result table with and without a fallback date for undated tickets.

    The fallback date lets deduplication distinguish undated tickets by time of day.
    """
    output_dir = output or new_path(spark, "undated")
    default_run = _refresh_all(spark, data_dir, Sink(spark, f"{output_dir}/default"))
    fallback_run = _refresh_all(
        spark, data_dir, Sink(spark, f"{output_dir}/fallback"), missing_day
    )
    return (
        default_run.summary()
        .toDF("table_name", "rows_default", "sum_default")
        .join(
            fallback_run.summary().toDF("table_name", "rows_fallback", "sum_fallback"),
            "table_name",
        )
        .join(fallback_run.rows_on(missing_day), "table_name", "left")
        .select(
            "table_name",
            "rows_default",
            "rows_fallback",
            "sum_default",
            "sum_fallback",
            F.col("row_count").alias("rows_on_fallback_day"),
        )
    )


def index_documents_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the deduplicated tickets as JSON Lines, omitting null fields."""
    time_df = build_time_table(read_clean(spark, data_dir))
    sink = Sink(
        spark,
        output or new_path(spark, "documents"),
        "json",
        {"ignoreNullFields": "true"},
    )
    sink.overwrite("time_total", time_df)
    non_null_count = sum(
        F.col(column).isNotNull().cast("int") for column in time_df.columns
    )
    return sink.read("time_total", time_df.schema).withColumn(
        "member_count", non_null_count
    )


def csv_headerless_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read CSV exports as positional string columns and log the number of input splits."""
    df, _ = ingest.inspect_exports(tables.read_ticket_lines(spark, data_dir))
    return df


def csv_ticket_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load CSV exports as string columns, quarantining lines with malformed quoting."""
    lines = tables.read_ticket_lines(spark, data_dir)
    return ingest.load_exports(lines, parquet_sink(spark, output))


def ticket_validation(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine the rows that reports would drop or put in a fallback bucket, with reasons."""
    raw_df = tables.read_tickets(spark, data_dir)
    agencies = tables.read_agencies(spark, data_dir)
    invalid_df = ingest.quarantine(raw_df, agencies, parquet_sink(spark, output))
    return invalid_df.select("summons_number", "reasons", "reason_count")


def clean_tickets(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the prepared, deduplicated ticket table that all reports can share."""
    clean_df = ingest.write_clean_tickets(
        tables.read_tickets(spark, data_dir), parquet_sink(spark, output)
    )
    return clean_df.select(
        "summons_number",
        "plate_id",
        "street_name",
        "violation_code",
        iso_timestamp(),
        "issue_day",
        "hour_24",
        "county_normalized",
        "issuing_agency",
        "plate_type",
        "vehicle_make",
        "source_rows",
    )


def consolidate_ticket_sources(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge the yearly file, exports, feed and corrections, writing one row per current ticket."""
    consolidated_df = consolidation.consolidate(
        tables.read_tickets(spark, data_dir),
        tables.read_ticket_lines(spark, data_dir),
        tables.read_feed(spark, data_dir),
        tables.read_corrections(spark, data_dir),
        parquet_sink(spark, output),
    )
    return prepare(consolidated_df).select(
        "summons_number",
        "plate_id",
        "street_name",
        "violation_code",
        iso_timestamp(),
        "issuing_agency",
        "county_normalized",
        "source",
        "summons_count",
    )


def apply_corrections(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge amendments and voids into the stored ticket table."""
    store = TicketStore(spark, output or new_path(spark, "ticket-store"))
    store.load(tables.read_tickets(spark, data_dir))
    store.apply(tables.read_corrections(spark, data_dir))
    return store.read()


def incremental_street_hotspots(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the year's street counts and update them incrementally with new feed tickets."""
    counts = StreetCounts(spark, output or new_path(spark, "street-counts"))
    counts.load(tables.read_tickets(spark, data_dir))
    counts.add(tables.read_feed(spark, data_dir))
    return counts.read()


def corrected_month_rebuild(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the month-partitioned time table and rewrite the partitions changed by corrections."""
    table = MonthlyTimeTable(spark, output or new_path(spark, "time-by-month"))
    raw_df = tables.read_tickets(spark, data_dir)
    return table.correct(raw_df, tables.read_corrections(spark, data_dir))


def repeat_status_changes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update the stored repeat-offender list after corrections, and report the changes."""
    offenders = RepeatOffenderList(spark, output or new_path(spark, "repeat-list"))
    raw_df = tables.read_tickets(spark, data_dir)
    return offenders.correct(raw_df, tables.read_corrections(spark, data_dir))


def _read_export_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return csv_exports.parse_records(tables.read_ticket_lines(spark, data_dir))


def _refresh_all(
    spark: SparkSession, data_dir: str, sink: Sink, missing_day: date | None = None
) -> reports.RefreshRun:
    raw_df = tables.read_tickets(spark, data_dir)
    agencies = tables.read_agencies(spark, data_dir)
    return reports.refresh(
        raw_df, sink, reports.ALL_JOBS, agencies, missing_day=missing_day
    )
