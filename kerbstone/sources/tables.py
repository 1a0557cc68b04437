"""Readers and explicit schemas for the input tables.

A data directory holds each table as `<name>.parquet`, either a file or a directory. Raw ticket
fields are always strings: schema inference would turn the time 0752 into the number 752.
"""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

TICKET_TEXT_COLUMNS = (
    "plate_id",
    "registration_state",
    "plate_type",
    "issue_date",
    "violation_code",
    "vehicle_body_type",
    "vehicle_make",
    "issuing_agency",
    "violation_location",
    "issuer_code",
    "violation_time",
    "violation_county",
    "house_number",
    "street_name",
    "intersecting_street",
    "vehicle_color",
    "vehicle_year",
    "violation_description",
)
TICKET_COLUMNS = ("summons_number", *TICKET_TEXT_COLUMNS)


def text_schema(columns: Iterable[str]) -> str:
    """Build a DDL schema that declares every column as a string."""
    return ", ".join(f"{column} string" for column in columns)


TICKET_SCHEMA = f"summons_number bigint, {text_schema(TICKET_TEXT_COLUMNS)}"
FEED_SCHEMA = f"feed_id bigint, received_at timestamp_ntz, {TICKET_SCHEMA}"
CORRECTION_SCHEMA = (
    f"correction_id bigint, corrected_at timestamp_ntz, voided boolean, {TICKET_SCHEMA}"
)
LINE_SCHEMA = "line_id bigint, file_name string, line_text string"
AGENCY_SCHEMA = "issuing_agency string, agency_name string"

_BATCH_BYTES_PER_CORE = 256 * 2**20


def read_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw yearly ticket file. Rows that share a summons number are duplicates."""
    return spark.read.schema(TICKET_SCHEMA).parquet(f"{data_dir}/tickets.parquet")


def read_ticket_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the CSV exports stored as a table with one row per line of text."""
    return spark.read.schema(LINE_SCHEMA).parquet(f"{data_dir}/ticket_lines.parquet")


def read_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ticket corrections: amendments, each with the full updated record, and voids."""
    return spark.read.schema(CORRECTION_SCHEMA).parquet(
        f"{data_dir}/ticket_corrections.parquet"
    )


def read_agencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the lookup table that maps agency codes to names."""
    return spark.read.schema(AGENCY_SCHEMA).parquet(f"{data_dir}/agencies.parquet")


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the tickets delivered after the yearly file, with their arrival timestamps."""
    return spark.read.schema(FEED_SCHEMA).parquet(f"{data_dir}/ticket_feed.parquet")


def stream_feed(spark: SparkSession, data_dir: str, **options: str) -> DataFrame:
    """Stream the feed, passing `options` such as `maxBytesPerTrigger` to Spark's file source."""
    # The braces make the path a glob, which lets the file source accept a single file too.
    pattern = f"{data_dir}/{{ticket_feed.parquet}}"
    reader = spark.readStream.schema(FEED_SCHEMA).options(
        **with_batch_limit(spark, options)
    )
    return reader.parquet(pattern)


def with_batch_limit(spark: SparkSession, options: Mapping[str, str]) -> dict[str, str]:
    """Return `options` with a micro-batch limit of 256 MB per core, unless a limit is already set.

    This bounds the work lost if the stream stops. Files over the limit wait for the next batch.
    """
    if any(
        option.lower() in ("maxbytespertrigger", "maxfilespertrigger")
        for option in options
    ):
        return dict(options)
    max_bytes = _BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    return {"maxBytesPerTrigger": str(max_bytes), **options}
