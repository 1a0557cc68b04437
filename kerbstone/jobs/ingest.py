"""Ticket ingestion: load CSV exports, quarantine invalid rows and write clean tickets."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbstone.plans.quality.exports import infer_type_mapping
from kerbstone.plans.quality.fields import with_failed_checks
from kerbstone.plans.tickets import CLEAN_TABLE, clean_columns
from kerbstone.session import default_settings
from kerbstone.sources import csv_exports
from kerbstone.sources.sinks import Sink
from kerbstone.sources.tables import TICKET_COLUMNS

# All columns that reports read from clean tickets, in addition to the ticket key.
_REPORTED_COLUMNS = (
    "summons_number",
    "issue_day",
    "clock_readable",
    "hour_24",
    "county_normalized",
    "violation_location",
    "house_number",
    "intersecting_street",
    "issuing_agency",
    "issuer_code",
    "registration_state",
    "plate_type",
    "vehicle_body_type",
    "vehicle_make",
)

# Whole-stage codegen fuses export parsing into a method too large for the JVM to JIT-compile.
_CODEGEN_CONF = {"spark.sql.codegen.hugeMethodLimit": "8000"}

log = logging.getLogger(__name__)


def inspect_exports(
    lines: DataFrame, num_fields: int = len(TICKET_COLUMNS)
) -> tuple[DataFrame, int]:
    """Return the export rows, with no header or types assumed, and the input partition count."""
    num_partitions = lines.rdd.getNumPartitions()
    log.info("the input was split into %d pieces", num_partitions)
    return csv_exports.parse_positional_rows(lines, num_fields), num_partitions


def load_exports(
    lines: DataFrame,
    sink: Sink,
    layout: csv_exports.Layout = TICKET_COLUMNS,
    infer_types: bool = False,
) -> DataFrame:
    """Overwrite the `loaded_exports` table in one pass and return the parsed records.

    Records go to the `outcome=record` partition. Lines with malformed quotes go to
    `outcome=badly_quoted`, with their `line_text`. Both partitions include `file_name`.

    Fields are strings by default. With `infer_types`, an extra pass detects all-numeric columns and
    casts them to numeric types, which drops leading zeros.
    """
    is_record = F.col("outcome") == csv_exports.RECORD
    df = csv_exports.parse_with_outcomes(lines, layout, ["file_name", "line_text"])
    df = df.withColumn("line_text", F.when(~is_record, F.col("line_text")))
    if infer_types:
        types = infer_type_mapping(df.select(*TICKET_COLUMNS))
        df = df.withColumns(
            {name: F.col(name).cast(dtype) for name, dtype in types.items()}
        )
    with default_settings(lines.sparkSession, _CODEGEN_CONF):
        stored = sink.divide("loaded_exports", df, by="outcome")
    return stored.filter(is_record).select(*TICKET_COLUMNS)


def quarantine(raw_df: DataFrame, agencies: DataFrame, sink: Sink) -> DataFrame:
    """Overwrite the `checked_tickets` table in one pass and return the rows that fail validation.

    Failed rows go to partition `outcome=quarantined` with reasons, the rest to `outcome=accepted`.
    """
    outcome = F.when(F.col("reasons") == "", "accepted").otherwise("quarantined")
    checked = with_failed_checks(raw_df, agencies).withColumn("outcome", outcome)
    stored = sink.divide("checked_tickets", checked, by="outcome")
    return stored.filter(F.col("outcome") == "quarantined").drop("outcome")


def write_clean_tickets(raw_df: DataFrame, sink: Sink) -> DataFrame:
    """Overwrite and return the clean tickets table, so that reports can skip deduplication."""
    return sink.store(CLEAN_TABLE, clean_columns(raw_df, _REPORTED_COLUMNS))
