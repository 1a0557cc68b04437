"""Consolidate all sources into a single table of current tickets.

First, each summons number is resolved to one full row from the highest-priority source that has it,
and is dropped if that row is voided. Only then are the current rows deduplicated by ticket key, so
that a superseded row is never chosen to represent a ticket.

Full rows are shuffled once, by summons number. Deduplication uses only summons numbers and ticket
keys, and the retained numbers are joined back to the already partitioned rows.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbstone.operators import dedup
from kerbstone.operators.ranking import top_n_per_group
from kerbstone.plans.tickets import TICKET_KEY, with_timestamp
from kerbstone.scratch import materialize, temporary_tables
from kerbstone.sources import csv_exports
from kerbstone.sources.sinks import Sink
from kerbstone.sources.tables import TICKET_COLUMNS

# In priority order, most trusted first.
SOURCES = ("correction", "feed", "yearly", "export")

_SUMMONS_JOIN_KEY = ["number", "has_number"]


def consolidate(
    yearly: DataFrame,
    lines: DataFrame,
    feed: DataFrame,
    corrections: DataFrame,
    sink: Sink,
) -> DataFrame:
    """Overwrite `consolidated_tickets` and `rejected_export_lines`, and return the former.

    Within a source the latest row is kept, with ties broken by highest id. Each output row has the
    19 ticket columns, `source`, and `summons_count` (the number of current rows for that ticket).
    Export lines are rejected if quoting is malformed or the summons number is not 1 to 18 digits.
    Rows of a source that share an id (the summons number in `yearly`) must be exact duplicates.
    """
    number = F.col("summons_number")
    has_valid_number = F.coalesce(number.rlike(r"\A[0-9]{1,18}\z"), F.lit(False))
    reason = F.when(F.col("outcome") == csv_exports.RECORD, "no_number").otherwise(
        F.col("outcome")
    )
    with temporary_tables():
        parsed = csv_exports.parse_with_outcomes(
            lines, carried=["line_id", "file_name", "line_text"]
        )
        parsed = parsed.withColumn(
            "line_text", F.when(~has_valid_number, F.col("line_text"))
        )
        parsed = materialize(parsed, "export-lines")
        rejected = parsed.filter(~has_valid_number).withColumn("reason", reason)
        sink.overwrite(
            "rejected_export_lines",
            rejected.select("file_name", "line_id", "line_text", "reason"),
        )

        valid_exports = parsed.filter(has_valid_number).withColumn(
            "summons_number", number.try_cast("long")
        )
        versions = [
            _to_versions(
                corrections, "correction", F.col("correction_id"), F.col("corrected_at")
            ),
            _to_versions(feed, "feed", F.col("feed_id"), F.col("received_at")),
            _to_versions(yearly, "yearly", F.lit(None), F.lit(None)),
            _to_versions(valid_exports, "export", F.col("line_id"), F.lit(None)),
        ]
        consolidated = _deduplicate_versions(reduce(DataFrame.unionByName, versions))
        sink.overwrite("consolidated_tickets", consolidated)
    return sink.read("consolidated_tickets", consolidated.schema)


def _to_versions(
    df: DataFrame, source: str, identifier: Column, timestamp: Column
) -> DataFrame:
    return df.select(
        *TICKET_COLUMNS,
        "voided" if "voided" in df.columns else F.lit(False).alias("voided"),
        F.lit(SOURCES.index(source)).alias("rank"),
        timestamp.cast("timestamp_ntz").alias("moment"),
        identifier.alias("identifier"),
    )


def _deduplicate_versions(versions: DataFrame) -> DataFrame:
    priority_order = ["rank", F.desc("moment"), F.desc("identifier")]

    def get_current_versions(df: DataFrame) -> DataFrame:
        current = top_n_per_group(
            _with_summons_key(df), _SUMMONS_JOIN_KEY, priority_order, 1
        ).filter("NOT voided")
        return current.withColumn(
            "summons_number", F.when(F.col("has_number"), F.col("number"))
        )

    tickets = get_current_versions(with_timestamp(versions)).select(
        *TICKET_KEY, "summons_number"
    )
    deduplicated = _with_summons_key(
        dedup.deduplicate_by_sort_order(tickets, TICKET_KEY)
    )
    return (
        get_current_versions(versions)
        .join(deduplicated.select(*_SUMMONS_JOIN_KEY, "source_rows"), _SUMMONS_JOIN_KEY)
        .select(
            *TICKET_COLUMNS,
            F.lit(list(SOURCES))[F.col("rank")].alias("source"),
            F.col("source_rows").alias("summons_count"),
        )
    )


def _with_summons_key(df: DataFrame) -> DataFrame:
    """Add a non-null join key for the summons number; a null-safe join would add a shuffle."""
    number = F.col("summons_number")
    return df.withColumns(
        {"number": F.zeroifnull(number), "has_number": number.isNotNull()}
    )
