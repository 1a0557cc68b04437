"""Header detection and validation for CSV exports.

A file's header is its first non-blank line and applies only to that file. Header names are matched
case-insensitively, so 'Plate ID' maps to the column `plate_id`.
"""

import csv
from collections.abc import Sequence
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbstone.functions import csv_lines
from kerbstone.scratch import materialize
from kerbstone.sources.tables import TICKET_COLUMNS

# Columns the reports need to produce correct results.
REQUIRED_COLUMNS = (
    "plate_id",
    "street_name",
    "violation_code",
    "issue_date",
    "violation_time",
    "plate_type",
    "vehicle_make",
    "violation_county",
    "issuing_agency",
)
# Cheap pre-filter: only lines containing one of these are split to check for a header.
_HEADER_MARKERS = REQUIRED_COLUMNS[:3]


class LayoutError(ValueError):
    """Raised when an export's columns do not match the expected layout."""


def parse_header_layout(header: str) -> list[str]:
    """Parse a header line into column names. Each required column must appear exactly once."""
    layout = [
        name.strip().lower().replace(" ", "_") for name in next(csv.reader([header]))
    ]
    for column in REQUIRED_COLUMNS:
        if layout.count(column) != 1:
            raise LayoutError(f"the layout must name {column} exactly once")
    return layout


def header_matches_layout(line: Column, layout: Sequence[str]) -> Column:
    """Check whether a line is a header with the required columns at their `layout` positions."""
    matches = (
        F.get(_parse_column_names(line), layout.index(c)) == c
        for c in REQUIRED_COLUMNS
        if c in layout
    )
    return reduce(and_, matches, _may_be_header(line))


def get_column_positions(lines: DataFrame) -> DataFrame:
    """Return each `file_path` with its `header` and TICKET_COLUMNS `positions` (-1 if absent).

    Raises LayoutError unless every header contains each of REQUIRED_COLUMNS exactly once.
    """
    headers = materialize(_extract_headers(lines), "headers")
    names = F.coalesce(_parse_column_names(F.col("header")), F.array())

    def is_missing_or_duplicated(column: Column) -> Column:
        return F.size(names) - F.size(F.array_remove(names, column)) != 1

    invalid_column = F.get(
        F.filter(F.lit(list(REQUIRED_COLUMNS)), is_missing_or_duplicated), 0
    )
    _raise_on_invalid_headers(
        headers,
        _header_error_message("does not name ", invalid_column, " exactly once"),
    )
    positions = F.transform(
        F.lit(list(TICKET_COLUMNS)),
        lambda column: F.array_position(names, column).cast("int") - 1,
    )
    return headers.withColumn("positions", positions)


def check_layout(lines: DataFrame, layout: Sequence[str]) -> None:
    """Raise LayoutError if a required column's position in a file's header differs from `layout`.

    Files with a missing or merely truncated header pass validation.
    """
    _raise_on_invalid_headers(
        _extract_headers(lines), _layout_mismatch_message(F.col("header"), layout)
    )


def check_stream_layout(stream: DataFrame, layout: Sequence[str]) -> DataFrame:
    """Validate a stream like `check_layout`; a mismatched header fails its batch before commit."""
    line = F.col("line_text")
    error_message = F.when(_may_be_header(line), _layout_mismatch_message(line, layout))
    return stream.filter(
        F.isnull(F.assert_true(F.isnull(error_message), error_message))
    )


def _extract_headers(lines: DataFrame) -> DataFrame:
    """Return the `header` per `file_path`, or null if the first non-blank line is not a header."""
    line = F.col("line_text")
    # Each file block is read in order by one task, which shuffles only a row or two per block.
    return (
        lines.withColumn("place", F.monotonically_increasing_id())
        .filter(~csv_lines.is_blank(line))
        .groupBy(
            "file_path",
            "block_start",
            F.when(_may_be_header(line), line).alias("header"),
        )
        .agg(F.min("place").alias("place"))
        .groupBy("file_path")
        .agg(F.min_by("header", F.struct("block_start", "place")).alias("header"))
    )


def _may_be_header(line: Column) -> Column:
    matches = (
        F.replace(F.lower(line), F.lit(" "), F.lit("_")).contains(marker)
        for marker in _HEADER_MARKERS
    )
    return reduce(or_, matches) & ~csv_lines.has_malformed_quotes(line)


def _parse_column_names(header: Column) -> Column:
    return F.transform(
        csv_lines.split_fields(F.lower(header)),
        lambda name: F.replace(F.btrim(name, F.lit('" ')), F.lit(" "), F.lit("_")),
    )


def _layout_mismatch_message(header: Column, layout: Sequence[str]) -> Column:
    def is_misplaced(name: Column, position: Column) -> Column:
        return name.isin(*REQUIRED_COLUMNS) & ~name.eqNullSafe(
            F.get(F.lit(list(layout)), position)
        )

    misplaced_column = F.get(F.filter(_parse_column_names(header), is_misplaced), 0)
    return _header_error_message(
        "has ", misplaced_column, " in another position than expected"
    )


def _header_error_message(prefix: str, column: Column, suffix: str) -> Column:
    return F.concat(
        F.lit("the header of "), "file_path", F.lit(f" {prefix}"), column, F.lit(suffix)
    )


def _raise_on_invalid_headers(headers: DataFrame, error_message: Column) -> None:
    first_error, error_count = headers.select(
        F.min(error_message), F.count(error_message)
    ).first()
    if error_count:
        raise LayoutError(f"{first_error} (files refused: {error_count})")
