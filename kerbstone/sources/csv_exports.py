"""Read and parse ticket CSV exports, from files or from a table of raw lines.

Parsing operates on `(file_name, line_text)` rows, so the same logic handles stored lines, batch
file reads and file streams.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from kerbstone.functions import csv_lines
from kerbstone.functions.evaluation import with_pushdown_barrier
from kerbstone.operators.joins import left_join_lookup
from kerbstone.sources import csv_headers
from kerbstone.sources.tables import TICKET_COLUMNS, with_batch_limit

# A line with this first field is a header, regardless of its position in the file.
HEADER_START = "Summons Number"

BLANK = "blank"
BADLY_QUOTED = "badly_quoted"
HEADER = "header"
RECORD = "record"

# A fixed column order for all lines, or BY_HEADER to infer it from each file's header.
Layout = Sequence[str] | None
BY_HEADER = None

# All record fields are strings, in the order of the standard export.
RECORD_SCHEMA = StructType(
    [StructField(column, StringType()) for column in TICKET_COLUMNS]
)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the CSV files at `path` as one row per line. Large files are split across tasks."""
    return _to_lines(spark.read.text(path, lineSep="\n", recursiveFileLookup=True))


def stream_lines(spark: SparkSession, input_dir: str, **options: str) -> DataFrame:
    """Stream lines from CSV files landing in `input_dir`, passing `options` to the file source."""
    reader = spark.readStream.schema("value string").options(
        **with_batch_limit(spark, options)
    )
    return _to_lines(reader.text(input_dir, lineSep="\n", recursiveFileLookup=True))


def classify_line() -> Column:
    """Classify each `line_text` as BLANK, BADLY_QUOTED, HEADER or RECORD."""
    return _classify_line(csv_lines.starts_with_field(F.col("line_text"), HEADER_START))


def parse_records(lines: DataFrame, layout: Layout = TICKET_COLUMNS) -> DataFrame:
    """Parse each record line into a RECORD_SCHEMA row, without trimming or casting.

    Fields outside the schema are dropped. Empty fields and columns missing from the line or layout
    are null. BY_HEADER requires the output of `read_lines` and validates all headers eagerly.
    """
    lines, is_header, positions = _resolve_layout(lines, layout)
    return _extract_fields(
        lines.filter(_classify_line(is_header) == RECORD), _split_line(), positions
    )


def parse_with_outcomes(
    lines: DataFrame, layout: Layout = TICKET_COLUMNS, carried: Sequence[str] = ()
) -> DataFrame:
    """Like `parse_records`, but also return badly quoted lines, with null fields, in one pass.

    Each row has an `outcome` (RECORD or BADLY_QUOTED) and the passthrough columns in `carried`.
    """
    lines, is_header, positions = _resolve_layout(lines, layout)
    line = F.col("line_text")
    is_parseable = ~csv_lines.has_malformed_quotes(line)
    data_lines = lines.filter(
        ~csv_lines.is_blank(line) & ~(is_header & is_parseable).eqNullSafe(True)
    )
    outcome = f"if(fields IS NULL, '{BADLY_QUOTED}', '{RECORD}') AS outcome"
    return _extract_fields(
        data_lines, F.when(is_parseable, _split_line()), positions, [*carried, outcome]
    )


def parse_positional_rows(
    lines: DataFrame, num_columns: int = len(TICKET_COLUMNS)
) -> DataFrame:
    """Split all header and record lines into string columns `_c0`, `_c1` and so on."""
    parseable_lines = lines.filter(classify_line().isin(HEADER, RECORD))
    positions = {f"_c{position}": position for position in range(num_columns)}
    return _extract_fields(parseable_lines, _split_line(), positions)


def _resolve_layout(
    lines: DataFrame, layout: Layout
) -> tuple[DataFrame, Column, dict[str, int | str]]:
    """Return the lines, a header predicate and each column's index as an int or SQL expression."""
    line, quote = F.col("line_text"), F.lit('"')
    has_header_prefix = csv_lines.starts_with_field(line, HEADER_START)
    if layout is not BY_HEADER:
        positions = {c: layout.index(c) if c in layout else -1 for c in TICKET_COLUMNS}
        if layout is TICKET_COLUMNS:
            return lines, has_header_prefix, positions
        return lines, csv_headers.header_matches_layout(line, layout), positions

    matches_file_header = F.replace(line, quote) == F.replace("header", quote)
    return (
        left_join_lookup(lines, csv_headers.get_column_positions(lines), "file_path"),
        matches_file_header | (has_header_prefix & (F.col("positions")[0] == 0)),
        {column: f"positions[{index}]" for index, column in enumerate(TICKET_COLUMNS)},
    )


def _classify_line(is_header: Column) -> Column:
    line = F.col("line_text")
    return (
        F.when(csv_lines.is_blank(line), BLANK)
        .when(csv_lines.has_malformed_quotes(line), BADLY_QUOTED)
        .when(is_header, HEADER)
        .otherwise(RECORD)
    )


def _to_lines(text_df: DataFrame) -> DataFrame:
    value = F.col("value")
    line = F.when(value.endswith("\r"), F.left(value, F.length(value) - 1)).otherwise(
        value
    )
    return text_df.select(
        "_metadata.file_name",
        "_metadata.file_path",
        F.col("_metadata.file_block_start").alias("block_start"),
        line.alias("line_text"),
    )


def _split_line() -> Column:
    return csv_lines.split_fields(F.col("line_text"))


def _extract_fields(
    lines: DataFrame,
    fields: Column,
    positions: Mapping[str, int | str],
    carried: Sequence[str] = (),
) -> DataFrame:
    split_df = lines.withColumn("fields", with_pushdown_barrier(fields))
    extracted_df = split_df.selectExpr(
        *(
            f"coalesce(get(fields, {index}), '') AS {column}"
            for column, index in positions.items()
        ),
        *carried,
    )
    # Unquote per column: unquoting the array needs a higher-order function, which has no codegen.
    return extracted_df.withColumns(
        {column: csv_lines.unquote(column) for column in positions}
    )
