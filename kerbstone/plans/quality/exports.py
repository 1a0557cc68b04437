"""Checks on CSV exports before they are loaded."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbstone.functions import csv_lines
from kerbstone.operators.counting import add_missing_keys
from kerbstone.sources import csv_exports
from kerbstone.sources.tables import TICKET_COLUMNS

# Ordered from narrowest to widest; a column gets the widest type that any of its values requires.
_TYPES = ("int", "bigint", "double", "string")


def audit_lines(
    lines: DataFrame, expected_fields: int = len(TICKET_COLUMNS)
) -> DataFrame:
    """Count each file's lines by type; records are short, long or complete relative to `expected_fields`."""
    line_type, fields = F.col("kind"), F.col("fields")
    field_count = F.size(csv_lines.split_fields(F.col("line_text")))
    return (
        lines.withColumn("kind", csv_exports.classify_line())
        .withColumn("fields", F.when(line_type == csv_exports.RECORD, field_count))
        .groupBy("file_name")
        .agg(
            F.count("*").alias("total_lines"),
            F.count_if(line_type == csv_exports.BLANK).alias("blank_lines"),
            F.count_if(line_type == csv_exports.BADLY_QUOTED).alias("badly_quoted"),
            F.count_if(line_type == csv_exports.HEADER).alias("header_lines"),
            F.count_if(fields < expected_fields).alias("short_lines"),
            F.count_if(fields > expected_fields).alias("long_lines"),
            F.count_if(fields == expected_fields).alias("complete_lines"),
        )
    )


def infer_column_types(records: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all values of each string column.

    `zero_padded` counts the values that would lose leading zeros if read as numbers.
    """
    value = F.col("value")
    is_integer = F.col("is_integer")
    number = F.when(is_integer, value.try_cast("bigint"))
    type_index = (
        F.when(F.col("number").between(-(2**31), 2**31 - 1), _TYPES.index("int"))
        .when(F.col("number").isNotNull(), _TYPES.index("bigint"))
        .when(value.rlike(r"\A[-+]?[0-9]+(?:\.[0-9]+)?\z"), _TYPES.index("double"))
        .otherwise(_TYPES.index("string"))
    )
    widest_type_index = F.max(F.when(value.isNotNull(), type_index))
    summary = (
        records.unpivot([], records.columns, "column_name", "value")
        .withColumn("is_integer", value.rlike(r"\A[-+]?[0-9]+\z"))
        .withColumn("number", number)
        .groupBy("column_name")
        .agg(
            F.get(F.lit([*_TYPES]), widest_type_index).alias("inferred_type"),
            F.count(value).alias("filled"),
            F.count_if(is_integer).alias("integer_values"),
            F.count_if(is_integer & value.rlike(r"\A[-+]?0[0-9]")).alias("zero_padded"),
        )
    )
    full_summary = add_missing_keys(summary, "column_name", records.columns)
    return full_summary.fillna(0).fillna({"inferred_type": "string"})


def infer_type_mapping(records: DataFrame) -> dict[str, str]:
    """Map each column name to the type inferred by `infer_column_types`."""
    return dict(
        infer_column_types(records).select("column_name", "inferred_type").collect()
    )
