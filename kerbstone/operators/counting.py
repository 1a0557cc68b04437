"""Aggregation helpers, including multiple grouping sets in a single pass."""

from collections.abc import Mapping, Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def aggregate_by_each(
    df: DataFrame,
    groupings: Mapping[str, Sequence[str]],
    label_col: str,
    *aggregates: Column
) -> DataFrame:
    """Aggregate by each named grouping set in a single scan of `df`.

    `label_col` holds the name of each result row's grouping set; columns outside that set are null.
    """
    columns = list(dict.fromkeys(chain.from_iterable(groupings.values())))

    def grouping_id(keys: Sequence[str]) -> int:
        return int("".join("0" if column in keys else "1" for column in columns), 2)

    labels = [
        F.when(F.grouping_id() == grouping_id(keys), name)
        for name, keys in groupings.items()
    ]
    grouped = df.groupingSets([list(keys) for keys in groupings.values()], *columns)
    return grouped.agg(F.coalesce(*labels).alias(label_col), *aggregates)


def most_frequent(value: Column, frequency: Column) -> Column:
    """Aggregate pre-counted values to their non-null mode, breaking ties by the lowest value."""
    ranked = F.struct((-frequency).alias("rank"), value.alias("value"))
    return F.min(F.when(value.isNotNull(), ranked))["value"]


def add_missing_keys(df: DataFrame, column: str, values: Sequence[str]) -> DataFrame:
    """Left join `values` to `df` on `column`, giving each missing key a null-filled row."""
    expected_keys = df.sparkSession.range(0, 1, 1, 1).select(
        F.explode(F.lit([*values])).alias(column)
    )
    return expected_keys.join(df, column, "left")
