"""Helpers for controlling how often Spark evaluates an expression."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def with_pushdown_barrier(expr: Column) -> Column:
    """Wrap `expr` so that downstream filters read its output column instead of recomputing it.

    Predicate pushdown inlines the projected expression into the filter, which doubles the cost of
    parsing. The optimizer cannot push the filter below a generator.
    """
    return F.explode(F.array(expr))
