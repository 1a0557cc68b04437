"""Deterministic train/holdout split for model evaluation."""

from pyspark.sql import Column


def is_held_out(summons_number: Column) -> Column:
    """Flag every fifth summons number as held out, reproducibly across runs and tools."""
    return summons_number % 5 == 0
