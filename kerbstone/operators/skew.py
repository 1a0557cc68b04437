"""Salting for skewed keys that have too many rows for one task.

Adaptive query execution splits a skewed join only when both sides come directly from a shuffle,
and never splits a window. These operators detect skewed keys first and salt only those, so other
keys incur no overhead.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbstone.scratch import materialize, materialize_measured, release

# Row count above which a key is considered skewed; the session setting overrides the default.
ROWS_PER_PART_SETTING = "spark.kerbstone.rowsPerPart"
DEFAULT_ROWS_PER_PART = 50_000

# Caps the broadcast table (12 bytes per key). Keys beyond the cap are left unsalted, which gives
# the same result; each holds less than 1/100,000 of the rows.
MAX_HEAVY_KEYS = 100_000

PART, PARTS = "_part", "_parts"


class HeavyKeys:
    """The most skewed keys of a table and the number of salt buckets for each."""

    def __init__(self, counts_df: DataFrame, keys: Sequence[str], count_col: str):
        """Detect skewed keys in `counts_df`: one row per key, with its row count in `count_col`."""
        spark = counts_df.sparkSession
        rows_per_part = int(
            spark.conf.get(ROWS_PER_PART_SETTING, str(DEFAULT_ROWS_PER_PART))
        )
        self.keys = list(keys)
        # Keys are stored as hashes. A collision only salts a key unnecessarily.
        heavy_keys_df = (
            counts_df.filter(F.col(count_col) > rows_per_part)
            .orderBy(F.desc(count_col))
            .limit(MAX_HEAVY_KEYS)
            .groupBy(F.xxhash64(*keys).alias("_key_hash"))
            .agg(F.ceil(F.max(count_col) / rows_per_part).cast("int").alias(PARTS))
        )
        self._listed, metrics = materialize_measured(
            heavy_keys_df, "heavy-keys", parts=F.sum(PARTS)
        )
        self.total_parts = metrics["parts"] or 0
        if not self:
            release(self._listed)

    def __bool__(self) -> bool:
        return self.total_parts > 0

    def with_parts(self, df: DataFrame) -> DataFrame:
        """Add PARTS, the number of salt buckets for each row's key (1 for non-skewed keys)."""
        if not self:
            return df.withColumn(PARTS, F.lit(1))
        join_condition = F.xxhash64(*self.keys) == F.col("_key_hash")
        joined_df = df.join(F.broadcast(self._listed), join_condition, "left").drop(
            "_key_hash"
        )
        return joined_df.withColumn(PARTS, F.coalesce(PARTS, F.lit(1)))

    def join(
        self,
        df: DataFrame,
        lookup_df: DataFrame,
        spread_by: Sequence[str],
        how: str = "inner",
    ) -> DataFrame:
        """Join skewed `df` to `lookup_df` (one row per key) using salting; `how` is inner or left.

        The salt is a hash of `spread_by`, so unlike a random salt it is deterministic across task
        retries. The lookup row of a skewed key is replicated to each of its salt buckets.
        """
        if not self:
            return df.join(lookup_df, self.keys, how)
        salted_df = self.dealt(df, spread_by)
        return salted_df.join(self.copied(lookup_df), [*self.keys, PART], how).drop(
            PART
        )

    def dealt(self, df: DataFrame, spread_by: Sequence[str]) -> DataFrame:
        """Add the salt column PART: the hash of `spread_by` modulo the key's bucket count."""
        salt = F.pmod(F.hash(*spread_by), F.col(PARTS))
        return self.with_parts(df).withColumn(PART, salt).drop(PARTS)

    def copied(self, df: DataFrame) -> DataFrame:
        """Replicate each row once per salt bucket of its key, with the salt in PART."""
        exploded_salt = F.explode(F.sequence(F.lit(0), F.col(PARTS) - 1))
        return self.with_parts(df).withColumn(PART, exploded_salt).drop(PARTS)


def with_group_totals(
    df: DataFrame,
    keys: Sequence[str],
    count_col: str,
    *aggregates: Column,
    spread_by: Sequence[str],
    min_size: int = 1,
    how: str = "inner",
) -> DataFrame:
    """Add the group's row count as `count_col`, plus any other `aggregates`, to each row.

    Rows with a null key or in a group smaller than `min_size` are dropped, or get nulls if `how` is
    'left'. `df` is read twice, so it should be materialized.
    """
    totals_df = df.groupBy(*keys).agg(F.count("*").alias(count_col), *aggregates)
    totals_df = materialize(
        totals_df.filter(F.col(count_col) >= min_size), "group-totals"
    )
    return HeavyKeys(totals_df, keys, count_col).join(df, totals_df, spread_by, how)
