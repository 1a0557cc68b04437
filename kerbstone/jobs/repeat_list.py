"""Persisted repeat-offender list, updated incrementally from corrections."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbstone.plans.corrections import compute_row_changes
from kerbstone.plans.offenders.repeat import REPEAT_THRESHOLD
from kerbstone.plans.tickets import TICKET_KEY, with_timestamp, filter_usable_plates
from kerbstone.scratch import materialize
from kerbstone.sources.versioned import KeyedTable

_SCHEMA = "plate_id string, violation_count bigint"


class RepeatOffenderList:
    """Ticket counts for plates with at least `threshold` distinct tickets."""

    def __init__(
        self, spark: SparkSession, location: str, threshold: int = REPEAT_THRESHOLD
    ):
        self._table = KeyedTable(spark, location, _SCHEMA, ["plate_id"])
        self._threshold = threshold

    def correct(self, raw_df: DataFrame, corrections: DataFrame) -> DataFrame:
        """Sync the list with `raw_df` and all `corrections` to date.

        The first run counts every plate and stores the uncorrected list; later runs recount only
        plates affected by a correction. Only changed rows are then written. Returns the plates
        that enter the list, leave it or change count as a result of the corrections.
        """
        before = F.col("count_before")
        after = F.col("count_after")
        was_listed = before >= self._threshold
        is_listed = after >= self._threshold
        changes = materialize(
            filter_usable_plates(compute_row_changes(raw_df, corrections)),
            "ticket-changes",
        )
        if self._table.next_version() == 0:
            counts = materialize(
                _counts(raw_df, changes).filter(was_listed | is_listed), "counts"
            )
            initial_df = counts.filter(was_listed).select(
                "plate_id", before.alias("violation_count")
            )
            self._table.merge(0, initial_df)
        else:
            counts = materialize(
                _counts(_filter_affected_plates(raw_df, changes), changes), "counts"
            )

        stored_df = self.read()
        offenders = counts.filter(is_listed).select(
            "plate_id", after.alias("violation_count")
        )
        self._table.merge(
            self._table.next_version(),
            upserts=offenders.join(stored_df, offenders.columns, "left_anti"),
            deletes=counts.filter(~is_listed).join(stored_df, "plate_id", "left_semi"),
        )
        change_type = (
            F.when(~was_listed, "entered")
            .when(~is_listed, "left")
            .otherwise("recounted")
        )
        changed_df = counts.filter((before != after) & (was_listed | is_listed))
        return changed_df.withColumn("change_type", change_type)

    def read(self) -> DataFrame:
        """Return the stored repeat-offender list."""
        return self._table.read()


def _filter_affected_plates(raw_df: DataFrame, changes: DataFrame) -> DataFrame:
    # Materialize so Spark can broadcast a small set, or else split partitions skewed by fleet plates.
    plates = materialize(changes.select("plate_id").distinct(), "touched-plates")
    return raw_df.join(plates, "plate_id", "left_semi")


def _counts(raw_df: DataFrame, changes: DataFrame) -> DataFrame:
    """Count distinct tickets per plate before and after `changes`, in a single pass."""
    original_df = with_timestamp(filter_usable_plates(raw_df))
    row_counts = (
        original_df.selectExpr(*TICKET_KEY, "1 AS before", "1 AS after")
        .unionByName(
            changes.selectExpr(
                *TICKET_KEY, "0 AS before", "amended - withdrawn AS after"
            )
        )
        .groupBy(*TICKET_KEY)
        .agg(F.sum("before").alias("before"), F.sum("after").alias("after"))
    )
    return row_counts.groupBy("plate_id").agg(
        F.count_if(F.col("before") > 0).alias("count_before"),
        F.count_if(F.col("after") > 0).alias("count_after"),
    )
