"""Persisted ticket table, updated incrementally with amendments and voids."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbstone.plans.corrections import PRECEDENCE, get_latest_corrections
from kerbstone.sources.tables import CORRECTION_SCHEMA, TICKET_COLUMNS
from kerbstone.sources.versioned import KeyedTable


class TicketStore:
    """Ticket table with one row per summons number.

    Corrected rows record the correction applied, and voided rows are kept as tombstones. The result
    is therefore the same when corrections are replayed, reordered or batched differently.
    """

    def __init__(self, spark: SparkSession, location: str):
        self._table = KeyedTable(spark, location, CORRECTION_SCHEMA, ["summons_number"])

    def load(self, raw_df: DataFrame) -> None:
        """Load the uncorrected tickets, unless the initial load has already run."""
        if self._table.next_version() == 0:
            initial_df = (
                raw_df.select(*TICKET_COLUMNS)
                .distinct()
                .withColumn("voided", F.lit(False))
            )
            self._table.merge(0, initial_df)

    def apply(self, corrections: DataFrame) -> None:
        """Upsert or void tickets, skipping those that already have the same or a later correction."""
        version = self._table.next_version()
        if version == 0:
            raise RuntimeError("load the tickets before correcting them")
        precedence = F.struct(*PRECEDENCE)
        applied_df = (
            self._table.read()
            .filter(F.col("correction_id").isNotNull())
            .select(
                F.col("summons_number").alias("ticket"), precedence.alias("applied")
            )
        )
        is_stale = (F.col("summons_number") == F.col("ticket")) & (
            precedence <= F.col("applied")
        )
        self._table.merge(
            version,
            get_latest_corrections(corrections).join(applied_df, is_stale, "left_anti"),
        )

    def read(self) -> DataFrame:
        """Return the non-voided tickets with a `corrected` flag."""
        is_corrected = F.col("correction_id").isNotNull().alias("corrected")
        return (
            self._table.read()
            .filter("NOT voided")
            .select(*TICKET_COLUMNS, is_corrected)
        )
