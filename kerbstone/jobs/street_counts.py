"""Persisted ticket counts per street, updated incrementally without recomputing the full year."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbstone.functions import dates
from kerbstone.operators.joins import semi_join, anti_join
from kerbstone.plans.tickets import TICKET_KEY, TICKET_KEY_SCHEMA, count_by, distinct
from kerbstone.scratch import materialize_measured, temporary_tables
from kerbstone.sources.versioned import AppendTable, KeyedTable

_MONTH_COLUMN = "ticket_month"
_TICKET_SCHEMA = f"{TICKET_KEY_SCHEMA}, {_MONTH_COLUMN} string"
_COUNT_SCHEMA = "street_name string, count_before bigint, count_after bigint"


class StreetCounts:
    """Deduplicated tickets ingested so far, partitioned by month, and their counts per street.

    Version n of the counts adds exactly version n of the tickets. A run interrupted between the
    two writes leaves the counts one version behind, and the next run catches up.
    """

    def __init__(self, spark: SparkSession, location: str):
        self._tickets = AppendTable(
            spark, f"{location}/tickets", _TICKET_SCHEMA, _MONTH_COLUMN
        )
        self._counts = KeyedTable(
            spark, f"{location}/counts", _COUNT_SCHEMA, ["street_name"]
        )

    def load(self, raw_df: DataFrame) -> None:
        """Load and count the year's tickets, unless the initial load has already run."""
        if self._counts.next_version() == 0:
            self.add(raw_df)

    def add(self, raw_df: DataFrame) -> None:
        """Append the tickets in `raw_df` that are not already stored, and update the counts."""
        versions = list(self._tickets.versions())
        incoming_df = distinct(raw_df).withColumn(
            _MONTH_COLUMN, dates.format_month_or_unknown(F.col("issued_at"))
        )
        with temporary_tables():
            new_df = (
                _filter_new_tickets(incoming_df, self._tickets.read(versions))
                if versions
                else incoming_df
            )
            self._tickets.write(len(versions), new_df)
        for version in range(self._counts.next_version(), len(versions) + 1):
            self._count(version)

    def read(self) -> DataFrame:
        """Return each street's initial-load `count_before` and current `count_after`."""
        return self._counts.read()

    def _count(self, version: int) -> None:
        increments = count_by(self._tickets.read([version]), "street_name").select(
            "street_name",
            (F.col("ticket_count") * int(version == 0)).alias("count_before"),
            F.col("ticket_count").alias("count_after"),
        )
        affected_df = self._counts.read(
            only=lambda df: semi_join(df, increments, ["street_name"])
        )
        totals = [
            F.sum(column).alias(column) for column in ("count_before", "count_after")
        ]
        self._counts.merge(
            version,
            increments.unionByName(affected_df).groupBy("street_name").agg(*totals),
        )


def _filter_new_tickets(incoming_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Return the tickets in `incoming_df` that are not in the much larger `stored_df`.

    An anti join could only broadcast `stored_df`, so a semi join finds the matches first. A small
    batch is then broadcast based on its materialized size; a large one requires shuffling the
    stored tickets for the same days. Only the month partitions present in the batch are read.
    """
    day = F.col("issued_at").cast("date").alias("day")
    # Distinct months and days are bounded, so they are safe to collect and broadcast.
    incoming_df, metrics = materialize_measured(
        incoming_df, "arrived-tickets", months=F.collect_set(_MONTH_COLUMN)
    )
    days = F.broadcast(incoming_df.select(day).distinct())
    same_month_df = stored_df.filter(F.col(_MONTH_COLUMN).isin(metrics["months"]))
    same_day_df = semi_join(same_month_df.select("*", day), days, ["day"])
    return anti_join(
        incoming_df, semi_join(same_day_df, incoming_df, TICKET_KEY), TICKET_KEY
    )
