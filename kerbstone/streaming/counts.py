"""Live tables of deduplicated tickets and ticket counts.

Deduplication uses the full ticket key, which distributes evenly across tasks, and counts are
partially aggregated before the shuffle, so a hot street or agency does not cause skew.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from kerbstone.functions import dates
from kerbstone.operators.dedup import deduplicate_stream
from kerbstone.plans.agencies import strength
from kerbstone.plans.tickets import (
    TICKET_KEY,
    count_by,
    filter_not_null,
    filter_readable_times,
    with_timestamp,
)
from kerbstone.plans.timeline.listings import build_time_table
from kerbstone.sources.tables import text_schema
from kerbstone.streaming.live_table import LiveTable, UpsertedTable


class TimeTable(LiveTable):
    """Distinct tickets with an ISO timestamp, appended exactly once by Spark's file sink."""

    schema = text_schema(
        ["plate_id", "street_name", "violation_code", "violation_iso_timestamp"]
    )

    def read(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(f"{self.location}/table")

    def _writer(self, source: DataFrame) -> DataStreamWriter:
        tickets = deduplicate_stream(with_timestamp(source).select(*TICKET_KEY))
        writer = build_time_table(tickets).writeStream.format("parquet")
        return writer.option("path", f"{self.location}/table")


class MonthlyCounts(UpsertedTable):
    """Distinct ticket counts per month. Tickets without a timestamp are grouped under null."""

    schema = "year int, month int, count bigint"
    keys = ("year", "month")

    def _updates(self, source: DataFrame) -> DataFrame:
        tickets = deduplicate_stream(with_timestamp(source).select(*TICKET_KEY))
        year = F.year("issued_at").alias("year")
        month = F.month("issued_at").alias("month")
        return tickets.groupBy(year, month).count()


class AgencyDailyCounts(UpsertedTable):
    """Distinct ticket counts per agency and issue day.

    A ticket reported by two agencies counts once for each.
    """

    schema = (
        "issuing_agency string, issue_day date, ticket_count bigint, agency_name string"
    )
    keys = ("issuing_agency", "issue_day")

    def __init__(self, spark: SparkSession, location: str, agencies: DataFrame):
        super().__init__(spark, location)
        self._agencies = agencies

    def _updates(self, source: DataFrame) -> DataFrame:
        tickets = with_timestamp(source).select(*self.keys, *TICKET_KEY)
        counts = count_by(
            deduplicate_stream(strength.filter_with_agency_and_day(tickets)), *self.keys
        )
        return strength.with_agency_name(counts, self._agencies)


class StreetSurges(UpsertedTable):
    """Streets with at least `min_tickets` tickets in a one-hour window sliding every 15 minutes."""

    schema = "street_name string, period_start string, ticket_count bigint"
    keys = ("street_name", "period_start")

    def __init__(self, spark: SparkSession, location: str, min_tickets: int = 10):
        super().__init__(spark, location)
        self._min_tickets = min_tickets

    def _updates(self, source: DataFrame) -> DataFrame:
        valid_tickets = filter_not_null(
            filter_readable_times(with_timestamp(source)), "street_name"
        )
        tickets = deduplicate_stream(valid_tickets.select(*TICKET_KEY))
        counts = count_by(
            tickets, "street_name", F.window("issued_at", "1 hour", "15 minutes")
        )
        # Counts only increase, so a surge never needs to be retracted.
        surges = counts.filter(F.col("ticket_count") >= self._min_tickets)
        period_start = dates.format_iso_timestamp(F.col("window.start")).alias(
            "period_start"
        )
        return surges.select("street_name", period_start, "ticket_count")


class ArrivalLag(UpsertedTable):
    """Daily delivery counts per agency: undated, early, on time (within 24 hours) or late."""

    schema = (
        "received_day date, issuing_agency string, deliveries bigint,"
        " undated bigint, early bigint, on_time bigint, late bigint"
    )
    keys = ("received_day", "issuing_agency")

    def _updates(self, source: DataFrame) -> DataFrame:
        deliveries = with_timestamp(source).select(
            "feed_id",
            F.col("received_at").cast("date").alias("received_day"),
            "issuing_agency",
            (F.col("received_at") - F.col("issued_at")).alias("lag"),
        )
        lag = F.col("lag")
        zero_lag = F.lit(timedelta(0))
        max_lag = F.lit(timedelta(hours=24))
        return (
            deduplicate_stream(deliveries)
            .groupBy(*self.keys)
            .agg(
                F.count("*").alias("deliveries"),
                F.count_if(lag.isNull()).alias("undated"),
                F.count_if(lag < zero_lag).alias("early"),
                F.count_if(lag.between(zero_lag, max_lag)).alias("on_time"),
                F.count_if(lag > max_lag).alias("late"),
            )
        )
