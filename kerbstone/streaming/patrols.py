"""Sessionize late and out-of-order tickets into officers' patrol rounds."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbstone.functions import codes, dates
from kerbstone.operators.dedup import deduplicate_stream
from kerbstone.operators.sequences import with_run_start
from kerbstone.plans.tickets import TICKET_KEY, filter_readable_times, with_timestamp
from kerbstone.sources.versioned import KeyedTable
from kerbstone.streaming.live_table import UpsertedTable, adaptive_execution, cached

_ISSUER = "issuer_code"
_STOP_KEYS = (_ISSUER, "slot", "street_name", "batch")
_STOP_SCHEMA = (
    "issuer_code string, slot bigint, street_name string, batch bigint,"
    " first timestamp_ntz, last timestamp_ntz, tickets bigint, day date"
)


class PatrolRounds(UpsertedTable):
    """Patrol rounds: sessions of an officer's tickets with no gap longer than `pause_minutes`.

    Spark's session windows either need a watermark or rewrite every session in every micro-batch.
    Instead, each batch stores stops: its new tickets aggregated by officer, street and time slot.
    A slot is as long as the session gap, so a stop always belongs to a single round. The batch then
    recomputes only the rounds on affected days and deletes those that a late ticket has merged into
    another. Rounds aggregate stops from all batches, so the stream keeps only deduplication state.

    Stops and rounds are partitioned by `day`, so a batch reads only the affected days. A round's
    partition is its start date, or null in the rare case that it extends beyond the next day.
    """

    schema = (
        "issuer_code string, round_start timestamp_ntz, round_end timestamp_ntz,"
        " ticket_count bigint, street_count bigint, day date"
    )
    keys = (_ISSUER, "round_start")
    partition_by = "day"

    def __init__(self, spark: SparkSession, location: str, pause_minutes: int = 30):
        super().__init__(spark, location)
        self._stops = KeyedTable(
            spark, f"{location}/stops", _STOP_SCHEMA, _STOP_KEYS, partition_by="day"
        )
        self._pause_minutes = pause_minutes
        self._pause = timedelta(minutes=pause_minutes)

    def read(self) -> DataFrame:
        iso_columns = {
            name: dates.format_iso_timestamp(F.col(name))
            for name in ("round_start", "round_end")
        }
        return super().read().drop("day").withColumns(iso_columns)

    def _updates(self, source: DataFrame) -> DataFrame:
        known_issuer_tickets = source.filter(codes.is_known_issuer(F.col(_ISSUER)))
        tickets = filter_readable_times(with_timestamp(known_issuer_tickets)).select(
            _ISSUER, *TICKET_KEY
        )
        return deduplicate_stream(tickets)

    def _store(self, updates: DataFrame, batch: int) -> None:
        # Avoid small files: without AQE, every shuffle partition writes one file per day.
        with adaptive_execution(updates):
            self._stops.merge(batch, self._new_stops(updates, batch))
        new_stops = self._stops.upserted_in(batch)
        if batch == 0:
            self._table.merge(batch, self._rounds(new_stops))
            return
        gap = F.lit(self._pause)
        affected_periods = (
            new_stops.groupBy(_ISSUER, F.col("first").cast("date"))
            .agg(
                (F.min("first") - gap).alias("since"),
                (F.max("last") + gap).alias("until"),
            )
            .select(_ISSUER, "since", "until")
        )
        is_candidate_day = _period_covers_day(
            affected_periods, days_before=1
        ) | F.isnull("day")
        stale_rounds = self._table.read(
            before=batch,
            only=lambda df: _filter_overlapping(
                affected_periods,
                "round_start",
                "round_end",
                df.filter(is_candidate_day),
            ),
        )
        with cached(stale_rounds):
            recompute_periods = affected_periods.union(
                stale_rounds.select(_ISSUER, "round_start", "round_end")
            )
            is_recompute_day = _period_covers_day(recompute_periods)
            stops = self._stops.read(
                only=lambda df: _filter_overlapping(
                    recompute_periods, "first", "last", df.filter(is_recompute_day)
                )
            )
            with cached(stops), cached(self._rounds(stops)) as rounds:
                superseded_rounds = stale_rounds.join(
                    rounds, list(self.keys), "left_anti"
                )
                self._table.merge(batch, rounds, deletes=superseded_rounds)

    def _new_stops(self, tickets: DataFrame, batch: int) -> DataFrame:
        slot = dates.time_bucket(F.col("issued_at"), self._pause_minutes)
        return (
            tickets.groupBy(_ISSUER, slot.alias("slot"), "street_name")
            .agg(
                F.lit(batch).cast("long").alias("batch"),
                F.min("issued_at").alias("first"),
                F.max("issued_at").alias("last"),
                F.count("*").alias("tickets"),
            )
            .withColumn("day", F.col("first").cast("date"))
        )

    def _rounds(self, stops: DataFrame) -> DataFrame:
        # Pre-aggregate to limit skew: even an issuer with a third of all tickets contributes only
        # one row per slot to the window.
        slots = stops.groupBy(_ISSUER, "slot").agg(
            F.min("first").alias("first"), F.max("last").alias("last")
        )
        round_starts = with_run_start(
            slots, [_ISSUER], "first", "last", self._pause
        ).select(_ISSUER, "slot", F.col("run_start").alias("round_start"))
        start_day = F.col("round_start").cast("date")
        return (
            stops.join(round_starts, [_ISSUER, "slot"])
            .groupBy(*self.keys)
            .agg(
                F.max("last").alias("round_end"),
                F.sum("tickets").alias("ticket_count"),
                F.count_distinct("street_name").alias("street_count"),
            )
            .withColumn(
                "day", F.when(F.datediff("round_end", start_day) <= 1, start_day)
            )
        )


def _period_covers_day(periods: DataFrame, days_before: int = 0) -> Column:
    """Return a predicate that is true when `day` overlaps any `since`-`until` period.

    The days are collected to the driver, but their number is bounded by the date range.
    """
    start_day = F.date_sub(F.col("since").cast("date"), days_before)
    end_day = F.col("until").cast("date")
    days = periods.select(
        F.explode(F.sequence(start_day, end_day)).alias("day")
    ).distinct()
    epoch_day = F.unix_date("day")
    return epoch_day.isin([row[0] for row in days.select(epoch_day).collect()])


def _filter_overlapping(
    periods: DataFrame, start_col: str, end_col: str, df: DataFrame
) -> DataFrame:
    """Return the rows whose time range overlaps a `since`-`until` period of the same officer.

    Both sides are exploded to one row per day, which turns the range join into an equi-join.
    """

    def explode_by_day(intervals: DataFrame, start: str, end: str) -> DataFrame:
        days = F.sequence(F.col(start).cast("date"), F.col(end).cast("date"))
        return intervals.withColumn("touched_day", F.explode(days))

    period_days = explode_by_day(periods, "since", "until").toDF(
        "officer", "since", "until", "wanted_day"
    )
    join_conditions = [
        F.col(_ISSUER) == F.col("officer"),
        F.col("touched_day") == F.col("wanted_day"),
        F.col(start_col) <= F.col("until"),
        F.col(end_col) >= F.col("since"),
    ]
    matches = explode_by_day(df, start_col, end_col).join(
        period_days, join_conditions, "left_semi"
    )
    return matches.drop("touched_day").distinct()
