"""Month-partitioned time table, where corrections rewrite only the affected partitions.

Collecting months to the driver is safe because the number of distinct months is bounded.
"""

from collections.abc import Collection

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from kerbstone import files
from kerbstone.functions import dates
from kerbstone.operators.joins import semi_join, anti_join
from kerbstone.plans.corrections import compute_row_changes
from kerbstone.plans.tickets import clean, iso_timestamp
from kerbstone.scratch import materialize_measured, temporary_tables
from kerbstone.sources.sinks import Sink
from kerbstone.sources.tables import text_schema
from kerbstone.sources.versioned import AppendTable

_MONTH_COLUMN = "ticket_month"
_KEY_COLUMNS = ("violation_iso_timestamp", "plate_id", "street_name", "violation_code")
_SCHEMA = f"{text_schema(_KEY_COLUMNS)}, source_rows bigint, {_MONTH_COLUMN} string"
_MANIFEST_SCHEMA = f"{_MONTH_COLUMN} string, stored_rows bigint"

# Row count per month; None while the partition is being overwritten.
Manifest = dict[str, int | None]


class MonthlyTimeTable:
    """Deduplicated tickets under `location`, in `time_by_month/ticket_month=yyyy-MM` or `=unknown`.

    Each ticket stores `source_rows`, its raw row count before corrections. This determines whether
    it remains after a void, without deduplicating the month again. A small manifest tracks row
    counts per partition and marks pending overwrites, so a run reads only the partitions affected
    by its corrections, and recovery rebuilds only those an interrupted run may have lost.
    """

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._path = f"{location}/time_by_month"
        self._ledgers = AppendTable(spark, f"{self._path}/_ledger", _MANIFEST_SCHEMA)

    def load(self, raw_df: DataFrame) -> None:
        """Overwrite the table with the uncorrected tickets."""
        self._write(_build_uncorrected_rows(raw_df), "static")
        self._note(_count_rows_by_month(self._stored()))

    def correct(self, raw_df: DataFrame, corrections: DataFrame) -> DataFrame:
        """Sync the table with `raw_df` and all `corrections` to date, loading it first if needed.

        Returns each month's row count before and after corrections, and the number of rows added
        and removed. Idempotent: a rerun rewrites nothing and returns the same result.
        """
        if self._latest_ledger() < 0:
            self.load(raw_df)
        elif incomplete_months := self._lost_months():
            self._replace(incomplete_months, _build_uncorrected_rows(raw_df))

        month = F.col(_MONTH_COLUMN)
        needs_update = F.col("is_stored") != F.col("stands")
        with temporary_tables() as keep:
            changes = _to_monthly_rows(
                compute_row_changes(raw_df, corrections), "withdrawn", "amended"
            )
            changes, metrics = materialize_measured(
                changes, "changes", touched=F.collect_set(month)
            )
            stored_df = self._stored().filter(_in_months(metrics["touched"]))
            outcomes, metrics = materialize_measured(
                _get_correction_outcomes(changes, stored_df),
                "fates",
                changed=F.collect_set(F.when(needs_update, month)),
            )
            keep(outcomes)
        if changed_months := metrics["changed"]:
            unchanged_df = anti_join(
                stored_df, outcomes.filter(needs_update), _KEY_COLUMNS
            )
            inserts_df = outcomes.filter(needs_update & F.col("stands")).select(
                stored_df.columns
            )
            self._replace(changed_months, unchanged_df.unionByName(inserts_df))
        return _build_change_report(outcomes, self._as_table(self._ledger()))

    def read(self) -> DataFrame:
        """Return the stored tickets."""
        return self._stored().drop("source_rows")

    def _stored(self) -> DataFrame:
        return self._spark.read.schema(_SCHEMA).parquet(self._path)

    def _lost_months(self) -> list[str]:
        partition_dirs = set(files.list_directory(self._spark, self._path))
        return [
            month
            for month, row_count in self._ledger().items()
            if row_count is None or f"{_MONTH_COLUMN}={month}" not in partition_dirs
        ]

    def _replace(self, months: Collection[str], tickets: DataFrame) -> None:
        manifest = self._ledger()
        self._note(manifest | dict.fromkeys(months))
        written_months = self._write(tickets.filter(_in_months(months)), "dynamic")
        # Dynamic overwrite skips partitions that receive no rows, so clear those explicitly.
        empty_df = tickets.drop(_MONTH_COLUMN).limit(0)
        for month in set(months) - set(written_months):
            Sink(self._spark, self._path).overwrite(
                f"{_MONTH_COLUMN}={month}", empty_df
            )
        row_counts = _count_rows_by_month(self._stored().filter(_in_months(months)))
        self._note(manifest | dict.fromkeys(months, 0) | row_counts)

    def _write(self, tickets: DataFrame, overwrite_mode: str) -> list[str]:
        """Write the tickets and return the months written."""
        observation = Observation()
        # Rebalancing writes one small file for a sparse month and splits a large one across tasks.
        rebalanced_df = tickets.hint("rebalance", _MONTH_COLUMN)
        writer = rebalanced_df.observe(
            observation, F.collect_set(_MONTH_COLUMN).alias("months")
        ).write
        writer = writer.partitionBy(_MONTH_COLUMN).option(
            "partitionOverwriteMode", overwrite_mode
        )
        writer.mode("overwrite").parquet(self._path)
        return observation.get["months"]

    def _latest_ledger(self) -> int:
        return next(self._ledgers.versions(), -1)

    def _ledger(self) -> Manifest:
        return dict(self._ledgers.read([self._latest_ledger()]).collect())

    def _note(self, manifest: Manifest) -> None:
        version = self._latest_ledger() + 1
        self._ledgers.write(version, self._as_table(manifest).coalesce(1))
        self._ledgers.expire(before=version)

    def _as_table(self, manifest: Manifest) -> DataFrame:
        arrow_table = pa.table(
            {_MONTH_COLUMN: list(manifest), "stored_rows": list(manifest.values())}
        )
        return self._spark.createDataFrame(arrow_table, _MANIFEST_SCHEMA)


def _in_months(months: Collection[str]) -> Column:
    return F.col(_MONTH_COLUMN).isin(list(months))


def _count_rows_by_month(stored_df: DataFrame) -> Manifest:
    return dict(stored_df.groupBy(_MONTH_COLUMN).count().collect())


def _build_uncorrected_rows(raw_df: DataFrame) -> DataFrame:
    return _to_monthly_rows(clean(raw_df), "source_rows")


def _to_monthly_rows(tickets: DataFrame, *extra_columns: str) -> DataFrame:
    month = dates.format_month_or_unknown(F.col("issued_at")).alias(_MONTH_COLUMN)
    return tickets.select(iso_timestamp(), *_KEY_COLUMNS[1:], *extra_columns, month)


def _get_correction_outcomes(changes: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Return status flags for each ticket affected by corrections.

    The flags show whether it existed before corrections (`was_issued`), is currently in the table
    (`is_stored`) and should exist after corrections (`stands`).
    """
    source_rows = F.zeroifnull(F.sum("source_rows"))
    withdrawn = F.sum("withdrawn")
    amended = F.sum("amended")
    return (
        changes.unionByName(
            semi_join(stored_df, changes, _KEY_COLUMNS), allowMissingColumns=True
        )
        .groupBy(*_KEY_COLUMNS, _MONTH_COLUMN)
        .agg(
            source_rows.alias("source_rows"),
            (source_rows + withdrawn > 0).alias("was_issued"),
            (F.count("source_rows") > 0).alias("is_stored"),
            ((source_rows > withdrawn) | (amended > 0)).alias("stands"),
        )
    )


def _build_change_report(outcomes: DataFrame, manifest_df: DataFrame) -> DataFrame:
    was_issued = F.col("was_issued")
    is_active = F.col("stands")
    added = F.count_if(is_active & ~was_issued)
    removed = F.count_if(was_issued & ~is_active)
    stored_rows = F.zeroifnull(F.sum("stored_rows"))
    return (
        outcomes.unionByName(manifest_df, allowMissingColumns=True)
        .groupBy(_MONTH_COLUMN)
        .agg(
            (stored_rows - added + removed).alias("rows_before"),
            added.alias("rows_added"),
            removed.alias("rows_removed"),
            stored_rows.alias("rows_after"),
        )
        .filter("rows_before > 0 OR rows_after > 0")
    )
