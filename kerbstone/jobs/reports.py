"""The four report jobs and the nine tables they publish.

    repeat_offenders   offenders_total_new, offenders_repeated_new
    time_total         time_total
    hotspots           hotspots_street, hotspots_county, hotspots_monthly, hotspots_hourly
    agency_strength    agency_daily_stats, violations_agency_county

The input is read, parsed and deduplicated once, regardless of how many jobs run. Every table is
fully overwritten, so an interrupted run can be recovered by rerunning it.
"""

import logging
import time
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from datetime import date
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kerbstone.concurrency import run_concurrently
from kerbstone.plans.agencies import strength
from kerbstone.plans.hotspots import counts
from kerbstone.plans.offenders import repeat
from kerbstone.plans.tickets import clean_columns, count_by, filter_usable_plates
from kerbstone.plans.timeline.listings import build_time_table
from kerbstone.scratch import materialize, materialize_measured, temporary_tables
from kerbstone.sources.agency_list import city_agencies
from kerbstone.sources.sinks import Sink

ALL_JOBS = "all"

Metrics = dict[str, int]

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Thresholds:
    """Ticket counts that a repeat offender must reach and a street, county or month must exceed."""

    repeat_offender: int = repeat.REPEAT_THRESHOLD
    hotspots_above: int = 0


@dataclass
class RefreshRun:
    """State of a single refresh: its sink, published tables and metrics."""

    sink: Sink
    agencies: DataFrame | None
    thresholds: Thresholds
    schemas: dict[str, StructType] = field(default_factory=dict)
    metrics: dict[str, Metrics] = field(default_factory=dict)
    elapsed_seconds: float = 0.0
    _totals: dict[str, Observation] = field(default_factory=dict, repr=False)

    def publish(self, tables: Mapping[str, DataFrame]) -> None:
        """Overwrite the given tables concurrently."""
        writes = [
            partial(self.sink.overwrite, table, self._counted(table, df))
            for table, df in tables.items()
        ]
        run_concurrently(self.sink.spark, writes)

    def publish_and_keep(self, table: str, df: DataFrame) -> DataFrame:
        """Overwrite a table and return its rows, materialized for reuse."""
        return self.sink.store(table, self._counted(table, df))

    def read(self, table: str) -> DataFrame:
        """Read a table published by this run back from the sink."""
        return self.sink.read(table, self.schemas[table])

    def preview(self, table: str, n: int) -> DataFrame:
        """Return `n` rows of a table, or the top `n` if the report defines a sort order."""
        df = self.read(table)
        if breakdown := counts.BREAKDOWNS.get(table):
            df = df.orderBy(*breakdown.order())
        return df.limit(n)

    def summary(self) -> DataFrame:
        """Return each table's written `row_count` and the sum of its `count` column, if any."""
        totals = [
            {"table_name": name, **self._totals[name].get}
            for name in sorted(self.schemas)
        ]
        schema = "table_name string, row_count bigint, count_sum bigint"
        return self.sink.spark.createDataFrame(pa.Table.from_pylist(totals), schema)

    def rows_on(self, day: date) -> DataFrame:
        """Return the `row_count` on `day` for each table with a timestamp column."""
        is_on_day = F.col("violation_iso_timestamp").startswith(day.isoformat())
        count_dfs = [
            self.read(name).filter(is_on_day).select(F.lit(name), F.count("*"))
            for name, schema in self.schemas.items()
            if "violation_iso_timestamp" in schema.names
        ]
        return reduce(DataFrame.union, count_dfs).toDF("table_name", "row_count")

    def _counted(self, table: str, df: DataFrame) -> DataFrame:
        self.schemas[table], self._totals[table] = df.schema, Observation()
        count_col = (
            F.col("count") if "count" in df.columns else F.lit(None).cast("bigint")
        )
        totals = F.count("*").alias("row_count"), F.sum(count_col).alias("count_sum")
        return df.observe(self._totals[table], *totals)


def _publish_repeat_offenders(tickets: DataFrame, run: RefreshRun) -> Metrics:
    dedup_observation = Observation()
    write_observation = Observation()
    valid_df = filter_usable_plates(tickets).observe(
        dedup_observation, _count_dropped_duplicates()
    )
    baseline_df = run.publish_and_keep(
        "offenders_total_new", repeat.build_baseline(valid_df)
    )
    repeat_df = repeat.filter_repeat_offenders(
        baseline_df, run.thresholds.repeat_offender
    )
    repeat_df = repeat_df.observe(
        write_observation, F.count("*").alias("repeat_rows_written")
    )
    run.publish({"offenders_repeated_new": repeat_df})
    return {**dedup_observation.get, **write_observation.get}


def _publish_time_total(tickets: DataFrame, run: RefreshRun) -> Metrics:
    observation = Observation()
    run.publish(
        {
            "time_total": build_time_table(
                tickets.observe(observation, _count_dropped_duplicates())
            )
        }
    )
    return observation.get


def _publish_hotspots(tickets: DataFrame, run: RefreshRun) -> Metrics:
    report_col = F.col("report")
    # Each report covers all tickets, so any one of them accounts for all duplicates.
    duplicate_count = F.sum(
        F.when(report_col == counts.BY_COUNTY.name, F.col("duplicates_dropped"))
    )
    combined_df, metrics = materialize_measured(
        counts.build_combined_reports(
            tickets, counts.HOTSPOTS, _count_dropped_duplicates()
        ),
        "hotspots",
        duplicates_dropped=F.zeroifnull(duplicate_count),
    )
    # The hourly report is exempt from the threshold: it has no spurious values to filter out.
    is_included = (F.col("count") > run.thresholds.hotspots_above) | (
        report_col == counts.BY_HOUR.name
    )
    run.publish(
        {
            report.name: combined_df.filter(
                is_included & (report_col == report.name)
            ).select(*report.keys, "count")
            for report in counts.HOTSPOTS
        }
    )
    return metrics


def _publish_agency_strength(tickets: DataFrame, run: RefreshRun) -> Metrics:
    agencies = (
        city_agencies(tickets.sparkSession) if run.agencies is None else run.agencies
    )
    base_counts, metrics = materialize_measured(
        count_by(
            strength.filter_with_agency_and_day(tickets),
            strength.AGENCY,
            "issue_day",
            "county_normalized",
        ),
        "agency-counts",
        tickets_attributed=F.zeroifnull(F.sum("ticket_count")),
    )
    total = F.sum("ticket_count")
    daily_counts = base_counts.groupBy(strength.AGENCY, "issue_day").agg(
        total.alias("ticket_count")
    )
    county_counts = base_counts.groupBy(strength.AGENCY, "county_normalized").agg(
        total.alias("count")
    )
    run.publish(
        {
            "agency_daily_stats": strength.compute_daily_stats(daily_counts, agencies),
            "violations_agency_county": strength.with_agency_name(
                county_counts, agencies
            ),
        }
    )
    return metrics


@dataclass(frozen=True)
class Job:
    """A function that publishes tables and returns metrics, and the ticket columns it needs."""

    run: Callable[[DataFrame, RefreshRun], Metrics]
    columns: tuple[str, ...]


JOBS = {
    "repeat_offenders": Job(_publish_repeat_offenders, ("plate_type", "vehicle_make")),
    "time_total": Job(_publish_time_total, ()),
    "hotspots": Job(_publish_hotspots, ("issue_day", "hour_24", "county_normalized")),
    "agency_strength": Job(
        _publish_agency_strength, ("issue_day", "issuing_agency", "county_normalized")
    ),
}


def refresh(
    raw_df: DataFrame,
    sink: Sink,
    job_name: str = ALL_JOBS,
    agencies: DataFrame | None = None,
    thresholds: Thresholds | None = None,
    missing_day: date | None = None,
) -> RefreshRun:
    """Run one or all of JOBS, overwriting their tables in `sink`.

    `raw_df` holds loaded tickets or all-string CSV records. `agencies` defaults to the built-in
    list. If `missing_day` is set, it is used as the date of undated tickets, so deduplication can
    distinguish them by time of day. An unknown job raises ValueError before anything is written.
    """
    if job_name != ALL_JOBS and job_name not in JOBS:
        raise ValueError(
            f"unknown job {job_name!r}: choose from {', '.join([*JOBS, ALL_JOBS])}"
        )
    selected_jobs = JOBS if job_name == ALL_JOBS else {job_name: JOBS[job_name]}
    start_time = time.monotonic()

    required_columns = sorted(
        {column for job in selected_jobs.values() for column in job.columns}
    )
    tickets = clean_columns(raw_df, required_columns, missing_day)
    run = RefreshRun(sink, agencies, thresholds or Thresholds())
    with temporary_tables():
        if len(selected_jobs) > 1:
            tickets = materialize(tickets, "clean-tickets")
        actions = [partial(job.run, tickets, run) for job in selected_jobs.values()]
        run.metrics = dict(
            zip(
                selected_jobs,
                run_concurrently(raw_df.sparkSession, actions),
                strict=True,
            )
        )
    run.elapsed_seconds = time.monotonic() - start_time
    for name, metrics in run.metrics.items():
        for metric, value in metrics.items():
            log.info("%s: %s = %d", name, metric, value)
    log.info(
        "wrote %d tables in %02d:%02d",
        len(run.schemas),
        *divmod(run.elapsed_seconds, 60),
    )
    return run


def _count_dropped_duplicates() -> Column:
    return F.zeroifnull(F.sum(F.col("source_rows") - 1)).alias("duplicates_dropped")
