"""Streaming queries over a data directory. Each processes the available feed and returns its table.

Calling a query again with the same `output` resumes from its checkpoint and reads only new files.
"""

from pyspark.sql import DataFrame, SparkSession

from kerbstone.scratch import new_path
from kerbstone.sources.tables import read_agencies, stream_feed
from kerbstone.streaming import counts
from kerbstone.streaming.offenders import RepeatOffenders
from kerbstone.streaming.patrols import PatrolRounds


def stream_time_total(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update the table of distinct, timestamped tickets."""
    table = counts.TimeTable(spark, output or new_path(spark, "time-total"))
    return table.catch_up(stream_feed(spark, data_dir))


def stream_repeat_offenders(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Track plates with at least five tickets and when each reached that threshold."""
    table = RepeatOffenders(spark, output or new_path(spark, "repeat-offenders"))
    return table.catch_up(stream_feed(spark, data_dir))


def stream_agency_daily_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update the daily ticket counts for each agency."""
    location = output or new_path(spark, "agency-days")
    table = counts.AgencyDailyCounts(spark, location, read_agencies(spark, data_dir))
    return table.catch_up(stream_feed(spark, data_dir))


def stream_street_surges(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Detect streets with ten or more tickets within an hour."""
    table = counts.StreetSurges(spark, output or new_path(spark, "surges"))
    return table.catch_up(stream_feed(spark, data_dir))


def stream_issuer_rounds(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Reconstruct officers' patrol rounds."""
    table = PatrolRounds(spark, output or new_path(spark, "patrols"))
    return table.catch_up(stream_feed(spark, data_dir))


def stream_arrival_lag(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Monitor how late each agency's tickets arrive."""
    table = counts.ArrivalLag(spark, output or new_path(spark, "arrival-lag"))
    return table.catch_up(stream_feed(spark, data_dir))
