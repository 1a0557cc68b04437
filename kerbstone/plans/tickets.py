"""Ticket parsing and deduplication shared by all reports.

The same violation is often loaded twice or re-entered under another summons number. Rows with the
same plate, street, violation code and timestamp are therefore treated as duplicates. Strings are
compared exactly, and comparisons are null-safe.
"""

from collections.abc import Sequence
from datetime import date
from functools import lru_cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbstone.functions import clock, codes, dates
from kerbstone.functions.evaluation import with_pushdown_barrier
from kerbstone.operators import dedup
from kerbstone.sources.tables import TICKET_COLUMNS, read_tickets

# Spark sorts on a prefix of the first key, so the highest-cardinality column goes first.
TICKET_KEY = ("issued_at", "plate_id", "street_name", "violation_code")
TICKET_KEY_SCHEMA = "issued_at timestamp_ntz, plate_id string, street_name string, violation_code string"

CLEAN_TABLE = "clean_tickets"
# When this session setting is true, reports read CLEAN_TABLE instead of the raw tickets.
PREPARED_SETTING = "spark.kerbstone.prepared"

# Maps each derived column to its raw source field.
_SOURCE_FIELD = {
    "issue_day": "issue_date",
    "clock_readable": "violation_time",
    "hour_24": "violation_time",
    "county_normalized": "violation_county",
}


def with_timestamp(raw_df: DataFrame, missing_day: date | None = None) -> DataFrame:
    """Add `issue_day`, `clock_readable` and the timestamp `issued_at`.

    An unparseable time defaults to midnight; an out-of-range time gives a null timestamp. An
    invalid date also gives null, unless the time is parseable and a fallback `missing_day` is
    provided, so that such tickets can still be distinguished by time.
    """
    return _with_parsed_columns(raw_df, missing_day)


def prepare(raw_df: DataFrame, missing_day: date | None = None) -> DataFrame:
    """Add the timestamp columns and the grouping columns `hour_24` and `county_normalized`."""
    return _with_parsed_columns(raw_df, missing_day, "hour_24", "county_normalized")


def distinct(raw_df: DataFrame) -> DataFrame:
    """Return the distinct ticket keys."""
    return with_timestamp(raw_df).select(*TICKET_KEY).distinct()


def clean(raw_df: DataFrame, missing_day: date | None = None) -> DataFrame:
    """Parse and deduplicate tickets, keeping the lowest summons number and adding `source_rows`.

    Duplicates may differ in non-key columns, so filter on those columns only after this step.
    Columns that a report does not use are neither read nor shuffled.
    """
    # Encode the county as a number so Spark uses a hash aggregate; strings force a sort aggregate.
    parsed_df = _with_parsed_columns(raw_df, missing_day, "hour_24", "county_alias")
    deduped_df = dedup.deduplicate_by_min_id(parsed_df, TICKET_KEY, "summons_number")
    county = codes.county_from_alias_index(F.col("county_alias"))
    return deduped_df.withColumn("county_normalized", county).drop("county_alias")


def clean_columns(
    raw_df: DataFrame, columns: Sequence[str], missing_day: date | None = None
) -> DataFrame:
    """Deduplicate tickets and return the ticket key, `columns` and `source_rows`.

    Faster than `clean` when many columns are needed. Also accepts CSV records, whose summons
    numbers are unvalidated strings; for these, the record that sorts first field by field is kept.
    Fields after the last one that `columns` depend on cannot affect the result and are excluded
    from the shuffle.
    """
    sort_columns = TICKET_COLUMNS[:1]
    if columns and dict(raw_df.dtypes)["summons_number"] == "string":
        last_index = max(
            TICKET_COLUMNS.index(_SOURCE_FIELD.get(column, column))
            for column in columns
        )
        sort_columns = TICKET_COLUMNS[: last_index + 1]
    projected_df = prepare(raw_df, missing_day).select(
        *dict.fromkeys([*TICKET_KEY, *sort_columns, *columns])
    )
    return dedup.deduplicate_by_sort_order(projected_df, TICKET_KEY).select(
        *TICKET_KEY, *columns, "source_rows"
    )


def read_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read CLEAN_TABLE if PREPARED_SETTING is true; otherwise read and clean the raw tickets."""
    if spark.conf.get(PREPARED_SETTING, "false").lower() == "true":
        return spark.read.parquet(f"{data_dir}/{CLEAN_TABLE}")
    return clean(read_tickets(spark, data_dir))


def filter_usable_plates(tickets: DataFrame) -> DataFrame:
    """Keep tickets whose plate can identify an offender."""
    return tickets.filter(codes.is_usable_plate(F.col("plate_id")))


def filter_readable_times(tickets: DataFrame) -> DataFrame:
    """Keep tickets with a timestamp whose time was parsed rather than defaulted to midnight."""
    return tickets.filter(F.col("clock_readable") & F.col("issued_at").isNotNull())


def filter_not_null(tickets: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in `columns`. Unlike `dropna`, this is pushed down to Parquet."""
    return tickets.filter(" AND ".join(f"{column} IS NOT NULL" for column in columns))


def count_by(tickets: DataFrame, *keys: Column | str) -> DataFrame:
    """Group tickets by `keys` and count them as `ticket_count`."""
    return tickets.groupBy(*keys).agg(F.count("*").alias("ticket_count"))


def iso_timestamp() -> Column:
    """Format `issued_at` as the ISO string column used in published tables."""
    return dates.format_iso_timestamp(F.col("issued_at")).alias(
        "violation_iso_timestamp"
    )


def _with_parsed_columns(
    raw_df: DataFrame, missing_day: date | None, *extra_columns: str
) -> DataFrame:
    expressions = _get_parse_expressions(raw_df.sparkSession, missing_day)
    names = ["issue_day", "clock_readable", "issued_at", *extra_columns]
    parsed_df = raw_df.withColumns({name: expressions[name] for name in names})
    return parsed_df.withColumn("issued_at", with_pushdown_barrier(F.col("issued_at")))


@lru_cache(maxsize=4)
def _get_parse_expressions(
    spark: SparkSession, missing_day: date | None
) -> dict[str, Column]:
    """Build the derived column expressions. Cached per session, as this takes half a second."""
    date_str = F.col("issue_date")
    time_str = F.col("violation_time")
    time_of_day = clock.parse_hour_and_minute(time_str)
    timestamp = dates.parse_timestamp(date_str, *time_of_day)
    # The date is parsed a second time only for the few rows with a null timestamp.
    day = F.coalesce(timestamp.cast("date"), dates.parse_date(date_str))
    if missing_day is not None:
        fallback_date = F.lit(f"{missing_day:%m/%d}/{missing_day.year:04}")
        has_time_only = day.isNull() & clock.is_parseable(time_str)
        timestamp = F.when(
            has_time_only, dates.parse_timestamp(fallback_date, *time_of_day)
        ).otherwise(timestamp)
    return {
        "issue_day": day,
        "clock_readable": clock.is_parseable(time_str),
        "issued_at": timestamp,
        "hour_24": clock.parse_hour_strict(time_str),
        "county_alias": codes.county_alias_index(F.col("violation_county")),
        "county_normalized": codes.normalize_county(F.col("violation_county")),
    }
