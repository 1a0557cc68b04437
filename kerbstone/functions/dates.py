"""Column expressions for dates and wall-clock timestamps.

Tickets have no time zone, so timestamps are `timestamp_ntz`. Spark's `date_format`, `date_trunc`
and `timestamp_diff` convert such values through the session time zone and shift those that fall in
a daylight-saving gap; the functions here do not.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN_MONTH = "unknown"

# Exactly MM/dd/yyyy in ASCII digits; year 0000 is rejected.
_DATE_PATTERN = r"\A\d\d/\d\d/(?!0000)\d\d\d\d\z"


def parse_date(date_str: Column) -> Column:
    """Parse a date in exact MM/dd/yyyy format; null for any other format or an invalid date."""
    return parse_timestamp(date_str, F.lit(0), F.lit(0)).cast("date")


def parse_timestamp(date_str: Column, hour: Column, minute: Column) -> Column:
    """Build a timestamp from an MM/dd/yyyy string, hour and minute; null if any is invalid."""
    # Arithmetic on the digits is much faster than the pattern-based parser.
    digits = F.replace(
        F.when(date_str.rlike(_DATE_PATTERN), date_str), F.lit("/")
    ).cast("int")
    month = (digits / 1_000_000).cast("int")
    day = (digits / 10_000).cast("int") % 100
    return F.try_make_timestamp_ntz(digits % 10_000, month, day, hour, minute, F.lit(0))


def format_iso_timestamp(timestamp: Column, zone: str | None = None) -> Column:
    """Format a timestamp as ISO 8601, e.g. 2024-01-31T07:52:00Z.

    If `zone` is given, convert from that time zone to UTC. Otherwise keep the wall-clock time.
    """
    if zone is not None:
        timestamp = F.convert_timezone(F.lit(zone), F.lit("UTC"), timestamp)
    return F.concat(
        F.replace(timestamp.cast("string"), F.lit(" "), F.lit("T")), F.lit("Z")
    )


def month_start(date: Column) -> Column:
    """Truncate a date or timestamp to the first day of its month, as a compact grouping key."""
    return F.trunc(date.cast("date"), "month")


def format_month(date: Column) -> Column:
    """Format a date or timestamp as yyyy-MM."""
    return date.cast("date").cast("string").substr(1, 7)


def format_month_or_unknown(date: Column) -> Column:
    """Format as yyyy-MM, defaulting to 'unknown', for use where null has another meaning."""
    return F.coalesce(format_month(date), F.lit(UNKNOWN_MONTH))


def month_index(date: Column) -> Column:
    """Return the number of months since year zero, so that consecutive months differ by one."""
    return F.year(date) * 12 + F.month(date)


def format_date_label(date: Column) -> Column:
    """Format a date as a chart label, e.g. 2023-8-4; an empty string if the date is null."""
    return F.concat_ws("-", F.year(date), F.month(date), F.dayofmonth(date))


def fiscal_year(date: Column) -> Column:
    """Return the year in which the date's fiscal year (1 July to 30 June) ends."""
    return F.year(F.add_months(date, 6))


def minutes_between(start: Column, end: Column) -> Column:
    """Return the wall-clock minutes from `start` to `end`, rounded down."""
    return F.floor((end - start).cast("long") / 60)


def time_bucket(timestamp: Column, minutes: int) -> Column:
    """Return the timestamp's bucket index, using epoch-aligned buckets of width `minutes`."""
    return F.floor(
        minutes_between(F.expr("TIMESTAMP_NTZ '1970-01-01'"), timestamp) / minutes
    )
