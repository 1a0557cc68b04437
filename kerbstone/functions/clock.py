"""Lenient and strict parsers for a ticket's time string, nominally HHMM followed by A or P.

The lenient parser is best-effort and is used for the ticket timestamp. The strict parser accepts
only the nominal format and is used for the hourly hotspot report. They disagree on some values
(0130p is 13:30 when lenient and hour 1 when strict), and published figures depend on both.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

INVALID_HOUR = -1

# Two 2-character integers (sign or whitespace allowed), then any character as the AM/PM marker.
_LENIENT_PATTERN = r"(?s)\A(?:[-+\s0-9][0-9]|[0-9]\s){2}."
# Four digits and an AM/PM marker; `$` allows one trailing line break.
_STRICT_PATTERN = r"\A[0-9]{4}[APap]$"


def is_parseable(time_str: Column) -> Column:
    """Return whether lenient parsing yields an hour and minute, in range or not. Never null."""
    return F.coalesce(time_str.rlike(_LENIENT_PATTERN), F.lit(False))


def parse_hour_lenient(time_str: Column) -> Column:
    """Parse the hour as 24-hour time without range validation; null if unparseable."""
    hour = _parse_int_at(time_str, 1)
    marker = time_str.substr(5, 1)
    return hour + (
        F.when((hour != 12) & marker.isin("P", "p"), 12)
        .when((hour == 12) & marker.isin("A", "a"), -12)
        .otherwise(0)
    )


def parse_minute_lenient(time_str: Column) -> Column:
    """Parse the minute without range validation; null if unparseable."""
    return _parse_int_at(time_str, 3)


def format_time_lenient(time_str: Column) -> Column:
    """Parse leniently and format as HH:mm:00 (9930P becomes 111:30:00); null if unparseable."""
    hour = _zero_pad(parse_hour_lenient(time_str))
    minute = _zero_pad(parse_minute_lenient(time_str))
    return F.concat(hour, F.lit(":"), minute, F.lit(":00"))


def parse_hour_and_minute(time_str: Column) -> tuple[Column, Column]:
    """Parse the hour and minute leniently, without range validation; midnight if unparseable."""
    return F.coalesce(parse_hour_lenient(time_str), F.lit(0)), F.coalesce(
        parse_minute_lenient(time_str), F.lit(0)
    )


def minute_of_day(time_str: Column) -> Column:
    """Return minutes since midnight, parsed leniently: 0 if unparseable, null if out of range."""
    hour, minute = parse_hour_and_minute(time_str)
    return F.when(hour.between(0, 23) & minute.between(0, 59), hour * 60 + minute)


def parse_hour_strict(time_str: Column) -> Column:
    """Parse the hour (0-23) strictly; -1 if invalid. Only uppercase markers adjust the hour."""
    return F.coalesce(_try_parse_hour_strict(time_str), F.lit(INVALID_HOUR))


def format_time_strict(time_str: Column) -> Column:
    """Parse strictly and format as HH:mm, or return 'Invalid'. Minutes are not range-checked."""
    hour = F.lpad(_try_parse_hour_strict(time_str).cast("string"), 2, "0")
    return F.coalesce(
        F.concat(hour, F.lit(":"), time_str.substr(3, 2)), F.lit("Invalid")
    )


def _try_parse_hour_strict(time_str: Column) -> Column:
    hour = _parse_int_at(time_str, 1)
    offset = (
        F.when((hour < 12) & time_str.contains("P"), 12)
        .when((hour == 12) & time_str.contains("A"), -12)
        .otherwise(0)
    )
    return F.when((hour <= 23) & time_str.rlike(_STRICT_PATTERN), hour) + offset


def _parse_int_at(time_str: Column, position: int) -> Column:
    # Safe on any input, so Spark evaluates it once per projection however often it is referenced.
    return (
        F.when(time_str.rlike(_LENIENT_PATTERN), time_str)
        .substr(position, 2)
        .try_cast("int")
    )


def _zero_pad(number: Column) -> Column:
    # lpad alone would truncate 111 to 11, making an out-of-range hour look valid.
    text = number.cast("string")
    return F.when(number > 99, text).otherwise(F.lpad(text, 2, "0"))
