"""Tests column functions against examples and reference implementations, using synthetic text."""

import csv
import io
import re
from collections import defaultdict
from datetime import date, datetime
from itertools import product

import pytest
from pyspark.sql import functions as F

from kerbstone.functions import clock, codes, csv_lines, dates, streets


def evaluate(spark, column_fn, values, data_type="string"):
    """Apply `column_fn` to each value and return a dict mapping inputs to results."""
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return dict(df.select("value", column_fn(F.col("value"))).collect())


def assert_examples(spark, column_fn, examples, data_type="string"):
    assert evaluate(spark, column_fn, examples, data_type) == examples


@pytest.fixture(params=["true", "false"])
def any_ansi_mode(request, set_conf):
    set_conf("spark.sql.ansi.enabled", request.param)


def reference_lenient_parse(text):
    parts = [
        re.fullmatch(r"\s*([-+]?\d+)\s*", part, re.ASCII)
        for part in (text[:2], text[2:4])
    ]
    if len(text) < 5 or not all(parts):
        return None
    hour, minute = (int(part[1]) for part in parts)
    hour_offsets = {"P": 0 if hour == 12 else 12, "A": -12 if hour == 12 else 0}
    return hour + hour_offsets.get(text[4].upper(), 0), minute


GENERATED_TIMES = [
    "".join(characters) + suffix
    for characters in product("01269 +-\v٣", repeat=4)
    for suffix in ("", "A", "p", "Px")
]


@pytest.mark.usefixtures("any_ansi_mode")
def test_lenient_time_parsing_matches_reference_on_generated_input(spark):
    def parse_time(text):
        return F.struct(clock.format_time_lenient(text), clock.minute_of_day(text))

    for text, (formatted, minute_of_day) in evaluate(
        spark, parse_time, GENERATED_TIMES
    ).items():
        if (expected := reference_lenient_parse(text)) is None:
            assert (formatted, minute_of_day) == (None, 0), text
            continue
        hour, minute = expected
        in_range = hour in range(24) and minute in range(60)
        assert formatted == ":".join(
            str(part).zfill(2) for part in (hour, minute, 0)
        ), text
        assert minute_of_day == (hour * 60 + minute if in_range else None), text


@pytest.mark.usefixtures("any_ansi_mode")
def test_lenient_and_strict_time_parsing(spark):
    def parse_lenient_and_strict(text):
        return F.struct(
            clock.format_time_lenient(text),
            clock.parse_hour_strict(text),
            clock.format_time_strict(text),
        )

    examples = {
        "0752A": ("07:52:00", 7, "07:52"),
        "1200A": ("00:00:00", 0, "00:00"),
        "1200P": ("12:00:00", 12, "12:00"),
        "1200a": ("00:00:00", 12, "12:00"),
        "0130P": ("13:30:00", 13, "13:30"),
        "0130p": ("13:30:00", 1, "01:30"),
        "1300P": ("25:00:00", 13, "13:00"),
        "1260P": ("12:60:00", 12, "12:60"),
        "0752A\n": ("07:52:00", 7, "07:52"),
        "0752A\n\n": ("07:52:00", -1, "Invalid"),
        "0945M": ("09:45:00", -1, "Invalid"),
        " 930A": ("09:30:00", -1, "Invalid"),
        "-130P": ("11:30:00", -1, "Invalid"),
        "2400A": ("24:00:00", -1, "Invalid"),
        "9930P": ("111:30:00", -1, "Invalid"),
        "０７５２A": (None, -1, "Invalid"),
        "12A": (None, -1, "Invalid"),
        None: (None, -1, "Invalid"),
    }
    assert_examples(spark, parse_lenient_and_strict, examples)


@pytest.mark.usefixtures("any_ansi_mode")
def test_parses_only_valid_dates_in_exact_format(spark):
    valid = {
        "02/29/2024": "2024-02-29",
        "01/01/0001": "0001-01-01",
        "10/10/1582": "1582-10-10",
        "12/31/9999": "9999-12-31",
    }
    out_of_range = [
        "02/29/2023",
        "02/29/1900",
        "04/31/2024",
        "13/01/2024",
        "01/01/0000",
    ]
    malformed = [
        None,
        "",
        "8/4/2013",
        "08/04/13",
        "2013-08-04",
        "08/04/2013\n",
        "０8/04/2013",
    ]
    examples = {**valid, **dict.fromkeys(out_of_range + malformed)}
    assert_examples(spark, lambda text: dates.parse_date(text).cast("string"), examples)


def test_date_parsing_matches_stdlib_for_every_month_and_day(spark):
    def to_iso_date_or_none(*parts):
        try:
            return date(*parts).isoformat()
        except ValueError:
            return None

    examples = {
        f"{month:02}/{day:02}/{year:04}": to_iso_date_or_none(year, month, day)
        for year, month, day in product(
            [0, 4, 1900, 2000, 2023, 9999], range(14), range(33)
        )
    }
    assert_examples(spark, lambda text: dates.parse_date(text).cast("string"), examples)


def test_calendar_labels(spark):
    def build_labels(day):
        return F.struct(
            dates.format_date_label(day),
            dates.format_month_or_unknown(day),
            dates.fiscal_year(day),
        )

    examples = {
        date(2023, 6, 30): ("2023-6-30", "2023-06", 2023),
        date(2023, 7, 1): ("2023-7-1", "2023-07", 2024),
        date(987, 12, 31): ("987-12-31", "0987-12", 988),
        None: ("", "unknown", None),
    }
    assert_examples(spark, build_labels, examples, "date")


def test_timestamps_preserve_wall_clock_time_across_dst(spark):
    def get_timestamp_and_minutes(text):
        day, hour, minute = (F.split(text, "[ :]")[index] for index in range(3))
        timestamp = dates.parse_timestamp(day, hour.cast("int"), minute.cast("int"))
        midnight = dates.parse_timestamp(day, F.lit(0), F.lit(0))
        return F.struct(
            dates.format_iso_timestamp(timestamp),
            dates.minutes_between(midnight, timestamp),
        )

    examples = {
        "03/10/2024 02:30": ("2024-03-10T02:30:00Z", 150),
        "11/05/2023 03:00": ("2023-11-05T03:00:00Z", 180),
        "01/01/0001 00:01": ("0001-01-01T00:01:00Z", 1),
    }
    assert_examples(spark, get_timestamp_and_minutes, examples)


def test_converts_named_timezone_to_utc(spark):
    examples = {datetime(2024, 1, 31, 7, 52): "2024-01-31T12:52:00Z"}
    actual = evaluate(
        spark,
        lambda timestamp: dates.format_iso_timestamp(timestamp, "America/New_York"),
        examples,
        "timestamp_ntz",
    )
    assert actual == examples


def test_time_bucket_handles_pre_epoch_timestamps(spark):
    examples = {"1969-12-31 23:29": -2, "1969-12-31 23:30": -1, "1970-01-01 00:29": 0}
    assert_examples(
        spark, lambda text: dates.time_bucket(text.cast("timestamp_ntz"), 30), examples
    )


def test_county_codes_match_exactly(spark):
    mapped = {"NYC": "MANHATTAN", "K": "BROOKLYN", "QUEEN": "QUEENS", "BX": "BRONX"}
    unmapped = dict.fromkeys(
        [None, "", "ny", "K ", "NY,NYC", "BROOKLYN", "RICHMOND"], "OTHER"
    )
    assert_examples(
        spark, codes.normalize_county, {**mapped, "RC": "RICHMOND", **unmapped}
    )


def test_only_null_and_exact_placeholder_are_unusable_plates(spark):
    examples = {
        None: False,
        "BLANKPLATE": False,
        "blankplate": True,
        "": True,
        "N/A": True,
    }
    assert_examples(spark, codes.is_usable_plate, examples)


def split_lines(spark, lines):
    """Map each CSV line to its unquoted fields, or to None if its quoting is malformed."""
    line_col = F.col("line")
    raw_fields_col = F.when(
        ~csv_lines.has_malformed_quotes(line_col), csv_lines.split_fields(line_col)
    )
    lines_df = spark.createDataFrame(list(enumerate(lines)), "number int, line string")
    fields_df = lines_df.select(
        "number", F.posexplode(raw_fields_col).alias("position", "field")
    )
    fields_by_line = defaultdict(list)
    for line_number, _, text in sorted(
        fields_df.withColumn("field", csv_lines.unquote("field")).collect()
    ):
        fields_by_line[line_number].append(text)
    return {
        text: fields_by_line.get(line_number) for line_number, text in enumerate(lines)
    }


def parse_strict_csv(line):
    try:
        return [
            field or None for field in next(csv.reader(io.StringIO(line), strict=True))
        ]
    except csv.Error:
        return None


def test_csv_splitting_matches_stdlib_on_short_lines(spark):
    lines = [
        "".join(chars)
        for length in range(1, 7)
        for chars in product('a," \\', repeat=length)
    ]
    assert split_lines(spark, lines) == {line: parse_strict_csv(line) for line in lines}


def test_csv_splitting_handles_long_lines_and_control_characters(spark):
    long_field = 'x"",' * 100_000
    examples = {
        f'1,"{long_field}",\0,\uffff,#': [
            "1",
            long_field.replace('""', '"'),
            "\0",
            "\uffff",
            "#",
        ],
        '"a",' * 50_000: ["a"] * 50_000 + [None],
    }
    assert split_lines(spark, examples) == examples


def test_street_normalization_is_idempotent(spark):
    examples = {
        " west  Elm   Street. ": "W ELM ST",
        "Eastwood Avenue": "EASTWOOD AVE",
        "S.T.R.E.E.T": "ST",
        "Große\tRoad": "GROSSE\tROAD",
        " . ": None,
        None: None,
    }
    assert_examples(spark, streets.canonical_street, examples)
    assert_examples(
        spark, streets.canonical_street, {name: name for name in examples.values()}
    )


def test_remarks_are_stripped_from_street_names(spark):
    examples = {
        "C/O E ST MARKS PL LOT 2": "E ST MARKS PL",
        "20FT N/OF ELM ST": "ELM ST",
        "ELM ST, REAR": "ELM ST",
        "ELM STREET, REAR": "ELM ST",
        "PARK AVE S": "PARK AVE S",
        "ST JOHNS": "ST JOHNS",
        "BROADWAY": "BROADWAY",
    }
    assert_examples(spark, streets.without_remarks, examples)


@pytest.mark.usefixtures("any_ansi_mode")
def test_hundred_block_uses_leading_house_number(spark):
    examples = {"7": "0", "199": "100", "1043-45": "1000", "12A": "0"}
    examples |= {"123456": "123400", "9" * 25: "9" * 23 + "00", "N": None, None: None}
    assert_examples(spark, streets.hundred_block, examples)
