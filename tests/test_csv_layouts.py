"""Tests that each CSV export is parsed correctly or clearly rejected, regardless of other files.

The exports are synthetic, and some are intentionally malformed.
"""

from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from kerbstone import cli, statements
from kerbstone.sources import csv_exports
from kerbstone.sources.csv_headers import LayoutError
from tests.support.compare import assert_same_table, row_multiset, run_sql
from tests.support.tables import HEADER_LINE, csv_line, make_ticket

ELM_LINE = csv_line(make_ticket(1, plate_id="AAA111"))
OAK_LINE = csv_line(make_ticket(2, plate_id="BBB222", street_name="OAK AVE"))
EXPECTED_ROWS = Counter([("AAA111", "ELM ST", "21"), ("BBB222", "OAK AVE", "21")])


def reorder_columns(order, *lines):
    return "\n".join(
        ",".join(line.split(",")[index] for index in order) for line in lines
    )


# Each export contains the OAK AVE ticket under a non-standard header.
OTHER_LAYOUTS = {
    "another order": reorder_columns([0, *range(18, 0, -1)], HEADER_LINE, OAK_LINE),
    "blank line first": "\n \n"
    + reorder_columns(range(18, -1, -1), HEADER_LINE.upper(), OAK_LINE),
    "plate first": reorder_columns(
        [1, 0, *range(2, 19)], HEADER_LINE, OAK_LINE, HEADER_LINE
    ),
}
# Maps each command to its leading CLI arguments and the output subdirectory for its tickets.
COMMANDS = {
    "refresh": (["refresh", "time_total", "--exports"], "time_total"),
    "load": (["load"], "loaded_exports"),
    "stream": (["stream", "time_total", "--exports"], "table"),
}


@pytest.fixture
def exports(tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.csv").write_text(f"{HEADER_LINE}\n{ELM_LINE}")
    return tmp_path / "in"


@pytest.fixture
def stored(spark, tmp_path):
    return lambda command: spark.read.parquet(
        str(tmp_path / "out" / COMMANDS[command][1])
    )


@pytest.fixture
def run(spark, exports, stored, tmp_path):
    def run_command(command, *options):
        output_args = ["--output", str(tmp_path / "out")]
        args = cli.parse_args(
            [*COMMANDS[command][0], str(exports), *output_args, *options]
        )
        args.command(spark, args)
        return row_multiset(
            stored(command), "plate_id", "street_name", "violation_code"
        )

    return run_command


@pytest.mark.parametrize("command", COMMANDS)
def test_truncated_or_missing_header_does_not_affect_output(run, exports, command):
    (exports / "a.csv").write_text(f"{HEADER_LINE[:40]}\n{ELM_LINE}")
    (exports / "b.csv").write_text(OAK_LINE)
    (exports / "empty.csv").write_text("")
    assert run(command) == EXPECTED_ROWS


def test_truncated_header_before_full_export_drops_no_tickets(
    run, stored, exports, sample_dir
):
    lines = pq.read_table(f"{sample_dir}/ticket_lines.parquet")["line_text"].to_pylist()
    (exports / "a.csv").write_text(
        "\n".join([HEADER_LINE[:40], *lines]), encoding="utf-8"
    )
    run("refresh")
    expected = run_sql(sample_dir, statements.load("time_total_job"))
    assert_same_table(stored("refresh").toArrow(), expected)


@pytest.mark.parametrize("layout", OTHER_LAYOUTS)
@pytest.mark.parametrize("command", COMMANDS)
def test_rejects_mismatched_layout_and_preserves_existing_output(
    run, stored, exports, command, layout
):
    run(command)
    (exports / "b.csv").write_text(OTHER_LAYOUTS[layout])
    expected_error = StreamingQueryException if command == "stream" else LayoutError
    with pytest.raises(
        expected_error, match=r"b\.csv has (plate_id|street_name) in another position"
    ):
        run(command)
    assert row_multiset(stored(command), "plate_id", "street_name") == {
        ("AAA111", "ELM ST"): 1
    }


@pytest.mark.parametrize("layout", OTHER_LAYOUTS)
@pytest.mark.parametrize("command", ["refresh", "load"])
def test_files_with_same_name_use_their_own_headers(run, exports, command, layout):
    (exports / "later").mkdir()
    (exports / "later" / "a.csv").write_text(OTHER_LAYOUTS[layout])
    assert run(command, "--by-header") == EXPECTED_ROWS


@pytest.mark.parametrize("command", COMMANDS)
def test_explicit_layout_maps_columns_and_skips_header_rows(run, exports, command):
    order = range(18, -1, -1)
    (exports / "a.csv").write_text(
        reorder_columns(order, HEADER_LINE, ELM_LINE, HEADER_LINE, OAK_LINE)
    )
    assert (
        run(command, "--layout", reorder_columns(order, HEADER_LINE)) == EXPECTED_ROWS
    )


@pytest.mark.parametrize(
    ("first_line", "column"),
    [
        (HEADER_LINE.replace("Issue Date", "Day"), "issue_date"),
        (f"{HEADER_LINE},street name", "street_name"),
        (ELM_LINE, "plate_id"),
    ],
)
def test_header_must_contain_each_required_column_once(
    run, stored, exports, first_line, column
):
    run("load", "--by-header")
    (exports / "b.csv").write_text(f"{first_line}\n{HEADER_LINE}\n{OAK_LINE}")
    with pytest.raises(
        LayoutError, match=rf"b\.csv does not name {column} exactly once"
    ):
        run("load", "--by-header")
    assert stored("load").count() == 1


def test_header_applies_to_every_file_split(spark, exports, set_conf):
    set_conf("spark.sql.files.maxPartitionBytes", 1000)
    text = reorder_columns(range(18, -1, -1), HEADER_LINE, *[OAK_LINE] * 100)
    (exports / "a.csv").write_text("\n" * 1500 + text)
    lines_df = csv_exports.read_lines(spark, str(exports))
    records_df = csv_exports.parse_records(lines_df, csv_exports.BY_HEADER)
    assert row_multiset(records_df, "plate_id", "street_name") == {
        ("BBB222", "OAK AVE"): 100
    }
