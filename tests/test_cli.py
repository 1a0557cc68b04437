"""End-to-end CLI tests, from argument parsing to output tables, using synthetic exports."""

from collections import Counter

import pytest

from kerbstone import cli
from kerbstone.catalog import QUERIES
from tests.support.compare import row_multiset
from tests.support.tables import HEADER_LINE, csv_line, make_ticket


@pytest.fixture
def run(spark, capsys):
    """Return a function that runs a CLI command in the test session and returns its stdout."""

    def run_command(*argv):
        args = cli.parse_args([str(argument) for argument in argv])
        args.command(spark, args)
        return capsys.readouterr().out

    return run_command


@pytest.fixture
def exports(tmp_path):
    tickets = [
        make_ticket(1),
        make_ticket(2),
        make_ticket(3, street_name="OAK AVE"),
        make_ticket(4, plate_id="XYZ9"),
    ]
    exports_dir = tmp_path / "exports"
    exports_dir.mkdir()
    (exports_dir / "2024.csv").write_text(
        "\n".join([HEADER_LINE, *map(csv_line, tickets)])
    )
    return exports_dir


def test_list_prints_all_queries(capsys):
    cli.main(["list"])
    listed_names = {line.split()[0] for line in capsys.readouterr().out.splitlines()}
    assert listed_names >= QUERIES.keys()


@pytest.mark.parametrize(
    "command",
    [
        "refresh hotspot --exports in --output out",
        "refresh all --output out",
        "refresh all --data in --output out --option sep",
        "query hotspots --data in",
        "query apply_corrections --data in --output out --format csv",
        "load in --output out --layout plate_id,street_name",
        "stream time_total --exports in --output out --by-header",
        "refresh all --data in --output out --missing-day today",
        "stream arrival_lag --exports in --output out",
    ],
)
def test_rejects_invalid_arguments(command):
    with pytest.raises(SystemExit) as exc_info:
        cli.parse_args(command.split())
    assert exc_info.value.code == 2


def test_refresh_runs_one_job_and_previews_its_tables(run, exports, tmp_path):
    output_dir = tmp_path / "out"
    stdout = run(
        "refresh",
        "hotspots",
        "--exports",
        exports,
        "--output",
        output_dir,
        "--preview",
        1,
    )
    expected_tables = {
        f"hotspots_{suffix}" for suffix in ("street", "county", "monthly", "hourly")
    }
    assert {path.name for path in output_dir.iterdir()} == expected_tables
    assert "ELM ST" in stdout
    assert "OAK AVE" not in stdout


def test_refresh_looks_up_names_in_custom_agency_table(
    run, spark, exports, awkward_dir, tmp_path
):
    source_args = [
        "--exports",
        exports,
        "--agencies",
        f"{awkward_dir}/agencies.parquet",
    ]
    run(
        "refresh",
        "agency_strength",
        *source_args,
        "--output",
        tmp_path / "out",
        "--format",
        "json",
    )
    output_df = spark.read.json(str(tmp_path / "out" / "violations_agency_county"))
    assert row_multiset(output_df, "agency_name", "count") == {("UNIT T", 3): 1}


def test_refresh_deduplicates_undated_tickets_unless_missing_day_is_set(
    run, spark, exports, tmp_path
):
    undated_tickets = [
        make_ticket(1, issue_date=None),
        make_ticket(2, issue_date="?", violation_time="0100P"),
    ]
    (exports / "2024.csv").write_text("\n".join(map(csv_line, undated_tickets)))

    def refresh_and_get_timestamps(*options):
        run(
            "refresh",
            "time_total",
            "--exports",
            exports,
            "--output",
            tmp_path / "out",
            *options,
        )
        output_df = spark.read.parquet(str(tmp_path / "out" / "time_total"))
        return sorted(row.violation_iso_timestamp for row in output_df.collect())

    assert refresh_and_get_timestamps() == [None]
    expected = ["1900-01-01T07:52:00Z", "1900-01-01T13:00:00Z"]
    assert refresh_and_get_timestamps("--missing-day", "1900-01-01") == expected


def test_inspect_shows_header_as_row(run, exports):
    stdout = run("inspect", exports, "--fields", 2)
    assert "input pieces: 1" in stdout
    assert "|Summons Number|Plate ID|" in stdout


def test_load_keeps_every_record(run, spark, exports, tmp_path):
    run("load", exports, "--output", tmp_path / "out")
    assert spark.read.parquet(str(tmp_path / "out" / "loaded_exports")).count() == 4


def test_query_prints_or_writes_result(run, spark, awkward_dir, tmp_path):
    assert "usable_plates" in run("query", "dedup_report", "--data", awkward_dir)
    run("query", "dedup_report", "--data", awkward_dir, "--output", tmp_path)
    run("query", "clean_tickets", "--data", awkward_dir, "--output", tmp_path)
    report = (
        spark.read.parquet(str(tmp_path / "dedup_report"))
        .filter("scope = 'all_rows'")
        .first()
    )
    assert (
        spark.read.parquet(str(tmp_path / "clean_tickets")).count() == report.rows_out
    )


def test_stream_ingests_pending_exports(run, spark, exports, tmp_path):
    run("stream", "monthly_counts", "--exports", exports, "--output", tmp_path / "out")
    table = cli.STREAMING_TABLES["monthly_counts"](spark, str(tmp_path / "out"))
    assert row_multiset(table.read()) == Counter([(2024, 1, 3)])
