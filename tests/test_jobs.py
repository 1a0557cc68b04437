"""Tests for batch job outputs, metrics and failure recovery."""

import json
import logging
from collections import Counter
from datetime import date

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from kerbstone import statements
from kerbstone.catalog import QUERIES
from kerbstone.jobs import consolidation, ingest, queries, reports
from kerbstone.plans.tickets import PREPARED_SETTING, clean
from kerbstone.sources import csv_exports, tables
from kerbstone.sources.sinks import Sink
from tests.support.compare import assert_same_table, row_multiset, run_sql
from tests.support.tables import (
    HEADER_LINE,
    make_amendment,
    csv_line,
    make_delivery,
    make_df,
    make_ticket,
    make_void,
)
from tests.support.watching import executed_plans, list_scratch_tables

# Maps each published table to the SQL statement that defines its expected content.
PUBLISHED_TABLES = {
    "offenders_total_new": "offenders_total",
    "offenders_repeated_new": "offenders_repeated",
    "time_total": "time_total",
    "hotspots_street": "hotspots_street",
    "hotspots_county": "hotspots_county",
    "hotspots_monthly": "hotspots_monthly",
    "hotspots_hourly": "hotspots_hourly",
    "agency_daily_stats": "agency_daily_stats",
    "violations_agency_county": "violations_agency_county",
}

# One plate has five tickets plus a rekeyed duplicate, another has four tickets,
# and a ticket with a placeholder plate appears twice.
TICKETS = [
    *(make_ticket(10 + code, violation_code=str(code)) for code in range(5)),
    make_ticket(9, violation_code="0", violation_time="0752a", vehicle_make="REKEYED"),
    *(
        make_ticket(20 + code, violation_code=str(code), plate_id="XYZ9")
        for code in range(4)
    ),
    *[
        make_ticket(
            30, plate_id="BLANKPLATE", street_name="OAK AVE", violation_time="0100P"
        )
    ]
    * 2,
]


def make_lines_df(spark, lines):
    rows = [
        {"line_id": i, "file_name": "a.csv", "line_text": line}
        for i, line in enumerate(lines)
    ]
    return make_df(spark, "ticket_lines", rows)


@pytest.fixture
def sink(spark, tmp_path):
    return Sink(spark, str(tmp_path / "out"))


class FailingSink(Sink):
    """Sink that raises an error while writing the hotspots_street table."""

    def overwrite(self, table, df):
        if table == "hotspots_street":
            df = df.filter(F.raise_error(F.lit("stopped on purpose")).isNull())
        super().overwrite(table, df)


def test_task_retries_do_not_duplicate_rows_or_metrics(spark, tmp_path):
    @F.udf("boolean")
    def fail_on_first_attempt(plate):
        if plate == "XYZ9" and TaskContext.get().attemptNumber() == 0:
            (tmp_path / "failed").touch()
            raise OSError("lost on purpose")
        return True

    class FlakySink(Sink):
        def overwrite(self, table, df):
            super().overwrite(table, df.filter(fail_on_first_attempt("plate_id")))

    sink = FlakySink(spark, str(tmp_path))
    run = reports.refresh(make_df(spark, "tickets", TICKETS), sink, "time_total")
    assert (tmp_path / "failed").exists()
    assert run.metrics == {"time_total": {"duplicates_dropped": 2}}
    assert run.read("time_total").count() == 10


def test_unknown_job_raises_before_writing(spark, sink, tmp_path):
    with pytest.raises(ValueError, match="unknown job 'hotspot'"):
        reports.refresh(make_df(spark, "tickets", TICKETS), sink, "hotspot")
    assert not list(tmp_path.iterdir())


def test_jobs_report_metrics_and_elapsed_time(spark, tmp_path, caplog):
    records_df = csv_exports.parse_records(
        make_lines_df(spark, [HEADER_LINE, *map(csv_line, TICKETS)])
    )
    with caplog.at_level(logging.INFO, "kerbstone"):
        run = reports.refresh(
            records_df, Sink(spark, str(tmp_path), "csv", {"sep": ";"})
        )
    assert run.metrics == {
        "repeat_offenders": {"duplicates_dropped": 1, "repeat_rows_written": 5},
        "time_total": {"duplicates_dropped": 2},
        "hotspots": {"duplicates_dropped": 2},
        "agency_strength": {"tickets_attributed": 10},
    }
    assert "repeat_rows_written = 5" in caplog.text
    assert "wrote 9 tables in" in caplog.text
    (output_file,) = (tmp_path / "violations_agency_county").glob("*.csv")
    assert output_file.read_text().splitlines()[1] == "T;MANHATTAN;10;TRAFFIC"


def test_summons_numbers_compare_numerically_in_tables_and_as_strings_in_exports(
    spark, sink
):
    def keeps_rekeyed_ticket(raw_df):
        run = reports.refresh(raw_df, sink, "repeat_offenders")
        return ("REKEYED",) in row_multiset(
            run.read("offenders_repeated_new"), "vehicle_make"
        )

    assert keeps_rekeyed_ticket(make_df(spark, "tickets", TICKETS))
    assert not keeps_rekeyed_ticket(
        csv_exports.parse_records(make_lines_df(spark, map(csv_line, TICKETS)))
    )


def test_custom_thresholds_apply_to_offender_and_hotspot_tables(spark, sink):
    thresholds = reports.Thresholds(repeat_offender=4, hotspots_above=1)
    run = reports.refresh(
        make_df(spark, "tickets", TICKETS), sink, thresholds=thresholds
    )
    assert run.read("offenders_repeated_new").count() == 9
    assert row_multiset(run.read("hotspots_street")) == Counter([("ELM ST", 9)])
    assert run.preview("hotspots_hourly", 5).collect() == [(7, 9), (13, 1)]


def test_load_exports_quarantines_malformed_lines_and_overwrites_output(spark, sink):
    ingest.load_exports(make_lines_df(spark, ["0,OLD", '"old']), sink)
    lines_df = make_lines_df(spark, [HEADER_LINE, "1,P1", '2,"P"2', " ", "1,P1"])
    loaded_df = ingest.load_exports(lines_df, sink)
    assert row_multiset(loaded_df, "summons_number", "plate_id") == {("1", "P1"): 2}
    rejected_df = spark.read.parquet(sink.path("loaded_exports/outcome=badly_quoted"))
    assert row_multiset(rejected_df, "file_name", "line_text") == {
        ("a.csv", '2,"P"2'): 1
    }


def test_schema_inference_uses_all_values(spark, sink):
    lines_df = make_lines_df(spark, ["2147483648,007,1.5,1", "-1,+2147483647,2, 1"])
    loaded_df = ingest.load_exports(lines_df, sink, infer_types=True)
    dtypes = [dtype for _, dtype in loaded_df.dtypes[:5]]
    assert dtypes == ["bigint", "int", "double", "string", "string"]
    assert row_multiset(loaded_df, "plate_id") == Counter([(7,), (2147483647,)])


def test_union_of_accepted_and_quarantined_rows_equals_input(spark, awkward_dir, sink):
    raw_df = tables.read_tickets(spark, awkward_dir)
    quarantined_df = ingest.quarantine(
        raw_df, tables.read_agencies(spark, awkward_dir), sink
    )
    accepted = row_multiset(
        spark.read.parquet(sink.path("checked_tickets/outcome=accepted")),
        *raw_df.columns,
    )
    assert accepted
    assert accepted + row_multiset(quarantined_df, *raw_df.columns) == row_multiset(
        raw_df
    )


@pytest.mark.parametrize(
    ("name", "table"),
    [("ticket_validation", "tickets"), ("csv_ticket_load", "ticket_lines")],
)
def test_partitioning_by_outcome_scans_once_without_sorting(
    spark, awkward_dir, name, table, set_conf
):
    set_conf("spark.sql.maxMetadataStringLength", 1000)
    with executed_plans(spark) as plans:
        QUERIES[name](spark, awkward_dir).collect()
    (scan_plan,) = (plan for plan in plans if f"/{table}.parquet" in plan)
    assert "Sort" not in scan_plan


def test_refresh_cleans_up_scratch_tables(spark, sink):
    tables_before = list_scratch_tables(spark)
    reports.refresh(make_df(spark, "tickets", TICKETS), sink)
    assert list_scratch_tables(spark) == tables_before


def test_consolidation_deduplicates_by_summons_number_first_and_rejects_invalid_lines(
    spark, sink
):
    lines = [
        csv_line(make_ticket("005")),
        csv_line(make_ticket(1, plate_id="STALE")),
        "x7,P",
        ",P",
        '8,"P',
    ]
    consolidated_df = consolidation.consolidate(
        make_df(
            spark,
            "tickets",
            [make_ticket(1), make_ticket(2), make_ticket(3), make_ticket(4)],
        ),
        make_lines_df(spark, [HEADER_LINE, *lines]),
        make_df(
            spark,
            "ticket_feed",
            [make_delivery(2, plate_id="FED"), make_delivery(3, plate_id="FED")],
        ),
        make_df(
            spark,
            "ticket_corrections",
            [make_void(1, 1), make_amendment(2, 3, plate_id=None)],
        ),
        sink,
    )
    assert consolidated_df.columns[:19] == list(tables.TICKET_COLUMNS)
    assert row_multiset(
        consolidated_df, "summons_number", "plate_id", "source", "summons_count"
    ) == Counter(
        [(2, "FED", "feed", 1), (3, None, "correction", 1), (4, "ABC1234", "yearly", 2)]
    )
    rejected_df = spark.read.parquet(sink.path("rejected_export_lines")).filter(
        "file_name = 'a.csv'"
    )
    assert row_multiset(rejected_df, "line_text", "reason") == Counter(
        [("x7,P", "no_number"), (",P", "no_number"), ('8,"P', "badly_quoted")]
    )


def test_documents_omit_nulls_and_keep_empty_strings(spark, awkward_dir, tmp_path):
    queries.index_documents_export(spark, awkward_dir, str(tmp_path))
    files = (tmp_path / "time_total").glob("*.json")
    documents = [
        json.loads(line) for path in files for line in path.read_bytes().splitlines()
    ]
    values = {value for document in documents for value in document.values()}
    assert {} in documents
    assert {"", "C:\\YARD", 'THE "OLD", RD'} <= values
    assert None not in values


def test_reports_need_only_materialized_clean_tickets(
    spark, awkward_dir, tmp_path, set_conf
):
    queries.clean_tickets(spark, awkward_dir, str(tmp_path))
    set_conf(PREPARED_SETTING, "true")
    query_names = [
        "dedup_report",
        "near_duplicate_tickets",
        "agency_issuer_workload",
        "block_hotspots",
    ]
    for name in query_names:
        actual = QUERIES[name](spark, str(tmp_path)).toArrow()
        assert_same_table(actual, run_sql(awkward_dir, statements.load(name)))


def test_default_date_keeps_undated_tickets_with_different_times_distinct(spark):
    undated = [
        make_ticket(1, issue_date=None),
        make_ticket(2, issue_date="", violation_time="0100P"),
    ]
    raw_df = make_df(spark, "tickets", undated)
    assert clean(raw_df).count() == 1
    assert row_multiset(clean(raw_df, missing_day=date(1900, 1, 1)), "issue_day") == {
        (None,): 2
    }
