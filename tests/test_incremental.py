"""Tests incremental updates from corrections and new tickets: replays, batching and recovery."""

import random
import re
import shutil
from collections import Counter

import pytest

from kerbstone import statements
from kerbstone.jobs.monthly_table import MonthlyTimeTable
from kerbstone.jobs.repeat_list import RepeatOffenderList
from kerbstone.jobs.street_counts import StreetCounts
from kerbstone.jobs.ticket_store import TicketStore
from kerbstone.sources.tables import read_corrections, read_tickets
from tests.support.awkward import generate_edge_case_tables
from tests.support.compare import assert_same_table, row_multiset, run_sql
from tests.support.tables import (
    make_amendment,
    make_df,
    make_ticket,
    make_void,
    write_data_folder,
)
from tests.support.watching import executed_plans, unreadable

CORRECTED_TICKETS = "(SELECT * FROM {{prepared_rows}} WHERE source = 'corrected')"
ONE_TICKET_PER_MONTH = [
    make_ticket(month, issue_date=f"{month:02}/05/2024") for month in range(1, 13)
]


def files_outside(base_dir, month):
    partition_files = base_dir.rglob("ticket_month=*/*.parquet")
    return [path for path in partition_files if month not in path.parent.name]


def split_in_half(spark, table_name):
    """Split an edge-case table's rows into two DataFrames, in a seeded random order."""
    rows = generate_edge_case_tables()[table_name]
    random.Random(3).shuffle(rows)
    return make_df(spark, table_name, rows[::2]), make_df(spark, table_name, rows[1::2])


def test_corrections_produce_same_table_regardless_of_batching(
    spark, awkward_dir, tmp_path
):
    first_batch_df, second_batch_df = split_in_half(spark, "ticket_corrections")
    for corrections_df in (first_batch_df, second_batch_df, first_batch_df):
        store = TicketStore(spark, str(tmp_path))
        store.load(read_tickets(spark, awkward_dir))
        store.apply(corrections_df)
    expected = run_sql(awkward_dir, statements.load("apply_corrections"))
    assert_same_table(store.read().toArrow(), expected)


def test_only_later_amendment_restores_voided_ticket(spark, tmp_path):
    store = TicketStore(spark, str(tmp_path))
    store.load(
        make_df(spark, "tickets", [make_ticket(1), make_ticket(2), make_ticket(3)])
    )
    store.apply(
        make_df(spark, "ticket_corrections", [make_void(10, 1), make_void(11, 2)])
    )
    store.apply(
        make_df(
            spark, "ticket_corrections", [make_amendment(9, 1), make_amendment(12, 2)]
        )
    )
    assert row_multiset(store.read(), "summons_number", "corrected") == Counter(
        [(2, True), (3, False)]
    )


def test_rejects_corrections_before_initial_load(spark, tmp_path):
    with pytest.raises(RuntimeError, match="load the tickets"):
        TicketStore(spark, str(tmp_path)).apply(
            make_df(spark, "ticket_corrections", [])
        )


def test_street_counts_recover_from_crash_without_double_counting(
    spark, awkward_dir, tmp_path
):
    first_batch_df, second_batch_df = split_in_half(spark, "ticket_feed")
    counts = StreetCounts(spark, str(tmp_path))
    counts.load(read_tickets(spark, awkward_dir))
    counts.add(first_batch_df)
    # Simulate a crash after the tickets are written but before their counts are committed.
    (tmp_path / "counts" / "changes" / "version=1" / "_SUCCESS").unlink()

    counts = StreetCounts(spark, str(tmp_path))
    counts.load(read_tickets(spark, awkward_dir))
    counts.add(second_batch_df)
    counts.add(first_batch_df)
    expected = run_sql(awkward_dir, statements.load("incremental_street_hotspots"))
    assert_same_table(counts.read().toArrow(), expected)


def test_adding_tickets_reads_only_affected_partitions(spark, tmp_path):
    counts = StreetCounts(spark, str(tmp_path))
    counts.load(make_df(spark, "tickets", ONE_TICKET_PER_MONTH))
    incoming_tickets = [
        ONE_TICKET_PER_MONTH[2],
        make_ticket(20, issue_date="03/06/2024"),
    ]
    with unreadable(files_outside(tmp_path, "2024-03")):
        counts.add(make_df(spark, "tickets", incoming_tickets))
    assert counts.read().collect() == [("ELM ST", 12, 13)]


def test_corrections_prune_partitions_and_parse_only_affected_rows(spark, tmp_path):
    raw_df = read_tickets(
        spark, write_data_folder(tmp_path / "in", tickets=ONE_TICKET_PER_MONTH)
    )
    corrections_df = make_df(spark, "ticket_corrections", [make_void(1, 3)])
    table = MonthlyTimeTable(spark, str(tmp_path))
    table.load(raw_df)
    with unreadable(files_outside(tmp_path, "2024-03")):
        report = row_multiset(table.correct(raw_df, corrections_df))
        with executed_plans(spark) as plans:
            assert row_multiset(table.correct(raw_df, corrections_df)) == report
    assert len(report) == 12
    (raw_scan_plan,) = (plan for plan in plans if "tickets.parquet" in plan)
    assert re.search(
        r"Generate[^\n]*(\n[^\n]*Project[^\n]*)*\n[^\n]*Join LeftSemi", raw_scan_plan
    )


def test_restores_partially_overwritten_partition_after_crash(spark, tmp_path):
    class FailingTable(MonthlyTimeTable):
        def _write(self, tickets_df, overwrite_mode):
            super()._write(tickets_df.limit(1), overwrite_mode)
            raise OSError("stopped on purpose")

    raw_df = make_df(
        spark, "tickets", [make_ticket(n, plate_id=f"P{n}") for n in range(4)]
    )
    corrections_df = make_df(spark, "ticket_corrections", [make_void(1, 0)])
    table = MonthlyTimeTable(spark, str(tmp_path))
    table.load(raw_df)
    with pytest.raises(OSError, match="stopped on purpose"):
        FailingTable(spark, str(tmp_path)).correct(raw_df, corrections_df)
    assert table.correct(raw_df, corrections_df).collect() == [("2024-01", 4, 0, 1, 3)]
    assert row_multiset(table.read(), "plate_id") == Counter(
        [("P1",), ("P2",), ("P3",)]
    )


def test_only_changed_partitions_are_rewritten(spark, tmp_path):
    issue_dates = {
        1: "01/05/2024",
        2: "01/05/2024",
        3: "02/05/2024",
        4: "03/05/2024",
        5: "04/05/2024",
    }
    raw_df = make_df(
        spark,
        "tickets",
        [make_ticket(number, issue_date=day) for number, day in issue_dates.items()],
    )
    corrections = [
        make_void(1, 1),
        make_amendment(2, 3, issue_date=None),
        make_amendment(3, 4, issue_date=issue_dates[4]),
    ]
    corrections_df = make_df(spark, "ticket_corrections", corrections)

    def list_parquet_files():
        return set(tmp_path.rglob("*.parquet"))

    table = MonthlyTimeTable(spark, str(tmp_path))
    table.load(raw_df)
    files_before = list_parquet_files()
    report = row_multiset(table.correct(raw_df, corrections_df))
    assert set(report) == {
        ("2024-01", 1, 0, 0, 1),
        ("2024-02", 1, 0, 1, 0),
        ("2024-03", 1, 0, 0, 1),
        ("2024-04", 1, 0, 0, 1),
        ("unknown", 0, 1, 0, 1),
    }
    files_after = list_parquet_files()
    rewritten_partitions = {
        path.parent.name
        for path in files_before ^ files_after
        if "_ledger" not in path.parts
    }
    assert rewritten_partitions == {"ticket_month=2024-02", "ticket_month=unknown"}
    assert row_multiset(table.correct(raw_df, corrections_df)) == report
    assert list_parquet_files() == files_after


def test_single_ticket_can_be_voided_and_restored(spark, tmp_path):
    table = MonthlyTimeTable(spark, str(tmp_path))
    raw_df = make_df(spark, "tickets", [make_ticket(1)])

    def apply_corrections(*corrections):
        return table.correct(
            raw_df, make_df(spark, "ticket_corrections", corrections)
        ).collect()

    assert apply_corrections() == [("2024-01", 1, 0, 0, 1)]
    assert apply_corrections(make_void(1, 1)) == [("2024-01", 1, 0, 1, 0)]
    assert table.read().isEmpty()
    assert apply_corrections(make_void(1, 1), make_amendment(2, 1)) == [
        ("2024-01", 1, 0, 0, 1)
    ]


def test_monthly_table_load_preserves_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("kept")
    MonthlyTimeTable(spark, str(tmp_path)).load(
        make_df(spark, "tickets", [make_ticket(1)])
    )
    assert (tmp_path / "notes.txt").read_text() == "kept"


def test_restores_missing_partition_after_crash(spark, awkward_dir, tmp_path):
    raw_df = read_tickets(spark, awkward_dir)
    corrections_df = read_corrections(spark, awkward_dir)
    MonthlyTimeTable(spark, str(tmp_path)).correct(
        raw_df, split_in_half(spark, "ticket_corrections")[0]
    )
    # Simulate a crash between deleting the old partition directory and moving in the new one.
    shutil.rmtree(tmp_path / "time_by_month" / "ticket_month=2024-01")

    table = MonthlyTimeTable(spark, str(tmp_path))
    table.correct(raw_df, corrections_df)
    actual_df = table.read().drop("ticket_month")
    expected_sql = (
        f"SELECT DISTINCT {', '.join(actual_df.columns)} FROM {CORRECTED_TICKETS}"
    )
    assert_same_table(
        actual_df.toArrow(), run_sql(awkward_dir, statements.expand(expected_sql))
    )


def test_repeat_offender_list_applies_corrections_idempotently(
    spark, awkward_dir, tmp_path
):
    raw_df = read_tickets(spark, awkward_dir)
    corrections_df = read_corrections(spark, awkward_dir)
    offenders = RepeatOffenderList(spark, str(tmp_path), threshold=14)
    for cumulative_corrections_df in (
        split_in_half(spark, "ticket_corrections")[0],
        corrections_df,
        corrections_df,
    ):
        offenders.correct(raw_df, cumulative_corrections_df)
    expected_sql = f"""
        SELECT plate_id, count(DISTINCT (street_name, violation_code, issued_at)) AS violation_count
        FROM {CORRECTED_TICKETS} WHERE usable_plate GROUP BY plate_id HAVING violation_count >= 14
    """
    assert_same_table(
        offenders.read().toArrow(),
        run_sql(awkward_dir, statements.expand(expected_sql)),
    )
    assert spark.read.parquet(str(tmp_path / "changes" / "version=3")).isEmpty()
