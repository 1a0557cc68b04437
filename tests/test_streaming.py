"""Streaming tables are independent of batch boundaries and arrival order, and resume on restart."""

from collections import Counter
from datetime import datetime, timedelta
from random import Random

import pytest

from kerbstone import statements
from kerbstone.catalog import SUBJECTS
from kerbstone.sources import csv_exports
from kerbstone.sources.tables import stream_feed
from kerbstone.streaming import queries
from kerbstone.streaming.counts import MonthlyCounts, TimeTable
from kerbstone.streaming.offenders import RepeatOffenders
from kerbstone.streaming.patrols import PatrolRounds
from tests.support.compare import assert_same_table, row_multiset, run_sql
from tests.support.tables import (
    HEADER_LINE,
    add_file,
    csv_line,
    make_delivery,
    make_ticket,
    write_data_folder,
)
from tests.support.watching import unreadable

STREAMS = SUBJECTS["streams"]


def remove_checkpoint_commit(output_dir, batch_id):
    """Simulate a crash after a batch is written but before it is committed to the checkpoint."""
    for path in (output_dir / "checkpoint" / "commits").iterdir():
        if path.name.lstrip(".").split(".")[0] == str(batch_id):
            path.unlink()


def test_late_ticket_merges_two_patrols_across_midnight(spark, tmp_path):
    def process_batch(*deliveries):
        add_file(tmp_path, "ticket_feed", deliveries)
        patrols_df = queries.stream_issuer_rounds(
            spark, str(tmp_path), str(tmp_path / "out")
        )
        return set(row_multiset(patrols_df.drop("issuer_code")))

    assert process_batch(
        make_delivery(1, violation_time="1100P", street_name="OAK AVE"),
        make_delivery(2, violation_time="1130P"),
        make_delivery(3, violation_time="1230A", issue_date="02/01/2024"),
    ) == {
        ("2024-01-31T23:00:00Z", "2024-01-31T23:30:00Z", 2, 2),
        ("2024-02-01T00:30:00Z", "2024-02-01T00:30:00Z", 1, 1),
    }
    late_ticket = make_delivery(
        4, violation_time="1200A", issue_date="02/01/2024", street_name=None
    )
    assert process_batch(late_ticket) == {
        ("2024-01-31T23:00:00Z", "2024-02-01T00:30:00Z", 4, 2)
    }


def test_small_patrol_batch_reads_only_nearby_day_partitions(spark, tmp_path):
    def process_batch(*deliveries):
        add_file(tmp_path, "ticket_feed", deliveries)
        return queries.stream_issuer_rounds(spark, str(tmp_path), str(tmp_path / "out"))

    process_batch(
        *(make_delivery(day, issue_date=f"01/{day:02}/2024") for day in range(1, 31))
    )
    files = list(tmp_path.rglob("day=*/*.parquet"))
    pruned = [
        path
        for path in files
        if path.parent.name not in ("day=2024-01-14", "day=2024-01-15")
    ]
    assert (len(files), len(pruned)) == (60, 56)
    with unreadable(pruned):
        patrols_df = process_batch(
            make_delivery(99, issue_date="01/15/2024", violation_time="0800A")
        )
    assert row_multiset(patrols_df, "ticket_count") == {(1,): 29, (2,): 1}


def test_first_patrol_batch_writes_one_file_per_small_day_partition(spark, tmp_path):
    # The issuer codes are synthetic.
    feed = [
        make_delivery(n, issuer_code=f"B{n}", issue_date=f"01/1{n % 4}/2024")
        for n in range(100)
    ]
    add_file(tmp_path, "ticket_feed", feed)
    assert (
        queries.stream_issuer_rounds(
            spark, str(tmp_path), str(tmp_path / "out")
        ).count()
        == 100
    )
    assert len(list((tmp_path / "out" / "stops").rglob("*.parquet"))) == 4


def test_patrols_deduplicate_tickets_across_batches_including_null_keys(
    spark, tmp_path
):
    def process_batch(*deliveries):
        add_file(tmp_path, "ticket_feed", deliveries)
        patrols_df = queries.stream_issuer_rounds(
            spark, str(tmp_path), str(tmp_path / "out")
        )
        return row_multiset(patrols_df, "ticket_count", "street_count")

    assert not process_batch(
        make_delivery(1, issuer_code=None), make_delivery(2, violation_time="")
    )
    null_key_ticket = make_delivery(
        3, plate_id=None, street_name=None, violation_code=None
    )
    assert process_batch(null_key_ticket, null_key_ticket, make_delivery(4)) == {
        (2, 1): 1
    }
    same_minute = [
        make_delivery(5, violation_code="7"),
        make_delivery(6, street_name=None),
    ]
    assert process_batch(null_key_ticket, make_delivery(7), *same_minute) == {(4, 1): 1}
    remove_checkpoint_commit(tmp_path / "out", 2)
    assert process_batch(null_key_ticket) == {(4, 1): 1}


def test_identical_stops_accumulate_across_batches_with_only_dedupe_state(
    spark, tmp_path
):
    for number in range(3):
        add_file(
            tmp_path, "ticket_feed", [make_delivery(number, violation_code=str(number))]
        )
    table = PatrolRounds(spark, str(tmp_path / "out"))
    query = table.start(stream_feed(spark, str(tmp_path), maxFilesPerTrigger="1"))
    query.awaitTermination()
    assert row_multiset(table.read(), "ticket_count", "street_count") == {(3, 1): 1}
    assert [op.operatorName for op in query.lastProgress.stateOperators] == ["dedupe"]


def test_new_ticket_extends_multi_day_patrol(spark, tmp_path):
    def make_delivery_at(step):
        issued_at = datetime(2024, 1, 1) + step * timedelta(minutes=30)
        return make_delivery(
            step,
            issue_date=f"{issued_at:%m/%d/%Y}",
            violation_time=f"{issued_at:%H%M}H",
        )

    for steps in (range(150), [150]):
        add_file(tmp_path, "ticket_feed", map(make_delivery_at, steps))
        patrols_df = queries.stream_issuer_rounds(
            spark, str(tmp_path), str(tmp_path / "out")
        )
    assert patrols_df.collect() == [
        ("100", "2024-01-01T00:00:00Z", "2024-01-04T03:00:00Z", 151, 1)
    ]


def test_offender_batch_does_not_read_existing_output(spark, tmp_path):
    def process_batch(ticket_numbers):
        tickets = [
            make_delivery(n, plate_id=f"P{n % 20}", violation_code=str(n))
            for n in ticket_numbers
        ]
        add_file(tmp_path, "ticket_feed", tickets)
        return queries.stream_repeat_offenders(
            spark, str(tmp_path), str(tmp_path / "out")
        )

    process_batch(range(100))
    with unreadable((tmp_path / "out" / "table").rglob("*.parquet")):
        offenders_df = process_batch([100])
    assert row_multiset(offenders_df, "violation_count") == {(5,): 19, (6,): 1}


def test_patrols_recover_from_crash_between_table_writes(spark, tmp_path):
    output_dir = tmp_path / "out"
    for number, violation_time in enumerate(["0830A", "0800A"]):
        add_file(
            tmp_path,
            "ticket_feed",
            [make_delivery(number, violation_time=violation_time)],
        )
        queries.stream_issuer_rounds(spark, str(tmp_path), str(output_dir))
    remove_checkpoint_commit(output_dir, 1)
    (output_dir / "table" / "changes" / "version=1" / "_SUCCESS").unlink()
    patrols_df = queries.stream_issuer_rounds(spark, str(tmp_path), str(output_dir))
    assert patrols_df.collect() == [
        ("100", "2024-01-31T08:00:00Z", "2024-01-31T08:30:00Z", 2, 1)
    ]


def test_duplicate_deliveries_are_dropped_before_state_store(spark, tmp_path):
    add_file(tmp_path, "ticket_feed", [make_delivery(1)] * 30_000)
    table = TimeTable(spark, str(tmp_path / "out"))
    query = table.start(stream_feed(spark, str(tmp_path)))
    query.awaitTermination()
    assert table.read().count() == 1
    assert (
        query.lastProgress.stateOperators[0].customMetrics["numDroppedDuplicateRows"]
        < 10
    )


def test_out_of_order_delivery_updates_fifth_arrival_time(spark, tmp_path):
    def process_batch(*deliveries):
        add_file(tmp_path, "ticket_feed", deliveries)
        offenders_df = queries.stream_repeat_offenders(
            spark, str(tmp_path), str(tmp_path / "out")
        )
        return offenders_df.collect()

    first_batch = [
        make_delivery(day, f"2024-02-0{day}", violation_code=str(day))
        for day in range(1, 8)
    ]
    assert process_batch(*first_batch) == [("ABC1234", 7, datetime(2024, 2, 5))]
    earlier_delivery = make_delivery(8, "2024-01-31", violation_code="7")
    assert process_batch(earlier_delivery) == [("ABC1234", 7, datetime(2024, 2, 4))]


def test_plates_share_state_keys_but_keep_separate_counts(spark, tmp_path):
    def run_and_get_state_metrics(deliveries):
        add_file(data_dir, "ticket_feed", deliveries)
        query = table.start(stream_feed(spark, data_dir))
        query.awaitTermination()
        operators = query.lastProgress.stateOperators
        return next(op for op in operators if op.operatorName != "dedupe")

    def make_repeat_offence(number):
        plate = f"P{rng.randrange(3000)}"
        code = str(rng.randrange(9))
        arrival_date = f"2024-02-{rng.randint(10, 20)}"
        return make_delivery(number, arrival_date, plate_id=plate, violation_code=code)

    rng = Random(0)
    data_dir = write_data_folder(tmp_path / "in")
    table = RepeatOffenders(spark, str(tmp_path / "out"))
    first_offences = [make_delivery(n, plate_id=f"P{n}") for n in range(20_000)]
    assert (
        run_and_get_state_metrics(
            [*first_offences, *map(make_repeat_offence, range(20_000, 35_000))]
        ).numRowsTotal
        < 12_000
    )
    run_and_get_state_metrics(map(make_repeat_offence, range(35_000, 50_000)))
    single_plate_batch = [
        make_delivery(n, plate_id="P7", violation_code=str(n))
        for n in range(50_000, 50_005)
    ]
    assert run_and_get_state_metrics(single_plate_batch).numRowsUpdated == 1
    changes_df = spark.read.parquet(
        str(tmp_path / "out" / "table" / "changes" / "version=2")
    )
    assert row_multiset(changes_df, "plate_id") == {("P7",): 1}
    expected = run_sql(data_dir, statements.load("stream_repeat_offenders"))
    assert_same_table(table.read().toArrow(), expected)


def test_reingesting_export_under_new_file_name_is_idempotent(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    output_dir = tmp_path / "out"
    landing_dir.mkdir()

    def ingest_export(file_name, *tickets):
        lines = [HEADER_LINE, '9,"open', *map(csv_line, tickets)]
        (landing_dir / file_name).write_text("\n".join(lines))
        records_df = csv_exports.parse_records(
            csv_exports.stream_lines(spark, str(landing_dir))
        )
        return row_multiset(MonthlyCounts(spark, str(output_dir)).catch_up(records_df))

    january_tickets = [make_ticket(1), make_ticket(2, violation_time="9930P")]
    assert ingest_export("a.csv", *january_tickets) == Counter(
        [(2024, 1, 1), (None, None, 1)]
    )
    remove_checkpoint_commit(output_dir, 0)
    updated_counts = ingest_export(
        "b.csv", *january_tickets, make_ticket(3, plate_id=None)
    )
    assert updated_counts == Counter([(2024, 1, 2), (None, None, 1)])


def test_running_stream_picks_up_new_files_and_uses_rocksdb_state_store(
    spark, tmp_path
):
    add_file(tmp_path, "ticket_feed", [make_delivery(1)])
    table = TimeTable(spark, str(tmp_path / "out"))
    query = table.start(stream_feed(spark, str(tmp_path)), every="100 milliseconds")
    try:
        query.processAllAvailable()
        add_file(
            tmp_path,
            "ticket_feed",
            [make_delivery(2), make_delivery(3, issue_date="01/01/1971")],
        )
        query.processAllAvailable()
        state_operator = query.recentProgress[0].stateOperators[0]
    finally:
        query.stop()
    assert table.read().count() == 2
    assert any(metric.startswith("rocksdb") for metric in state_operator.customMetrics)
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_state_partitions_scale_with_cores_unless_configured(spark, tmp_path):
    add_file(tmp_path, "ticket_feed", [make_delivery(1)])
    unconfigured_session = spark.newSession()
    unconfigured_session.conf.unset("spark.sql.shuffle.partitions")
    for session, expected in ((spark, 3), (unconfigured_session, 8)):
        table = TimeTable(session, str(tmp_path / f"out-{expected}"))
        query = table.start(stream_feed(session, str(tmp_path)))
        query.awaitTermination()
        assert query.lastProgress.stateOperators[0].numShufflePartitions == expected
