"""Tests that consolidation shuffles full rows once and joins retained summons numbers to them."""

import re
from collections import Counter

import pytest

from kerbstone.jobs import consolidation
from kerbstone.sources.sinks import Sink
from tests.support.compare import row_multiset
from tests.support.tables import (
    make_amendment,
    make_delivery,
    make_df,
    make_ticket,
    make_void,
)
from tests.support.watching import executed_plans


@pytest.fixture
def survivors_of(spark, tmp_path):
    def consolidate(yearly=(), feed=(), corrections=()):
        consolidated_df = consolidation.consolidate(
            make_df(spark, "tickets", yearly),
            make_df(spark, "ticket_lines", []),
            make_df(spark, "ticket_feed", feed),
            make_df(spark, "ticket_corrections", corrections),
            Sink(spark, str(tmp_path)),
        )
        return row_multiset(
            consolidated_df, "summons_number", "source", "summons_count"
        )

    return consolidate


def test_non_key_columns_are_shuffled_once(spark, set_conf, survivors_of):
    set_conf("spark.sql.adaptive.enabled", "false")
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    with executed_plans(spark) as plans:
        assert survivors_of(
            [make_ticket(1), make_ticket(2)] * 2, [make_delivery(3)]
        ) == {(1, "yearly", 3): 1}
    shuffle_inputs = re.findall(
        r"Exchange\nInput .*|Functions .*partial_.*", "".join(plans)
    )
    assert sum("registration_state" in columns for columns in shuffle_inputs) == 1


def test_summons_number_is_counted_only_under_ticket_key_of_highest_priority_row(
    survivors_of,
):
    # These plates are synthetic.
    yearly = [
        make_ticket(summons_number, plate_id=plate)
        for summons_number, plate in enumerate("ABACCDD")
    ]
    corrections = [
        make_amendment(1, 1, plate_id="A"),
        make_amendment(2, 3, plate_id="E"),
        make_void(3, 5),
    ]
    assert survivors_of(yearly, corrections=corrections * 2) == Counter(
        [(0, "yearly", 3), (3, "correction", 1), (4, "yearly", 1), (6, "yearly", 1)]
    )


def test_null_ticket_keys_are_equal(survivors_of):
    yearly = [{"summons_number": 2}, {"summons_number": 3, "issue_date": ""}]
    assert survivors_of(yearly) == {(2, "yearly", 2): 1}


def test_null_summons_number_sorts_first_and_is_distinct_from_zero(survivors_of):
    yearly = [make_ticket(0, street_name=None), make_ticket(-1)]
    feed = [make_delivery(feed_id, summons_number=None) for feed_id in (8, 9)]
    assert survivors_of(yearly, feed) == Counter([(0, "yearly", 1), (None, "feed", 2)])


def test_empty_sources_produce_no_rows(survivors_of):
    assert not survivors_of()
