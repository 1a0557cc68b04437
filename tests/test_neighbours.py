"""Tests that strings at edit distance 1 are matched with few shuffled rows. All data is synthetic."""

from collections import Counter
from random import Random

import pytest

from kerbstone.operators import neighbours
from kerbstone.plans.offenders.identity import find_typo_candidates
from kerbstone.plans.tickets import clean
from tests.support.compare import row_multiset
from tests.support.tables import make_df, make_ticket
from tests.test_operators import one_edit_apart


@pytest.fixture(autouse=True)
def spread_over_tasks(monkeypatch):
    monkeypatch.setattr(neighbours, "_CUTS_PER_TASK", 1000)


def test_one_edit_pairs_are_found_once_for_every_position_and_length(spark):
    rng, texts = Random(5), set()
    for length in range(18):
        text = "".join(rng.choices("ab😀 ", k=length))
        for pos in range(length + 1):
            texts |= {
                text[:pos] + inserted + text[pos + skip :]
                for inserted in ("", "a")
                for skip in (0, 1)
            }
    texts_df = spark.createDataFrame([(text,) for text in sorted(texts)], "text string")
    expected = Counter(
        (a, b) for a in texts for b in texts if a < b and one_edit_apart(a, b)
    )
    assert (
        row_multiset(
            neighbours.find_one_edit_pairs(texts_df, "text"), "a.text", "b.text"
        )
        == expected
    )


def test_plate_produces_three_shuffle_rows_instead_of_one_per_character(spark):
    plates_df = spark.createDataFrame(
        [(1, "ABC1234"), (2, "ABCD1234")], "_id long, text string"
    )
    assert row_multiset(
        neighbours._split_into_segments(plates_df, plates_df.text, []), "_id"
    ) == {(1,): 3, (2,): 3}


def test_long_common_prefix_does_not_skew_shuffle_keys(spark):
    fleet_df = spark.range(2000).selectExpr(
        "id AS _id", "'CITY FLEET ' || (id * 7919) AS text"
    )
    assert (
        max(
            row_multiset(
                neighbours._split_into_segments(fleet_df, fleet_df.text, []), "_hash"
            ).values()
        )
        < 20
    )


def test_typo_candidates_ignore_nulls_and_duplicate_rows(spark):
    def collect_candidates(tickets):
        return row_multiset(
            find_typo_candidates(clean(make_df(spark, "tickets", tickets)))
        )

    plates = ["ABC1234", "XABC1234", "ABC12345", None, "", "ABC1", "ABC12"]
    tickets = [
        make_ticket(number, plate_id=plate) for number, plate in enumerate(plates)
    ]
    tickets += [
        make_ticket(8, plate_id="ABC1235", vehicle_make=None),
        make_ticket(9, street_name=None),
    ]
    assert collect_candidates(tickets * 2) == {
        ("ZA", "VORAN", "ABC1234", longer_plate, 2, 1): 1
        for longer_plate in ("XABC1234", "ABC12345")
    }
    assert not collect_candidates([])
