"""Test that radix partitioning groups texts if and only if they are identical."""

from collections import Counter, defaultdict

import duckdb
import pytest

from kerbstone import statements
from kerbstone.llm import queries
from kerbstone.llm.exact_dedup import drop_exact_duplicates, find_duplicate_groups
from tests.llm.corpus import documents, prose
from tests.support.compare import assert_same_table, row_multiset

COLUMNS = ("doc_id", "keep_id", "group_size", "kept")


def reference_dedup(texts):
    groups = defaultdict(list)
    for doc_id, text in enumerate(texts):
        groups[text or ""].append(doc_id)
    return Counter(
        (i, max(ids), len(ids), i == max(ids)) for ids in groups.values() for i in ids
    )


@pytest.mark.parametrize("first_digit_bytes", [1, 64])
def test_texts_differing_by_one_byte_are_not_duplicates(
    spark, as_if_large, first_digit_bytes
):
    base = "ab" * 700
    offsets = (0, 1, 16, 17, 63, 64, 272, 273, 1087, 1088, 1399)
    texts = [base] * 30 + [
        base[:offset] + "?" + base[offset + 1 :] for offset in offsets
    ] * 2
    texts += [
        base + "\x00",
        base[:-1],
        "é",
        "e\u0301",
        "è",
        "A",
        "a",
        "a ",
        None,
        "",
        prose(1),
    ]
    actual = find_duplicate_groups(documents(spark, texts), first_digit_bytes)
    assert row_multiset(actual, *COLUMNS) == reference_dedup(texts)


def test_compares_long_texts_in_full(spark):
    texts = ["z" * 400_000 + suffix for suffix in "aab"]
    assert row_multiset(
        find_duplicate_groups(documents(spark, texts)), *COLUMNS
    ) == reference_dedup(texts)


def test_keeps_one_row_per_text_with_null_and_duplicate_ids(odd_docs):
    actual = row_multiset(find_duplicate_groups(odd_docs), *COLUMNS)
    assert {row: n for row, n in actual.items() if row[2] > 1} == {
        (1, 2, 2, False): 1,
        (2, 2, 2, True): 1,
        (4, 4, 3, True): 1,
        (4, 4, 3, False): 1,
        (None, 4, 3, False): 1,
    }
    assert actual[5, 5, 1, True] == 2
    assert actual[None, None, 1, True] == 1


def test_dedup_keeps_max_id_with_broadcast_disabled(spark, as_if_large):
    deduplicated = drop_exact_duplicates(
        documents(spark, ["a", "b", "a", None, "", "a"])
    )
    assert row_multiset(deduplicated) == Counter([(1, "b"), (4, ""), (5, "a")])


def test_query_matches_reference_sql(spark, sample_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(statements.load("exact_duplicates")).to_arrow_table()
    assert_same_table(queries.exact_duplicates(spark, sample_dir).toArrow(), expected)
