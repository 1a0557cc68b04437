"""Tests that sharding is balanced, stable on shard removal, and assigns each row exactly once."""

from collections import Counter

import pytest
from xxhash import xxh64_digest

from kerbstone.llm import queries
from kerbstone.llm.sharding import (
    TABLE_SIZE,
    assign_shards,
    build_lookup_table,
    write_shards,
)
from kerbstone.llm.tables import read_documents
from tests.support.compare import physical_plan, row_multiset


def test_equal_weight_shards_differ_by_at_most_one_slot():
    assert set(Counter(build_lookup_table(64)).values()) == {1024, 1025}


def test_slot_counts_are_proportional_to_weights():
    assert Counter(build_lookup_table({3: 1, 7: 2, 9: 5}, 809)) == {
        3: 101,
        7: 202,
        9: 506,
    }


def test_removing_shard_reassigns_few_other_slots():
    before = build_lookup_table(50)
    after = build_lookup_table({shard: 1 for shard in range(50) if shard != 17})
    assert (
        sum(old not in (17, new) for old, new in zip(before, after)) < 0.01 * TABLE_SIZE
    )


@pytest.mark.parametrize(
    ("shards", "size"), [(0, 7), (3, 9), (8, 7), ({1: 0}, 7), (1, 2**31 - 1)]
)
def test_rejects_invalid_lookup_table_parameters(shards, size):
    with pytest.raises(ValueError, match="must be"):
        build_lookup_table(shards, size)


def test_query_assigns_shards_from_lookup_table(spark, sample_dir):
    lookup_table = build_lookup_table(64)
    expected = Counter()
    for doc in read_documents(spark, sample_dir).collect():
        id_hash = int.from_bytes(
            xxh64_digest(str(doc.doc_id).encode(), 42), "big", signed=True
        )
        expected[
            doc.doc_id, lookup_table[id_hash % TABLE_SIZE], len(doc.text.encode())
        ] += 1
    assert (
        row_multiset(
            queries.shard_index(spark, sample_dir), "doc_id", "shard", "n_bytes"
        )
        == expected
    )


def test_edge_case_rows_round_trip_through_shards(odd_docs, tmp_path):
    docs_df = odd_docs.selectExpr("*", "'old' AS shard")
    written_df = write_shards(docs_df, str(tmp_path / "out"), 4, 101)
    assert row_multiset(written_df.drop("shard")) == row_multiset(odd_docs)
    assignments = set(row_multiset(written_df, "doc_id", "shard"))
    assert len(assignments) == len(dict(assignments))
    partition_dirs = {path.name for path in (tmp_path / "out").glob("shard=*")}
    assert partition_dirs == {f"shard={shard}" for _, shard in assignments}


def test_write_shards_handles_empty_input(odd_docs, tmp_path):
    assert write_shards(odd_docs.limit(0), str(tmp_path / "out"), 4, 101).isEmpty()


def test_shard_assignment_uses_broadcast_join_without_shuffle(spark, sample_dir):
    plan = physical_plan(assign_shards(read_documents(spark, sample_dir), 4, 101))
    assert "BroadcastHashJoin" in plan
    assert not any(node in plan for node in (" Exchange", "Python", "ExistingRDD"))
