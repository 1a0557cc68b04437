"""Tests that SimHash groups match a brute-force pairwise comparison of fingerprints."""

import random
import re
from collections import Counter
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from kerbstone.llm import queries
from kerbstone.llm.anchors import find_spanning_edges
from kerbstone.llm.simhash import drop_near_duplicates, find_near_duplicate_groups
from kerbstone.llm.tables import read_documents
from tests.llm.corpus import WORD, documents, edge_case_rows, prose, table
from tests.support.compare import row_multiset

ALL_BITS = 2**64 - 1


def reference_fingerprint(text, shingle_size=4):
    words = WORD.findall(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    starts = range(max(len(words) - shingle_size + 1, 1) if words else 0)
    hashes = [
        xxh64_intdigest(" ".join(words[i : i + shingle_size]).encode(), 42)
        for i in starts
    ]
    bit_columns = zip(*(f"{value:064b}" for value in hashes))
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(hashes)] for bits in bit_columns),
        2,
    )


def reference_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for x, y in edges:
        if components[x] is not components[y]:
            merged = components[x] | components[y]
            components.update(dict.fromkeys(merged, merged))
    return components


def reference_links(fingerprints, max_distance):
    pairs = combinations(set(fingerprints), 2)
    return [
        (x, y) for x, y in pairs if ((x ^ y) & ALL_BITS).bit_count() <= max_distance
    ]


def flip_bits(value, bits):
    value = (value ^ sum(1 << bit for bit in bits)) & ALL_BITS
    return value - 2**64 * (value >> 63)


def collect_links(spark, values, max_distance, **options):
    fingerprints_df = table(spark, [(value,) for value in values], "fingerprint bigint")
    return find_spanning_edges(fingerprints_df, max_distance, **options).collect()


@pytest.mark.parametrize("distance", [0, 1, 3, 4, 5])
def test_components_match_brute_force_regardless_of_flipped_bit_positions(
    spark, distance
):
    rng, values = random.Random(distance), set()
    for n_flips in range(1, distance + 2):
        for n_low_flips in list(range(n_flips + 1)) * 25:
            value = flip_bits(rng.getrandbits(64), [])
            bits = rng.sample(range(32), n_low_flips)
            bits += rng.sample(range(32, 64), n_flips - n_low_flips)
            values |= {value, flip_bits(value, bits)}
    expected = reference_components(values, reference_links(values, distance))
    assert (
        reference_components(values, collect_links(spark, values, distance)) == expected
    )


def test_blocking_preserves_dense_cluster_connectivity_with_few_edges(
    spark, as_if_large
):
    rng = random.Random(1)
    values = {flip_bits(-5, rng.sample(range(24, 40), 4)) for _ in range(600)}
    links = collect_links(spark, values, 4, homes_per_block=3)
    expected = reference_links(values, 4)
    assert reference_components(values, links) == reference_components(values, expected)
    assert len(links) < len(expected) / 10


def test_query_matches_brute_force(spark, sample_dir):
    docs = read_documents(spark, sample_dir).collect()
    fingerprints = {doc.doc_id: reference_fingerprint(doc.text) for doc in docs}
    components = reference_components(
        fingerprints.values(), reference_links(fingerprints.values(), 4)
    )
    min_doc_ids = {
        components[value]: doc_id
        for doc_id, value in sorted(fingerprints.items(), reverse=True)
    }
    assert any(len(members) > 1 for members in min_doc_ids)
    result_df = queries.near_duplicates(spark, sample_dir)
    assert row_multiset(result_df, "doc_id", "fingerprint", "component_id") == Counter(
        (doc_id, f"{value:016x}", min_doc_ids[components[value]])
        for doc_id, value in fingerprints.items()
    )


def test_fingerprints_edge_case_rows_and_retains_one_per_group(odd_docs):
    rows = find_near_duplicate_groups(odd_docs).collect()
    assert Counter((row.doc_id, row.fingerprint & ALL_BITS) for row in rows) == Counter(
        (doc_id, reference_fingerprint(text)) for doc_id, text, *_ in edge_case_rows()
    )
    dropped = Counter((row.doc_id, row.component_id) for row in rows if not row.kept)
    assert dropped == {(2, 1): 1, (3, 1): 1, (4, None): 2}


def test_deduplication_retains_first_document_per_group(spark, as_if_large):
    text = prose(1, 3000).replace("É", "E")
    texts = [prose(2), text + " more", *[text] * 20, text.lower().replace(" ", "\t")]
    assert row_multiset(drop_near_duplicates(documents(spark, texts)), "doc_id") == {
        (0,): 1,
        (1,): 1,
    }


def test_rejects_distance_requiring_excessive_replication(spark):
    with pytest.raises(ValueError, match="distance"):
        collect_links(spark, [1], 8)
