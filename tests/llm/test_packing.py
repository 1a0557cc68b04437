"""Tests that packing preserves each document's token ids and uses a near-minimal sequence count."""

import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from kerbstone.llm import packing, queries, recipe
from kerbstone.llm.pretokens import resolve_tokenizer_path
from kerbstone.llm.tables import read_documents
from kerbstone.llm.token_ids import ID_TYPE, tokenize_documents
from tests.llm.corpus import by_id, documents, edge_case_rows, prose, table
from tests.support.compare import row_multiset

PIECE_COLUMNS = ("doc_id", "piece", "start", "length", "ids_crc32")


def encode(texts, tokenizer_name=recipe.PACKING_TOKENIZER):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(tokenizer_name))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def expected_pieces(docs):
    pieces = Counter()
    for doc, ids in zip(docs, encode(doc[1] for doc in docs)):
        ids = np.array([*ids, 0], ID_TYPE)
        ends = sorted(range(len(ids), 0, -2048))
        for piece, (start, end) in enumerate(zip([0, *ends], ends)):
            pieces[doc[0], piece, start, end - start, zlib.crc32(ids[start:end])] += 1
    return pieces


def sequence_lengths(packed_df, capacity):
    lengths = defaultdict(int)
    for piece in packed_df.orderBy("offset").collect():
        assert piece.offset == lengths[piece.sequence_id]
        lengths[piece.sequence_id] += piece.length
    assert max(lengths.values()) <= capacity
    return list(lengths.values())


@pytest.mark.parametrize("name", [recipe.PACKING_TOKENIZER, "word_bpe_49k.json"])
def test_token_ids_match_reference_tokenizer_on_fuzzed_text(spark, name):
    parts = [
        *" \n\t\r\x0b\x1c\x85\u00a0\u2003\u3000\u1680.,!'<|>-09",
        "  ",
        "\n\n",
        "'s",
        "'ll",
    ]
    parts += ["the", " a", "É", "ñu", "×", "ɏ", "e\u0301", "мир", "日本", "😀"]
    parts += ["<|endoftext|>", "\x00"]
    rng = random.Random(0)
    texts = ["".join(rng.choices(parts, k=rng.randrange(12))) for _ in range(20_000)]
    actual = by_id(
        tokenize_documents(
            documents(spark, texts).coalesce(2), resolve_tokenizer_path(name)
        )
    )
    for doc_id, ids in enumerate(encode(texts, name)):
        assert np.frombuffer(actual[doc_id].ids, ID_TYPE).tolist() == ids, texts[doc_id]


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 12), max_size=40))
def test_assignment_minimizes_sum_of_squares_over_open_sequences(lengths):
    def sum_of_squares_after(gaps, sequence_id, length):
        updated_gaps = {**gaps, sequence_id: gaps.get(sequence_id, 12) - length}
        return sum(n * n for gap, n in Counter(updated_gaps.values()).items() if gap)

    gaps = {}
    for length, sequence_id, offset in zip(
        lengths, *packing.assign_to_sequences(lengths, 12)
    ):
        assert offset == 12 - gaps.get(sequence_id, 12) <= 12 - length
        for other_id in (other_id for other_id, gap in gaps.items() if gap >= length):
            assert sum_of_squares_after(
                gaps, sequence_id, length
            ) <= sum_of_squares_after(gaps, other_id, length)
        gaps[sequence_id] = 12 - offset - length


def test_assignment_avoids_best_fit_fragmentation():
    sequence_ids, _ = packing.assign_to_sequences([3] * 100 + [2] * 200, 7)
    assert sequence_ids.max() + 1 <= 100 // 2 + math.ceil(200 / 3)


def test_documents_round_trip_across_multiple_pools(spark):
    texts = [prose(seed, seed % 50) for seed in range(200)] + [
        " a" * 63,
        " a" * 64,
        " a" * 127,
    ]
    path = resolve_tokenizer_path(recipe.PACKING_TOKENIZER)
    packed_df = packing.pack_pieces(
        packing.tokenize_into_pieces(documents(spark, texts), path, 64), 64, 70
    )
    sequence_lengths(packed_df, 64)
    sequences = by_id(packing.build_sequences(packed_df), "sequence_id")
    restored = defaultdict(list)
    for piece in packed_df.orderBy("piece").collect():
        sequence = sequences[piece.sequence_id]
        assert (piece.doc_id, piece.offset) in zip(sequence.doc_ids, sequence.offsets)
        ids = np.frombuffer(sequence.ids, ID_TYPE)[
            piece.offset : piece.offset + piece.length
        ]
        restored[piece.doc_id] += ids.tolist()
    assert restored == {doc_id: [*ids, 0] for doc_id, ids in enumerate(encode(texts))}


def test_query_is_within_two_sequences_of_lower_bound(spark, sample_dir):
    packed_df = queries.packed_pieces(spark, sample_dir)
    docs = read_documents(spark, sample_dir).collect()
    assert row_multiset(packed_df, *PIECE_COLUMNS) == expected_pieces(docs)
    lengths = sequence_lengths(packed_df, 2048)
    assert len(lengths) <= math.ceil(sum(lengths) / 2048) + 2


def test_packs_edge_case_rows_without_truncation(odd_docs):
    packed_df = recipe.build_packing_plan(odd_docs)
    assert row_multiset(packed_df, *PIECE_COLUMNS) == expected_pieces(edge_case_rows())
    sequence_lengths(packed_df, 2048)


@pytest.mark.parametrize("length", [0, 11, None])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="length"):
        packing.pack_pieces(
            table(spark, [(1, 0, length)], "doc_id bigint, piece int, length bigint"),
            10,
        )
