"""Tests that trie token counts match brute-force segmentation and a reference unigram tokenizer."""

import random
import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import models

from kerbstone.llm import queries, recipe
from kerbstone.llm.pretokens import resolve_tokenizer_path
from kerbstone.llm.tables import read_documents
from kerbstone.llm.token_counts import ScoredTrie, UnigramModel, count_tokens
from tests.llm.corpus import edge_case_rows
from tests.support.compare import row_multiset


@pytest.fixture(scope="module")
def model():
    path = resolve_tokenizer_path(recipe.COUNTING_VOCABULARY)
    return UnigramModel.from_sentencepiece(path, scores_are_ranks=True)


@pytest.fixture(scope="module")
def independent_counts(model):
    min_score = min(model.scores.values())
    reserved_tokens = [
        ("<unk>", min_score),
        *((f"<0x{byte:02X}>", min_score) for byte in range(256)),
    ]
    unigram = models.Unigram([*reserved_tokens, *model.scores.items()], 0, True)

    def count(text):
        pre_tokens = re.findall("[ \n][^ \n]*", " " + text) if text else []
        return len(pre_tokens), sum(len(unigram.tokenize(word)) for word in pre_tokens)

    return count


def all_segmentations(word, pieces):
    if not word:
        yield []
    for end in range(1, len(word) + 1):
        if word[:end] in pieces:
            yield from (
                [word[:end], *rest] for rest in all_segmentations(word[end:], pieces)
            )


@settings(deadline=None, database=None)
@given(
    st.sets(st.text("abc", min_size=2, max_size=4)),
    st.lists(st.text("abc", min_size=1, max_size=9)),
    st.integers(1, 50),
)
def test_count_matches_highest_scoring_segmentation(pieces, words, max_nodes):
    scores = {
        piece: -random.Random(piece).uniform(1, 9) for piece in pieces | set("abc")
    }
    trie = ScoredTrie(UnigramModel(scores), max_nodes)
    for word in words:
        best = max(
            all_segmentations(word, scores),
            key=lambda tokens: sum(map(scores.get, tokens)),
        )
        assert trie.count(word) == len(best)


def test_shared_prefix_is_scored_once(model):
    trie = ScoredTrie(model)
    for word in ("station", "stationary", "stations", "stat", "station"):
        trie.count(word)
    assert len(trie) == 1 + len("stationary") + 1


def test_tie_break_prefers_longer_last_piece():
    assert ScoredTrie(UnigramModel({"a": -1.0, "b": -1.0, "ab": -2.0})).count("ab") == 1


@pytest.mark.parametrize(("byte_fallback", "tokens"), [(True, 6), (False, 3)])
def test_unknown_characters(byte_fallback, tokens):
    assert ScoredTrie(UnigramModel({"a": -1.0}, byte_fallback)).count("a😀a") == tokens


def test_counts_match_reference_on_edge_case_rows(odd_docs, model, independent_counts):
    expected = Counter(
        (doc_id, *independent_counts(text)) for doc_id, text, *_ in edge_case_rows()
    )
    assert row_multiset(count_tokens(odd_docs, model, max_trie_nodes=1000)) == expected


def test_query_matches_reference_tokenizer(spark, sample_dir, independent_counts):
    docs = read_documents(spark, sample_dir).collect()
    expected = Counter((doc.doc_id, *independent_counts(doc.text)) for doc in docs)
    assert row_multiset(queries.unigram_token_counts(spark, sample_dir)) == expected
