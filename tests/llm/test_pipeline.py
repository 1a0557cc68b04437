"""Tests for pipeline stage outputs and the handling of edge-case and empty inputs."""

from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from kerbstone.llm import exact_dedup, pii, quality_rules, token_counts
from kerbstone.llm.pretokens import resolve_tokenizer_path
from kerbstone.llm.recipe import PACKING_TOKENIZER
from kerbstone.llm.tables import DOCUMENT_SCHEMA, LABEL_SCHEMA
from kerbstone.llm.token_ids import ID_TYPE
from kerbstone.scratch import materialize
from tests.llm.corpus import by_id, junk, prose, table
from tests.support.compare import row_multiset
from tests.support.watching import list_scratch_tables

STAGES = dict(corpus_pipeline.STAGES)
FILTER_STAGES = list(STAGES)[:-1]

CLEAN = range(60)
JUNK = range(60, 72)
EXACT_COPY = 72
NEAR_COPY = 73


@pytest.fixture(scope="module")
def planted(spark):
    texts = [prose(0), prose(1, 1500), *map(prose, CLEAN[2:]), *map(junk, JUNK)]
    texts += [texts[0], texts[1] + " Again."]
    docs = [
        (n, text, "en", f"source{n % 3}", len(text)) for n, text in enumerate(texts)
    ]
    return table(spark, docs, DOCUMENT_SCHEMA)


def test_each_stage_processes_previous_stage_output(spark, planted, tmp_path):
    docs_df, ids_by_stage = planted, []
    for name, stage in corpus_pipeline.STAGES:
        docs_df = materialize(stage(spark, docs_df, ""), name)
        per_doc_df = docs_df if name in FILTER_STAGES else docs_df.filter("piece = 0")
        ids_by_stage.append(Counter(row.doc_id for row in per_doc_df.collect()))
    quality_filtered, exact_deduped, near_deduped, resampled, packed = ids_by_stage
    assert quality_filtered == Counter([*CLEAN, EXACT_COPY, NEAR_COPY])
    assert exact_deduped == quality_filtered - Counter([0])
    assert near_deduped == exact_deduped - Counter([NEAR_COPY])
    assert resampled.keys() < near_deduped.keys() and set(resampled.values()) == {1, 2}
    assert packed == resampled

    planted.write.parquet(str(tmp_path / "documents.parquet"))
    tables_before = list_scratch_tables(spark)
    assert row_multiset(corpus_pipeline.run(spark, str(tmp_path))) == row_multiset(
        docs_df
    )
    assert len(list_scratch_tables(spark) - tables_before) == 1


def test_written_sequences_decode_to_source_documents(spark, planted, tmp_path):
    planted.union(planted.limit(5)).write.parquet(str(tmp_path / "documents.parquet"))
    corpus_pipeline.write_sequences(spark, str(tmp_path), str(tmp_path / "out"))
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(PACKING_TOKENIZER))
    docs = by_id(planted)
    full_match_counts = Counter()
    for sequence in spark.read.parquet(str(tmp_path / "out")).collect():
        pieces = np.split(np.frombuffer(sequence.ids, ID_TYPE), sequence.offsets[1:])
        for doc_id, ids in zip(sequence.doc_ids, pieces, strict=True):
            full_match_counts[doc_id] += (
                tokenizer.decode(ids[:-1].tolist()) == docs[doc_id].text
            )
    # Only document 1 is longer than a sequence.
    assert [doc_id for doc_id, count in full_match_counts.items() if not count] == [1]
    assert set(full_match_counts.values()) == {0, 1, 2}


@pytest.mark.parametrize("name", FILTER_STAGES)
def test_filter_stage_returns_unmodified_subset_of_edge_case_rows(
    spark, odd_docs, name
):
    filtered_df = STAGES[name](spark, odd_docs, "")
    assert filtered_df.dtypes == odd_docs.dtypes
    assert set() < set(row_multiset(filtered_df)) < set(row_multiset(odd_docs))


@pytest.mark.parametrize("name", STAGES)
def test_stage_handles_empty_input(spark, name):
    assert STAGES[name](spark, table(spark, [], DOCUMENT_SCHEMA), "").isEmpty()


def test_other_operators_handle_empty_input(spark):
    docs_df = table(spark, [], DOCUMENT_SCHEMA)
    labels_df = table(spark, [], LABEL_SCHEMA)
    assert exact_dedup.find_duplicate_groups(docs_df).isEmpty()
    assert pii.find_personal_data(docs_df).isEmpty()
    assert token_counts.count_tokens(docs_df, token_counts.UnigramModel({})).isEmpty()
    assert quality_rules.apply_quality_rules(
        docs_df, quality_rules.learn_rules(docs_df, labels_df)
    ).isEmpty()
