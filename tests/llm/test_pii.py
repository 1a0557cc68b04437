"""Tests that seed detectors match reference regexes and context patterns find additional PII.

All addresses, numbers and identifiers are synthetic.
"""

import hashlib
import random
import re
from collections import Counter

from kerbstone.llm import queries
from kerbstone.llm.pii import BootstrapConfig, find_personal_data, redact
from kerbstone.llm.tables import read_documents
from tests.llm.corpus import by_id, documents, edge_case_rows, prose, table
from tests.support.compare import row_multiset

SEEDS_ONLY = BootstrapConfig(rounds=0)


def digits(value):
    return [int(character) for character in value if character.isdigit()]


def passes_luhn(value):
    doubled = [
        digit * (1 + index % 2) for index, digit in enumerate(reversed(digits(value)))
    ]
    return sum(sum(divmod(number, 10)) for number in doubled) % 10 == 0


REFERENCE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda v: 14 <= len(digits(v)) <= 19 and passes_luhn(v),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda value: 10 <= len(digits(value)) <= 15),
}


def reference_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_DETECTORS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def discover_identifiers(spark, texts, config=BootstrapConfig()):
    rows = find_personal_data(documents(spark, texts), config).collect()
    return Counter(
        row.text[span.start : span.end]
        for row in rows
        for span in row.spans
        if span.kind == "identifier"
    )


def test_seed_detectors_match_reference_on_fuzzed_text(spark):
    parts = [*" .-+@()_%\n😀٣", "a", "b.c", "0", "255", "256", "1.2", "0001"]
    parts += ["x@y.z", "10.0.0.1"]
    parts += [
        "4111 1111 1111 1111",
        "4111-1111",
        "00000000",
        "+1 (555) 010-0199",
        "+4930",
    ]
    rng = random.Random(0)
    texts = ["".join(rng.choices(parts, k=n % 25)) for n in range(4000)]
    actual = by_id(find_personal_data(documents(spark, texts)))
    for doc_id, text in enumerate(texts):
        spans = [tuple(span[:3]) for span in actual[doc_id].spans]
        assert [
            span for span in spans if span[0] in REFERENCE_DETECTORS
        ] == reference_spans(text), text
        for _, start, end in (
            span for span in spans if span[0] not in REFERENCE_DETECTORS
        ):
            assert (
                sum(start < other[2] and other[1] < end for other in spans) == 1
            ), text


def test_long_runs_cause_no_stack_overflow_or_missed_matches(spark):
    runs = [unit * 200_000 for unit in ("a", "1", "1 ", "a.", "a-1", "7, ")]
    texts = [f"{run} ; zed@example.org" for run in runs] + ["a@b" + ".c" * 200_000]
    actual = by_id(find_personal_data(documents(spark, texts), SEEDS_ONLY))
    for doc_id, text in enumerate(texts):
        assert [(span.kind, span.end) for span in actual[doc_id].spans] == [
            ("email", len(text))
        ]


def test_bootstrap_learns_new_patterns_from_discovered_identifiers(spark, as_if_large):
    member_ids = [f"KX-{4000 + n}" for n in range(40)]
    texts = [f"Please reach me at user{n}@example.org" for n in range(400)]
    texts += [
        f"😀 Reach me at: {member_id}." for member_id in [*member_ids, "(555) 010-0199"]
    ]
    texts += [f"the member card {member_id}" for member_id in [*member_ids, "ZQ_99812"]]
    texts += [f"see part number AB-{1000 + n}" for n in range(30)] + [
        prose(1),
        "reach me at home",
    ]

    first_round = Counter([*member_ids, *member_ids, "(555) 010-0199"])
    assert discover_identifiers(spark, texts, BootstrapConfig(rounds=1)) == first_round
    assert discover_identifiers(spark, texts) == first_round + Counter(["ZQ_99812"])


def test_duplicate_seeds_and_ambiguous_contexts_yield_no_identifiers(spark):
    texts = ["write to same@example.org"] * 50 + ["write to AB-12345"]
    texts += [f"found in user{n}@example.org" for n in range(20)]
    texts += [f"found in ISO-{9000 + n}" for n in range(20)]
    assert not discover_identifiers(spark, texts)


def test_detects_spans_per_row_with_duplicate_and_null_ids(spark, odd_docs):
    docs = [(1, "a@b.c"), (1, "a@b.c"), (1, "no"), (None, "- 10.0.0.1")]
    docs = table(spark, docs, "doc_id bigint, text string")
    rows = find_personal_data(
        odd_docs.unionByName(docs, allowMissingColumns=True)
    ).collect()
    assert len(rows) == len(edge_case_rows()) + 4
    assert Counter((row.doc_id, *span) for row in rows for span in row.spans) == {
        (1, "email", 0, 5, 1.0): 2,
        (None, "ip", 2, 10, 1.0): 1,
    }


def test_redaction_masks_every_span(spark):
    texts = ["é a@b.c, then 10.0.0.1!", "to x@10.0.0.1 now", "nothing", "", None]
    expected = ["é [email], then [ip]!", "to [email] now", "nothing", "", None]
    texts += ["a@b.c", "4111 1111 1111 1111@example.org"]
    expected += ["[email]", "[card][email]"]
    assert row_multiset(redact(documents(spark, texts), SEEDS_ONLY)) == Counter(
        enumerate(expected)
    )


def test_redaction_preserves_text_between_spans_in_long_log(spark):
    gaps = ["😀\né " * (n % 7 if n % 500 else 700) + "; " for n in range(60_000)]
    redacted_df = redact(documents(spark, ["10.0.0.1".join(gaps)]), SEEDS_ONLY)
    assert redacted_df.first().text.split("[ip]") == gaps


def test_redaction_leaves_edge_case_rows_unchanged(odd_docs):
    assert row_multiset(redact(odd_docs)) == row_multiset(odd_docs)


def test_query_matches_reference_regexes(spark, sample_dir):
    actual = by_id(queries.personal_data(spark, sample_dir))
    for doc in read_documents(spark, sample_dir).collect():
        spans, row = reference_spans(doc.text), actual.pop(doc.doc_id)
        serialized_spans = ["{}:{}:{}".format(*span) for span in spans]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in spans) for kind in REFERENCE_DETECTORS
        )
        assert set(serialized_spans) <= set(row.spans.split(","))
    assert not actual
