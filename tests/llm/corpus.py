"""Helpers for building test documents. All text is synthetic."""

import random
import re

import pyarrow as pa

from kerbstone.llm.tables import DOCUMENT_SCHEMA

WORD = re.compile(r"[^\x20\x09-\x0D]+")

# Names that collide with the operators' intermediate or output columns.
CLASHING_NAMES = (
    "row document count group kept size copies words lines hash slot spans rule quality"
    " quality_score fingerprint n_words _part a.b"
).split()

_SYLLABLES = "ka lo mi ren tu sha vel on ith bra é dü ño ex pol st".split()
_random = random.Random(0)
_VOCABULARY = ["".join(_random.choices(_SYLLABLES, k=1 + n % 3)) for n in range(3000)]


def prose(seed, words=120):
    """Generate sentences of synthetic words, with a few sentences per line."""
    rng, text = random.Random(seed), ""
    while words > 0:
        sentence_length = min(rng.randint(6, 14), words)
        text += " ".join(rng.choices(_VOCABULARY, k=sentence_length)).capitalize() + "."
        text += rng.choice("  \n")
        words -= sentence_length
    return text.rstrip()


def junk(seed, words=120):
    """Generate low-quality text by corrupting prose in one of four ways, selected by the seed."""
    tokens = prose(seed, words).split()
    return [
        " ".join(f"{word}###" for word in tokens),
        " | ".join(tokens),
        " ".join(f"{word.upper()}!!" for word in tokens),
        " ".join(tokens[:3] * (words // 3)),
    ][seed % 4]


def table(spark, rows, schema):
    """Create a multi-partition DataFrame from tuples."""
    column_names = [field.split()[0] for field in schema.split(", ")]
    columns = {
        name: [row[index] for row in rows] for index, name in enumerate(column_names)
    }
    return spark.createDataFrame(pa.table(columns) if rows else [], schema)


def documents(spark, texts):
    """Create a DataFrame of `texts` with sequential document IDs starting at 0."""
    return table(spark, list(enumerate(texts)), "doc_id bigint, text string")


def edge_case_rows():
    """Return rows covering nulls in every column, blank and very long texts, and duplicates.

    The duplicates include both identical rows and distinct rows that share an ID.
    """
    return [
        (1, None, None, None, None),
        (2, "", "en", "a", 0),
        (3, " \t\n\x0b\x0c\r", "en", "a", 6),
        (4, prose(4), "en", "a", None),
        (4, prose(4), "en", "a", None),
        (5, prose(5), None, "b", 1),
        (5, prose(6), "en", "b", 1),
        (None, prose(7), "en", None, 1),
        (None, prose(4), "en", "b", 1),
        (-8, prose(8, 40_000), "en", "b", 1),
        (9, "x" * 100_000, "en", "c", 1),
        (2**62, "😀 İß\u00a0ΣΑΣ \x00 日本語", "ja", "c", 1),
    ]


def edge_case_documents(spark):
    """Create a DataFrame of `edge_case_rows` with an extra column for each of CLASHING_NAMES."""
    docs = table(spark, edge_case_rows(), DOCUMENT_SCHEMA)
    return docs.selectExpr("*", *(f"'mine' AS `{name}`" for name in CLASHING_NAMES))


def by_id(df, key="doc_id"):
    """Collect `df` into a dict of rows indexed by the `key` column."""
    return {row[key]: row for row in df.collect()}
