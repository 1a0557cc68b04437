"""Extract identifier mentions with their offsets and context, using only built-in expressions."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbstone.llm.text import let

CANDIDATE_KIND = "identifier"
CONTEXT_CHARACTERS = 64


class Detector(NamedTuple):
    """A regex `pattern`, a cheap prefilter regex (`hint`) and a match validator (`check`).

    `hint` must match every text that `pattern` matches.
    """

    pattern: str
    hint: str
    check: Callable[[Column], Column]


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_ip(value: Column) -> Column:
    return F.forall(F.split(value, r"\."), lambda octet: octet.try_cast("int") <= 255)


def _is_card(value: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        weighted = digit.cast("int") * (1 + index % 2)
        return F.when(weighted > 9, weighted - 9).otherwise(weighted)

    terms = F.transform(
        F.reverse(F.regexp_extract_all(value, F.lit("[0-9]"), 0)), luhn_term
    )
    passes_luhn = F.aggregate(terms, F.lit(0), lambda acc, term: acc + term) % 10 == 0
    return F.when(F.length(_extract_digits(value)).between(14, 19), passes_luhn)


def _is_phone(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(10, 15)


def _is_identifier_candidate(value: Column) -> Column:
    return F.length(F.regexp_replace(value, "[^A-Za-z0-9]", "")).between(6, 128)


# Seed detectors in precedence order, then the candidate detector, which matches a token containing
# a digit, @ or _, plus any trailing digit groups. The lookbehinds and possessive quantifiers do not
# change what the seed detectors match; they keep matching linear in time and prevent stack
# overflows on arbitrarily long runs.
DETECTORS = {
    "email": Detector(
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
        lambda value: F.lit(True),
    ),
    "ip": Detector(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", r"\.[0-9]++\.[0-9]", _is_ip),
    "card": Detector(r"[0-9](?:[ -]?[0-9])++", r"[0-9](?:[ -]?[0-9]){13}", _is_card),
    "phone": Detector(r"\+[0-9][ ().0-9-]+[0-9]", r"\+[0-9]", _is_phone),
    CANDIDATE_KIND: Detector(
        r"(?<![\p{L}0-9@_])(?<![\p{L}0-9@_][./-])"
        r"(?:\((?=[0-9]++\) [0-9])|(?:[A-Za-z]++[./-]?)*+)[0-9@_][A-Za-z0-9@_]*+"
        r"(?:[./-][A-Za-z0-9@_]++|(?<=[0-9])\)? [0-9]++(?![\p{L}@_]))*+",
        "[0-9@_]",
        _is_identifier_candidate,
    ),
}
SEED_KINDS = tuple(kind for kind in DETECTORS if kind != CANDIDATE_KIND)


def find_mentions(texts: DataFrame) -> DataFrame:
    """Return the validated matches in a DataFrame of `row` and `text`.

    Matches are leftmost and non-overlapping per kind. Each has `row`, `kind`, `start` and `end` in
    code points, `value`, and `before` and `after` context. Context is limited to CONTEXT_CHARACTERS
    and stops at the adjacent match of the same kind.
    """
    text = F.col("text")
    matches = F.concat(
        *(_matches(text, kind, detector) for kind, detector in DETECTORS.items())
    )
    raw_mentions = texts.filter(text.rlike("[0-9@_]")).select("row", F.inline(matches))

    # Offsets are running sums over a document's matches, including those that fail validation.
    running_window = Window.partitionBy("row", "kind").orderBy("place")
    length = F.length("value")
    is_valid = F.coalesce(
        *(
            F.when(F.col("kind") == kind, d.check(F.col("value")))
            for kind, d in DETECTORS.items()
        )
    )
    return (
        raw_mentions.repartition("row")
        .withColumn("end", F.sum(F.col("skipped") + length).over(running_window))
        .filter(is_valid)
        .withColumn("start", F.col("end") - length)
        .select("row", "kind", "start", "end", "value", "before", "after")
    )


def _matches(text: Column, kind: str, detector: Detector) -> Column:
    def build_match_structs(gaps: Column) -> Column:
        return F.transform(
            F.regexp_extract_all(text, F.lit(detector.pattern), 0),
            lambda value, index: F.struct(
                F.lit(kind).alias("kind"),
                index.alias("place"),
                F.length(gaps[index]).alias("skipped"),
                value.alias("value"),
                F.right(gaps[index], F.lit(CONTEXT_CHARACTERS)).alias("before"),
                F.left(gaps[index + 1], F.lit(CONTEXT_CHARACTERS)).alias("after"),
            ),
        )

    matches = let(F.split(text, detector.pattern), build_match_structs)
    return F.when(text.rlike(detector.hint), matches).otherwise(F.array())
