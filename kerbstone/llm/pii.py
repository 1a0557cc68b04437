"""PII detection by bootstrapping from seeds, based on Agichtein and Gravano's "Snowball".

Email addresses, IP addresses, card numbers and phone numbers are detected by format and used as
seeds. Their surrounding words form context patterns, such as "reach me _". Patterns and the
distinct values they match form a bipartite graph, which is scored iteratively:

- A pattern's confidence is the mean confidence of its values, smoothed to penalise low support.
- A value inherits its best pattern's confidence if it meets the threshold. Seeds have confidence 1.

Patterns that mostly match seeds thus discover identifiers in unknown formats, which support further
patterns in the next iteration. All steps are joins or aggregations over built-in expressions.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbstone.llm.pii_mentions import CANDIDATE_KIND, DETECTORS, find_mentions
from kerbstone.llm.rows import with_row_keys
from kerbstone.llm.text import let, text_or_empty
from kerbstone.operators.skew import HeavyKeys
from kerbstone.scratch import materialize, materialize_measured, temporary_tables

_BLOCK_CHARACTERS = 256


@dataclass(frozen=True)
class BootstrapConfig:
    """Settings for discovering identifiers in unknown formats.

    `doubt` is a smoothing pseudo-count: the number of zero-confidence values added to each pattern.
    With the defaults, a pattern needs eight distinct seeds to reach `min_confidence`.
    """

    rounds: int = 3
    min_confidence: float = 0.8
    doubt: float = 2.0


def find_personal_data(
    docs: DataFrame, config: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """Detect PII and return one row per document with `doc_id`, `spans` and `text`.

    Each span has a `kind`, a `start` and exclusive `end` in code points, and a `confidence`. Spans
    are sorted by start, then by kind in DETECTORS order. Seeds of different kinds may overlap;
    discovered spans have kind `identifier` and never overlap another span. Null and empty texts
    have no spans, and runtime is linear in text length. Duplicate rows and rows with null ids get
    their own results without adding evidence. Other columns are ignored, and empty input produces
    an empty result.
    """
    annotated = _with_spans(docs, config)
    return annotated.select(
        "document.doc_id", "spans", text_or_empty("document.text").alias("text")
    )


def redact(docs: DataFrame, config: BootstrapConfig = BootstrapConfig()) -> DataFrame:
    """Replace each PII span in `text` with a placeholder for its kind, such as `[email]`.

    If a span overlaps an earlier one, only its remainder is replaced. Null text stays null and
    other columns pass through. Runtime is linear in text length, regardless of the number of spans.
    """
    text = F.col("document.text")
    spans = F.col("spans")
    redacted_text = F.when(F.size(spans) > 0, _replace_spans(text, spans)).otherwise(
        text
    )
    redacted_doc = F.col("document").withField("text", redacted_text).alias("document")
    return (
        _with_spans(docs, config, disjoint=True)
        .select(redacted_doc)
        .select("document.*")
    )


def _replace_spans(text: Column, spans: Column) -> Column:
    """Replace each span in `text` with `[kind]`. `spans` must be sorted and disjoint."""

    # Indexing UTF-8 by code point scans from the start, so split the text into fixed-size blocks.
    def rebuild_text(blocks: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            first_block = F.floor(start / _BLOCK_CHARACTERS)
            last_block = F.floor(end / _BLOCK_CHARACTERS)
            block_text = F.array_join(
                F.slice(blocks, first_block + 1, last_block - first_block + 1), ""
            )
            return F.substring(block_text, start % _BLOCK_CHARACTERS + 1, end - start)

        def redact_span(span: Column, index: Column) -> Column:
            next_start = F.coalesce(F.get(spans, index + 1)["start"], F.length(text))
            return F.concat(
                F.lit("["),
                span["kind"],
                F.lit("]"),
                slice_text(span["end"], next_start),
            )

        prefix = F.left(text, spans[0]["start"])
        return F.concat(prefix, F.array_join(F.transform(spans, redact_span), ""))

    return let(
        F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_BLOCK_CHARACTERS}}}"), 0),
        rebuild_text,
    )


def _with_spans(
    docs: DataFrame, config: BootstrapConfig, disjoint: bool = False
) -> DataFrame:
    keyed_docs = with_row_keys(docs)
    texts = keyed_docs.select("row", text_or_empty("document.text").alias("text"))
    with temporary_tables() as keep:
        mentions = materialize(_with_context_patterns(find_mentions(texts)), "mentions")
        accepted_values = _bootstrap_confidences(mentions, config)
        heavy_values = HeavyKeys(mentions.groupBy("value").count(), ["value"], "count")
        spans = heavy_values.join(
            mentions.drop("patterns"), accepted_values, spread_by=["row"]
        )
        spans = _collect_spans_by_document(_trim_overlaps(spans) if disjoint else spans)
        spans = keep(materialize(spans, "spans"))
    return keyed_docs.join(spans, "row", "left").withColumn(
        "spans", F.coalesce("spans", F.array())
    )


def _with_context_patterns(mentions: DataFrame) -> DataFrame:
    """Drop candidates that overlap a seed and add context `patterns` to the remaining mentions."""
    is_seed = F.col("kind") != CANDIDATE_KIND
    doc_window = Window.partitionBy("row")
    max_seed_end = F.max(F.when(is_seed, F.col("end"))).over(
        doc_window.orderBy("start")
    )
    next_seed_start = F.min(F.when(is_seed, F.col("start"))).over(
        doc_window.orderBy(F.desc("start"))
    )
    overlaps_seed = (max_seed_end > F.col("start")) | (next_seed_start < F.col("end"))

    # Stop at the nearest digit or @ so that a pattern never includes part of another value.
    def extract_words(context_col: str, regex: str) -> Column:
        context = F.lower(F.regexp_extract(context_col, regex, 0))
        return F.regexp_extract_all(context, F.lit(r"\p{L}+"), 0)

    left = F.reverse(extract_words("before", r"[^0-9@]*+\z"))
    right = extract_words("after", r"\A[^0-9@]*")
    slot, space = F.lit(" _ "), F.lit(" ")
    patterns = F.array(
        F.concat(F.get(left, 0), slot),
        F.concat(F.get(left, 1), space, F.get(left, 0), slot),
        F.concat(F.get(left, 0), slot, F.get(right, 0)),
        F.concat(slot, F.get(right, 0), space, F.get(right, 1)),
    )
    return (
        mentions.withColumn("overlaps", F.coalesce(overlaps_seed, F.lit(False)))
        .filter(is_seed | ~F.col("overlaps"))
        .withColumns({"value": F.lower("value"), "patterns": F.array_compact(patterns)})
        .drop("before", "after", "overlaps")
    )


def _bootstrap_confidences(mentions: DataFrame, config: BootstrapConfig) -> DataFrame:
    """Compute the `confidence` of each seed or discovered `value`."""
    seeds = mentions.filter(F.col("kind") != CANDIDATE_KIND).select("value").distinct()
    seeds = seeds.withColumn("confidence", F.lit(1.0))
    seeds, previous_metrics = materialize_measured(seeds, "seeds", values=F.count("*"))
    edges = mentions.select(F.explode("patterns").alias("pattern"), "value").distinct()
    edges = materialize(edges, "pattern-values")
    pattern_counts = materialize(edges.groupBy("pattern").count(), "pattern-sizes")
    heavy_patterns = HeavyKeys(pattern_counts, ["pattern"], "count")
    heavy_values = HeavyKeys(edges.groupBy("value").count(), ["value"], "count")

    # Decimal sums are exact, so results do not depend on task completion order.
    support = (
        F.sum(F.col("confidence").cast("decimal(20, 6)"))
        .cast("double")
        .alias("support")
    )
    confidence = (F.col("support") / (F.col("count") + config.doubt)).alias(
        "confidence"
    )
    accepted_values = seeds
    for _ in range(config.rounds):
        accepted_patterns = (
            heavy_values.join(edges, accepted_values, spread_by=["pattern"])
            .groupBy("pattern")
            .agg(support)
            .join(pattern_counts, "pattern")
            .select("pattern", confidence)
            .filter(F.col("confidence") >= config.min_confidence)
        )
        matched_values = heavy_patterns.join(
            edges, materialize(accepted_patterns, "patterns"), spread_by=["value"]
        )
        accepted_values, metrics = materialize_measured(
            seeds.unionByName(matched_values.drop("pattern"))
            .groupBy("value")
            .agg(F.max("confidence").alias("confidence")),
            "believed",
            values=F.count("*"),
        )
        if metrics == previous_metrics:
            break
        previous_metrics = metrics
    return accepted_values


def _trim_overlaps(spans: DataFrame) -> DataFrame:
    """Trim each span's overlap with earlier spans in its document, dropping fully covered spans."""
    span_window = Window.partitionBy("row").orderBy("start", _detector_precedence())
    previous_max_end = F.max("end").over(
        span_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return spans.withColumn("start", F.greatest("start", previous_max_end)).filter(
        "start < end"
    )


def _collect_spans_by_document(spans: DataFrame) -> DataFrame:
    span = F.struct("kind", "start", "end", "confidence").alias("span")
    sorted_spans = F.sort_array(
        F.collect_list(F.struct("start", _detector_precedence(), span))
    )
    return spans.groupBy("row").agg(sorted_spans["span"].alias("spans"))


def _detector_precedence() -> Column:
    return F.array_position(F.lit(list(DETECTORS)), F.col("kind"))
