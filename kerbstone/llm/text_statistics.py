"""Surface-level text statistics for any language with whitespace-delimited words."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbstone.functions.evaluation import with_pushdown_barrier
from kerbstone.llm import text as T

REPEAT_NGRAM_SIZE = 3
# Vocabulary growth slows in long documents regardless of quality, so distinct words are counted
# per segment of at most this many words.
SEGMENT_WORDS = 2_000


def with_statistics(docs: DataFrame) -> DataFrame:
    """Wrap each row in a `document` struct and add `words` plus count and ratio columns.

    The statistics are never null. Spark prunes any that the query does not use.
    """
    text, words, lines, n_segments = map(F.col, ("text", "words", "lines", "segments"))
    tokenized = (
        docs.select(F.struct("*").alias("document"), T.text_or_empty().alias("text"))
        .withColumn("lines", T.split_nonblank_lines(text))
        .withColumn("words", with_pushdown_barrier(T.split_words(text)))
        .withColumn(
            "segments", F.greatest(F.ceil(F.size(words) / SEGMENT_WORDS), F.lit(1))
        )
    )
    counts = {
        "n_words": F.size(words).cast("bigint"),
        "n_lines": F.size(lines).cast("bigint"),
        "word_chars": T.total_length(words),
        "n_distinct_words": T.count_distinct_by_segment(words, n_segments),
        "n_symbols": T.count_matches(text, r"[#*$%&|<>]"),
        "n_capitals": T.count_matches(text, r"\p{Lu}"),
        "n_exclamations": T.count_matches(text, "!"),
        "n_sentences": T.count_matches(text, r"[.!?](?!\S)"),
        "n_dup_lines": T.count_duplicate_items(lines),
        "n_repeat_words": T.count_repeated_ngram_words(words, REPEAT_NGRAM_SIZE),
    }
    ratios = {
        "mean_word_length": ("word_chars", "n_words"),
        "symbols_per_word": ("n_symbols", "n_words"),
        "exclamations_per_word": ("n_exclamations", "n_words"),
        "capital_share": ("n_capitals", "word_chars"),
        "words_per_line": ("n_words", "n_lines"),
        "words_per_sentence": ("n_words", "n_sentences"),
        "dup_line_share": ("n_dup_lines", "n_lines"),
        "repeat_word_share": ("n_repeat_words", "n_words"),
    }
    # Herdan's C for the average segment. Unlike the plain type-token ratio, it is nearly
    # independent of text length.
    avg_distinct = F.col("n_distinct_words") / n_segments
    avg_length = F.col("n_words") / n_segments
    lexical_diversity = F.try_divide(F.log(avg_distinct), F.log(avg_length))
    return (
        tokenized.withColumns(counts)
        .withColumns(
            {name: T.safe_ratio(F.col(a), F.col(b)) for name, (a, b) in ratios.items()}
        )
        .withColumn("word_variety", F.coalesce(lexical_diversity, F.lit(1.0)))
        .drop("text", "lines", "segments")
    )
