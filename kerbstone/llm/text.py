"""Words, lines and the counts that quality filters work with, as built-in expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_SPACE = r"\x20\x09-\x0D"
_WORD_PATTERN = f"[^{_SPACE}]+"


def text_or_empty(column: str = "text") -> Column:
    """The text in `column`, with null as the empty text."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body(value)`, with `value` worked out once even if the body reads it inside a loop."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def split_words(text: Column) -> Column:
    """The runs of characters between ASCII white space."""
    return F.regexp_extract_all(text, F.lit(_WORD_PATTERN), 0)


def word_count(text: Column) -> Column:
    """The number of words."""
    return F.size(split_words(text)).cast("bigint")


def split_nonblank_lines(text: Column) -> Column:
    """The lines that hold a word."""
    return F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{_SPACE}]"))


def count_matches(text: Column, pattern: str) -> Column:
    """The number of matches of a regular expression."""
    return F.regexp_count(text, F.lit(pattern)).cast("bigint")


def total_length(items: Column) -> Column:
    """The code points in an array of strings."""
    return F.aggregate(
        items, F.lit(0).cast("bigint"), lambda total, item: total + F.length(item)
    )


def count_duplicate_items(items: Column) -> Column:
    """The number of items that equal an earlier one."""
    return (F.size(items) - F.size(F.array_distinct(items))).cast("bigint")


def count_distinct_by_segment(words: Column, segments: Column) -> Column:
    """The number of different words in each of so many equal `segments` of a text, added up.

    Both arguments must be plain columns.
    """

    def add(total: Column, segment: Column) -> Column:
        start, end = (
            F.floor(F.size(words) * edge / segments) for edge in (segment - 1, segment)
        )
        return total + F.size(F.array_distinct(F.slice(words, start + 1, end - start)))

    return F.aggregate(F.sequence(F.lit(1), segments), F.lit(0).cast("bigint"), add)


def count_repeated_ngram_words(words: Column, width: int) -> Column:
    """The number of words in windows of `width` words that occur twice or more, the first included.

    `words` must be a plain column. Equal windows are brought together by sorting, so a text of n
    words takes n log n steps and no shuffle.
    """

    def window_at(start: Column) -> Column:
        joined = F.concat_ws(" ", *(words[start + offset] for offset in range(width)))
        return F.struct(joined.alias("text"), start.alias("start"))

    def starts_of_repeats(ordered: Column) -> Column:
        def has_twin(window: Column, place: Column) -> Column:
            before = F.get(ordered, place - 1)
            after = F.get(ordered, place + 1)
            return (window["text"] == before["text"]) | (
                window["text"] == after["text"]
            )

        return F.sort_array(F.filter(ordered, has_twin)["start"])

    def words_covered(starts: Column) -> Column:
        added = F.transform(
            starts,
            lambda start, place: F.least(
                start - F.get(starts, place - 1), F.lit(width)
            ),
        )
        return F.aggregate(
            added, F.lit(0).cast("bigint"), lambda total, more: total + more
        )

    windows = F.transform(F.sequence(F.lit(0), F.size(words) - width), window_at)
    covered = let(let(F.sort_array(windows), starts_of_repeats), words_covered)
    return F.when(F.size(words) > width, covered).otherwise(0)


def safe_ratio(part: Column, whole: Column) -> Column:
    """One count over another, which is taken as 1 if it is 0."""
    return part / F.greatest(whole, F.lit(1))
