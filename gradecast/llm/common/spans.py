"""Column expressions for spans: structs with a 0-based ``start`` and an exclusive ``end``.

All run in linear time, or O(n log n) where they sort, so they scale to long texts.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_join,
    array_prepend,
    array_remove,
    coalesce,
    concat,
    flatten,
    get,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

SPANS_TYPE = "array<struct<start: int, end: int>>"

# Most operators split words on ASCII whitespace, which is all that Java's \s matches.
WHITESPACE = r"\s"
NON_WHITESPACE = r"\S"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for ``body``. In a lambda, Spark would re-evaluate it per element."""
    return transform(F.array(value), lambda bound: body(bound))[0]


def split_words(text: Column) -> Column:
    """Return runs of `NON_WHITESPACE`. Splitting on one character is faster than matching words."""
    return array_remove(split(regexp_replace(text, r"[\t-\r]", " "), " "), "")


def span(start: Column, end: Column) -> Column:
    return struct(start.alias("start"), end.alias("end"))


def coalesce_spans(spans: Column) -> Column:
    return coalesce(spans, F.array().cast(SPANS_TYPE))


def position_range(start: Column, end: Column) -> Column:
    """Return the integers in ``[start, end)``, or an empty array if ``end <= start``."""
    return when(end > start, sequence(start, end - 1)).otherwise(F.array())


def total_span_length(spans: Column) -> Column:
    return aggregate(
        spans, lit(0).cast("long"), lambda acc, s: acc + s["end"] - s["start"]
    )


def merge(spans: Column) -> Column:
    """Merge overlapping and adjacent spans into sorted, disjoint spans.

    Starts and ends are sorted separately. A merged span then ends exactly where the k-th end is
    less than the next start.
    """

    def sort_boundaries(input_spans: Column) -> Column:
        return F.array(sort_array(input_spans["start"]), sort_array(input_spans["end"]))

    def build_merged_spans(boundaries: Column) -> Column:
        starts, ends = boundaries[0], boundaries[1]
        merged_starts = F.filter(
            starts, lambda pos, k: coalesce(get(ends, k - 1) < pos, lit(True))
        )
        merged_ends = F.filter(
            ends, lambda pos, k: coalesce(get(starts, k + 1) > pos, lit(True))
        )
        return zip_with(merged_starts, merged_ends, span)

    return let(let(spans, sort_boundaries), build_merged_spans)


def complement_spans(spans: Column, length: Column) -> Column:
    """Return the gaps in ``[0, length)`` that the merged spans do not cover."""
    starts = array_prepend(spans["end"], 0)
    ends = array_append(spans["start"], length)
    return F.filter(zip_with(starts, ends, span), lambda gap: gap["end"] > gap["start"])


def covered_positions(spans: Column) -> Column:
    return flatten(transform(spans, lambda s: position_range(s["start"], s["end"])))


def remove_elements_in_spans(items: Column, spans: Column) -> Column:
    """Remove the array elements whose indices fall within the merged spans."""

    def select_uncovered(array: Column) -> Column:
        return transform(
            covered_positions(complement_spans(spans, size(array))),
            lambda pos: array[pos],
        )

    return let(items, select_uncovered)


def remove_lines_in_spans(text: Column, spans: Column) -> Column:
    """Remove the lines whose indices fall within the merged spans."""
    filtered_text = array_join(remove_elements_in_spans(split(text, "\n"), spans), "\n")
    return when(size(spans) > 0, filtered_text).otherwise(text)


def remove_words_in_spans(
    text: Column,
    spans: Column,
    word_char: str = NON_WHITESPACE,
    separator: str = WHITESPACE,
) -> Column:
    """Remove the words whose indices fall within the merged spans.

    Words are runs of the character class ``word_char``, and ``separator`` is its complement. Each
    word is removed together with its trailing separators.
    """
    prefix = regexp_extract(text, f"^{separator}*", 0)
    words = regexp_extract_all(text, lit(f"{word_char}+{separator}*"), 0)
    filtered_text = concat(
        prefix, array_join(remove_elements_in_spans(words, spans), "")
    )
    return when(size(spans) > 0, filtered_text).otherwise(text)
