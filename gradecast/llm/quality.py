"""Score text quality with weak supervision, using only built-in Spark functions.

Each rule votes good or bad, or abstains. No rule acts as a hard filter: a `LabelModel` estimates
each rule's reliability from the votes alone and predicts the probability that a text is good.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    expr,
    get,
    length,
    lit,
    regexp_count,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from gradecast.llm.common import spans
from gradecast.llm.common.documents import document_key, anti_join_documents
from gradecast.llm.label_model import ABSTAIN, BAD, GOOD, LabelModel
from gradecast.runtime import materialize

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
REPEAT_WINDOW = 5
MIN_PROBABILITY = 0.5


class QualityRule(NamedTuple):
    """A labeling rule with two SQL predicates on `text_signals` columns. Abstains if neither holds."""

    name: str
    bad: str
    good: str

    def vote(self) -> Column:
        return when(expr(self.bad), BAD).when(expr(self.good), GOOD).otherwise(ABSTAIN)


# These rules apply to any language with space-delimited words.
RULES = (
    QualityRule("symbols", "n_symbols > 0.1 * n_words", "n_symbols < 0.02 * n_words"),
    QualityRule(
        "capitals", "n_capital_runs > 0.3 * n_words", "n_capital_runs < 0.05 * n_words"
    ),
    QualityRule(
        "doubled_marks",
        "n_doubled_marks > 0.1 * n_words",
        "n_doubled_marks < 0.02 * n_words",
    ),
    QualityRule(
        "lone_marks", "n_lone_marks > 0.2 * n_words", "n_lone_marks < 0.05 * n_words"
    ),
    QualityRule(
        "short_words",
        "n_words >= 30 AND n_short_words < 0.06 * n_words",
        "n_short_words > 0.15 * n_words",
    ),
    QualityRule(
        "word_length",
        "word_chars < 2.5 * n_words OR word_chars > 12 * n_words",
        "word_chars > 3.5 * n_words AND word_chars < 7 * n_words",
    ),
    QualityRule(
        "vocabulary",
        "n_distinct_words < least(0.3 * n_words, 2 * sqrt(n_words))",
        "n_distinct_words > least(0.6 * n_words, 6 * sqrt(n_words))",
    ),
    QualityRule(
        "repeated_lines", "n_dup_lines > 0.3 * n_lines", "n_dup_lines < 0.1 * n_lines"
    ),
    QualityRule(
        "repeated_phrases",
        "n_repeat_words > 0.2 * n_words",
        "n_repeat_words < 0.1 * n_words",
    ),
)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by duplicate n-grams of length `REPEAT_WINDOW` within a text."""
    n_ngrams = size(words) - REPEAT_WINDOW + 1
    starts = spans.position_range(lit(0), n_ngrams)

    def get_ngram(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(REPEAT_WINDOW)]

    def build_ngram_struct(start: Column) -> Column:
        return struct(
            concat_ws(" ", *get_ngram(start)).alias("phrase"), start.alias("start")
        )

    def count_covered_words(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, index: Column) -> Column:
            prev_phrase, next_phrase = (
                get(sorted_ngrams, index + offset)["phrase"] for offset in (-1, 1)
            )
            return (ngram["phrase"] == prev_phrase) | (ngram["phrase"] == next_phrase)

        duplicate_starts = F.filter(sorted_ngrams, is_duplicate)["start"]
        duplicate_spans = transform(
            duplicate_starts, lambda start: spans.span(start, start + REPEAT_WINDOW)
        )
        return spans.total_span_length(spans.merge(duplicate_spans))

    # Most texts have no duplicate n-grams, so skip the sort when all hashes are distinct.
    hashes = transform(starts, lambda start: xxhash64(*get_ngram(start)))
    exact_count = spans.let(
        sort_array(transform(starts, build_ngram_struct)), count_covered_words
    )
    return when(size(array_distinct(hashes)) < n_ngrams, exact_count).otherwise(0)


def text_signals(text: Column) -> Column:
    """Return a struct of the counts used by the quality rules, all 0 for null text.

    Words are delimited by ASCII whitespace, and blank lines are ignored. Short words have two or
    three characters, like most function words. Lone marks are punctuation surrounded by spaces.
    """
    text = coalesce(text, lit(""))

    def count_matches(pattern: str) -> Column:
        return regexp_count(text, lit(pattern))

    def build_signals(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": count_matches("[#*$%&|<>]"),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": size(lines),
            "n_distinct_words": size(array_distinct(words)),
            "n_short_words": size(
                F.filter(words, lambda word: length(word).between(2, 3))
            ),
            "n_lone_marks": count_matches(r" \p{Punct}++(?= )"),
            "n_capital_runs": count_matches(r"\p{Lu}{2,}"),
            "n_doubled_marks": count_matches("[!?#*$%&|<>]{2,}"),
        }
        return struct(
            *[value.cast("long").alias(name) for name, value in counts.items()]
        )

    words = spans.split_words(text)
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(spans.NON_WHITESPACE))
    return spans.let(
        array(words, lines), lambda parts: build_signals(parts[0], parts[1])
    )


def assess_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    min_probability: float = MIN_PROBABILITY,
) -> DataFrame:
    """Return ``doc``, `text_signals`, ``votes``, ``p_good``, ``base_failed`` and ``kept`` per row.

    A text fails the base check if it is too short (including null or empty) or too repetitive.
    Otherwise it is kept if ``p_good`` is at least ``min_probability``. The model is fitted on all
    rows, including duplicates, and identical texts always get the same result.

    Texts are read once and never shuffled: the signals are materialized for fitting and scoring.
    Each text must fit in memory as an array of its word 5-grams.
    """
    signals = text_signals(col("text"))
    doc_signals = materialize(
        docs.select(document_key().alias("doc"), signals.alias("signals"))
    )
    votes = array(*[rule.vote() for rule in rules])
    doc_votes = doc_signals.select("doc", "signals.*").withColumn("votes", votes)
    model = LabelModel.fit(doc_votes, "votes", len(rules))

    n_words = col("n_words")
    n_repeated = col("n_repeat_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * n_repeated > MAX_REPEATED_PERCENT * n_words
    )
    return (
        doc_votes.withColumn("p_good", model.probability(col("votes")))
        .withColumn("base_failed", base_failed)
        .withColumn("kept", ~base_failed & (col("p_good") >= min_probability))
    )


def drop_low_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    min_probability: float = MIN_PROBABILITY,
) -> DataFrame:
    """Return the input rows that pass `assess_quality`, unchanged."""
    rejected = (
        assess_quality(docs, rules, min_probability).filter("NOT kept").select("doc")
    )
    return anti_join_documents(docs, materialize(rejected))
