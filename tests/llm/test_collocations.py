import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length

from gradecast.llm import phrase_counts
from gradecast.llm.collocations import mine_collocations, score_phrases
from gradecast.llm.phrase_counts import chunk_dictionary, frequent_phrases
from gradecast.runtime import local_table
from tests.llm import brute_force
from tests.llm.support import sorted_rows, random_text, with_conflicting_columns

COUNTS_SCHEMA = "lang string, phrase string, n_words int, frequency long"


def table(spark, rows):
    return with_conflicting_columns(
        local_table(spark, rows, "lang string, text string").repartition(3)
    )


@pytest.fixture(scope="module")
def odd_rows() -> list[tuple]:
    rng = random.Random(2)
    words = ["a", "A", "b", "É", "é", "x-y", "\0", "😀", "￮", "New York City", "a\xa0b"]
    separators = [*" " * 30, "\t", "  ", *".,;:!?\n\x0b\x0c\r", " . "]

    def generate_text() -> str:
        return "".join(
            rng.choice(words) + rng.choice(separators)
            for _ in range(rng.randrange(200))
        )

    rows = [
        (rng.choice(["en", "en", "de", "und", "", None]), generate_text())
        for _ in range(150)
    ]
    rows += [("en", None), ("fr", ""), ("fr", " .\n"), ("it", "solo"), *[rows[0]] * 3]
    return [
        *rows,
        ("la", "ho " * 9000),
        ("la", "hi ho " * 50),
        ("nl", random_text(50_000, "long")),
    ]


@pytest.mark.parametrize(
    "words_per_chunk, bitmap_bits", [(1, 2**20), (5, 64), (10**6, 2**20)]
)
def test_counts_are_exact_for_any_chunk_and_bitmap_size(
    spark, odd_rows, monkeypatch, words_per_chunk, bitmap_bits
):
    monkeypatch.setattr(phrase_counts, "MAX_BITMAP_BITS", bitmap_bits)
    actual = frequent_phrases(table(spark, odd_rows), 2, 4, words_per_chunk).collect()
    assert sorted_rows(actual) == sorted_rows(
        (lang, " ".join(words), len(words), count)
        for (lang, words), count in brute_force.phrase_counts(odd_rows).items()
        if count >= 2 or not words
    )


def test_chunk_dictionary_deduplicates_shared_passage(spark):
    passage = random_text(2000, "passage")
    rows = [("en", f"{random_text(n, n)} {passage}") for n in range(30)]
    dictionary = chunk_dictionary(table(spark, rows), overlap=3, words_per_chunk=20)
    size = length("chunk")
    distinct_size, total_size = dictionary.agg(
        F.sum(size), F.sum(size * col("frequency"))
    ).first()
    assert distinct_size < 2.5 * len(passage) and total_size > 30 * len(passage)


def test_ranks_match_brute_force(spark, odd_rows, as_if_large):
    actual = mine_collocations(
        table(spark, odd_rows), min_count=3, per_language=150
    ).collect()
    expected = brute_force.collocations(odd_rows, 3, 150)
    assert (
        sorted_rows(actual) == sorted_rows(expected)
        and max(row[1] for row in expected) == 150
    )


def test_scoring_handles_ties_subsumption_and_large_counts(spark):
    unit = 10**16
    counts = {
        "": 900,
        "a": 500,
        "b": 500,
        "c": 499,
        "a b": 101,
        "b c": 100,
        "a b c": 80,
    }
    rows = [("en", text, len(text.split()), n * unit) for text, n in counts.items()]
    # One extra "c" makes the second split score slightly lower, but the splits tie after rounding down.
    rows[3] = ("en", "c", 1, 499 * unit + 1)
    assert sorted_rows(
        score_phrases(local_table(spark, rows, COUNTS_SCHEMA)).collect()
    ) == sorted_rows(
        [
            ("en", "a b", 101 * unit, 500 * unit, 500 * unit, 900 * unit, 202_000),
            ("en", "a b c", 80 * unit, 500 * unit, 100 * unit, 900 * unit, 266_666),
        ]
    )
