"""Find and remove benchmark passages in training texts, using only built-in Spark functions."""

import string
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    flatten,
    get,
    least,
    lit,
    lower,
    pmod,
    regexp_extract_all,
    size,
    sort_array,
    transform,
    translate,
    when,
    xxhash64,
)

from gradecast.llm.common import spans
from gradecast.llm.common.documents import (
    select_keyed_texts,
    with_findings,
    anti_join_documents,
)
from gradecast.llm.common.tables import skew_aware_join, stored
from gradecast.runtime import materialize

WINDOW_WORDS = 10
MAX_BROADCAST_HASHES = 4_000_000

# Words consist of ASCII letters, digits and any non-ASCII characters.
LETTER = r"[0-9A-Za-z\x{80}-\x{10FFFF}]"
NOT_LETTER = r"[^0-9A-Za-z\x{80}-\x{10FFFF}]"


def extract_words(text: Column) -> Column:
    return regexp_extract_all(coalesce(text, lit("")), lit(f"{LETTER}+"), 0)


def _with_words(texts: DataFrame) -> DataFrame:
    """Replace ``text`` with its ``words`` and their ``hashes``.

    Words are fully lowercased before hashing, which is faster than lowercasing only ASCII. The few
    false positives this introduces are dropped when the words themselves are compared.
    """
    hashes = transform("words", lambda word: xxhash64(lower(word)))
    with_words = texts.withColumn("words", extract_words(col("text"))).drop("text")
    return with_words.withColumn("hashes", hashes)


def _explode_windows(texts: DataFrame, lengths: Sequence[int]) -> DataFrame:
    """Return a row with ``start`` and ``hash`` for every word n-gram of the row's ``length``."""
    start, length = col("start"), col("length")
    hashes = [get("hashes", start + offset) for offset in range(max(lengths))]
    hash_by_length = [when(length == n, xxhash64(*hashes[:n])) for n in lengths]
    starts = spans.position_range(lit(0), size("hashes") - length + 1)
    return texts.withColumn("start", explode(starts)).withColumn(
        "hash", coalesce(*hash_by_length)
    )


def _normalized_phrase() -> Column:
    """Join an n-gram's words with spaces and lowercase its ASCII letters."""
    joined = array_join(F.slice("words", col("start") + 1, col("length")), " ")
    return translate(joined, string.ascii_uppercase, string.ascii_lowercase).alias(
        "phrase"
    )


def _benchmark_phrases(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return each distinct benchmark ``phrase`` with its ``hash``, ``length`` and ``item_ids``."""
    items = _with_words(benchmark.select("item_id", "text"))
    items = items.withColumn("length", least(size("words"), lit(window_words)))
    ngrams = _explode_windows(items.filter("length > 0"), range(1, window_words + 1))
    by_phrase = ngrams.groupBy(_normalized_phrase(), "hash", "length")
    return materialize(by_phrase.agg(collect_set("item_id").alias("item_ids")))


def _find_hash_matches(docs: DataFrame, phrases: DataFrame) -> DataFrame:
    """Return the ``spans`` per ``doc`` and ``phrase`` for n-grams whose hash is in the benchmark.

    N-grams are semi-joined to a broadcast hash set right after the scan, so only matches are
    written or shuffled. A set too large to broadcast is partitioned, with one scan per partition.
    """
    n_phrases, lengths = phrases.agg(
        count("*"), sort_array(collect_set("length"))
    ).first()
    lengths = lengths or [1]
    texts = _with_words(select_keyed_texts(docs)).withColumn(
        "length", explode(lit(lengths))
    )
    ngrams = _explode_windows(texts, lengths)
    ngram_span = spans.span(col("start"), col("start") + col("length"))

    def scan_for_matches(hashes: DataFrame) -> DataFrame:
        matches = ngrams.join(broadcast(hashes.select("hash")), "hash", "left_semi")
        return materialize(
            matches.groupBy("doc", _normalized_phrase()).agg(
                collect_set(ngram_span).alias("spans")
            )
        )

    n_partitions = 1 + n_phrases // MAX_BROADCAST_HASHES
    partitions = [
        phrases.filter(pmod("hash", lit(n_partitions)) == i)
        for i in range(n_partitions)
    ]
    return reduce(DataFrame.union, map(scan_for_matches, partitions))


@stored
def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Return the matched word ``spans`` and ``item_ids`` for each contaminated ``doc``."""
    if window_words < 1:
        raise ValueError(f"A window needs at least one word: {window_words}.")
    phrases = _benchmark_phrases(benchmark, window_words)
    verified_matches = skew_aware_join(
        _find_hash_matches(docs, phrases), phrases, ["phrase"]
    )
    item_ids = array_distinct(flatten(collect_set("item_ids")))
    return verified_matches.groupBy("doc").agg(
        spans.merge(flatten(collect_list("spans"))).alias("spans"),
        sort_array(item_ids).alias("item_ids"),
    )


def mark_contamination(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Mark the words in each document that match an n-gram of a benchmark item.

    ``benchmark`` has ``item_id`` and ``text``. An n-gram is ``window_words`` consecutive words of
    an item, or the whole item if it is shorter. Matching ignores ASCII punctuation, whitespace and
    case. Null texts have no words. Duplicate items count once, and an item with a null id marks
    words but is not listed. Each text's word array must fit in memory.

    Adds the matched word indices as ``hit_spans``, the sorted ``item_ids``, and the text without
    those words as ``clean_text``.
    """

    def build_output_columns(findings: Column) -> dict[str, Column]:
        hit_spans = spans.coalesce_spans(findings["spans"])
        return {
            "hit_spans": hit_spans,
            "item_ids": coalesce(findings["item_ids"], array()),
            "clean_text": spans.remove_words_in_spans(
                col("text"), hit_spans, LETTER, NOT_LETTER
            ),
        }

    return with_findings(
        docs, find_contamination(docs, benchmark, window_words), build_output_columns
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Drop the rows in which `mark_contamination` would mark a word, leaving the rest unchanged."""
    return anti_join_documents(docs, find_contamination(docs, benchmark, window_words))
