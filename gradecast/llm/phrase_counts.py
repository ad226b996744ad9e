"""Exact counts of a corpus's frequent phrases, by prefix-free parsing (Boucher et al., 2019).

ASCII letters are lowercased, texts are split into segments at ``.,;:!?`` and line breaks, and
segments into words at spaces and tabs. A phrase is a word n-gram within one segment.

Chunking is content-defined: a window of words is a trigger if its hash meets a condition, so a
passage is split the same way wherever it occurs. A chunk runs from one trigger to the end of the
next. The distinct chunks and their frequencies form a dictionary, and phrases are counted only in
that dictionary, weighted by chunk frequency. A phrase belongs to the chunk in which it starts before
the trailing window, so overlaps are not double-counted.

Phrases are counted one length at a time with Apriori pruning: an n-gram can be frequent only if both
its (n-1)-grams are. These are broadcast as a bitmap of bounded size. False positives, which are
common in a huge corpus, only send a rare phrase through the shuffle: the counts remain exact.
"""

import string
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, concat, count, expr, lit

from gradecast.llm.common.arrays import (
    split_batches_by_size,
    flat_bytes,
    counts_to_offsets,
    concat_ranges,
)
from gradecast.llm.common.tables import stored
from gradecast.runtime import materialize

UNKNOWN_LANGUAGE = "und"
WORDS_PER_CHUNK = 48
MAX_BITMAP_BITS = 2**28

_BATCH_BYTES = 2_000_000
_BITS_PER_PHRASE = 64
_HASH_BASE = 0x9E3779B97F4A7C15
_PIECE_DELIMITERS = b".,;:!?\n\x0b\x0c\r"
_NORMALIZATION_TABLE = bytes.maketrans(
    string.ascii_uppercase.encode() + _PIECE_DELIMITERS,
    string.ascii_lowercase.encode() + b"." * len(_PIECE_DELIMITERS),
)


class _Tokens:
    """Rows of space-terminated tokens. A token is a word, or a dot marking the end of a segment."""

    def __init__(self, rows: pa.Array):
        self._bytes, offsets = flat_bytes(rows)
        self._starts = np.concatenate(
            [[0], np.flatnonzero(self._bytes == ord(" ")) + 1]
        )
        self.row_starts = np.searchsorted(self._starts, offsets)

    def owned(self, overlap: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions and row indices of all but each row's last ``overlap`` tokens."""
        counts = np.diff(self.row_starts) - overlap
        rows = np.repeat(np.arange(len(counts)), counts)
        return np.arange(len(rows)) + rows * overlap, rows

    def is_phrase(self, starts: np.ndarray, length: int) -> np.ndarray:
        delimiters_before = counts_to_offsets(
            self._bytes[self._starts[:-1]] == ord(".")
        )
        return delimiters_before[starts + length] == delimiters_before[starts]

    def hashes(self, length: int) -> np.ndarray:
        """Return a 32-bit hash of every sliding window of ``length`` tokens."""
        sizes = np.diff(self._starts)
        powers = np.cumprod(np.full(sizes.max(), _HASH_BASE, np.uint64))
        token_hashes = np.add.reduceat(
            powers[concat_ranges(sizes)] * self._bytes, self._starts[:-1]
        )
        window_hashes = np.zeros(len(token_hashes) - length + 1, np.uint64)
        for shift in range(length):
            window_hashes += token_hashes[shift : shift + len(window_hashes)]
            window_hashes ^= window_hashes >> np.uint64(29)
            window_hashes *= np.uint64(_HASH_BASE)
        return (window_hashes >> np.uint64(32)).astype(np.int64)

    def spell(self, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
        """Return the bytes of the given token spans, which may overlap."""
        buffers = [None, pa.py_buffer(self._starts), pa.py_buffer(self._bytes)]
        tokens = pa.Array.from_buffers(
            pa.large_binary(), len(self._starts) - 1, buffers
        )
        span_bytes, offsets = flat_bytes(
            tokens.take(np.repeat(starts, lengths) + concat_ranges(lengths))
        )
        buffers = [
            None,
            pa.py_buffer(offsets[counts_to_offsets(lengths)]),
            pa.py_buffer(span_bytes),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(starts), buffers).cast(
            pa.binary()
        )


def _tokenize_batches(
    overlap: int, words_per_chunk: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    # Pad each text with a window of dots, so that its last chunk also has a trailing window.
    padding = [b"."] * overlap + [b""]
    for batch in split_batches_by_size(batches, "text", _BATCH_BYTES):
        texts = (
            text.translate(_NORMALIZATION_TABLE) for text in batch["text"].to_pylist()
        )
        padded_texts = [
            b" ".join(text.replace(b".", b" . ").split() + padding) for text in texts
        ]
        tokens = _Tokens(pa.array(padded_texts, pa.large_binary()))
        starts, rows = tokens.owned(overlap)
        is_trigger = tokens.hashes(overlap)[starts] % words_per_chunk == 0
        is_chunk_start = is_trigger | (starts == tokens.row_starts[rows])
        starts = starts[is_chunk_start]
        rows = rows[is_chunk_start]
        next_starts = np.append(starts, tokens.row_starts[-1])[1:]
        ends = np.minimum(next_starts + overlap, tokens.row_starts[rows + 1])
        chunks = tokens.spell(starts, ends - starts)
        yield pa.record_batch({"lang": batch["lang"].take(rows), "chunk": chunks})


@stored
def chunk_dictionary(
    docs: DataFrame, overlap: int, words_per_chunk: int = WORDS_PER_CHUNK
) -> DataFrame:
    """Return the distinct UTF-8 chunks of each ``lang``, with their ``frequency`` in the parse.

    Adjacent chunks share ``overlap`` tokens, enough for phrases of up to ``overlap + 1`` words.
    """
    texts = docs.select(
        coalesce("lang", lit(UNKNOWN_LANGUAGE)).alias("lang"),
        coalesce("text", lit("")).cast("binary").alias("text"),
    )
    chunks = texts.mapInArrow(
        partial(_tokenize_batches, overlap, words_per_chunk),
        "lang string, chunk binary",
    )
    return chunks.groupBy("lang", "chunk").agg(count("*").alias("frequency"))


def _weighted_phrases(
    length: int,
    overlap: int,
    shorter: Broadcast | None,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_size(batches, "chunk", _BATCH_BYTES):
        tokens = _Tokens(batch["chunk"])
        starts, rows = tokens.owned(overlap)
        is_candidate = tokens.is_phrase(starts, length)
        if shorter:
            bit_indices = tokens.hashes(length - 1) % (64 * len(shorter.value))
            maybe_frequent = (
                shorter.value[bit_indices >> 6] >> (bit_indices & 63) & 1 == 1
            )
            is_candidate &= maybe_frequent[starts] & maybe_frequent[starts + 1]
        starts = starts[is_candidate]
        rows = rows[is_candidate]
        candidates = batch.select(["lang", "frequency"]).take(rows)
        candidates = candidates.append_column(
            "phrase", tokens.spell(starts, np.full(len(starts), length))
        )
        groups = pa.table(candidates).group_by(["lang", "phrase"], use_threads=False)
        sums = groups.aggregate([("frequency", "sum")])
        phrases = pc.binary_slice(sums["phrase"], 0, -1)
        columns = {"lang": sums["lang"], "phrase": phrases, "n": sums["frequency_sum"]}
        yield from pa.table(columns).to_batches()


def _broadcast_phrase_bitmap(phrases: DataFrame, length: int) -> Broadcast:
    """Hash materialized phrases into a bitmap of at most `MAX_BITMAP_BITS` bits and broadcast it."""

    @arrow_udf("long")
    def hash_phrases(padded_phrases: pa.Array) -> pa.Array:
        tokens = _Tokens(padded_phrases)
        return pa.array(tokens.hashes(length)[tokens.row_starts[:-1]])

    bitmap = np.zeros(
        min(phrases.count() * _BITS_PER_PHRASE, MAX_BITMAP_BITS) // 64 or 1, np.int64
    )
    bit_index = hash_phrases(concat("phrase", lit(" ")).cast("binary")) % (
        64 * len(bitmap)
    )
    sparse_bitmap = (
        phrases.select(bit_index.cast("int").alias("bit"))
        .groupBy(expr("shiftright(bit, 6) AS word"))
        .agg(expr("bit_or(shiftleft(1L, bit % 64)) AS bits"))
        .toArrow()
    )
    bitmap[sparse_bitmap["word"].to_numpy()] = sparse_bitmap["bits"].to_numpy()
    return phrases.sparkSession.sparkContext.broadcast(bitmap)


@stored
def frequent_phrases(
    docs: DataFrame,
    min_count: int,
    max_words: int,
    words_per_chunk: int = WORDS_PER_CHUNK,
) -> DataFrame:
    """Return, per ``lang``, each ``phrase`` that occurs at least ``min_count`` times.

    ``frequency`` counts its occurrences, including overlapping ones, and ``n_words`` is its length,
    at most ``max_words``. The empty phrase holds the language's total word count. A null language
    becomes ``und``, a null text is treated as empty, and duplicate rows are all counted. The result
    does not depend on ``words_per_chunk``.
    Each text is parsed whole, which takes about 25 times its size in memory.
    """
    if min_count < 1 or max_words < 2:
        raise ValueError("min_count must be at least 1, and max_words at least 2.")
    overlap = max_words - 1
    dictionary = chunk_dictionary(docs, overlap, words_per_chunk)

    def count_phrases(length: int, shorter: Broadcast | None) -> DataFrame:
        count_in_batches = partial(_weighted_phrases, length, overlap, shorter)
        return (
            dictionary.mapInArrow(
                count_in_batches, "lang string, phrase binary, n long"
            )
            .groupBy("lang", col("phrase").cast("string").alias("phrase"))
            .agg(lit(length).alias("n_words"), F.sum("n").alias("frequency"))
        )

    is_frequent = col("frequency") >= min_count
    word_counts = materialize(count_phrases(1, None))
    totals = word_counts.groupBy("lang").agg(lit(""), lit(0), F.sum("frequency"))
    frequent_by_length = [word_counts.filter(is_frequent)]
    for length in range(2, max_words + 1):
        bitmap = _broadcast_phrase_bitmap(frequent_by_length[-1], length - 1)
        frequent_by_length.append(
            materialize(count_phrases(length, bitmap).filter(is_frequent))
        )
        bitmap.destroy()
    return reduce(DataFrame.union, [*frequent_by_length, totals])
