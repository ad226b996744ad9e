"""Exact substring deduplication: remove long repeated byte sequences using suffix arrays.

A single suffix array for a large corpus would not fit in memory. However, two suffixes can match
only if their first byte windows are equal, in which case those windows share an anchor. Suffixes
are therefore partitioned by anchor into buckets of bounded size, each with its own suffix array.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    element_at,
    inline,
    length,
    lit,
    pmod,
    size,
    struct,
    substring,
    transform,
    xxhash64,
)

from gradecast.llm.common import spans
from gradecast.llm.common.anchors import find_anchor_runs, suspect_windows
from gradecast.llm.common.arrays import (
    split_batches_by_size,
    flat_bytes,
    counts_to_offsets,
    concat_ranges,
)
from gradecast.llm.common.documents import Corpus
from gradecast.llm.common.tables import count_by_key, skew_aware_join, stored
from gradecast.llm.suffix_sort import adjacent_common_prefixes, sort_suffixes
from gradecast.runtime import materialize

MIN_BYTES = 200
BUCKET_BYTES = 128 * 1024
_BATCH_BYTES = 256 * 1024


def _anchor_lengths(window_size: int) -> list[int]:
    """Return the anchor lengths to try, shortest first.

    Short anchors give long runs. Longer ones separate windows that share only a frequent substring.
    """
    return sorted({max(window_size // 3, 1), max(window_size * 7 // 8, 1), window_size})


def _split_segments(
    chunks: DataFrame, window_size: int, anchor_length: int
) -> DataFrame:
    """Split text chunks into segments whose ``content`` covers a run of windows sharing an anchor.

    Identical segments are shuffled as one row with a ``copies`` count. ``doc`` and ``start``
    identify a segment's location only if it has a single copy.
    """

    def segment_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches, "content", _BATCH_BYTES):
            data, offsets = flat_bytes(batch["content"])
            runs, text = (
                find_anchor_runs(data, offsets, window_size, anchor_length),
                data.tobytes(),
            )
            starts, ends = (
                offsets[runs.row] + runs.start,
                offsets[runs.row] + runs.end + window_size - 1,
            )
            contents = [
                text[start:end] for start, end in zip(starts.tolist(), ends.tolist())
            ]
            yield pa.record_batch(
                {
                    "doc": batch["doc"].take(runs.row),
                    "start": batch["start"].to_numpy()[runs.row] + runs.start,
                    "copies": batch["copies"].take(runs.row),
                    "content": pa.array(contents, batch["content"].type),
                    "anchor": runs.anchor,
                }
            )

    chunks = chunks.select("doc", "start", "copies", "content")
    segments = chunks.mapInArrow(
        segment_batches, f"{chunks.schema.toDDL()}, anchor long"
    )
    deduplicated = segments.groupBy("anchor", "content").agg(
        F.sum("copies").alias("copies"), F.min(struct("doc", "start")).alias("place")
    )
    return materialize(deduplicated.select("anchor", "content", "copies", "place.*"))


def _bucket_segments(chunks: DataFrame, window_size: int) -> DataFrame:
    """Assign each segment a ``bucket`` of bounded size, co-locating identical windows.

    Skewed anchors with too many distinct segments, such as at the boundary of a very common
    passage, are replaced with longer ones. The longest anchor is the full window, which few
    distinct segments can share.
    """
    *shorter_lengths, max_length = _anchor_lengths(window_size)
    n_bytes = F.sum(length("content")).alias("n_bytes")
    segments_by_level = []
    for anchor_length in shorter_lengths:
        segments = _split_segments(chunks, window_size, anchor_length)
        sizes = count_by_key(segments, ["anchor"], n_bytes)
        skewed_anchors = materialize(sizes.filter(col("n_bytes") > BUCKET_BYTES))
        if skewed_anchors.isEmpty():
            segments_by_level.append(segments)
            break
        segments_by_level.append(
            skew_aware_join(segments, skewed_anchors, ["anchor"], "left_anti")
        )
        chunks = skew_aware_join(segments, skewed_anchors, ["anchor"], "left_semi")
    else:
        segments_by_level.append(_split_segments(chunks, window_size, max_length))

    segments = reduce(DataFrame.unionByName, segments_by_level)
    n_buckets = 1 + segments.count() * 2 * window_size // BUCKET_BYTES
    return segments.withColumn("bucket", pmod(xxhash64("anchor"), lit(n_buckets)))


def _find_unique_windows(segments: DataFrame, window_size: int) -> DataFrame:
    """Return ``doc``, ``start`` and ``end`` for each run of windows that occur exactly once."""

    def search_bucket(bucket: pa.Table) -> pa.Table:
        # Two copies of a segment are enough to detect all of its duplicate windows.
        rows = np.repeat(
            np.arange(len(bucket)), np.minimum(bucket["copies"].to_numpy(), 2)
        )
        data, offsets = flat_bytes(bucket["content"].take(rows).combine_chunks())
        counts = np.diff(offsets) - window_size + 1
        window_offsets = concat_ranges(counts)
        starts = np.repeat(offsets[:-1], counts) + window_offsets

        suffix_array = sort_suffixes(data, starts, window_size)
        matches = np.flatnonzero(
            adjacent_common_prefixes(data, suffix_array, window_size) == window_size
        )
        is_unique = np.ones(len(data), bool)
        is_unique[suffix_array[matches]] = is_unique[suffix_array[matches + 1]] = False

        is_unique = is_unique[starts]
        bounds = np.union1d(
            np.flatnonzero(np.diff(is_unique)) + 1, counts_to_offsets(counts)
        )
        run_starts, run_lengths = (
            values[is_unique[bounds[:-1]]] for values in (bounds[:-1], np.diff(bounds))
        )
        run_rows = np.repeat(rows, counts)[run_starts]
        start = bucket["start"].to_numpy()[run_rows] + window_offsets[
            run_starts
        ].astype(np.int32)
        end = start + run_lengths.astype(np.int32)
        return pa.table(
            {"doc": bucket["doc"].take(run_rows), "start": start, "end": end}
        )

    schema = f"{segments.select('doc').schema.toDDL()}, start int, end int"
    return segments.drop("anchor").groupBy("bucket").applyInArrow(search_bucket, schema)


@stored
def _find_repeated_spans(corpus: Corpus, min_bytes: int) -> DataFrame:
    """Return the UTF-8 byte ``spans`` covered by duplicate substrings in each affected ``doc``.

    The suffix arrays report unique windows, since each has exactly one location. All remaining
    candidates are duplicates, so results need not be joined back to every copy of a segment.
    """
    if min_bytes < 1:
        raise ValueError(f"A repeated string needs at least one byte: {min_bytes}.")
    utf8 = col("text").cast("binary").alias("text")
    texts = corpus.texts.select("doc", utf8)
    candidates = suspect_windows(
        texts, flat_bytes, min_bytes, _anchor_lengths(min_bytes)[0]
    )

    start, end = col("start"), col("end")
    chunks = (
        corpus.texts_with((candidates, "inner"))
        .select("doc", utf8, "starts")
        .select("doc", "text", inline("starts"))
        .withColumn(
            "content", substring("text", start + 1, end - start + min_bytes - 1)
        )
        .withColumn("copies", lit(1).cast("long"))
    )
    unique = _find_unique_windows(_bucket_segments(chunks, min_bytes), min_bytes)
    unique = unique.groupBy("doc").agg(
        collect_list(struct("start", "end")).alias("unique")
    )

    last_end = element_at("starts", -1)["end"]
    excluded = concat(
        spans.complement_spans(col("starts"), last_end),
        spans.coalesce_spans(col("unique")),
    )
    repeated = spans.let(
        spans.merge(excluded), lambda merged: spans.complement_spans(merged, last_end)
    )
    byte_spans = transform(
        repeated, lambda run: spans.span(run["start"], run["end"] + min_bytes - 1)
    )
    findings = candidates.join(unique, "doc", "left").select(
        "doc", spans.merge(byte_spans).alias("spans")
    )
    return findings.filter(size("spans") > 0)


def remove_repeated_bytes(docs: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """Remove all bytes covered by a duplicate substring of at least ``min_bytes`` bytes.

    All occurrences are removed, including the first. Duplicates may be in the same text, even
    overlapping, or in a duplicate row. Matches are computed on the input and never cross document
    boundaries.

    Adds ``removed_spans`` with the maximal removed ranges and ``kept_bytes`` with the remainder.
    ``kept_bytes`` is binary, since a span may split a multibyte character, and is empty for null
    text. Each text needs several times its size in memory, but its suffixes are sorted in short
    segments.
    """

    def build_output_columns(findings: Column) -> dict[str, Column]:
        removed = spans.coalesce_spans(findings["spans"])

        def remove_spans(data: Column) -> Column:
            def slice_bytes(gap: Column) -> Column:
                return substring(
                    data, gap["start"] + 1, gap["end"] - gap["start"]
                ).cast("string")

            # `array_join` only accepts strings. The casts preserve the bytes, even if invalid UTF-8.
            parts = transform(
                spans.complement_spans(removed, length(data)), slice_bytes
            )
            return array_join(parts, "").cast("binary")

        data = coalesce("text", lit("")).cast("binary")
        return {"removed_spans": removed, "kept_bytes": spans.let(data, remove_spans)}

    corpus = Corpus(docs)
    return corpus.with_findings(
        _find_repeated_spans(corpus, min_bytes), build_output_columns
    )
