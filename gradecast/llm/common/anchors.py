"""Anchors: keys for grouping identical windows in a corpus without emitting a row per window.

A window's anchor is its minimizer (Roberts et al., 2004): the smallest hash among its fixed-length
n-grams. Identical windows share an anchor. Adjacent windows usually do too, so one row can
represent a run of dozens of windows.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_list,
    expr,
    first,
    isnull,
    lit,
    size,
    struct,
    when,
)

from gradecast.llm.common import spans
from gradecast.llm.common.arrays import (
    split_batches_by_size,
    concat_ranges,
    rolling_hashes,
    rolling_min,
)
from gradecast.llm.common.tables import stored

MAX_RUN = 256
_BLOCK = 32_768
_BATCH_BYTES = 4 * 1024 * 1024


class AnchorRuns(NamedTuple):
    """Runs of windows sharing an anchor, starting at offsets ``start`` to ``end - 1`` in ``row``.

    ``periodic`` is true if a run may contain two identical windows.
    """

    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    anchor: np.ndarray
    periodic: np.ndarray


def _find_block_runs(
    items: np.ndarray, offsets: np.ndarray, window: int, gram: int
) -> AnchorRuns:
    """Find the anchor runs in one block of items. Row offsets are relative to the block start."""
    hashes = rolling_hashes(items, gram)
    anchors = rolling_min(hashes, window - gram + 1)
    n_windows = len(anchors)

    is_boundary = np.ones(n_windows + 1, bool)
    is_boundary[1:n_windows] = anchors[1:] != anchors[:-1]
    row_boundaries = np.concatenate([offsets, offsets - window + 1])
    is_boundary[
        row_boundaries[(row_boundaries >= 0) & (row_boundaries < n_windows)]
    ] = True
    boundaries = np.flatnonzero(is_boundary)
    n_chunks = -(-np.diff(boundaries) // MAX_RUN)
    is_boundary[
        np.repeat(boundaries[:-1], n_chunks) + MAX_RUN * concat_ranges(n_chunks)
    ] = True
    boundaries = np.flatnonzero(is_boundary)
    start, end = boundaries[:-1], boundaries[1:]

    # A window can only repeat within a run if the anchor slides out and an equal hash replaces it.
    repeat_positions = np.flatnonzero(
        (hashes[:n_windows] == anchors) & ~is_boundary[1:]
    )
    periodic = np.diff(np.searchsorted(repeat_positions, boundaries)) > 0

    row = np.searchsorted(offsets, start, "right") - 1
    is_within_row = start + window <= offsets[row + 1]
    local_start, local_end = (
        (bound - offsets[row]).astype(np.int32) for bound in (start, end)
    )
    runs = AnchorRuns(
        row, local_start, local_end, anchors[start].view(np.int64), periodic
    )
    return AnchorRuns(*(field[is_within_row] for field in runs))


def find_anchor_runs(
    items: np.ndarray, offsets: np.ndarray, window: int, gram: int
) -> AnchorRuns:
    """Group each row's windows into runs, anchored by n-grams of ``gram`` items."""
    block_runs = [
        _find_block_runs(
            items[start : start + _BLOCK + window - 1], offsets - start, window, gram
        )
        for start in range(0, max(len(items) - window + 1, 1), _BLOCK)
    ]
    return AnchorRuns(*map(np.concatenate, zip(*block_runs)))


@stored
def suspect_windows(
    texts: DataFrame,
    to_items: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]],
    window: int,
    gram: int,
) -> DataFrame:
    """Find candidate duplicate windows per ``doc``, as spans of start offsets in ``starts``.

    ``to_items`` converts texts to integer items (e.g. bytes) and the offset of each text.

    A window whose anchor occurs only once is guaranteed to be unique; all others are candidates.
    A unique anchor has a single location, which one aggregation can return. Only anchors are
    shuffled, and no join back to the many occurrences of a frequent anchor is needed.
    """

    def generate_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        column_names = ["doc", *AnchorRuns._fields[1:]]
        for batch in split_batches_by_size(batches, "text", _BATCH_BYTES):
            items, offsets = to_items(batch["text"])
            row, *fields = find_anchor_runs(items, offsets, window, gram)
            yield pa.record_batch([batch["doc"].take(row), *fields], column_names)
            # Emit an empty sentinel run with a null anchor to mark the end of each text's windows.
            end = np.maximum(np.diff(offsets) - window + 1, 0).astype(np.int32)
            null_arrays = [
                pa.nulls(len(batch), dtype) for dtype in (pa.int64(), pa.bool_())
            ]
            yield pa.record_batch([batch["doc"], end, end, *null_arrays], column_names)

    doc_type = texts.schema["doc"].dataType
    schema = f"doc {doc_type.simpleString()}, start int, end int, anchor long, periodic boolean"
    runs = (
        texts.select("doc", "text")
        .mapInArrow(generate_runs, schema)
        .select("*", "doc.*")
    )
    location_aggs = [
        first(name).alias(name) for name in (*doc_type.names, "start", "end")
    ]
    unique_runs = (
        runs.groupBy("anchor", when(isnull("anchor"), col("doc")))
        .agg(expr("count(*) = 1 AND NOT any(periodic) AS is_unique"), *location_aggs)
        .filter("is_unique OR anchor IS NULL")
    )
    unique_spans = arrays_zip(
        *[collect_list(bound).alias(bound) for bound in ("start", "end")]
    )
    starts = spans.let(
        spans.merge(unique_spans), lambda merged: spans.complement_spans(merged, lit(0))
    )
    candidates = (
        unique_runs.groupBy(doc_type.names)
        .agg(starts.alias("starts"))
        .filter(size("starts") > 0)
    )
    return candidates.select(struct(doc_type.names).alias("doc"), "starts")
