"""NumPy and Arrow helpers for code that runs on executors."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert group sizes to start offsets, followed by the end offset of the last group."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(count)`` for each count."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], counts)


def flat_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy byte view and row offsets for a string or binary column with no nulls."""
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_batches_by_size(
    batches: Iterator[pa.RecordBatch], column: str, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches so each holds at most ``max_bytes`` in ``column``, excluding its last row."""
    for batch in batches:
        chunk_ids = flat_bytes(batch[column])[1][:-1] // max_bytes
        for start, end in pairwise(
            [*np.flatnonzero(np.diff(chunk_ids, prepend=-1)), len(batch)]
        ):
            yield batch.slice(start, end - start)


def _rolling_reduce(values: np.ndarray, width: int, combine: Callable) -> np.ndarray:
    """Reduce every sliding window in O(log width) passes by doubling the width on each pass."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:], current_width)
        current_width += step
    return values


def rolling_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Compute a 64-bit polynomial hash of each sliding window of ``width`` values."""

    def combine_hashes(left: np.ndarray, right: np.ndarray, length: int) -> np.ndarray:
        combined = left * np.uint64(pow(_HASH_MULTIPLIER, length, 2**64))
        combined += right
        return combined

    return _rolling_reduce(values * np.uint64(_HASH_MULTIPLIER), width, combine_hashes)


def rolling_min(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of each sliding window of ``width`` values."""
    return _rolling_reduce(
        values, width, lambda left, right, _: np.minimum(left, right)
    )
