"""Build the suffix array for one bucket of text using two-stage sorting (Itoh and Tanaka, 1999)."""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from gradecast.llm.common.arrays import counts_to_offsets, concat_ranges


def _s_type_mask(data: np.ndarray) -> np.ndarray:
    """Flag S-type suffixes (those that sort before their successor), up to the last byte change."""
    changes = np.flatnonzero(data[:-1] != data[1:])
    return np.repeat(data[changes] < data[changes + 1], np.diff(changes, prepend=-1))


def _induced_sort(
    data: np.ndarray, s_suffixes: np.ndarray, l_suffixes: np.ndarray
) -> np.ndarray:
    """Build the suffix array by inducing the order of ``l_suffixes`` from sorted ``s_suffixes``.

    Suffixes are bucketed by first byte, with L-type before S-type. Each L-type suffix sorts after
    its successor, and those in the same bucket are ordered by their successors. Scanning the
    buckets therefore visits successors in the order their predecessors must be inserted.
    """
    s_counts, l_counts = (
        np.bincount(data[suffixes], minlength=256)
        for suffixes in (s_suffixes, l_suffixes)
    )
    bounds = counts_to_offsets(s_counts + l_counts)
    suffix_array = np.empty(bounds[-1], np.int64)
    suffix_array[
        np.repeat(bounds[1:] - s_counts, s_counts) + concat_ranges(s_counts)
    ] = s_suffixes
    has_predecessor = np.zeros(len(data), bool)
    has_predecessor[l_suffixes + 1] = True

    bucket_heads = bounds[:-1].copy()
    for byte in np.flatnonzero(np.diff(bounds)):
        cursor, end = bounds[byte], bounds[byte + 1]
        while cursor < end:
            scan_end = bucket_heads[byte] if bucket_heads[byte] > cursor else end
            successors = suffix_array[cursor:scan_end]
            cursor = scan_end
            induced = successors[has_predecessor[successors]] - 1
            induced = induced[np.argsort(data[induced], kind="stable")]
            counts = np.bincount(data[induced], minlength=256)
            bucket_heads += counts
            suffix_array[
                (bucket_heads - counts.cumsum())[data[induced]]
                + np.arange(len(induced))
            ] = induced
    return suffix_array


def sort_suffixes(data: np.ndarray, starts: np.ndarray, depth: int) -> np.ndarray:
    """Sort the suffixes at ``starts`` by their first ``depth`` bytes.

    ``starts`` must be ascending, and each suffix must be at least ``depth`` bytes long. Only S-type
    suffixes, about half of the total, are compared directly. The L-type order is induced from them.
    """
    # Padding ensures every chain of L-type suffixes ends in an S-type suffix of full depth.
    data = np.concatenate([data, np.zeros(1, np.uint8), np.full(depth, 255, np.uint8)])
    is_s_type = _s_type_mask(data)
    is_requested = np.zeros(len(data), bool)
    is_requested[starts] = True

    # An L-type suffix is induced from its successor, so include successors even if not requested.
    chains = [starts]
    while len(frontier := chains[-1]):
        chains.append(frontier[~is_s_type[frontier] & ~is_requested[frontier + 1]] + 1)
    suffixes = np.concatenate(chains)

    s_suffixes = suffixes[is_s_type[suffixes]]
    l_suffixes = suffixes[~is_s_type[suffixes]]
    prefixes = np.ascontiguousarray(sliding_window_view(data, depth)[s_suffixes]).view(
        f"V{depth}"
    )
    suffix_array = _induced_sort(
        data, s_suffixes[np.argsort(prefixes.ravel(), kind="stable")], l_suffixes
    )
    return suffix_array[is_requested[suffix_array]]


def adjacent_common_prefixes(
    data: np.ndarray, suffix_array: np.ndarray, depth: int
) -> np.ndarray:
    """Return the longest common prefix (LCP) lengths of adjacent suffixes, up to ``depth`` bytes."""
    prefixes = sliding_window_view(data, depth)[suffix_array]
    mismatches = prefixes[:-1] != prefixes[1:]
    first_mismatch = mismatches.argmax(axis=1)
    return np.where(
        mismatches[np.arange(len(first_mismatch)), first_mismatch],
        first_mismatch,
        depth,
    )
