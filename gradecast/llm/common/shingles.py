"""Compute word shingles and MinHash bands on executors.

Texts are split on ASCII whitespace, and only A to Z are lowercased. A text with fewer words than
the shingle width yields one shingle of all its words; a text with no words yields none.
"""

from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import xxhash

from gradecast.llm.common.arrays import counts_to_offsets, concat_ranges, rolling_hashes

_SEED = 20_240_229


def shingle_set(text: bytes, width: int) -> set[tuple[bytes, ...]]:
    words = text.lower().split()
    if 0 < len(words) < width:
        return {tuple(words)}
    return set(zip(*(words[shift:] for shift in range(width))))


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of every word and the offset of each text's first word."""
    words = [text.lower().split() for text in texts.cast(pa.large_binary()).to_pylist()]
    offsets = counts_to_offsets(np.fromiter(map(len, words), np.int64, len(words)))
    hashes = map(xxhash.xxh3_64_intdigest, chain.from_iterable(words))
    return np.fromiter(hashes, np.uint64, offsets[-1]), offsets


def shingle_hashes(
    words: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes in one flat array, and the count per text."""
    n_words = np.diff(offsets)
    # Zero-pad each text to complete short shingles and keep shingles from spanning adjacent texts.
    starts = counts_to_offsets(n_words + width)
    padded = np.zeros(starts[-1], np.uint64)
    padded[np.repeat(starts[:-1], n_words) + concat_ranges(n_words)] = words
    counts = np.maximum(n_words - width + 1, n_words > 0)
    hashes = rolling_hashes(padded, width)[
        np.repeat(starts[:-1], counts) + concat_ranges(counts)
    ]

    bounds = counts_to_offsets(counts)
    for start, end in pairwise(bounds.tolist()):
        hashes[start:end].sort()
    is_first = np.ones(len(hashes) + 1, bool)
    is_first[1:-1] = hashes[1:] != hashes[:-1]
    is_first[bounds] = True
    return hashes[is_first[:-1]], np.diff(counts_to_offsets(is_first)[bounds])


def minhash_bands(
    shingles: np.ndarray, counts: np.ndarray, n_bands: int, n_rows: int
) -> pa.Array:
    """Return a 64-bit key per band of ``n_rows`` MinHashes for each text (empty if no shingles)."""
    rng = np.random.RandomState(_SEED)
    multipliers = rng.randint(
        2**32, size=(n_bands, n_rows), dtype=np.uint32
    ) | np.uint32(1)
    weights = rng.randint(2**64, size=(n_bands, n_rows), dtype=np.uint64) | np.uint64(1)

    starts = counts_to_offsets(counts)[:-1][counts > 0]
    high_bits = (shingles >> np.uint64(32)).astype(np.uint32)
    permuted = np.empty_like(high_bits)
    band_keys = np.zeros((n_bands, len(starts)), np.uint64)
    for band, row in np.ndindex(n_bands, n_rows):
        np.multiply(high_bits, multipliers[band, row], out=permuted)
        band_keys[band] += np.minimum.reduceat(permuted, starts) * weights[band, row]
    offsets = counts_to_offsets(n_bands * (counts > 0)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, band_keys.T.ravel().view(np.int64))
