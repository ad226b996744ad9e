"""Pack documents into training sequences by best-fit decreasing, with source and cluster limits."""

from collections import defaultdict
from dataclasses import dataclass, field
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from gradecast.llm.common.arrays import concat_ranges
from gradecast.llm.common.tables import count_by_key, stored
from gradecast.runtime import materialize

SEQUENCE_TOKENS = 2048
MAX_PER_SOURCE = 2
SHARD_DOCUMENTS = 4096

# Default limit: `MAX_PER_SOURCE` chunks, plus more until a source has twice its usual token share.
BY_SHARE = "by_share"
_SHARE_FACTOR = 2

SourceLimit = int | Literal["by_share"] | None

_METADATA_COLUMNS = ["doc_id", "n_tokens", "source", "cluster"]


@dataclass(slots=True)
class _Bin:
    """A partially packed sequence, with bitmaps of the sources and clusters it must reject."""

    number: int
    full_sources: int = 0
    clusters: int = 0
    chunks_and_tokens: dict[int, tuple[int, int]] = field(default_factory=dict)


class _OpenBins:
    """Bins bucketed by free space, with a bitmap of the non-empty buckets."""

    def __init__(self):
        self._by_room: dict[int, list[_Bin]] = defaultdict(list)
        self._rooms = 0

    def put(self, open_bin: _Bin, free_space: int) -> None:
        self._by_room[free_space].append(open_bin)
        self._rooms |= 1 << free_space

    def take_tightest(
        self, size: int, source_bit: int, cluster_bit: int
    ) -> tuple[_Bin, int] | None:
        """Pop the best-fitting conflict-free bin, if any, and return it with its free space."""
        bucket_mask = self._rooms >> size << size
        while bucket_mask:
            free_space = (bucket_mask & -bucket_mask).bit_length() - 1
            bins = self._by_room[free_space]
            for index, open_bin in enumerate(bins):
                if not (
                    open_bin.full_sources & source_bit
                    or open_bin.clusters & cluster_bit
                ):
                    if len(bins) == 1:
                        self._rooms ^= 1 << free_space
                    return bins.pop(index), free_space
            bucket_mask &= bucket_mask - 1
        return None


def _dictionary_encode(values: pa.ChunkedArray) -> np.ndarray:
    return values.combine_chunks().dictionary_encode().indices.fill_null(-1).to_numpy()


def _source_token_budgets(
    sizes: np.ndarray, sources: pa.ChunkedArray, capacity: int
) -> np.ndarray:
    """Return the per-sequence token budget of each chunk's source, proportional to its token share.

    Full chunks are excluded because each fills a sequence on its own.
    """
    codes = _dictionary_encode(sources) + 1
    partial_sizes = sizes % capacity
    return (
        _SHARE_FACTOR
        * capacity
        * np.bincount(codes, partial_sizes)[codes]
        / max(partial_sizes.sum(), 1)
    )


def _conflict_bits(values: pa.ChunkedArray, limit: int) -> list[int]:
    """Map each distinct value to its own bit, or to 0 if null or too rare to exceed the limit."""
    codes = _dictionary_encode(values)
    frequent_codes = np.flatnonzero(np.bincount(codes[codes >= 0]) > limit)
    bit_by_code = {
        code: 1 << position for position, code in enumerate(frequent_codes.tolist())
    }
    return [bit_by_code.get(code, 0) for code in codes.tolist()]


def _best_fit_decreasing(
    sizes: np.ndarray, chunks: pa.Table, capacity: int, limit: SourceLimit
) -> tuple[np.ndarray, np.ndarray]:
    """Assign chunks to bins, largest first, and return each chunk's bin id and offset."""
    tie_breakers = np.arange(len(sizes))
    if limit == BY_SHARE:
        max_chunks = MAX_PER_SOURCE
        token_budgets = _source_token_budgets(sizes, chunks["source"], capacity)
        # Randomize ties, or the source with the highest ids has no others left to share bins with.
        tie_breakers = np.random.RandomState(0).permutation(tie_breakers)
    else:
        max_chunks = limit or len(sizes)
        token_budgets = np.zeros(len(sizes))
    source_bits = _conflict_bits(chunks["source"], max_chunks)
    cluster_bits = _conflict_bits(chunks["cluster"], 1)
    bin_ids = np.empty(len(sizes), np.int64)
    offsets = np.empty(len(sizes), np.int64)
    open_bins, n_bins = _OpenBins(), 0
    for chunk in np.lexsort([tie_breakers, -sizes]).tolist():
        size = int(sizes[chunk])
        source_bit = source_bits[chunk]
        cluster_bit = cluster_bits[chunk]
        best_bin, free_space = open_bins.take_tightest(
            size, source_bit, cluster_bit
        ) or (_Bin(n_bins), capacity)
        n_bins = max(n_bins, best_bin.number + 1)
        bin_ids[chunk], offsets[chunk] = best_bin.number, capacity - free_space

        best_bin.clusters |= cluster_bit
        n_chunks, n_tokens = best_bin.chunks_and_tokens.get(source_bit, (0, 0))
        best_bin.chunks_and_tokens[source_bit] = n_chunks + 1, n_tokens + size
        if n_chunks + 1 >= max_chunks and n_tokens + size >= token_budgets[chunk]:
            best_bin.full_sources |= source_bit
        open_bins.put(best_bin, free_space - size)
    return bin_ids, offsets


@stored
def pack_sequences(
    docs: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    max_per_source: SourceLimit = BY_SHARE,
    shard_documents: int = SHARD_DOCUMENTS,
) -> DataFrame:
    """Pack rows with ``doc_id``, ``n_tokens``, ``source`` and ``cluster`` into sequences.

    Every token is placed exactly once. Only documents longer than ``capacity`` are split, into full
    chunks and a remainder. A sequence never has two chunks from the same duplicate cluster. Null
    sources and clusters never conflict. A null or negative token count is treated as 0 and yields
    one empty chunk. Duplicate rows are each packed.

    By default a sequence stops accepting a source once it holds two of its chunks and twice its
    share of all tokens. This mixes sources as far as the corpus allows, without penalising a
    single-source corpus. An integer ``max_per_source`` sets a hard limit on the chunks instead, and
    None disables the limit.

    Documents are hash-partitioned into shards of about ``shard_documents``, which are packed
    independently. Even the largest source or cluster is therefore spread across shards, and the
    result does not depend on how the input is partitioned.
    Ties are broken by a seeded random permutation by default, and otherwise by the smaller id.

    Returns a row per chunk: ``doc_id``, ``source``, ``cluster``, its ``token_start`` in the
    document, its ``n_tokens``, and its ``offset`` in the sequence ``sequence_id``.
    """
    hard_limits = [] if max_per_source in (None, BY_SHARE) else [max_per_source]
    if min(capacity, shard_documents, *hard_limits) < 1:
        raise ValueError(
            "The capacity, the limit per source and the shard size must be positive."
        )

    def pack_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([(name, "ascending") for name in _METADATA_COLUMNS])
        row_indices = np.repeat(np.arange(len(shard)), shard["n_rows"].to_numpy())
        n_chunks = np.maximum(
            -(-shard["n_tokens"].to_numpy()[row_indices] // capacity), 1
        )
        chunks = shard.take(np.repeat(row_indices, n_chunks))
        starts = concat_ranges(n_chunks) * capacity
        sizes = np.minimum(chunks["n_tokens"].to_numpy() - starts, capacity)
        bin_ids, offsets = _best_fit_decreasing(sizes, chunks, capacity, max_per_source)
        return pa.table(
            {
                **{name: chunks[name] for name in ("doc_id", "source", "cluster")},
                "token_start": starts,
                "n_tokens": sizes,
                "sequence_id": (chunks["shard"].to_numpy() << 32) + bin_ids,
                "offset": offsets,
            }
        )

    n_tokens = greatest("n_tokens", lit(0)).cast("long")
    doc_counts = materialize(
        count_by_key(docs.withColumn("n_tokens", n_tokens), _METADATA_COLUMNS)
    )
    n_shards = 1 + (doc_counts.agg(F.sum("n_rows")).first()[0] or 0) // shard_documents

    # Identical rows would all hash to the same shard, so distribute them round-robin.
    shard_offset = explode(sequence(lit(0), least("n_rows", lit(n_shards)) - 1))
    base_shard = pmod(xxhash64(*_METADATA_COLUMNS), lit(n_shards))
    sharded = doc_counts.withColumn("turn", shard_offset).select(
        *_METADATA_COLUMNS,
        ((base_shard + col("turn")) % n_shards).alias("shard"),
        expr(f"(n_rows - turn - 1) DIV {n_shards} + 1").alias("n_rows"),
    )
    passthrough_ddl = doc_counts.select("doc_id", "source", "cluster").schema.toDDL()
    schema = f"{passthrough_ddl}, token_start long, n_tokens long, sequence_id long, offset long"
    return sharded.groupBy("shard").applyInArrow(pack_shard, schema)
