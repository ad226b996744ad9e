"""Cluster similar texts from MinHash LSH buckets without an all-pairs comparison per bucket.

Two texts match if the Jaccard similarity of their shingle sets meets a threshold. Every match is
verified on the full sets, and clusters are the connected components of the match graph. Buckets can
be heavily skewed, either by near-duplicates or by unrelated texts that share a passage, so the
search has three stages:

1. Compare each text with one member of each of its buckets, the pivot, up to a few pivots per text.
   If all members of a bucket match its pivot, no other pair in it can change the clusters.
2. Re-bucket the texts of unresolved buckets by their rarest shingles. This loses no matches (prefix
   filtering; Xiao et al., 2008) and separates texts that only share a passage. Members of these
   buckets are also compared with their pivots.
3. Compare the remaining pairs in each such bucket that are still in different clusters and pass the
   size and positional filters. This runs in rounds: each text outside its bucket's largest cluster
   is compared with a few candidates, clusters are merged, and texts still outside are compared with
   many more. A well-connected cluster therefore needs only a few comparisons per text. Only a text
   that matches none of its candidates has to be compared with all of them.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    bool_or,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    exists,
    explode,
    expr,
    floor,
    greatest,
    least,
    length,
    lit,
    max_by,
    monotonically_increasing_id,
    posexplode,
    row_number,
    shiftrightunsigned,
    struct,
    try_divide,
    xxhash64,
)

from gradecast.llm.common import tables
from gradecast.llm.common.arrays import split_batches_by_size
from gradecast.llm.common.components import connected_components, update_components
from gradecast.llm.common.documents import hash128
from gradecast.llm.common.shingles import (
    minhash_bands,
    shingle_hashes,
    shingle_set,
    word_hashes,
)
from gradecast.llm.common.tables import (
    count_by_key,
    skew_aware_join,
    filter_duplicate_keys,
)
from gradecast.runtime import (
    broadcast_if_small,
    is_broadcastable,
    materialize_lookup,
    materialize,
)
from gradecast.sources import folders

# Texts with more pivots than this are cheaper to resolve with the exact prefix-filter search.
_MAX_PIVOTS = 3
_BATCH_BYTES = 512 * 1024

# Texts are compared in tiles. Each tile holds the pairs between two blocks of about this size.
_BLOCK_BYTES = 512 * 1024
_COMPARED_BYTES_PER_TASK = 8 * 1024 * 1024
# Each round runs many Spark jobs, so the limit grows faster for the few texts left after round two.
_FIRST_PARTNERS, _GROWTH = 8, 64
# A bucket is always allowed this many pairs per member, which resolves most in the first round.
_PAIRS_PER_MEMBER = 4
_PAIRS_PER_TASK = 2_000_000

TextFetcher = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class SimilarityConfig:
    """Texts match if their ``width``-word shingle sets have Jaccard similarity >= ``threshold``."""

    threshold: float = 0.75
    width: int = 5

    def __post_init__(self):
        if not 0 < self.threshold <= 1 or self.width < 1:
            raise ValueError(
                f"Need a threshold in (0, 1] and a width of 1 or more: {self}."
            )

    @property
    def ratio(self) -> tuple[int, int]:
        """The threshold as (numerator, denominator), so rounding errors cannot affect a match."""
        return Fraction(self.threshold).limit_denominator(10_000).as_integer_ratio()


@dataclass(frozen=True)
class Banding:
    """LSH banding: texts share a bucket if all ``rows`` minhashes agree in any of the ``bands``."""

    bands: int
    rows: int

    def recall(self, similarity: float) -> float:
        """Return the probability that two texts with this similarity share a bucket."""
        return 1 - (1 - similarity**self.rows) ** self.bands

    def buckets(self, band_keys: DataFrame) -> DataFrame:
        """Convert per-band (``node``, ``key``) rows to (``node``, ``bucket``) rows."""
        return band_keys.withColumnRenamed("key", "bucket")


def _compute_sketches(df: DataFrame, banding: Banding, width: int) -> DataFrame:
    """Materialize each text's sizes, hash and band keys under a new, unique ``node`` id."""
    bands, rows = banding.bands, banding.rows

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches, "text", _BATCH_BYTES):
            words, offsets = word_hashes(batch["text"])
            shingles, counts = shingle_hashes(words, offsets, width)
            yield (
                batch.drop_columns("text")
                .append_column("n_words", pa.array(np.diff(offsets)))
                .append_column("n_shingles", pa.array(counts))
                .append_column("keys", minhash_bands(shingles, counts, bands, rows))
            )

    hashed = df.select("place", *hash128(col("text")), "text")
    passthrough_ddl = hashed.drop("text").schema.toDDL()
    schema = f"{passthrough_ddl}, n_words long, n_shingles long, keys array<long>"
    sketches = hashed.mapInArrow(sketch_batches, schema).withColumn(
        "node", monotonically_increasing_id()
    )
    return materialize(sketches)


class _TextStore:
    """Materialized ``text`` per candidate ``node``, for lookups that avoid reshuffling texts."""

    def __init__(self, texts: DataFrame):
        table = materialize(texts.withColumn("n_bytes", length("text")))
        size_stats = table.selectExpr(
            "zeroifnull(sum(n_bytes))", "zeroifnull(ceil(avg(n_bytes)))"
        )
        self.n_bytes, self.mean_bytes = size_stats.first()
        self._table = table.drop("n_bytes")

    @cached_property
    def _bucketed(self) -> DataFrame:
        folder = folders.new_scratch_folder(self._table.sparkSession)
        return tables.materialize_bucketed(self._table, "node", folder)

    def of(self, requests: DataFrame) -> DataFrame:
        """Join ``text`` onto materialized rows by ``node``. The join key may be heavily skewed."""
        if is_broadcastable(requests):
            return self._table.join(broadcast(requests), "node")
        hot_keys = count_by_key(requests, ["node"]).filter(
            col("n_rows") > tables.ROWS_PER_SALT
        )
        hot_texts = materialize(
            self._bucketed.join(hot_keys.hint("shuffle_hash"), "node")
        )
        cold_requests = skew_aware_join(
            requests, hot_texts, ["node"], "left_anti"
        ).hint("shuffle_hash")
        return self._bucketed.join(cold_requests, "node").unionByName(
            skew_aware_join(requests, hot_texts, ["node"])
        )


def _hash_range_partition(node: str, n_partitions: Column | int) -> Column:
    """Assign nodes to partitions by hash range, so nearby hashes tend to share a partition."""
    return floor(shiftrightunsigned(xxhash64(node), 32) / 2**32 * n_partitions)


def _compare(
    pairs: DataFrame, texts: _TextStore, likeness: SimilarityConfig
) -> DataFrame:
    """Add ``linked`` to materialized (``node``, ``pivot``) pairs using exact Jaccard similarity.

    Each text is shuffled and shingled once per tile, regardless of how many pairs it has there.
    """
    (numerator, denominator), width, columns = (
        likeness.ratio,
        likeness.width,
        pairs.columns,
    )

    def verify_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_tile, shingles = None, {}
        for batch in batches:
            match_flags = []
            rows = batch.select(["tile", "node", "pivot", "text"]).to_pydict()
            for tile, node, pivot, text in zip(*rows.values()):
                if tile != current_tile:
                    current_tile, shingles = tile, {}
                if pivot is None:
                    shingles[node] = shingle_set(text, width)
                    continue
                overlap = len(shingles[node] & shingles[pivot])
                total = len(shingles[node]) + len(shingles[pivot])
                match_flags.append(
                    denominator * overlap >= numerator * (total - overlap)
                )
            pair_batch = batch.select(columns).filter(batch["pivot"].is_valid())
            yield pair_batch.append_column("linked", pa.array(match_flags, pa.bool_()))

    n_blocks = 1 + texts.n_bytes // _BLOCK_BYTES
    # Similar texts compress too well for Spark to size these tasks by shuffle bytes.
    n_tasks = min(
        1 + pairs.count() * texts.mean_bytes // _COMPARED_BYTES_PER_TASK, n_blocks**2
    )
    tile = _hash_range_partition("node", n_blocks) * n_blocks + _hash_range_partition(
        "pivot", n_blocks
    )
    tiled_pairs = pairs.withColumn("tile", tile)
    tile_nodes = tiled_pairs.select(
        "tile", explode(array("node", "pivot")).alias("node")
    ).distinct()
    rows = (
        texts.of(materialize(tile_nodes))
        .unionByName(tiled_pairs, allowMissingColumns=True)
        .repartition(n_tasks, "tile")
        .sortWithinPartitions("tile", asc_nulls_first("pivot"))
    )
    return materialize(
        rows.mapInArrow(verify_pairs, f"{rows[columns].schema.toDDL()}, linked boolean")
    )


def _select_matched_edges(comparisons: DataFrame) -> DataFrame:
    return comparisons.filter("linked").select("node", "pivot")


def _prefix_filter_shingles(texts: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Return a row per prefix shingle: one that could be the rarest a text shares with a match.

    ``rarer`` counts the text's rarer shingles, which such a match would lack. This bounds their
    overlap, and ``reach`` is the largest shingle set size that can still match.
    """
    (numerator, denominator), width = likeness.ratio, likeness.width

    def explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches, "text", _BATCH_BYTES):
            shingles, counts = shingle_hashes(*word_hashes(batch["text"]), width)
            node = np.repeat(batch["node"].to_numpy(), counts)
            size = np.repeat(counts, counts)
            yield pa.record_batch(
                {"node": node, "size": size, "shingle": shingles.view(np.int64)}
            )

    shingles = texts.mapInArrow(explode_shingles, "node long, size long, shingle long")
    shared_shingles = filter_duplicate_keys(
        materialize(shingles), ["shingle"], count("*").alias("frequency")
    )
    frequency_window = Window.partitionBy("node").orderBy(desc("frequency"), "shingle")
    overlap, size = col("overlap"), col("size")
    return materialize(
        shared_shingles.withColumn(
            "overlap", row_number().over(frequency_window).cast("long")
        )
        .filter(denominator * overlap >= numerator * size)
        .withColumn("rarer", size - overlap)
        .withColumn(
            "reach", expr(f"overlap * {denominator + numerator} DIV {numerator}") - size
        )
        .drop("overlap")
    )


def _filter_candidate_pairs(rows: DataFrame, other: Column) -> DataFrame:
    """Pair each prefix row with its ``other`` struct, keeping distinct pairs that could match."""
    within_size_bounds = (col("size") <= other["reach"]) & (
        other["size"] <= col("reach")
    )
    endpoints = [col("node"), other["node"]]
    pairs = (
        rows.filter(within_size_bounds)
        .select(greatest(*endpoints), least(*endpoints))
        .toDF("node", "pivot")
    )
    return pairs.filter("node != pivot").distinct()


def _find_unresolved_shingles(prefixes: DataFrame, components: DataFrame) -> DataFrame:
    """Return the rows of prefix shingles that could still merge two clusters, with ``roles``.

    Pairs are generated by joining probe rows (``visits``) to build rows (``hosts``). Every relevant
    pair has a node outside the shingle's largest cluster, so only those nodes probe. The pair's
    smaller set also satisfies ``size <= reach`` (``is_plain``). So all outside nodes probe the
    ``is_plain`` nodes, and outside ``is_plain`` nodes also probe the remaining nodes of the largest
    cluster. No other pairs are generated.
    """
    postings = prefixes.select("shingle", "node", "size", "reach")
    rows = postings.join(broadcast_if_small(components), "node", "left").selectExpr(
        *postings.columns, "coalesce(root, node) AS group", "size <= reach AS is_plain"
    )
    cluster_stats = rows.groupBy("shingle", "group").agg(
        expr("count(*) AS n"),
        expr("count_if(is_plain) AS n_plain"),
        expr("min(size) AS size"),
        expr("max(reach) AS reach"),
        expr("bit_xor(xxhash64(node)) AS nodes"),
    )
    shingle_stats = cluster_stats.groupBy("shingle").agg(
        expr("sum(n) AS n_rows"),
        expr("sum(n_plain) AS n_plain"),
        expr("max(struct(n, n_plain, group)) AS main"),
        expr("min(size) AS least_size"),
        expr("max(reach) AS most_reach"),
        expr("bit_xor(nodes) AS nodes"),
    )
    # Among shingles with the same node set, the rarest covers the candidate pairs of all the rest.
    rarest_shingles = materialize(
        shingle_stats.filter("n_rows > main.n AND n_plain > 0")
        .groupBy("nodes", "n_rows")
        .agg(max_by(struct(shingle_stats.columns), "most_reach").alias("one"))
        .selectExpr("one.*", "n_rows AS n_holders")
    )
    roles_expr = """array(
        struct(group != main.group AS visits, is_plain AS hosts,
               n_holders - main.n AS n_visitors, n_plain AS n_hosts),
        struct(group != main.group AND is_plain AS visits,
               group = main.group AND NOT is_plain AS hosts,
               n_plain - main.n_plain AS n_visitors, main.n - main.n_plain AS n_hosts)) AS roles"""
    candidates = skew_aware_join(rows, rarest_shingles, ["shingle"]).filter(
        "reach >= least_size AND size <= most_reach"
    )
    return materialize(
        candidates.selectExpr(*postings.columns, "group", "n_holders", roles_expr)
    )


def _comparisons_per_probe(role: Column, probe_budget: int) -> Column:
    """Return how many build rows each probe row of a shingle is compared with in one round."""
    min_comparisons = floor(
        try_divide(_PAIRS_PER_MEMBER * col("n_holders"), role["n_visitors"])
    )
    return least(greatest(min_comparisons, lit(probe_budget)), role["n_hosts"])


def _generate_candidate_pairs(unresolved: DataFrame, probe_budget: int) -> DataFrame:
    """Generate one round's pairs of nodes that pass the size filter and are in different clusters.

    A shingle's build rows are partitioned into small cells, and each probe row joins a consecutive
    range of cells starting at its own hash. This sizes tasks and join keys by the number of pairs
    they produce.
    """
    cell_size = math.isqrt(probe_budget)
    rows = unresolved.select(
        "*", posexplode("roles").alias("lane", "role")
    ).withColumns(
        {
            "n_cells": ceil(col("role.n_hosts") / cell_size),
            "n_visits": ceil(
                _comparisons_per_probe(col("role"), probe_budget) / cell_size
            ),
        }
    )
    rows = rows.filter("role.n_visitors > 0 AND n_cells > 0")
    node_cell = _hash_range_partition("node", col("n_cells"))
    other = struct("node", "size", "reach", "group").alias("other")
    build_rows = rows.filter("role.hosts").select(
        "shingle", "lane", node_cell.alias("cell"), other
    )

    probe_rows = rows.filter("role.visits")
    n_pairs = (probe_rows.agg(F.sum("n_visits")).first()[0] or 0) * cell_size
    cell_probes = (
        probe_rows.repartition(1 + n_pairs // _PAIRS_PER_TASK, "node")
        .withColumn("step", expr("explode(sequence(0, n_visits - 1))"))
        .withColumn("cell", (node_cell + col("step")) % col("n_cells"))
    )
    joined = skew_aware_join(
        cell_probes, materialize(build_rows), ["shingle", "lane", "cell"]
    )
    return _filter_candidate_pairs(joined.filter("group != other.group"), col("other"))


def _resolve_components(
    nodes: DataFrame,
    texts: _TextStore,
    comparisons: DataFrame,
    likeness: SimilarityConfig,
) -> DataFrame:
    """Return connected components of known matches and all matches among materialized ``nodes``."""

    def compare_new_pairs(pairs: DataFrame, known_pairs: DataFrame) -> DataFrame:
        new_pairs = materialize(pairs.join(known_pairs, ["node", "pivot"], "left_anti"))
        return (
            known_pairs.limit(0)
            if new_pairs.isEmpty()
            else _compare(new_pairs, texts, likeness)
        )

    prefixes = _prefix_filter_shingles(texts.of(nodes), likeness)
    # Use the member with the fewest rarer shingles as the pivot, as it is the most likely to match.
    pivot = F.min(struct("rarer", "size", "node", "reach")).alias("plainest")
    pairs = _filter_candidate_pairs(
        filter_duplicate_keys(prefixes, ["shingle"], pivot), col("plainest")
    )
    comparisons = comparisons.unionByName(compare_new_pairs(pairs, comparisons))
    components = connected_components(_select_matched_edges(comparisons))

    unresolved, probe_budget = (
        _find_unresolved_shingles(prefixes, components),
        _FIRST_PARTNERS,
    )
    while not unresolved.isEmpty():
        new_comparisons = compare_new_pairs(
            _generate_candidate_pairs(unresolved, probe_budget), comparisons
        )
        comparisons = comparisons.unionByName(new_comparisons)
        has_pending_pairs = exists(
            "roles",
            lambda role: _comparisons_per_probe(role, probe_budget) < role["n_hosts"],
        )
        unresolved = unresolved.filter(has_pending_pairs)
        if not _select_matched_edges(new_comparisons).isEmpty():
            components = update_components(
                components, _select_matched_edges(new_comparisons)
            )
            unresolved = (
                unresolved
                if unresolved.isEmpty()
                else _find_unresolved_shingles(unresolved, components)
            )
        probe_budget = _GROWTH if probe_budget < _GROWTH else probe_budget * _GROWTH
    return components


def _find_bucket_components(
    buckets: DataFrame,
    fetch_texts: TextFetcher,
    sketches: DataFrame,
    likeness: SimilarityConfig,
) -> DataFrame:
    """Return the connected components of matches within buckets, as (``node``, ``root``) rows."""
    has_multiple_pairs = (count("*") > 2).alias("crowded")
    members = filter_duplicate_keys(
        buckets, ["bucket"], F.min("node").alias("pivot"), has_multiple_pairs
    )
    by_pair = members.filter("node != pivot").groupBy("node", "pivot")
    within_pivot_limit = (
        row_number().over(Window.partitionBy("node").orderBy("pivot")) <= _MAX_PIVOTS
    )
    pairs = by_pair.agg(bool_or("crowded").alias("crowded"))
    pairs = materialize(pairs.withColumn("tried", within_pivot_limit))

    nodes = pairs.select("node").union(pairs.select("pivot")).distinct()
    requests = sketches.select("node", "place").join(nodes, "node", "left_semi")
    candidate_texts = fetch_texts(requests).select("node", col("text").cast("binary"))
    texts = _TextStore(candidate_texts.dropDuplicates(["node"]))
    comparisons = _compare(pairs.filter("tried"), texts, likeness)
    skipped_pairs = pairs.filter("NOT tried")

    # A two-member bucket is resolved even if its only pair does not match.
    unmatched_pairs = comparisons.filter("crowded AND NOT linked")
    unresolved_pivots = materialize(
        skipped_pairs.select("pivot").union(unmatched_pairs.select("pivot")).distinct()
    )
    if unresolved_pivots.isEmpty():
        return connected_components(_select_matched_edges(comparisons))
    pivot_neighbors = skew_aware_join(
        comparisons, unresolved_pivots, ["pivot"], "left_semi"
    )
    unresolved_nodes = (
        skipped_pairs.select("node")
        .union(pivot_neighbors.select("node"))
        .union(unresolved_pivots)
        .distinct()
    )
    known_pairs = comparisons.select("node", "pivot", "linked")
    return _resolve_components(
        materialize(unresolved_nodes), texts, known_pairs, likeness
    )


def cluster_similar_texts(
    df: DataFrame,
    banding: Banding,
    likeness: SimilarityConfig,
    fetch_texts: TextFetcher | None = None,
) -> DataFrame:
    """Cluster rows of ``place`` and non-null ``text``. Equal ``place`` keys must have equal texts.

    Returns ``place``, ``n_words``, ``n_shingles`` and an arbitrary cluster id ``group`` per row.
    Exact duplicates inherit the cluster of one representative, and only that one is bucketed. A
    text without words forms a singleton cluster.

    ``fetch_texts`` optionally adds ``text`` to (``node``, ``place``) rows more cheaply than the
    default join with ``df``.
    """
    fetch_texts = fetch_texts or (
        lambda requests: df.join(materialize_lookup(requests), "place")
    )
    sketches = _compute_sketches(df, banding, likeness.width)
    non_empty = sketches.filter("n_words > 0").select("node", "high", "low")
    exact_matches = filter_duplicate_keys(
        non_empty, ["high", "low"], F.min("node").alias("original")
    )
    duplicates = materialize_lookup(
        exact_matches.filter("node != original").select("node", "original")
    )

    deduplicated = sketches.join(duplicates, "node", "left_anti")
    buckets = banding.buckets(deduplicated.select("node", explode("keys").alias("key")))
    components = _find_bucket_components(buckets, fetch_texts, sketches, likeness)

    output_columns = ["place", "n_words", "n_shingles"]
    canonical_node = coalesce("original", "node").alias("node")
    rows = sketches.join(duplicates, "node", "left").select(
        *output_columns, canonical_node
    )
    clustered = skew_aware_join(rows, components, ["node"], "left")
    return clustered.select(*output_columns, coalesce("root", "node").alias("group"))
