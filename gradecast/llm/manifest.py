"""Build a Merkle manifest of a dataset and verify rows against it.

Each row is a leaf. A group's leaves are sorted by id and hashed with a fan-out of eight to produce
its subroot. The subroots are sorted by group and hashed the same way to produce the root. Digests
are lowercase hex SHA-256, and parents hash that hex text.

The manifest is a table of pages. A page holds up to 512 adjacent leaves and the path from their
common ancestor to the root, so its inclusion proofs are self-contained and no task loads a whole
group. When a task loads a page, each parent caches the hash state before each child. Evaluating a
proof resumes from the state for the slot and hashes only the digest and its right siblings.
"""

import hashlib
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    expr,
    inline,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    posexplode,
    sha2,
    sort_array,
    struct,
    xxhash64,
)

from gradecast.llm.common.tables import count_by_key, skew_aware_join, stored
from gradecast.operators.ordering import running_totals
from gradecast.runtime import materialize

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
FAN_OUT = 8
PAGE_LEVELS = 3
ROWS_PER_FOLD = 2048

_DIGEST_CHARS = 64
_PROOF_STEP_TYPE = pa.struct([("slot", pa.int32()), ("run", pa.string())])
_EVALUATED_PROOF_SCHEMA = pa.schema(
    [
        ("leaf", pa.string()),
        ("slots", pa.list_(pa.int32())),
        ("siblings", pa.list_(pa.string())),
        ("folded_root", pa.string()),
    ]
)


class MerkleParent:
    """An internal node over concatenated child digests. Caches the hash state before each child."""

    def __init__(self, child_digests: str):
        self.run = child_digests
        self._states = []
        state = hashlib.sha256()
        for start in range(0, len(child_digests), _DIGEST_CHARS):
            self._states.append(state.copy())
            state.update(child_digests[start : start + _DIGEST_CHARS].encode())
        self.digest = state.hexdigest()

    def _right_of(self, slot: int) -> str:
        return self.run[(slot + 1) * _DIGEST_CHARS :]

    def siblings(self, slot: int) -> str:
        return self.run[: slot * _DIGEST_CHARS] + self._right_of(slot)

    def fold(self, slot: int, replacement: str) -> str:
        """Compute this node's digest with the child at ``slot`` replaced."""
        state = self._states[slot].copy()
        state.update((replacement + self._right_of(slot)).encode())
        return state.hexdigest()


class MerklePage:
    """A subtree with ``height`` levels above ``nodes``, and its proof ``path`` to the root."""

    def __init__(self, nodes: list[str], height: int, path: Sequence[dict] = ()):
        self._levels = []
        for _ in range(height):
            chunks = (
                "".join(nodes[i : i + FAN_OUT]) for i in range(0, len(nodes), FAN_OUT)
            )
            self._levels.append([MerkleParent(chunk) for chunk in chunks])
            nodes = [parent.digest for parent in self._levels[-1]]
        (self.digest,) = nodes
        self._above = [(MerkleParent(step["run"]), step["slot"]) for step in path]

    def steps(self, index: int) -> list[tuple[MerkleParent, int]]:
        """Return the (ancestor, child slot) pairs on the path from a node up to the root."""
        steps = []
        for parents in self._levels:
            index, slot = divmod(index, FAN_OUT)
            steps.append((parents[index], slot))
        return steps + self._above


def row_digest(fields: Sequence[str] = FIELDS) -> Column:
    """Return a row's leaf hash. Fields are encoded as ``<byte length>:<text>``, or ``-`` if null."""
    values = [col(name).cast("string") for name in fields]
    prefixed = [
        concat(octet_length(value).cast("string"), lit(":"), value) for value in values
    ]
    return sha2(concat(*[coalesce(field, lit("-")) for field in prefixed]), 256)


def _page_digests(nodes: pa.Array, heights: pa.Array) -> pa.Array:
    pages = (
        MerklePage(row.as_py(), height.as_py()) for row, height in zip(nodes, heights)
    )
    return pa.array([page.digest for page in pages], pa.string())


def _iter_pages(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, list, MerklePage]]:
    for batch in batches:
        for i in range(len(batch)):
            row = batch.slice(i, 1)
            nodes, height, path = (
                row[name][0].as_py() for name in ("nodes", "height", "path")
            )
            yield row, nodes, MerklePage(nodes, height, path)


def _node_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for row, nodes, page in _iter_pages(batches):
        indices = range(len(nodes))
        paths = [
            [(slot, parent.run) for parent, slot in page.steps(index)]
            for index in indices
        ]
        yield (
            row.select(["tree", "page"])
            .take([0] * len(nodes))
            .append_column("index", pa.array(indices, pa.int32()))
            .append_column("path", pa.array(paths, pa.list_(_PROOF_STEP_TYPE)))
        )


def _with_node_positions(nodes: DataFrame) -> DataFrame:
    """Add each node's ``position`` in its ``tree``, and the tree's ``width`` at that level."""
    ranked = running_totals(
        nodes, ["tree"], ["id", "digest", "ticket"], {"rows": lit(1)}
    )
    return ranked.withColumnsRenamed({"rows_before": "position", "rows_total": "width"})


def _build_tiers(nodes: DataFrame) -> list[DataFrame]:
    """Build the trees' pages bottom-up. Each tier's pages become the nodes of the next tier."""
    page_size = FAN_OUT**PAGE_LEVELS
    height = sum(
        (col("width") > FAN_OUT**level).cast("int") for level in range(PAGE_LEVELS)
    )
    members = sort_array(collect_list(struct("position", "id", "digest")))
    pages = materialize(
        nodes.groupBy("tree", "width", expr(f"position div {page_size} AS page"))
        .agg(members.alias("members"))
        .withColumns({"ids": col("members.id"), "nodes": col("members.digest")})
        .select("tree", "width", "page", "ids", "nodes", height.alias("height"))
        .withColumn("digest", arrow_udf(_page_digests, "string")("nodes", "height"))
        .withColumn("is_top", col("width") <= page_size)
    )
    next_nodes = pages.filter("NOT is_top").selectExpr(
        "tree",
        "page AS id",
        "page AS position",
        "digest",
        f"(width - 1) div {page_size} + 1 AS width",
    )
    return [pages] if next_nodes.isEmpty() else [pages, *_build_tiers(next_nodes)]


def _get_root_pages(tiers: Sequence[DataFrame]) -> DataFrame:
    root_pages = tiers[0].filter("is_top").select("tree", "digest")
    return root_pages.union(_get_root_pages(tiers[1:])) if tiers[1:] else root_pages


def _expand_node_paths(pages: DataFrame) -> DataFrame:
    """Expand pages to one row per node, with its ``position`` and its ``path`` to the root."""
    tree_type = pages.schema["tree"].dataType.simpleString()
    schema = f"tree {tree_type}, page long, index int, path array<struct<slot: int, run: string>>"
    paths = pages.select("tree", "page", "nodes", "height", "path").mapInArrow(
        _node_paths, schema
    )
    return paths.selectExpr(
        "tree", f"page * {FAN_OUT**PAGE_LEVELS} + index AS position", "path"
    )


def _with_paths(tiers: Sequence[DataFrame], tree_paths: DataFrame) -> DataFrame:
    """Add the ``path`` to the root to each bottom-tier page, given the path from each ``tree``."""
    paths = tree_paths.selectExpr("tree", "0L AS page", "true AS is_top", "path")
    if tiers[1:]:
        inner_paths = _expand_node_paths(_with_paths(tiers[1:], tree_paths))
        paths = paths.union(inner_paths.selectExpr("tree", "position", "false", "path"))
    return tiers[0].join(paths.hint("merge"), ["tree", "page", "is_top"])


@stored
def build_manifest(
    rows: DataFrame,
    fields: Sequence[str] = FIELDS,
    group: str = "lang",
    key: str = "doc_id",
) -> DataFrame:
    """Build the manifest for ``rows`` as a plain table of pages that can be written and read back.

    A page has its group as ``tree.value``, its number as ``page``, the ``ids`` and digests
    (``nodes``) of its leaves, its ``height`` and ``path``, and the ``subroot`` and ``root``.

    Null groups and ids sort first, ties on id are broken by digest, and each duplicate row gets its
    own leaf. Unlisted columns are ignored. Empty input produces no pages. Texts are hashed before
    any shuffle, so a long text takes only its own size in memory.
    """

    def build_nodes(
        df: DataFrame, tree: Column, id_col: str, digest: Column
    ) -> DataFrame:
        # A unique tiebreaker lets any number of duplicate rows be spread across tasks.
        tiebreaker = monotonically_increasing_id().alias("ticket")
        columns = [
            tree.alias("tree"),
            col(id_col).alias("id"),
            digest.alias("digest"),
            tiebreaker,
        ]
        return _with_node_positions(materialize(df.select(columns)))

    tiers = _build_tiers(
        build_nodes(rows, struct(col(group).alias("value")), key, row_digest(fields))
    )
    subroots = materialize(
        build_nodes(_get_root_pages(tiers), lit(0), "tree", col("digest"))
    )
    top_tiers = _build_tiers(subroots)
    root = _get_root_pages(top_tiers)
    empty_path = array().cast("array<struct<slot: int, run: string>>")
    subroot_paths = _expand_node_paths(
        _with_paths(top_tiers, root.withColumn("path", empty_path))
    )
    groups = materialize(
        subroots.join(subroot_paths.hint("merge"), ["tree", "position"]).selectExpr(
            "id AS tree", "digest AS subroot", "path"
        )
    )
    root_digest = lit(root.agg(F.max("digest")).first()[0]).cast("string").alias("root")
    pages = _with_paths(tiers, groups)
    page_counts = count_by_key(tiers[0], ["tree"])
    return skew_aware_join(
        pages, groups.drop("path"), ["tree"], sizes=page_counts
    ).select("tree", "page", "ids", "nodes", "height", "path", "subroot", root_digest)


@stored
def _locate_leaves(
    rows: DataFrame, manifest: DataFrame, fields: Sequence[str], key: str
) -> DataFrame:
    """Return each row's ``id``, ``digest`` and matching leaf location (``place``)."""
    leaves = manifest.select(
        "tree", "page", posexplode(arrays_zip("ids", "nodes"))
    ).select(
        struct(col("col.ids").alias("value")).alias("id"),
        col("col.nodes").alias("digest"),
        struct("tree", "page", col("pos").alias("index")).alias("place"),
    )
    by_id = materialize(
        count_by_key(leaves, ["id"], F.min("place").alias("first_place"))
    )
    duplicate_id_leaves = skew_aware_join(
        leaves, materialize(by_id.filter("n_rows > 1")), ["id"]
    )
    by_digest = materialize(
        count_by_key(
            duplicate_id_leaves, ["id", "digest"], F.min("place").alias("place")
        )
    )

    row_id = struct(col(key).alias("value")).alias("id")
    row_digests = materialize(rows.select(row_id, row_digest(fields).alias("digest")))
    row_digests = skew_aware_join(
        row_digests, by_id, ["id"], "left", count_by_key(row_digests, ["id"])
    )
    return skew_aware_join(row_digests, by_digest, ["id", "digest"], "left").select(
        "id",
        "digest",
        coalesce("place", "first_place").alias("place"),
        monotonically_increasing_id().alias("ticket"),
    )


def _evaluate_proofs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for row, nodes, page in _iter_pages(batches):
        claims, proofs = row["claims"].flatten(), []
        for index, digest in zip(
            *(claims.field(name).to_pylist() for name in ("index", "digest"))
        ):
            steps = page.steps(index)
            for parent, slot in steps:
                digest = parent.fold(slot, digest)
            siblings = [parent.siblings(slot) for parent, slot in steps]
            proofs.append((nodes[index], [slot for _, slot in steps], siblings, digest))
        roots = row.select(["subroot", "root"]).take([0] * len(claims))
        yield roots.append_column("claim", claims).append_column(
            "folded", pa.array(proofs, pa.struct(_EVALUATED_PROOF_SCHEMA))
        )


def verify_rows(
    rows: DataFrame,
    manifest: DataFrame,
    fields: Sequence[str] = FIELDS,
    key: str = "doc_id",
) -> DataFrame:
    """Verify a dataset, or a subset of it, against a manifest built with the same fields and key.

    Returns each row's id and ``digest``; the manifest's ``leaf``, ``subroot`` and ``root``; the
    proof, as ``slots`` and concatenated ``siblings`` per level, bottom-up; the root recomputed from
    the row's digest (``folded_root``); and whether the two roots match (``verified``).

    If several leaves share a row's id, the first with the same digest is used, falling back to the
    first with that id. A row whose id is not in the manifest fails verification and has nulls in
    all manifest-derived columns. Proofs are large, so they are computed lazily, not materialized.
    """
    located = _locate_leaves(rows, manifest, fields, key)
    matched = located.filter("place IS NOT NULL").select(
        "id", "digest", "ticket", "place.*"
    )
    # Any number of rows can map to one page, so salt skewed pages to verify them in several parts.
    n_parts = ceil(count("*") / ROWS_PER_FOLD).alias("n_parts")
    skewed_pages = materialize(
        count_by_key(matched, ["tree", "page"], n_parts).filter("n_parts > 1")
    )
    salt = pmod(xxhash64("ticket"), coalesce("n_parts", lit(1))).alias("part")
    claims = (
        skew_aware_join(matched, skewed_pages, ["tree", "page"], "left")
        .groupBy("tree", "page", salt)
        .agg(collect_list(struct("id", "digest", "index")).alias("claims"))
    )
    claim_type = claims.schema["claims"].dataType.elementType.simpleString()
    schema = (
        f"subroot string, root string, claim {claim_type}, folded "
        "struct<leaf: string, slots: array<int>, siblings: array<string>, folded_root: string>"
    )
    row_id = col("id.value").alias(key)
    return (
        claims.join(manifest.drop("ids").hint("merge"), ["tree", "page"])
        .mapInArrow(_evaluate_proofs, schema)
        .select("claim.*", "folded.*", "subroot", "root")
        .select(
            row_id,
            "digest",
            "leaf",
            "subroot",
            "root",
            "slots",
            "siblings",
            "folded_root",
        )
        .unionByName(located.filter("place IS NULL").select(row_id, "digest"), True)
        .withColumn("verified", expr("coalesce(folded_root = root, false)"))
    )


def find_missing_leaves(
    rows: DataFrame,
    manifest: DataFrame,
    fields: Sequence[str] = FIELDS,
    key: str = "doc_id",
) -> DataFrame:
    """Find leaves missing from a full copy of the dataset, which `verify_rows` cannot detect.

    Returns the id and ``leaf`` of each deleted or modified row, with the number of missing copies
    as ``n_missing``. Null ids are treated like any other. Rows not in the manifest are ignored, and
    empty input reports every leaf as missing. Only per-digest counts are shuffled.
    """
    expected = manifest.select(inline(arrays_zip("ids", "nodes")), lit(1).alias("n"))
    actual = rows.select(key, row_digest(fields), lit(-1))
    count_diffs = (
        expected.union(actual).groupBy("ids", "nodes").agg(F.sum("n").alias("n"))
    )
    return count_diffs.filter("n > 0").toDF(key, "leaf", "n_missing")
