"""Update token counts incrementally after edits, without re-encoding the full text.

Each document has a segment tree. Its leaves are runs of whole pre-tokens, and each node stores the
character and token totals of its subtree. The trees form a regular table, much smaller than the
texts, that can be persisted and updated after any downstream cleaning step.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from gradecast.llm.common.arrays import split_batches_by_size, counts_to_offsets
from gradecast.llm.common.documents import document_key, select_keyed_texts
from gradecast.llm.common.tables import stored
from gradecast.llm.common.tokens import BATCH_BYTES, measure_pieces

LEAF_PIECES = 32

_TREE_COLUMNS = "n_tokens long, char_sums array<int>, token_sums array<int>"
_CHARS, _TOKENS = 0, 1


class _SegmentTree:
    """Tree of character and token counts. Node 1 is the root; node n has children 2n and 2n + 1."""

    def __init__(self, sums: np.ndarray):
        self.sums = sums

    @classmethod
    def over(cls, leaves: np.ndarray) -> "_SegmentTree":
        width = 1 << max(leaves.shape[1] - 1, 0).bit_length()
        sums = np.zeros((2, 2 * width), np.int32)
        sums[:, width : width + leaves.shape[1]] = leaves
        tree = cls(sums)
        tree._add_up(width, 2 * width)
        return tree

    @property
    def first_leaf(self) -> int:
        return self.sums.shape[1] // 2

    def leaf_at(self, position: int) -> tuple[int, int, int]:
        """Return (node, start, end) for the leaf at a character position, clamped to the text."""
        char_sums, node, start = self.sums[_CHARS], 1, 0
        position = min(max(position, 0), char_sums[1] - 1)
        while node < self.first_leaf:
            node *= 2
            if position >= start + char_sums[node]:
                node, start = node + 1, start + char_sums[node]
        return node, start, start + char_sums[node]

    def replace(self, start: int, end: int, piece_sizes: np.ndarray) -> None:
        """Replace the pre-tokens in leaves ``[start, end)``, adding leaves only on overflow."""
        n_pieces = piece_sizes.shape[1]
        n_leaves = end - start
        if n_pieces > 2 * LEAF_PIECES * n_leaves:
            before = self.sums[:, self.first_leaf : start]
            after = self.sums[:, end:]
            self.sums = self.over(
                np.hstack([before, _compute_leaf_sums(piece_sizes), after])
            ).sums
        else:
            leaves = _compute_leaf_sums(piece_sizes, n_pieces // n_leaves + 1)
            self.sums[:, start:end] = np.pad(
                leaves, [(0, 0), (0, n_leaves - leaves.shape[1])]
            )
            self._add_up(start, end)

    def _add_up(self, start: int, end: int) -> None:
        """Recompute the sums for all ancestors of leaves ``[start, end)``."""
        while start > 1:
            start, end = start // 2, (end + 1) // 2
            children = self.sums[:, 2 * start : 2 * end]
            self.sums[:, start:end] = children[:, ::2] + children[:, 1::2]


def _compute_leaf_sums(
    piece_sizes: np.ndarray, leaf_size: int = LEAF_PIECES
) -> np.ndarray:
    return np.add.reduceat(
        piece_sizes, np.arange(0, piece_sizes.shape[1], leaf_size), axis=1
    )


def _compute_piece_sizes(
    texts: pa.Array, encoding: tiktoken.Encoding
) -> list[np.ndarray]:
    """Return a two-row array per text with the character and token counts of its pre-tokens."""
    *sizes, offsets = measure_pieces(texts, encoding)
    sizes = np.stack(sizes)
    return [sizes[:, start:end] for start, end in pairwise(offsets.tolist())]


def _tree_columns(trees: list[_SegmentTree]) -> dict[str, pa.Array]:
    offsets = counts_to_offsets([tree.sums.shape[1] for tree in trees]).astype(np.int32)
    sums = np.hstack([tree.sums for tree in trees])
    return {
        "n_tokens": pa.array(sums[_TOKENS, offsets[:-1] + 1], pa.int64()),
        "char_sums": pa.ListArray.from_arrays(offsets, sums[_CHARS]),
        "token_sums": pa.ListArray.from_arrays(offsets, sums[_TOKENS]),
    }


def _apply_edits(
    row: dict, encoding: tiktoken.Encoding
) -> tuple[str, _SegmentTree, int]:
    """Apply a document's edits and return its new text, tree and number of characters encoded."""
    text, n_encoded = row["text"], 0

    def encode(region: str) -> np.ndarray:
        nonlocal n_encoded
        n_encoded += len(region)
        return _compute_piece_sizes(pa.array([region]), encoding)[0]

    if row["char_sums"] is None:
        tree = _SegmentTree.over(_compute_leaf_sums(encode(text)))
    else:
        tree = _SegmentTree(np.array([row["char_sums"], row["token_sums"]], np.int32))
    for edit in row["edits"] or []:
        start = min(max(edit["start"], 0), len(text))
        end = min(max(edit["end"], start), len(text))
        # Leaf boundaries depend on both adjacent characters, so include one on each side of the edit.
        first_leaf, region_start, _ = tree.leaf_at(start - 1)
        last_leaf, _, region_end = tree.leaf_at(end)
        region = (
            text[region_start:start]
            + (edit["replacement"] or "")
            + text[end:region_end]
        )
        tree.replace(first_leaf, last_leaf + 1, encode(region))
        text = text[:region_start] + region + text[region_end:]
    return text, tree, n_encoded


@stored
def build_token_trees(docs: DataFrame, tokenizer: Broadcast) -> DataFrame:
    """Return ``doc``, ``n_tokens`` and the segment tree (``char_sums``, ``token_sums``) per row.

    ``tokenizer`` comes from `load_tokenizer`. Null text has zero tokens. A long text needs about
    10 times its size in memory.
    """

    def build_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches, "text", BATCH_BYTES):
            piece_sizes = _compute_piece_sizes(batch["text"], tokenizer.value)
            trees = [
                _SegmentTree.over(_compute_leaf_sums(sizes)) for sizes in piece_sizes
            ]
            yield pa.record_batch({"doc": batch["doc"], **_tree_columns(trees)})

    texts = select_keyed_texts(docs)
    return texts.mapInArrow(
        build_trees, f"{texts.select('doc').schema.toDDL()}, {_TREE_COLUMNS}"
    )


@stored
def apply_edits(docs: DataFrame, trees: DataFrame, tokenizer: Broadcast) -> DataFrame:
    """Apply edits to documents and update their trees, re-encoding only the leaves around each edit.

    ``docs`` has an ``edits`` array of ``start``, ``end`` and ``replacement``. Edits are applied
    sequentially, with 0-based character offsets into the result of the previous edit. Out-of-range
    offsets are clamped, null replacements are treated as empty, and edits with a null offset are
    skipped. A document with no tree matching its exact current text is first encoded in full.

    Returns one row per input row with the `build_token_trees` columns for the new text, plus
    ``doc_id``, the new ``text``, the key of the ``previous`` version and ``n_chars_encoded``.
    """

    def update_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches, "text", BATCH_BYTES):
            rows = (_apply_edits(row, tokenizer.value) for row in batch.to_pylist())
            texts, new_trees, n_encoded = zip(*rows)
            yield pa.record_batch(
                {
                    "previous": batch["doc"],
                    "text": pa.array(texts, batch["text"].type),
                    "n_chars_encoded": pa.array(n_encoded, pa.int64()),
                    **_tree_columns(new_trees),
                }
            )

    valid_edits = F.filter(
        "edits", lambda edit: (edit["start"] <= edit["end"]).isNotNull()
    )
    text = coalesce("text", lit(""))
    keyed_docs = docs.select(
        document_key().alias("doc"), text.alias("text"), valid_edits.alias("edits")
    )
    existing_trees = trees.select("doc", "char_sums", "token_sums").dropDuplicates(
        ["doc"]
    )
    key_type = keyed_docs.schema["doc"].dataType.simpleString()
    schema = f"previous {key_type}, text string, n_chars_encoded long, {_TREE_COLUMNS}"
    updated = keyed_docs.join(existing_trees, "doc", "left").mapInArrow(
        update_batches, schema
    )
    return updated.withColumn("doc_id", col("previous.doc_id")).withColumn(
        "doc", document_key()
    )
