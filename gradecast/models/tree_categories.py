"""Select the categories to use as one-hot features in decision tree training.

Spark ML stores a value for every row and feature, so its memory grows with rows times categories,
although a tree can split on only a few of them. Training therefore starts with the most frequent
categories. A single aggregation then evaluates every category at every node, and if one gives a
better split, the tree is refitted with it. Each iteration finalizes at least one more level, so the
result matches training on all categories, except for tie-breaking between equally good splits.

With more than two labels, Spark ML prunes leaves that predict the same class. The pruned nodes are
not evaluated.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    desc,
    expr,
    min_by,
    struct,
    when,
)

from gradecast.models.tree_design import TreeDesign
from gradecast.models.tree_scoring import route_to_leaves
from gradecast.models.tree_structure import LEAF
from gradecast.operators.encoding import Vocabulary
from gradecast.runtime import local_table
from gradecast.schema import TREE_KEY

_CANDIDATE_NODE_SCHEMA = (
    "importance double, months int, node_no bigint, last_no bigint, sizes array<bigint>,"
    " weights array<double>, purity double"
)

# Gains below this fraction of a node's purity are treated as floating-point error.
_TOLERANCE = 1e-12


class CandidateNode(NamedTuple):
    """A node eligible for splitting. ``last_no`` is the last node number in its subtree.

    ``sizes`` and ``weights`` hold each label's row count and per-row weight. ``purity`` is the
    score a new split must exceed: the sum of the children's `gini_purity`, or a leaf's own.
    """

    importance: float
    months: int
    node_no: int
    last_no: int
    sizes: list[int]
    weights: list[float]
    purity: float


def gini_purity(weighted_counts: Sequence[float] | Sequence[Column]) -> float | Column:
    """Return a node's total weight times (1 - Gini impurity).

    The best split maximizes the sum of this score over its children.
    """
    return sum(count * count for count in weighted_counts) / sum(weighted_counts)


def most_frequent_codes(vocabulary: Vocabulary, design: TreeDesign) -> set[int]:
    """Return the codes of the most frequent categories, which are used for the initial fit."""
    cardinality = vocabulary.widths[design.category]
    if cardinality <= design.first_categories:
        return set(range(cardinality))
    by_frequency = design.indicators(vocabulary).orderBy(desc("n"), "code")
    return {
        row.code for row in by_frequency.select("code").take(design.first_categories)
    }


def find_better_splits(
    train_df: DataFrame,
    nodes: DataFrame,
    candidates: Sequence[CandidateNode],
    vocabulary: Vocabulary,
    design: TreeDesign,
) -> list[Row]:
    """Return the tree key and best category ``code`` for each candidate whose purity it improves.

    Rows are pre-aggregated by leaf and category before the shuffle, so frequent categories do not
    cause skew.
    """
    labels = range(len(design.masses))
    eligible_df = train_df.filter(design.own_indicator().isNotNull())
    encoded_df = vocabulary.with_codes(eligible_df, {"code": design.category}).filter(
        "code >= 0"
    )
    node_counts = (
        route_to_leaves(encoded_df, nodes, ["label", "code"], design)
        .groupBy(*LEAF, "code")
        .agg(*[expr(f"count_if(label = {label}) AS n_{label}") for label in labels])
        .join(
            broadcast(
                local_table(train_df.sparkSession, candidates, _CANDIDATE_NODE_SCHEMA)
            ),
            TREE_KEY,
        )
        .filter("leaf_no BETWEEN node_no AND last_no")
        .groupBy(*CandidateNode._fields, "code")
        .agg(array(*[F.sum(f"n_{label}") for label in labels]).alias("own"))
    )
    category_weights = [expr(f"own[{label}] * weights[{label}]") for label in labels]
    rest_weights = [
        expr(f"(sizes[{label}] - own[{label}]) * weights[{label}]") for label in labels
    ]
    split_purity = when(
        expr("own != sizes"), gini_purity(category_weights) + gini_purity(rest_weights)
    )
    return (
        node_counts.filter(split_purity > col("purity") * (1 + _TOLERANCE))
        .groupBy(*TREE_KEY, "node_no")
        .agg(min_by("code", struct(-split_purity, "code")).alias("code"))
        .collect()
    )
