"""Fit class-weighted decision trees with Spark ML and convert them to a node table."""

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field, replace
from fractions import Fraction
from functools import partial
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, when

from gradecast.functions.sql import optimization_barrier
from gradecast.models.tree_categories import (
    CandidateNode,
    find_better_splits,
    most_frequent_codes,
    gini_purity,
)
from gradecast.models.tree_design import STANDARD_TREES, TreeDesign
from gradecast.models.tree_scoring import route_to_leaves
from gradecast.models.tree_structure import LEAF, NO_CHILD, NO_FEATURE, NO_THRESHOLD
from gradecast.operators.encoding import Vocabulary
from gradecast.operators.sampling import balanced_weights, repartition_by_hash
from gradecast.runtime import checkpoint, local_table, run_concurrently
from gradecast.schema import ENROLMENT_KEY

IMPORTANCES = (1, 2, 3)

_NODE_SCHEMA = (
    "months int, node_no bigint, left_no bigint, right_no bigint, feature string,"
    " threshold double, n_rows bigint"
)

# A model's debug string lists its nodes in pre-order, each as a split or a prediction.
_DEBUG_NODE_PATTERN = re.compile(r"If \(feature (\d+) <= (\S+)\)|Predict:")

# Multiples of this step sum exactly in floating point, so row order cannot affect split selection.
_WEIGHT_STEP = 2.0**-16

_MIN_PARTITIONS, _ROWS_PER_PARTITION = 2, 250_000

# Each running fit caches its binned rows, so limit concurrency to what keeps the cores busy.
_MIN_FITS_AT_ONCE, _PARTITIONS_PER_CORE = 2, 3

_TreeKey = tuple[float, int]
_Weights = Mapping[int, Fraction]


@dataclass
class _Node:
    """A tree node. A split's ``feature`` starts as a vector index and is later resolved to a name."""

    feature: int | str = NO_FEATURE
    threshold: float = NO_THRESHOLD
    children: tuple["_Node", ...] = ()
    rows_by_label: Counter[int] = field(default_factory=Counter)

    def in_pre_order(self) -> list["_Node"]:
        return [
            self,
            *(node for child in self.children for node in child.in_pre_order()),
        ]

    def depths(self) -> list[int]:
        """Return the depth of each node in `in_pre_order`, relative to this node."""
        return [0, *(depth + 1 for child in self.children for depth in child.depths())]

    def purity(self, weights: _Weights) -> float:
        return float(
            gini_purity([n * weights[label] for label, n in self.rows_by_label.items()])
        )

    def settle(self, min_rows_to_split: int) -> None:
        """Aggregate leaf counts bottom-up and prune the splits of nodes with too few rows.

        Spark ML can only limit the size of a split's children. Trees grow greedily from the top,
        so pruning a split afterwards gives the same tree as never making it.
        """
        for child in self.children:
            child.settle(min_rows_to_split)
            self.rows_by_label += child.rows_by_label
        if self.rows_by_label.total() < min_rows_to_split:
            self.feature, self.threshold, self.children = NO_FEATURE, NO_THRESHOLD, ()


def importance_type(importances: Iterable[float]) -> str:
    """Return the Spark SQL type for a column of these importances."""
    return (
        "int"
        if all(isinstance(importance, int) for importance in importances)
        else "double"
    )


def _parse_tree(node_matches: Iterator[tuple[str, str]]) -> _Node:
    index, threshold = next(node_matches)
    if not index:
        return _Node()
    children = _parse_tree(node_matches), _parse_tree(node_matches)
    return _Node(int(index), float(threshold), children)


def _grow(vectors: DataFrame, weights: _Weights, design: TreeDesign) -> _Node:
    """Fit a single tree using Gini impurity.

    The variance of a 0/1 label is half its Gini index, so the regressor picks the same splits as
    the classifier. Unlike the classifier, it does not merge sibling leaves of the same class, whose
    Fail shares are needed to rank students by risk. Multiclass labels require the classifier.
    """
    if len(weights) < 2:
        return _Node()
    labels = range(len(design.masses))
    steps = ", ".join(
        f"{max(round(weights.get(label, 0) / _WEIGHT_STEP), 1)}L" for label in labels
    )
    weight = expr(f"array({steps})[label] * {_WEIGHT_STEP}D")
    estimator_cls = (
        DecisionTreeRegressor if len(labels) == 2 else DecisionTreeClassifier
    )
    model = estimator_cls(
        maxDepth=design.max_depth,
        maxBins=design.max_bins,
        seed=design.seed,
        weightCol="weight",
    ).fit(vectors.withColumn("weight", weight))
    return _parse_tree(iter(_DEBUG_NODE_PATTERN.findall(model.toDebugString)))


def _build_node_table(
    spark: SparkSession,
    trees: Mapping[_TreeKey, _Node],
    weights: Mapping[_TreeKey, _Weights],
    design: TreeDesign,
) -> DataFrame:
    rows, labels = [], range(len(design.masses))
    for key, root in trees.items():
        for node_no, node in enumerate(root.in_pre_order()):
            children = [NO_CHILD, NO_CHILD]
            if node.children:
                children = [
                    node_no + 1,
                    node_no + 1 + len(node.children[0].in_pre_order()),
                ]
            masses = [
                node.rows_by_label[label] * weights[key].get(label, 0)
                for label in labels
            ]
            impurity = (
                1 - sum((mass / sum(masses)) ** 2 for mass in masses)
                if any(masses)
                else 0
            )
            split = (*key, node_no, *children, node.feature, node.threshold)
            rows.append(
                (*split, node.rows_by_label.total(), *map(float, [*masses, impurity]))
            )
    dtype = importance_type(importance for importance, _ in trees)
    double_fields = ", ".join(f"{name} double" for name in (*design.masses, "impurity"))
    return local_table(
        spark, rows, f"importance {dtype}, {_NODE_SCHEMA}, {double_fields}"
    )


def assemble_features(
    rows: DataFrame,
    vocabulary: Vocabulary,
    design: TreeDesign,
    keep: Sequence[str],
    months: int | None = None,
) -> DataFrame:
    """Return the ``keep`` columns and a sparse ``features`` vector for one horizon.

    The horizon defaults to the longest. Each vector holds the horizon's numeric columns followed
    by the one-hot encoded category. Zeros are omitted because Spark ML checks every stored value
    on each pass. Vectors are built per Arrow batch, using Spark ML's internal vector struct.
    """
    horizon = replace(design, n_horizons=months or design.n_horizons)
    n_numeric = len(horizon.columns)
    size = n_numeric + vocabulary.widths[design.category]

    def vectorize_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numeric_values = batch["numbers"].flatten().fill_null(0).to_numpy()
            category_codes = batch["own"].to_numpy()
            n = batch.num_rows
            values = np.column_stack(
                [numeric_values.reshape(n, n_numeric), category_codes >= 0]
            )
            indices = np.tile(np.arange(n_numeric + 1, dtype=np.int32), (n, 1))
            indices[:, -1] += category_codes
            nonzero = values != 0
            offsets = pa.array(np.append(0, nonzero.sum(axis=1).cumsum()), pa.int32())
            lists = [
                pa.ListArray.from_arrays(offsets, arr[nonzero])
                for arr in (indices, values)
            ]
            fields = [np.zeros(n, np.int8), np.full(n, size, np.int32), *lists]
            vectors = pa.StructArray.from_arrays(
                fields, ["type", "size", "indices", "values"]
            )
            yield batch.select(keep).append_column("features", vectors)

    with_numeric = rows.select(
        "*", optimization_barrier(horizon.values().alias("numbers"))
    )
    code = when(design.own_indicator().isNotNull(), col("own_code")).otherwise(-1)
    encoded = vocabulary.with_codes(with_numeric, {"own_code": design.category})
    schema = rows.select(*keep).schema.add("features", VectorUDT())
    return encoded.select(*keep, "numbers", code.alias("own")).mapInArrow(
        vectorize_batches, schema
    )


def _resolve_feature_names(
    trees: Mapping[_TreeKey, _Node], vocabulary: Vocabulary, design: TreeDesign
) -> None:
    """Replace feature indices with names in place, looking up only categories used in splits."""
    splits = [
        (node, design.columns_at(months))
        for (_, months), root in trees.items()
        for node in root.in_pre_order()
        if node.children
    ]
    codes = sorted({node.feature - len(columns) for node, columns in splits})
    used_indicators = design.indicators(vocabulary).filter(col("code").isin(codes))
    names_by_code = dict(used_indicators.select("code", "indicator_name").collect())
    for node, columns in splits:
        code = node.feature - len(columns)
        node.feature = columns[node.feature] if code < 0 else names_by_code[code]


def _fit_with_vocabulary(
    train: DataFrame,
    vocabulary: Vocabulary,
    tree_keys: Sequence[_TreeKey],
    design: TreeDesign,
    key_columns: Sequence[str],
) -> tuple[dict[_TreeKey, _Node], dict[_TreeKey, _Weights]]:
    """Fit trees using this vocabulary's categories and return them with their class weights."""
    spark = train.sparkSession
    label_counts = defaultdict(dict)
    for months, label, n in train.groupBy("months", "label").count().collect():
        label_counts[months][label] = n
    weights = {key: balanced_weights(label_counts[key[1]], key[0]) for key in tree_keys}
    partitions = {
        months: max(
            _MIN_PARTITIONS, sum(label_counts[months].values()) // _ROWS_PER_PARTITION
        )
        for _, months in tree_keys
    }

    def prepare_vectors(months: int) -> DataFrame:
        rows = train.filter(f"months = {months}")
        assembled = assemble_features(
            rows, vocabulary, design, [*key_columns, "label"], months
        )
        return checkpoint(
            repartition_by_hash(assembled, key_columns, partitions[months], design.seed)
        )

    def fit(importance: float, months: int) -> _Node:
        return _grow(vectors[months], weights[importance, months], design)

    prepare_jobs = [partial(prepare_vectors, months) for months in partitions]
    vectors = dict(zip(partitions, run_concurrently(spark, *prepare_jobs)))
    partition_budget = _PARTITIONS_PER_CORE * spark.sparkContext.defaultParallelism
    max_concurrency = max(
        _MIN_FITS_AT_ONCE, partition_budget // max(partitions.values())
    )
    fit_jobs = [partial(fit, *key) for key in weights]
    trees = dict(
        zip(weights, run_concurrently(spark, *fit_jobs, at_most=max_concurrency))
    )
    _resolve_feature_names(trees, vocabulary, design)

    routed = route_to_leaves(
        train, _build_node_table(spark, trees, weights, design), ["label"], design
    )
    nodes_by_tree = {key: root.in_pre_order() for key, root in trees.items()}
    for importance, months, leaf_no, label, n in (
        routed.groupBy(*LEAF, "label").count().collect()
    ):
        nodes_by_tree[importance, months][leaf_no].rows_by_label[label] = n
    for root in trees.values():
        root.settle(design.min_rows_to_split)
    return trees, weights


def _find_candidate_nodes(
    trees: Mapping[_TreeKey, _Node],
    weights: Mapping[_TreeKey, _Weights],
    design: TreeDesign,
) -> list[CandidateNode]:
    """Return the nodes that are shallow enough and have enough rows to be split."""
    candidates, labels = [], range(len(design.masses))
    for key, root in trees.items():
        class_weights = [float(weights[key].get(label, 0)) for label in labels]
        for node_no, (node, depth) in enumerate(
            zip(root.in_pre_order(), root.depths())
        ):
            counts = [node.rows_by_label[label] for label in labels]
            if depth < design.max_depth and sum(counts) >= max(
                design.min_rows_to_split, 2
            ):
                last_no = node_no + len(node.in_pre_order()) - 1
                purity = sum(
                    part.purity(weights[key]) for part in node.children or [node]
                )
                candidates.append(
                    CandidateNode(*key, node_no, last_no, counts, class_weights, purity)
                )
    return candidates


def fit_tree_grid(
    train: DataFrame,
    vocabulary: Vocabulary,
    importances: Sequence[float] = IMPORTANCES,
    design: TreeDesign = STANDARD_TREES,
) -> DataFrame:
    """Run `fit_trees` for every combination of Fail importance and horizon."""
    return fit_trees(train, vocabulary, product(importances, design.horizons), design)


def fit_trees(
    train: DataFrame,
    vocabulary: Vocabulary,
    tree_keys: Iterable[_TreeKey],
    design: TreeDesign = STANDARD_TREES,
    key_columns: Sequence[str] = ENROLMENT_KEY,
) -> DataFrame:
    """Fit a tree for each (Fail importance, horizon) pair and return a single node table.

    ``train`` must have ``months``, ``label`` and the design's features, with no missing values.
    ``key_columns`` must be unique within a horizon. The input is read once per horizon, so
    materialize it if it is expensive to compute. Fits for the same horizon share checkpointed
    vectors, and enough fits run concurrently to keep the cores busy. An extra pass counts the rows
    per leaf to derive each node's exact weighted class counts. With no training rows, a tree is a
    single empty leaf that predicts Fail. Category cardinality is unlimited; see
    `gradecast.models.tree_categories`.
    """
    tree_keys = sorted(tree_keys)
    if not tree_keys or not all(importance > 0 for importance, _ in tree_keys):
        raise ValueError(f"Need trees with positive importances, but got {tree_keys}.")
    spark, selected_codes = train.sparkSession, most_frequent_codes(vocabulary, design)
    trees, weights = {}, {}
    while tree_keys:
        vocabulary_subset = vocabulary.narrowed(design.category, selected_codes)
        new_trees, new_weights = _fit_with_vocabulary(
            train, vocabulary_subset, tree_keys, design, key_columns
        )
        trees = trees | new_trees
        weights = weights | new_weights
        if len(selected_codes) == vocabulary.widths[design.category]:
            break
        nodes = _build_node_table(spark, new_trees, weights, design)
        better_splits = find_better_splits(
            train,
            nodes,
            _find_candidate_nodes(new_trees, weights, design),
            vocabulary,
            design,
        )
        tree_keys = sorted(
            {
                (s.importance, s.months)
                for s in better_splits
                if s.code not in selected_codes
            }
        )
        selected_codes |= {s.code for s in better_splits}
    return _build_node_table(spark, trees, weights, design)
