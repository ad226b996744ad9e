"""Score rows with decision trees.

Trees are represented as data: each is packed into one row, and these rows are broadcast when small
enough. This avoids shuffling the input and keeps the generated code the same size for any number
of trees, whereas nested conditions would exceed the JVM's code size limits.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    col,
    collect_list,
    element_at,
    expr,
    sort_array,
    struct,
    when,
)

from gradecast.functions.sql import optimization_barrier
from gradecast.models.tree_design import STANDARD_TREES, TreeDesign
from gradecast.models.tree_structure import (
    IS_LEAF,
    LEAF,
    summarize_leaves,
    depth_error_sql,
)
from gradecast.operators.metrics import count_labels
from gradecast.runtime import broadcast_if_small
from gradecast.schema import ENROLMENT_KEY, TREE_KEY


def feature_value(feature: Column, slot: Column) -> Column:
    """Look up a feature's value by name and `TreeDesign.slot` in a `route_to_leaves` output row."""
    indicator_value = feature.eqNullSafe(col("own_indicator")).cast("double")
    return when(slot > 0, element_at("feature_values", slot)).otherwise(indicator_value)


def _pack_trees(nodes: DataFrame, design: TreeDesign) -> DataFrame:
    """Collect each tree into a small ``nodes`` array by node number. Leaves point to themselves."""
    node = struct(
        "node_no",
        expr(f"{IS_LEAF} AS is_leaf"),
        expr(f"int(if({IS_LEAF}, node_no, left_no)) AS left_no"),
        expr(f"int(if({IS_LEAF}, node_no, right_no)) AS right_no"),
        when(expr(IS_LEAF), 1).otherwise(design.slot(col("feature"))).alias("slot"),
        "feature",
        "threshold",
    )
    return nodes.groupBy(TREE_KEY).agg(sort_array(collect_list(node)).alias("nodes"))


def route_to_leaves(
    inputs: DataFrame,
    nodes: DataFrame,
    keep: Sequence[str],
    design: TreeDesign = STANDARD_TREES,
) -> DataFrame:
    """Find the ``leaf_no`` of each input row in every tree for the row's horizon (``months``).

    Returns the tree key, the leaf number, the ``keep`` columns and the inputs to `feature_value`.
    """
    features = optimization_barrier(
        design.values().alias("feature_values"),
        design.own_indicator().alias("own_indicator"),
    )
    rows = inputs.select("months", *keep, features)

    goes_left = feature_value(col("node.feature"), col("node.slot")) <= col(
        "node.threshold"
    )
    child_no = when(goes_left, col("node.left_no")).otherwise(col("node.right_no"))
    child = col("nodes")[child_no]
    trees = broadcast_if_small(_pack_trees(nodes, design))
    routed = rows.join(trees, "months").withColumn("node", expr("nodes[0]"))
    for _ in range(design.max_depth):
        routed = routed.withColumn("node", child)

    leaf_no = expr(
        f"if(node.is_leaf, node.node_no, {depth_error_sql(design.max_depth)}) AS leaf_no"
    )
    return routed.select(
        *TREE_KEY,
        *keep,
        "feature_values",
        "own_indicator",
        optimization_barrier(leaf_no),
    )


def predict(
    inputs: DataFrame,
    nodes: DataFrame,
    keep: Sequence[str],
    design: TreeDesign = STANDARD_TREES,
) -> DataFrame:
    """Return the ``keep`` columns, leaf, prediction and Fail share for each row and tree."""
    return (
        route_to_leaves(inputs, nodes, keep, design)
        .join(broadcast_if_small(summarize_leaves(nodes)), LEAF)
        .select(*TREE_KEY, *keep, "leaf_no", "prediction", "fail_share")
    )


def prediction_checksum(inputs: DataFrame, nodes: DataFrame) -> Row:
    """Return a row count and hash that detect changes to any enrolment's prediction in any tree."""
    return (
        predict(inputs, nodes, ENROLMENT_KEY)
        .selectExpr("count(*)", "bit_xor(xxhash64(*))")
        .first()
    )


def leaf_counts(
    inputs: DataFrame, nodes: DataFrame, design: TreeDesign = STANDARD_TREES
) -> DataFrame:
    """Count labelled rows per leaf as ``n_fail`` and ``n_pass``, including leaves with no rows.

    All evaluation metrics for a tree can be derived from these counts.
    """
    labelled = inputs.filter("label IS NOT NULL")
    counts = count_labels(route_to_leaves(labelled, nodes, ["label"], design), LEAF)
    return (
        summarize_leaves(nodes)
        .join(counts, LEAF, "left")
        .fillna(0, ["n_fail", "n_pass"])
    )
