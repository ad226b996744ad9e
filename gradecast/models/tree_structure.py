"""Structural queries over a node table holding any number of decision trees.

A node table has one row per tree (``importance``, ``months``) and node. ``node_no`` is the
pre-order index, with the root at 0. An input row goes to ``left_no`` if its ``feature`` value is at
most ``threshold``, and otherwise to ``right_no``. ``fail_mass`` and ``pass_mass`` are the
class-weighted counts of training rows that reached the node.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    array_min,
    asc_nulls_last,
    col,
    count,
    expr,
    row_number,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from gradecast.functions.numbers import weighted_gini_impurity, safe_divide
from gradecast.functions.outcomes import FAIL, PASS
from gradecast.schema import TREE_KEY

MAX_DEPTH = 5

# Sentinel values for the split columns of a leaf.
NO_CHILD, NO_FEATURE, NO_THRESHOLD = -1, "", -2.0

LEAF = [*TREE_KEY, "leaf_no"]
IS_LEAF = f"left_no = {NO_CHILD}"


def depth_error_sql(max_depth: int) -> str:
    """Return SQL that fails the job, so an unexpectedly deep tree cannot silently drop rows."""
    return f"raise_error('A tree is broken or more than {max_depth} splits deep.')"


def summarize_leaves(nodes: DataFrame, *extra_columns: str) -> DataFrame:
    """Return each leaf's prediction, class distribution and impurity. Ties resolve to Fail."""
    fail_share = "try_divide(fail_mass, fail_mass + pass_mass)"
    return nodes.filter(IS_LEAF).selectExpr(
        *TREE_KEY,
        "node_no AS leaf_no",
        *extra_columns,
        f"if(fail_mass >= pass_mass, {FAIL}, {PASS}) AS prediction",
        "fail_mass",
        "pass_mass",
        f"{fail_share} AS fail_share",
        f"2 * ({fail_share}) * (1 - {fail_share}) AS impurity",
    )


def with_paths(nodes: DataFrame, max_depth: int = MAX_DEPTH) -> DataFrame:
    """Add each node's ``depth`` and ``path`` (its ancestor splits, root first).

    Each path step holds the split's ``node_no``, ``feature`` and ``threshold``, the ``side`` taken,
    and the equivalent interval from ``low`` to ``high``. Paths for all nodes are built bottom-up,
    with one join per level.
    """
    split_fields = "node_no, feature, threshold"
    edges = nodes.filter(f"NOT {IS_LEAF}").selectExpr(
        *TREE_KEY,
        f"""stack(2,
            left_no, struct({split_fields}, 'left' AS side, double(NULL) AS low, threshold AS high),
            right_no, struct({split_fields}, 'right' AS side, threshold AS low, double(NULL) AS high)
        ) AS (top_no, step)""",
    )
    paths = nodes.selectExpr("*", "node_no AS top_no", "array() AS path")
    for _ in range(max_depth):
        paths = paths.join(edges, [*TREE_KEY, "top_no"], "left").selectExpr(
            *nodes.columns,
            "coalesce(step.node_no, top_no) AS top_no",
            "if(step IS NULL, path, concat(array(step), path)) AS path",
        )
    validated_path = f"if(top_no = 0, path, {depth_error_sql(max_depth)}) AS path"
    return paths.selectExpr(*nodes.columns, validated_path).withColumn(
        "depth", size("path")
    )


def leaves_with_paths(nodes: DataFrame, max_depth: int = MAX_DEPTH) -> DataFrame:
    return summarize_leaves(with_paths(nodes, max_depth), "depth", "path")


def merge_rules(steps: Column) -> Column:
    """Intersect the steps of a path into one interval per feature, sorted by feature."""

    def intersect_intervals(feature: Column) -> Column:
        feature_steps = F.filter(steps, lambda step: step["feature"] == feature)
        return struct(
            feature.alias("feature"),
            array_max(feature_steps["low"]).alias("low"),
            array_min(feature_steps["high"]).alias("high"),
        )

    return transform(sort_array(array_distinct(steps["feature"])), intersect_intervals)


def with_foils(leaf_paths: DataFrame, n_classes: int = 2) -> DataFrame:
    """Find each leaf's *foil* for every other class: the nearest leaf predicting that class.

    Ties resolve to the leftmost leaf. ``fork_no`` is the lowest common ancestor of the two leaves,
    and ``distance`` is the number of splits between them. ``own_steps`` and ``foil_steps`` are the
    paths from that ancestor. All of these are null if no leaf in the tree predicts ``foil_class``.

    To avoid pairwise comparisons, the shallowest leaf of each class is computed once per split.
    Each leaf then selects the nearest candidate across its ancestors.
    """
    ancestor_window = Window.partitionBy(*TREE_KEY, "fork_no")
    leaf = struct("depth", "leaf_no", "path")
    shallowest_leaves = [
        F.min(when(col("prediction") == label, leaf)).over(ancestor_window)
        for label in range(n_classes)
    ]
    distance_window = Window.partitionBy(*LEAF, "foil_class").orderBy(
        asc_nulls_last("distance"), "foil.leaf_no"
    )
    return (
        leaf_paths.repartition(*TREE_KEY)
        .selectExpr("*", "posexplode_outer(path.node_no) AS (fork_depth, fork_no)")
        .withColumn("shallowest", array(shallowest_leaves))
        .selectExpr("*", "posexplode(shallowest) AS (foil_class, foil)")
        .filter("foil_class != prediction")
        .withColumn("distance", expr("depth + foil.depth - 2 * fork_depth - 1"))
        .withColumn("choice", row_number().over(distance_window))
        .filter("choice = 1")
        .selectExpr(
            *leaf_paths.columns,
            "foil_class",
            "foil.leaf_no AS foil_no",
            "if(foil IS NULL, NULL, fork_no) AS fork_no",
            "distance",
            "if(foil IS NULL, NULL, slice(path, fork_depth + 1, depth)) AS own_steps",
            "slice(foil.path, fork_depth + 1, foil.depth) AS foil_steps",
        )
    )


def feature_importances(nodes: DataFrame, max_depth: int = MAX_DEPTH) -> DataFrame:
    """Compute the split count, impurity decrease and share of total gain per tree and feature."""
    weighted_impurity = weighted_gini_impurity(col("fail_mass"), col("pass_mass"))
    children = (
        with_paths(nodes, max_depth)
        .groupBy(*TREE_KEY, expr("try_element_at(path, -1).node_no AS node_no"))
        .agg(
            F.sum(weighted_impurity).alias("remaining_cost"),
            expr("min(depth) - 1 AS depth"),
        )
    )
    return (
        nodes.join(children, [*TREE_KEY, "node_no"])
        .groupBy(*TREE_KEY, "feature")
        .agg(
            count("*").alias("n_splits"),
            F.min("depth").alias("first_depth"),
            F.sum(weighted_impurity - col("remaining_cost")).alias("gain"),
        )
        .withColumn(
            "share",
            safe_divide("gain", F.sum("gain").over(Window.partitionBy(TREE_KEY))),
        )
    )
