"""Reports on the structure of the stored trees.

See `gradecast.plans.stored_trees` for which trees are loaded and how ``trees_dir`` is used.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, inline

from gradecast.functions.rules import rule_operator, format_rule
from gradecast.models import tree_structure
from gradecast.models.tree_structure import LEAF
from gradecast.plans.stored_trees import StoredTrees


def _load_leaves(
    spark: SparkSession, source_dir: str, trees_dir: str | None
) -> DataFrame:
    return tree_structure.leaves_with_paths(
        StoredTrees(spark, source_dir, trees_dir).nodes()
    )


def leaf_paths(
    spark: SparkSession, source_dir: str, trees_dir: str | None = None
) -> DataFrame:
    """Return the splits on each root-to-leaf decision path, with the branch taken at each."""
    split_cols = [
        f"split.{field}" for field in ("node_no", "feature", "threshold", "side")
    ]
    return (
        _load_leaves(spark, source_dir, trees_dir)
        .selectExpr(*LEAF, "posexplode(path) AS (position, split)")
        .selectExpr(*LEAF, "position + 1 AS step", *split_cols)
    )


def leaf_summary(
    spark: SparkSession, source_dir: str, trees_dir: str | None = None
) -> DataFrame:
    """Return each leaf's depth, predicted class, class distribution and Gini impurity."""
    return _load_leaves(spark, source_dir, trees_dir).drop("path")


def leaf_rules(
    spark: SparkSession, source_dir: str, trees_dir: str | None = None
) -> DataFrame:
    """Return human-readable decision rules, with one merged interval per leaf and split feature."""
    low, high = col("low"), col("high")
    return (
        _load_leaves(spark, source_dir, trees_dir)
        .select(*LEAF, inline(tree_structure.merge_rules(col("path"))))
        .withColumns(
            {"sign": rule_operator(low, high), "wording": format_rule(low, high)}
        )
    )


def nearest_foils(
    spark: SparkSession, source_dir: str, trees_dir: str | None = None
) -> DataFrame:
    """Return each leaf's nearest opposite-class leaf (foil) and their lowest common ancestor."""
    return (
        tree_structure.with_foils(_load_leaves(spark, source_dir, trees_dir))
        .filter("foil_no IS NOT NULL")
        .select(*LEAF, "prediction", "foil_no", "fork_no", "distance")
    )


def tree_feature_shares(
    spark: SparkSession, source_dir: str, trees_dir: str | None = None
) -> DataFrame:
    """Return each tree's feature importances as fractions of its total impurity decrease."""
    return tree_structure.feature_importances(
        StoredTrees(spark, source_dir, trees_dir).nodes()
    )
