"""Exact Shapley values: how much each feature raises or lowers a row's Fail share.

Given a subset of known features, a tree follows the row at splits on those features, and weights
both children by their mass at all other splits (Lundberg et al., 2020). The prediction is then a
sum over the leaves, where each term depends only on the few features on the leaf's path, and on the
row only through a bitmask of the path rules it satisfies. Each leaf's terms are therefore
precomputed for every bitmask and looked up per row. Rows are not shuffled, and feature permutations
are never enumerated.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    collect_list,
    expr,
    inline,
    lit,
    product,
    reverse,
    row_number,
    sort_array,
    struct,
    transform,
)

from gradecast.functions.rules import is_rule_satisfied
from gradecast.models.tree_design import STANDARD_TREES, TreeDesign
from gradecast.models.tree_scoring import feature_value, route_to_leaves
from gradecast.models.tree_structure import (
    IS_LEAF,
    LEAF,
    summarize_leaves,
    leaves_with_paths,
)
from gradecast.runtime import broadcast_if_small, materialize_lookup, materialize
from gradecast.schema import TREE_KEY


def _split_weight_fractions(nodes: DataFrame) -> DataFrame:
    """Compute the ``share`` of each split's mass that goes to each ``side``."""
    edges = nodes.filter(f"NOT {IS_LEAF}").selectExpr(
        *TREE_KEY,
        "node_no",
        "stack(2, 'left', left_no, 'right', right_no) AS (side, child_no)",
    )
    children = nodes.selectExpr(
        *TREE_KEY, "node_no AS child_no", "fail_mass + pass_mass AS mass"
    )
    fraction = col("mass") / F.sum("mass").over(
        Window.partitionBy(*TREE_KEY, "node_no")
    )
    joined = edges.join(children, [*TREE_KEY, "child_no"])
    return joined.select(*TREE_KEY, "node_no", "side", fraction.alias("share"))


def _leaf_rules(nodes: DataFrame, design: TreeDesign) -> DataFrame:
    """Build each leaf's ``rules``, one per feature, with the mass fraction passing its splits."""
    rule = struct(
        "feature", design.slot(col("feature")).alias("slot"), "low", "high", "share"
    )
    bounds = F.max("low").alias("low"), F.min("high").alias("high")
    leaf_window = Window.partitionBy(TREE_KEY).orderBy("leaf_no")
    return (
        leaves_with_paths(nodes, design.max_depth)
        .select(*LEAF, "fail_share", inline("path"))
        .join(_split_weight_fractions(nodes), [*TREE_KEY, "node_no", "side"])
        .groupBy(*LEAF, "fail_share", "feature")
        .agg(*bounds, product("share").alias("share"))
        .groupBy(*LEAF, "fail_share")
        .agg(sort_array(collect_list(rule)).alias("rules"))
        .withColumn("position", row_number().over(leaf_window) - 1)
    )


def _terms_by_pattern(max_depth: int) -> Column:
    """Compute a leaf's contribution for the rule at index ``own``, per bitmask of satisfied rules.

    The mean over all permutations equals the mean over t in [0, 1] when each other feature is known
    with probability t (Owen, 1972). The integrand is a polynomial in t, so Gauss-Legendre
    quadrature is exact.
    """
    points, weights = np.polynomial.legendre.leggauss((max_depth + 1) // 2)
    integral_sql = " + ".join(
        f"""aggregate(
            transform(rules, (other, at) ->
                if(at = own, 1D, {t}D * getbit(pattern, at) + {1 - t}D * other.share)),
            {weight}D, (product, factor) -> product * factor)"""
        for t, weight in zip((points + 1) / 2, weights / 2)
    )
    return expr(
        f"""transform(sequence(0, shiftleft(1, size(rules)) - 1),
            pattern -> fail_share * (getbit(pattern, own) - rule.share) * ({integral_sql}))"""
    )


def _build_contribution_tables(nodes: DataFrame, design: TreeDesign) -> DataFrame:
    """Build one row per tree, with ``base_share``, its leaves' rules and each feature's terms."""
    leaf_rules = materialize(_leaf_rules(nodes, design))
    per_tree = leaf_rules.groupBy(TREE_KEY).agg(
        expr("sum(aggregate(rules.share, fail_share, (a, b) -> a * b)) AS base_share"),
        expr("sort_array(collect_list(struct(position, rules))).rules AS leaf_rules"),
    )
    term = struct("position", _terms_by_pattern(design.max_depth).alias("by_pattern"))
    features = (
        leaf_rules.selectExpr("*", "posexplode(rules) AS (own, rule)")
        .groupBy(*TREE_KEY, "rule.feature", "rule.slot")
        .agg(sort_array(collect_list(term)).alias("terms"))
        .groupBy(TREE_KEY)
        .agg(expr("collect_list(struct(feature, slot, terms)) AS features"))
    )
    return per_tree.join(features, TREE_KEY)


def shapley_contributions(
    inputs: DataFrame,
    nodes: DataFrame,
    keep_columns: Sequence[str],
    design: TreeDesign = STANDARD_TREES,
) -> DataFrame:
    """Compute a Shapley value per input row, tree for its horizon and split ``feature``.

    A row's contributions plus ``base_share``, the tree's prediction with no known features, sum to
    the ``fail_share`` of its leaf.
    """

    def build_bitmask(rules: Column) -> Column:
        def add_bit(bits: Column, rule: Column) -> Column:
            value = feature_value(rule["feature"], rule["slot"])
            return 2 * bits + is_rule_satisfied(value, rule["low"], rule["high"]).cast(
                "int"
            )

        return aggregate(reverse(rules), lit(0), add_bit)

    def compute_contributions(bitmasks: Column) -> Column:
        def add_term(total: Column, term: Column) -> Column:
            return total + term["by_pattern"][bitmasks[term["position"]]]

        def build_contribution(feature: Column) -> Column:
            return struct(
                feature["feature"].alias("feature"),
                feature_value(feature["feature"], feature["slot"]).alias("value"),
                aggregate(feature["terms"], lit(0.0), add_term).alias("contribution"),
            )

        return transform("features", build_contribution)

    # Bind the bitmasks to a lambda argument so they are computed once per row, not once per term.
    contributions = transform(
        array(transform("leaf_rules", build_bitmask)), compute_contributions
    )[0]
    return (
        route_to_leaves(inputs, nodes, keep_columns, design)
        .join(broadcast_if_small(summarize_leaves(nodes)), LEAF)
        .join(materialize_lookup(_build_contribution_tables(nodes, design)), TREE_KEY)
        .select(
            *TREE_KEY, *keep_columns, inline(contributions), "base_share", "fail_share"
        )
    )
