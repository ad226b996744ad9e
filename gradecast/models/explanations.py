"""Explain a tree's prediction for each student, and what would have changed it.

An explanation has three parts: the decision *path* from the root to the student's leaf; the
*contrastive* rules, which the student would have to satisfy to reach the nearest leaf of the other
class (the *foil*); and the *supporting* rules, which back the prediction without restating the
contrastive ones.

Apart from the student's feature values, all of this depends only on the leaf. It is precomputed per
leaf in a *rule table* and joined to the output of `route_to_leaves`, which is never shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    exists,
    expr,
    format_string,
    lit,
    size,
    sort_array,
    struct,
    transform,
    upper,
    when,
)

from gradecast.functions.outcomes import FAIL
from gradecast.functions.rules import (
    describe_violated_rule,
    is_rule_satisfied,
    rule_operator,
    format_rule,
    describe_satisfied_rule,
)
from gradecast.models.tree_design import STANDARD_TREES, TreeDesign
from gradecast.models.tree_scoring import feature_value
from gradecast.models.tree_structure import (
    IS_LEAF,
    LEAF,
    leaves_with_paths,
    merge_rules,
    with_foils,
    with_paths,
)
from gradecast.runtime import materialize_lookup
from gradecast.schema import TREE_KEY


def _prepare_rules(
    rules: Column | str, design: TreeDesign, *extra_fields: str
) -> Column:
    """Add the formatted text and feature slot to each rule in an array."""

    def enrich_rule(rule: Column) -> Column:
        return struct(
            *[
                rule[field].alias(field)
                for field in (*extra_fields, "feature", "low", "high")
            ],
            format_rule(rule["low"], rule["high"]).alias("wording"),
            design.slot(rule["feature"]).alias("slot"),
        )

    return coalesce(transform(rules, enrich_rule), array())


def _is_redundant_rule(rule: Column, foil: Column) -> Column:
    """Check whether two rules are the same interval of a feature, or opposite sides of a bound."""
    is_same = rule["low"].eqNullSafe(foil["low"]) & rule["high"].eqNullSafe(
        foil["high"]
    )
    is_adjacent = (rule["low"] == foil["high"]) | (rule["high"] == foil["low"])
    is_opposite = rule_operator(rule["low"], rule["high"]) != rule_operator(
        foil["low"], foil["high"]
    )
    matches = (rule["feature"] == foil["feature"]) & (
        is_same | (is_opposite & is_adjacent)
    )
    return coalesce(matches, lit(False))


def build_rule_table(
    nodes: DataFrame, design: TreeDesign = STANDARD_TREES
) -> DataFrame:
    """Build each leaf's summary, ``path``, merged ``rules``, foil, ``foil_rules`` and ``own_rules``."""
    merged = with_foils(leaves_with_paths(nodes, design.max_depth)).withColumns(
        {
            "foil_rules": merge_rules(col("foil_steps")),
            "own_rules": merge_rules(col("own_steps")),
        }
    )
    supporting = F.filter(
        "own_rules",
        lambda rule: ~exists("foil_rules", lambda foil: _is_redundant_rule(rule, foil)),
    )
    rule_table = merged.withColumns(
        {
            "path": _prepare_rules("path", design, "node_no", "threshold"),
            "rules": _prepare_rules(merge_rules(col("path")), design),
            "foil_rules": _prepare_rules("foil_rules", design),
            "own_rules": _prepare_rules(supporting, design),
        }
    )
    return materialize_lookup(rule_table.drop("own_steps", "foil_steps"))


def _format_path(steps: Column) -> Column:
    return array_join(
        transform(steps["side"], lambda side: upper(side.substr(1, 1))), ""
    )


def build_multiclass_rule_table(nodes: DataFrame, design: TreeDesign) -> DataFrame:
    """Build the rule table for multiclass trees, with an array of ``foils`` per leaf.

    A leaf predicts the class with the largest mass, or the first such class on a tie. Paths are
    encoded as strings of L and R.
    """
    masses = f"array({', '.join(design.masses)})"
    prediction = f"int(array_position({masses}, array_max({masses})) - 1) AS prediction"
    leaves = with_paths(nodes, design.max_depth).filter(IS_LEAF)
    leaves = leaves.selectExpr(
        *TREE_KEY, "node_no AS leaf_no", "depth", "path", prediction
    )
    common_prefix = F.slice("path", 1, col("depth") - size("own_steps"))
    foil = struct(
        col("foil_class").alias("outcome"),
        _format_path(concat(common_prefix, "foil_steps")).alias("path"),
        "distance",
        _prepare_rules(merge_rules(col("foil_steps")), design).alias("contrastive"),
    )
    foils = sort_array(collect_list(when(col("foil_no").isNotNull(), foil))).alias(
        "foils"
    )
    return materialize_lookup(
        with_foils(leaves, len(design.masses))
        .groupBy(*LEAF, "prediction", "path")
        .agg(foils)
        .withColumn("rules", _prepare_rules(merge_rules(col("path")), design))
        .withColumn("path", _format_path(col("path")))
    )


def _explode_rules(
    routed: DataFrame, rule_table: DataFrame, rules_column: str
) -> DataFrame:
    """Return one row per routed row and rule in ``rules_column``, with the feature ``value``."""
    return (
        routed.join(rule_table, LEAF)
        .selectExpr("*", f"posexplode({rules_column}) AS (position, rule)")
        .selectExpr("*", "position + 1 AS step", "rule.*")
        .withColumn("value", feature_value(col("feature"), col("slot")))
    )


def _sentence_columns(rule: Column | None = None) -> list[Column]:
    """Return the inputs for a sentence, from a rule struct if given or from top-level columns."""
    return [
        col(name) if rule is None else rule[name]
        for name in ("feature", "wording", "value")
    ]


def explain_path_steps(routed: DataFrame, rule_table: DataFrame) -> DataFrame:
    """Return one row per routed row and split on its decision path, with a ``sentence``."""
    steps = _explode_rules(routed, rule_table, "path")
    return steps.withColumn("sentence", describe_satisfied_rule(*_sentence_columns()))


def explain_contrastive_rules(routed: DataFrame, rule_table: DataFrame) -> DataFrame:
    """Return one row per routed row and contrastive rule, with a ``sentence``."""
    return (
        _explode_rules(routed, rule_table, "foil_rules")
        .filter(~is_rule_satisfied(col("value"), col("low"), col("high")))
        .withColumn("sentence", describe_violated_rule(*_sentence_columns()))
    )


def explain_supporting_rules(routed: DataFrame, rule_table: DataFrame) -> DataFrame:
    """Return one row per routed row and supporting rule, with a ``sentence``."""
    rules = _explode_rules(routed, rule_table, "own_rules")
    return rules.withColumn("sentence", describe_satisfied_rule(*_sentence_columns()))


def _with_feature_values(rules: Column | str) -> Column:
    """Replace the slot of each rule in an array with the routed row's feature value."""

    def attach_value(rule: Column) -> Column:
        return struct(
            *[rule[field].alias(field) for field in ("feature", "low", "high")],
            feature_value(rule["feature"], rule["slot"]).alias("value"),
            rule["wording"].alias("wording"),
        )

    return transform(rules, attach_value)


def _is_violated(rule: Column) -> Column:
    return ~is_rule_satisfied(rule["value"], rule["low"], rule["high"])


def explain(
    routed: DataFrame, rule_table: DataFrame, keep_columns: Sequence[str]
) -> DataFrame:
    """Return each routed row's ``keep_columns`` and its full explanation as arrays.

    ``rules`` is the path merged into one interval per feature.
    """

    def describe_step(step: Column) -> Column:
        value = feature_value(step["feature"], step["slot"])
        sentence = describe_satisfied_rule(step["feature"], step["wording"], value)
        return struct(step["node_no"].alias("node_no"), sentence.alias("sentence"))

    return routed.join(rule_table, LEAF).select(
        *keep_columns,
        "prediction",
        "leaf_no",
        "impurity",
        "fail_mass",
        "pass_mass",
        transform("path", describe_step).alias("path"),
        _with_feature_values("rules").alias("rules"),
        "foil_no",
        "distance",
        F.filter(_with_feature_values("foil_rules"), _is_violated).alias("contrastive"),
        _with_feature_values("own_rules").alias("supporting"),
    )


def explain_against_all_foils(
    routed: DataFrame, rule_table: DataFrame, keep_columns: Sequence[str]
) -> DataFrame:
    """Return each routed row's rules and, for each foil, the rules that the row violates.

    ``rule_table`` is the output of `build_multiclass_rule_table`.
    """

    def keep_violated_rules(foil: Column) -> Column:
        violated = F.filter(_with_feature_values(foil["contrastive"]), _is_violated)
        return foil.withField("contrastive", violated)

    return routed.join(rule_table, LEAF).select(
        *keep_columns,
        "path",
        "prediction",
        _with_feature_values("rules").alias("rules"),
        transform("foils", keep_violated_rules).alias("foils"),
    )


def format_report(subject: Column) -> Column:
    """Format a row of `explain` output as a short text report for a tutor."""

    def format_section(title: str, lines: Column) -> Column:
        return when(size(lines) > 0, concat_ws("\n  ", lit(title), lines))

    def format_step(step: Column) -> Column:
        return format_string("Node %d: %s", step["node_no"], step["sentence"])

    prediction_summary = format_string(
        "%s is predicted to %s, in leaf %d (Fail mass %.1f, Pass mass %.1f, impurity %.3f).",
        subject,
        expr(f"if(prediction = {FAIL}, 'fail', 'pass')"),
        "leaf_no",
        "fail_mass",
        "pass_mass",
        "impurity",
    )
    foil_summary = format_string(
        "The nearest leaf with the other outcome is %d, at distance %d.",
        "foil_no",
        "distance",
    )
    contrastive = transform(
        "contrastive", lambda rule: describe_violated_rule(*_sentence_columns(rule))
    )
    supporting = transform(
        "supporting", lambda rule: describe_satisfied_rule(*_sentence_columns(rule))
    )
    return concat_ws(
        "\n\n",
        prediction_summary,
        format_section("The way there:", transform("path", format_step)),
        when(col("foil_no").isNotNull(), foil_summary),
        format_section("What separates the student from it:", contrastive),
        format_section("What else supports the verdict:", supporting),
    )
