"""Jobs that explain the stored decision trees' predictions for each student.

See `gradecast.plans.stored_trees` for details on the trees and ``trees_dir``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import avg, col, count, desc, expr, format_string, row_number

from gradecast.functions.outcomes import FAIL
from gradecast.functions.rules import rule_violation_distance
from gradecast.models import explanations
from gradecast.models.advice import advise
from gradecast.models.contributions import shapley_contributions
from gradecast.models.tree_scoring import route_to_leaves
from gradecast.models.tree_structure import LEAF
from gradecast.operators.horizons import tree_inputs
from gradecast.operators.ordering import row_at
from gradecast.plans.stored_trees import StoredTrees
from gradecast.runtime import run_concurrently
from gradecast.schema import COURSE_KEY, ENROLMENT_KEY, HORIZONS
from gradecast.sources.outputs import OutputFolder

_RULE_COLUMNS = ["low", "high", "value", "wording", "sentence"]


def _route_students(
    trees: StoredTrees,
    importance: float,
    horizons: Sequence[int] = HORIZONS,
    index: int | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Return leaf assignments for all students (or the one at ``index``) and the rule table."""
    nodes = trees.nodes(importance).filter(col("months").isin(*horizons))

    def assign_leaves() -> DataFrame:
        students = trees.students()
        selected = students if index is None else row_at(students, ENROLMENT_KEY, index)
        return route_to_leaves(tree_inputs(selected, horizons), nodes, ENROLMENT_KEY)

    routed, rule_table = run_concurrently(
        nodes.sparkSession, assign_leaves, lambda: explanations.build_rule_table(nodes)
    )
    return routed, rule_table


def decision_paths(
    spark: SparkSession,
    source_dir: str,
    importance: float = 1,
    trees_dir: str | None = None,
) -> DataFrame:
    """Return the root-to-leaf splits per student and horizon, with values and descriptions."""
    routed, rule_table = _route_students(
        StoredTrees(spark, source_dir, trees_dir), importance
    )
    return explanations.explain_path_steps(routed, rule_table).select(
        "months",
        *ENROLMENT_KEY,
        "step",
        "node_no",
        "feature",
        "threshold",
        "value",
        "sentence",
    )


def contrastive_rules(
    spark: SparkSession,
    source_dir: str,
    importance: float = 1,
    trees_dir: str | None = None,
) -> DataFrame:
    """Return the rules each student must satisfy to reach the nearest opposite-class leaf."""
    routed, rule_table = _route_students(
        StoredTrees(spark, source_dir, trees_dir), importance
    )
    rules = explanations.explain_contrastive_rules(routed, rule_table)
    return rules.select("months", *ENROLMENT_KEY, "feature", "foil_no", *_RULE_COLUMNS)


def supporting_rules(
    spark: SparkSession,
    source_dir: str,
    importance: float = 1,
    trees_dir: str | None = None,
) -> DataFrame:
    """Return the rules supporting each prediction that the contrastive rules do not cover."""
    routed, rule_table = _route_students(
        StoredTrees(spark, source_dir, trees_dir), importance
    )
    rules = explanations.explain_supporting_rules(routed, rule_table)
    return rules.select("months", *ENROLMENT_KEY, "feature", *_RULE_COLUMNS)


def actionable_advice(
    spark: SparkSession,
    source_dir: str,
    importance: float = 1,
    trees_dir: str | None = None,
) -> DataFrame:
    """Find the fewest score or click features to raise for a Pass, per flagged student and horizon.

    The nearest opposite-class leaf often differs in a non-actionable feature such as region or age,
    so only leaves reachable by increasing scores or clicks are considered.
    """
    routed, rule_table = _route_students(
        StoredTrees(spark, source_dir, trees_dir), importance
    )
    return advise(routed, rule_table, ["months", *ENROLMENT_KEY])


def risk_contributions(
    spark: SparkSession,
    source_dir: str,
    importance: float = 1,
    trees_dir: str | None = None,
) -> DataFrame:
    """Decompose each student's Fail probability into a base value and per-feature contributions.

    Rules only show which features mattered. Each tree feature's contribution is its exact Shapley
    value, which measures how much it raises or lowers the student's risk.
    """
    trees = StoredTrees(spark, source_dir, trees_dir)
    contributions = shapley_contributions(
        tree_inputs(trees.students()), trees.nodes(importance), ENROLMENT_KEY
    )
    return contributions.drop("importance")


def explain_predictions(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    importance: float = 1,
    months: int = 6,
    trees_dir: str | None = None,
) -> DataFrame:
    """Write one tree's prediction, decision path, contrastive and supporting rules per student."""
    trees = StoredTrees(spark, source_dir, trees_dir)
    routed, rule_table = _route_students(trees, importance, [months])
    output = OutputFolder.for_job(spark, output_dir, "explain_predictions")
    return output.write(
        "explanations",
        explanations.explain(routed, rule_table, ENROLMENT_KEY).drop("rules"),
    )


def write_report(explained: DataFrame, output: OutputFolder) -> None:
    """Write explanations as a text report for tutors."""
    heading = format_string("Student %d of %s %s", "id_student", *COURSE_KEY)
    output.write_text(
        "explanation_text", explained.select(explanations.format_report(heading))
    )


def explain_one_sample(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    importance: float = 1,
    months: int = 6,
    index: int = 5,
    trees_dir: str | None = None,
) -> DataFrame:
    """Explain one student's prediction, and write it as a table and a text report.

    ``index`` is the student's 0-based position in enrolment key order.
    """
    trees = StoredTrees(spark, source_dir, trees_dir)
    routed, rule_table = _route_students(trees, importance, [months], index)
    output = OutputFolder.for_job(spark, output_dir, "explain_one_sample")
    explained = explanations.explain(routed, rule_table, ENROLMENT_KEY).drop("rules")
    result = output.write("explanation", explained)
    write_report(result, output)
    return result


def common_fail_reasons(
    spark: SparkSession,
    source_dir: str,
    importance: float = 1,
    trees_dir: str | None = None,
) -> DataFrame:
    """Rank features by frequency in flagged students' contrastive rules, per course and horizon."""
    routed, rule_table = _route_students(
        StoredTrees(spark, source_dir, trees_dir), importance
    )
    fail_leaves = rule_table.filter(f"prediction = {FAIL}")
    keys = [*COURSE_KEY, "months"]
    violation_distance = rule_violation_distance(col("value"), col("low"), col("high"))
    feature_stats = (
        explanations.explain_contrastive_rules(routed, fail_leaves)
        .groupBy(*keys, "feature")
        .agg(count("*").alias("n_students"), avg(violation_distance).alias("mean_gap"))
    )
    fail_counts = (
        routed.join(fail_leaves, LEAF).groupBy(keys).agg(count("*").alias("n_flagged"))
    )
    rank_window = Window.partitionBy(keys).orderBy(desc("n_students"), "feature")
    return feature_stats.join(fail_counts, keys).select(
        *keys,
        "feature",
        "n_students",
        expr("n_students / n_flagged AS share"),
        "mean_gap",
        row_number().over(rank_window).alias("place"),
    )
