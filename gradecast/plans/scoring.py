"""Jobs that score current students with the stored trees and evaluate the predictions.

See `gradecast.plans.stored_trees` for how the trees are loaded and how ``trees_dir`` is used.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    explode,
    expr,
    lag,
    lit,
    row_number,
    try_divide,
)

from gradecast.functions.numbers import safe_divide
from gradecast.functions.outcomes import FAIL, PASS
from gradecast.models.tree_fitting import IMPORTANCES
from gradecast.models.tree_scoring import leaf_counts, predict
from gradecast.models.tree_structure import LEAF
from gradecast.operators import metrics
from gradecast.operators.encoding import indicator_name
from gradecast.operators.horizons import IS_STILL_REGISTERED, tree_inputs
from gradecast.plans import derived
from gradecast.plans.stored_trees import StoredTrees
from gradecast.schema import (
    COURSE_KEY,
    DAYS_PER_MONTH,
    ENROLMENT_KEY,
    STUDENT_CATEGORIES,
    STUDENT_FIRST_KEY,
    TREE_KEY,
)
from gradecast.sources.outputs import OutputFolder

_METRICS = ["accuracy", "precision", "recall"]


def _predictions(
    trees: StoredTrees, *keep: str, importance: float | None = None
) -> DataFrame:
    return predict(
        tree_inputs(trees.students()), trees.nodes(importance), [*ENROLMENT_KEY, *keep]
    )


def _leaf_counts(
    spark: SparkSession, source_dir: str, trees_dir: str | None
) -> DataFrame:
    trees = StoredTrees(spark, source_dir, trees_dir)
    return leaf_counts(tree_inputs(trees.students()), trees.nodes())


def predict_stored_trees(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    trees_dir: str | None = None,
) -> DataFrame:
    """Score every student with every stored tree, returning the leaf, class and Fail share."""
    predictions_df = _predictions(StoredTrees(spark, source_dir, trees_dir), "label")
    output = OutputFolder.for_job(spark, output_dir, "predict_stored_trees")
    columns = [
        *TREE_KEY,
        *ENROLMENT_KEY,
        "leaf_no",
        "prediction",
        "fail_share",
        "label",
    ]
    return output.write("predictions", predictions_df.select(columns))


def score_stored_trees(
    spark: SparkSession, source_dir: str, trees_dir: str | None = None
) -> DataFrame:
    """Compute confusion counts, accuracy, and Fail precision and recall for each stored tree."""
    return metrics.pass_fail_scores(
        _leaf_counts(spark, source_dir, trees_dir), TREE_KEY
    )


def score_pivot(
    spark: SparkSession,
    source_dir: str,
    importances: Sequence[float] = IMPORTANCES,
    trees_dir: str | None = None,
) -> DataFrame:
    """Pivot each metric by month and importance to help choose the Fail class weight."""
    scores_df = score_stored_trees(spark, source_dir, trees_dir)
    return metrics.score_pivot(scores_df, _METRICS, importances)


def score_curves(
    spark: SparkSession, source_dir: str, trees_dir: str | None = None
) -> DataFrame:
    """Return each metric by month, showing the gain from an additional month of data."""
    return metrics.score_curves(
        score_stored_trees(spark, source_dir, trees_dir), _METRICS
    )


def scores_by_student_group(
    spark: SparkSession, source_dir: str, trees_dir: str | None = None
) -> DataFrame:
    """Compute each tree's metrics by group (gender, region, etc.) to compare flags and misses."""
    trees = StoredTrees(spark, source_dir, trees_dir)
    groups = [indicator_name(lit(column), col(column)) for column in STUDENT_CATEGORIES]
    encoded_df = trees.encode(
        derived.build_graded_features(trees.tables).withColumn("groups", array(groups))
    )
    inputs_df = tree_inputs(encoded_df.filter("label IS NOT NULL"))
    predictions_df = predict(inputs_df, trees.nodes(), ["groups", "label"])
    group_keys = [*TREE_KEY, "group_name"]
    exploded_df = predictions_df.withColumn("group_name", explode("groups"))
    counts_df = metrics.count_labels(exploded_df, [*group_keys, "prediction"])
    return metrics.pass_fail_scores(counts_df, group_keys).select(
        *group_keys,
        "n",
        expr("true_fail + false_pass AS n_fail"),
        expr("true_fail + false_fail AS n_flagged"),
        *_METRICS,
        safe_divide("false_fail", expr("false_fail + true_pass")).alias(
            "false_alarm_rate"
        ),
    )


def fail_threshold_sweep(
    spark: SparkSession,
    source_dir: str,
    percents: Sequence[int] = tuple(range(10, 100, 10)),
    trees_dir: str | None = None,
) -> DataFrame:
    """Compute each tree's precision and recall at each Fail share threshold in ``percents``."""
    is_flagged = "100 * fail_mass >= percent * (fail_mass + pass_mass)"
    counts_df = (
        _leaf_counts(spark, source_dir, trees_dir)
        .withColumn("percent", explode(lit(list(percents))))
        .withColumn("prediction", expr(f"if({is_flagged}, {FAIL}, {PASS})"))
    )
    return metrics.pass_fail_scores(counts_df, [*TREE_KEY, "percent"]).selectExpr(
        *TREE_KEY,
        "percent",
        "true_fail + false_fail AS n_flagged",
        "true_fail",
        "precision",
        "recall",
    )


def tree_ranking_quality(
    spark: SparkSession, source_dir: str, trees_dir: str | None = None
) -> DataFrame:
    """Compute each stored tree's ROC AUC, a threshold-independent measure of its risk ranking.

    ``auc`` is the probability that a failing student gets a higher Fail share than a passing one,
    with ties counted as half. It is null for a tree evaluated on only one class.
    """
    tree_window = Window.partitionBy(TREE_KEY)
    n_pass_below = (
        F.sum("n_pass").over(tree_window.orderBy("fail_share")) - col("n_pass") / 2
    )
    count_aggs = [expr(f"sum({name}) AS {name}") for name in ("n_fail", "n_pass")]
    auc = (
        "try_divide(sum(n_fail * outranked), double(sum(n_fail)) * sum(n_pass)) AS auc"
    )
    return (
        _leaf_counts(spark, source_dir, trees_dir)
        .groupBy(*TREE_KEY, "fail_share")
        .agg(*count_aggs)
        .withColumn("outranked", n_pass_below)
        .groupBy(TREE_KEY)
        .agg(*count_aggs, expr(auc))
    )


def leaf_calibration(
    spark: SparkSession, source_dir: str, trees_dir: str | None = None
) -> DataFrame:
    """Compare each leaf's stored and observed Fail shares to detect drift that calls for a refit.

    ``weighted_share`` applies the training class weights, so it is comparable to ``stored_share``.
    """
    tree_window = Window.partitionBy(TREE_KEY)
    fail_mass = col("importance") * safe_divide(
        "n_fail", F.sum("n_fail").over(tree_window)
    )
    pass_mass = safe_divide("n_pass", F.sum("n_pass").over(tree_window))
    return _leaf_counts(spark, source_dir, trees_dir).select(
        *LEAF,
        "n_fail",
        "n_pass",
        col("fail_share").alias("stored_share"),
        expr("try_divide(n_fail, n_fail + n_pass) AS observed_share"),
        try_divide(fail_mass, fail_mass + pass_mass).alias("weighted_share"),
    )


def first_flagged_month(
    spark: SparkSession, source_dir: str, trees_dir: str | None = None
) -> DataFrame:
    """Return each student's first flagged month, flag stability and lead days to unregistration."""
    trees = StoredTrees(spark, source_dir, trees_dir)
    predictions_df = _predictions(trees, "date_unregistration", "label")
    month_window = Window.partitionBy(*STUDENT_FIRST_KEY, "importance").orderBy(
        "months"
    )
    first_month = f"min(if(prediction = {FAIL}, months, NULL))"
    last_change = "max(if(prediction <=> previous, NULL, months))"
    return (
        predictions_df.withColumn("previous", lag("prediction").over(month_window))
        .groupBy("importance", *ENROLMENT_KEY)
        .agg(
            expr(f"{first_month} AS first_month"),
            expr(f"int(count_if(prediction = {FAIL})) AS n_flagged"),
            expr("int(count_if(prediction != previous)) AS n_changes"),
            expr(
                f"if(max_by(prediction, months) = {FAIL}, {last_change}, NULL) AS steady_from"
            ),
            expr(
                f"max(date_unregistration) - {DAYS_PER_MONTH}L * {first_month} AS lead_days"
            ),
            expr("max(label) AS label"),
        )
    )


def course_watch_list(
    spark: SparkSession,
    source_dir: str,
    importance: float = 1,
    length: int = 20,
    trees_dir: str | None = None,
) -> DataFrame:
    """Return the highest-risk flagged students per course and month for tutors to contact.

    Only students who are still registered are included. Spark applies the top-N limit map-side,
    so a large course is not sorted in a single task.
    """
    trees = StoredTrees(spark, source_dir, trees_dir)
    risk_window = Window.partitionBy(*COURSE_KEY, "months").orderBy(
        desc("fail_share"), "average_score", "id_student"
    )
    return (
        _predictions(
            trees, "date_unregistration", "average_score", importance=importance
        )
        .filter(f"prediction = {FAIL}")
        .filter(IS_STILL_REGISTERED)
        .withColumn("place", row_number().over(risk_window))
        .filter(col("place") <= length)
        .select(
            *COURSE_KEY, "months", "place", "id_student", "fail_share", "average_score"
        )
    )
