"""Tune the Fail class weight by cross-validation."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import least, lit, row_number

from gradecast.models.tree_fitting import fit_tree_grid, fit_trees
from gradecast.models.tree_scoring import leaf_counts
from gradecast.operators import metrics, sampling
from gradecast.operators.horizons import tree_inputs
from gradecast.plans import derived
from gradecast.plans.stored_trees import save_trees
from gradecast.plans.training import IS_TRAINING_ROW
from gradecast.runtime import materialize, run_concurrently
from gradecast.schema import ENROLMENT_KEY, TREE_KEY
from gradecast.sources.outputs import OutputFolder
from gradecast.sources.tables import SourceTables

_REPORTED_METRICS = ["true_fail", "false_fail", "precision", "recall"]


def choose_importances(scores: DataFrame, target_recall: float) -> DataFrame:
    """Flag as ``chosen`` the lowest importance per horizon that reaches the target recall.

    Falls back to the importance with the highest recall if none reaches the target.
    """
    capped_recall = least("recall", lit(target_recall))
    rank_window = Window.partitionBy("months").orderBy(
        capped_recall.desc(), "importance"
    )
    return scores.withColumn("chosen", row_number().over(rank_window) == 1)


def tune_fail_importance(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    importances: Sequence[float] = (1, 1.5, 2, 3),
    folds: int = 3,
    target_recall: float = 0.8,
) -> DataFrame:
    """Find the lowest Fail importance per horizon that reaches the target recall.

    Runs stratified k-fold cross-validation on the training set. The selected trees are then refit
    on all folds and saved to ``trees``. Only those trees are evaluated on the test set.
    """
    importances = sorted(set(map(float, importances)))
    rows, vocabulary = derived.build_tree_rows(SourceTables(spark, source_dir))
    split = sampling.stratified_split(rows, "label", ENROLMENT_KEY)
    train = sampling.stratified_folds(
        split.filter(IS_TRAINING_ROW), "label", ENROLMENT_KEY, folds
    )
    train = materialize(train)

    def evaluate_fold(fold: int) -> DataFrame:
        nodes = fit_tree_grid(
            tree_inputs(train.filter(f"fold != {fold}")), vocabulary, importances
        )
        return leaf_counts(tree_inputs(train.filter(f"fold = {fold}")), nodes)

    fold_counts = run_concurrently(
        spark, *[partial(evaluate_fold, fold) for fold in range(folds)]
    )
    cv_scores = metrics.pass_fail_scores(
        reduce(DataFrame.union, fold_counts), TREE_KEY
    ).selectExpr(*TREE_KEY, "n", "true_fail + false_pass AS n_fail", *_REPORTED_METRICS)
    cv_scores = materialize(choose_importances(cv_scores, target_recall))

    chosen_keys = map(tuple, cv_scores.filter("chosen").select(TREE_KEY).collect())
    output = OutputFolder.for_job(spark, output_dir, "tune_fail_importance")
    nodes = save_trees(
        fit_trees(tree_inputs(train), vocabulary, chosen_keys), vocabulary, output
    )
    test_counts = leaf_counts(
        tree_inputs(split.filter(f"NOT {IS_TRAINING_ROW}")), nodes
    )
    test_scores = metrics.pass_fail_scores(test_counts, TREE_KEY).selectExpr(
        *TREE_KEY, "precision AS test_precision", "recall AS test_recall"
    )
    result = output.write(
        "results/scores",
        cv_scores.join(test_scores, TREE_KEY, "left").orderBy(TREE_KEY),
    )
    output.write_csv("results/scores_csv", result)
    return result
