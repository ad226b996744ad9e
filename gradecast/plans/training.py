"""Train and evaluate the grid of pass/fail decision trees."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from gradecast.functions.outcomes import encode_label
from gradecast.models.tree_design import STANDARD_TREES, TreeDesign
from gradecast.models.tree_fitting import IMPORTANCES, fit_tree_grid, importance_type
from gradecast.models.tree_scoring import predict, prediction_checksum
from gradecast.operators import metrics, sampling
from gradecast.operators.encoding import Vocabulary
from gradecast.operators.enrolments import filter_graded, join_registration
from gradecast.operators.horizons import (
    IS_STILL_REGISTERED,
    ORDINAL_CATEGORIES,
    labelled_rows,
    tree_inputs,
)
from gradecast.operators.point_in_time import AS_OF_FEATURES, features_as_of_horizons
from gradecast.plans import derived
from gradecast.plans.stored_trees import save_trees
from gradecast.runtime import local_table, materialize, run_concurrently
from gradecast.schema import ENROLMENT_KEY, STUDENT_CATEGORIES, TREE_KEY
from gradecast.sources.outputs import OutputFolder
from gradecast.sources.tables import SourceTables

IS_TRAINING_ROW = "split = 'train'"
_IS_TEST_ROW = "split = 'test'"
_TEST_METRICS = ["test_accuracy", "precision", "recall"]

_POINT_IN_TIME_COLUMNS = [
    *ORDINAL_CATEGORIES,
    "num_of_prev_attempts",
    "studied_credits",
    *AS_OF_FEATURES,
]
_POINT_IN_TIME_TREES = TreeDesign(columns_at=lambda months: _POINT_IN_TIME_COLUMNS)


def stratified_split(
    spark: SparkSession,
    source_dir: str,
    test_share: float = 0.1,
    seed: int = sampling.SPLIT_SEED,
) -> DataFrame:
    """Randomly split labelled enrolments into train and test sets with exact class proportions."""
    graded = filter_graded(derived.active_enrolments(SourceTables(spark, source_dir)))
    labels = materialize(labelled_rows(graded).select(*ENROLMENT_KEY, "label"))
    return sampling.stratified_split(labels, "label", ENROLMENT_KEY, test_share, seed)


def class_weights(
    spark: SparkSession, source_dir: str, importances: Sequence[float] = IMPORTANCES
) -> DataFrame:
    """Compute balanced training class weights, scaling the Fail weight by each importance."""
    train = stratified_split(spark, source_dir).filter(IS_TRAINING_ROW)
    sizes = sampling.class_sizes(train, "label")
    rows = [
        (importance, label, sizes[label], float(weight))
        for importance in importances
        for label, weight in sampling.balanced_weights(sizes, importance).items()
    ]
    schema = f"importance {importance_type(importances)}, label int, n_rows bigint, weight double"
    return local_table(spark, rows, schema)


def score_grid(
    inputs: DataFrame, nodes: DataFrame, design: TreeDesign = STANDARD_TREES
) -> DataFrame:
    """Compute train and test metrics for each tree in a single pass."""
    predictions = predict(inputs, nodes, ["label", "split"], design)
    counts = metrics.count_labels(predictions, [*TREE_KEY, "split", "prediction"])
    metric_specs = {
        "n_train": ("train", "n"),
        "n_test": ("test", "n"),
        "test_fail": ("test", "true_fail + false_pass"),
        "true_fail": ("test", "true_fail"),
        "false_fail": ("test", "false_fail"),
        "train_accuracy": ("train", "accuracy"),
        "test_accuracy": ("test", "accuracy"),
        "precision": ("test", "precision"),
        "recall": ("test", "recall"),
    }
    agg_exprs = [
        expr(f"sum(if(split = '{split}', {metric_expr}, 0)) AS {name}")
        for name, (split, metric_expr) in metric_specs.items()
    ]
    scores = metrics.pass_fail_scores(counts, [*TREE_KEY, "split"])
    return (
        nodes.filter("node_no = 0")
        .join(scores, TREE_KEY, "left")
        .groupBy(TREE_KEY)
        .agg(*agg_exprs)
    )


def write_scores(
    scores: DataFrame,
    importances: Sequence[float],
    output: OutputFolder,
    horizon_col: str = "months",
) -> DataFrame:
    """Write the `score_grid` result, with CSV exports in full, by metric and by importance."""
    results = output.subfolder("results")
    tree_key = ["importance", horizon_col]
    stored = results.write("scores", scores.orderBy(tree_key))
    pivots = metrics.score_pivot(
        stored, ["train_accuracy", *_TEST_METRICS], importances, horizon_col
    )
    curves = stored.select(*tree_key, *_TEST_METRICS)
    run_concurrently(
        output.spark,
        partial(results.write_csv, "scores_csv", stored),
        partial(
            results.write_csv,
            "pivots",
            pivots.orderBy("metric", horizon_col),
            ["metric"],
        ),
        partial(results.write_csv, "curves", curves.orderBy(tree_key), ["importance"]),
    )
    return stored


def _fit_on_split(
    tables: SourceTables,
    importances: Sequence[float],
    monthly_clicks: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame, Vocabulary]:
    rows, vocabulary = derived.build_tree_rows(tables, monthly_clicks)
    inputs = tree_inputs(sampling.stratified_split(rows, "label", ENROLMENT_KEY))
    return (
        inputs,
        fit_tree_grid(inputs.filter(IS_TRAINING_ROW), vocabulary, importances),
        vocabulary,
    )


def train_tree_grid(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    importances: Sequence[float] = IMPORTANCES,
) -> DataFrame:
    """Fit a tree per Fail importance and horizon, and evaluate each on the test set.

    Writes to the results folder the scores as CSV, a months-by-importance pivot table for each
    metric, and the test metrics by month for each importance.
    """
    inputs, nodes, _ = _fit_on_split(SourceTables(spark, source_dir), importances)
    output = OutputFolder.for_job(spark, output_dir, "train_tree_grid")
    return write_scores(score_grid(inputs, nodes), importances, output)


def export_fitted_trees(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    importances: Sequence[float] = IMPORTANCES,
) -> DataFrame:
    """Fit the tree grid and save it as a node table that can be used as ``stored_trees``.

    The job fails unless the reloaded and fitted trees produce identical predictions.
    """
    inputs, fitted, vocabulary = _fit_on_split(
        SourceTables(spark, source_dir), importances
    )
    output = OutputFolder.for_job(spark, output_dir, "export_fitted_trees")
    reloaded = save_trees(fitted, vocabulary, output)
    checksum_actions = [
        partial(prediction_checksum, inputs, nodes) for nodes in (fitted, reloaded)
    ]
    fitted_checksum, reloaded_checksum = run_concurrently(spark, *checksum_actions)
    if fitted_checksum != reloaded_checksum:
        raise RuntimeError(
            f"The trees saved in {output.path} predict differently once reloaded."
        )
    return reloaded


def score_new_cohort(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    importance: float = 1,
) -> DataFrame:
    """Fit trees on earlier presentations, save them, and score the latest one at each horizon."""
    rows, vocabulary = derived.build_tree_rows(SourceTables(spark, source_dir))
    earlier_cohorts, latest_cohort = sampling.split_latest_cohort(rows)
    train = tree_inputs(earlier_cohorts.filter("label IS NOT NULL"))
    fitted = fit_tree_grid(train, vocabulary, [importance]).filter("n_rows > 0")
    output = OutputFolder.for_job(spark, output_dir, "score_new_cohort")
    reloaded = save_trees(fitted, vocabulary, output)
    predictions = predict(
        tree_inputs(latest_cohort), reloaded, [*ENROLMENT_KEY, "label"]
    )
    return output.write("predictions", predictions.drop("importance", "leaf_no"))


def _point_in_time_inputs(
    tables: SourceTables, monthly_clicks: DataFrame, baseline_split: DataFrame
) -> tuple[DataFrame, Vocabulary]:
    """Build point-in-time features and a train/test split for students registered at each horizon.

    Students in ``baseline_split`` keep their assignment. The rest are split separately.
    """
    info = tables["student_info"]
    vocabulary = Vocabulary.fit(info, STUDENT_CATEGORIES)
    labelled = info.withColumn("label", encode_label())
    students = vocabulary.only(ORDINAL_CATEGORIES).with_codes(labelled)
    # Course means must be computed over all students, not just those with a known result.
    features = features_as_of_horizons(
        students,
        monthly_clicks,
        derived.build_submissions(tables),
        tables["assessments"],
    )
    unassigned = students.select(*ENROLMENT_KEY, "label").join(
        baseline_split, ENROLMENT_KEY, "left_anti"
    )
    unassigned = sampling.stratified_split(
        materialize(unassigned), "label", ENROLMENT_KEY
    )
    split = baseline_split.union(unassigned.select(baseline_split.columns))
    registered = join_registration(split, tables["student_registration"])
    # A missing grade is informative, so fill nulls with a sentinel that a tree split can isolate.
    active = features.join(registered, ENROLMENT_KEY).filter(IS_STILL_REGISTERED)
    return materialize(active.fillna(-1, _POINT_IN_TIME_COLUMNS)), vocabulary


def point_in_time_tree_scores(
    spark: SparkSession, source_dir: str, importances: Sequence[float] = IMPORTANCES
) -> DataFrame:
    """Compute the `train_tree_grid` metrics as in production, without look-ahead bias.

    These trees use only the `point_in_time_features` for their month. They cover every student
    still registered at that point, including those with no clicks or submissions.

    The ``live_`` and ``hindsight_`` metrics compare them with the baseline trees on the same
    ``n_compared`` students: those in the baseline test set who were still registered that month.
    """
    tables = SourceTables(spark, source_dir)
    monthly_clicks = materialize(derived.click_totals(tables))
    baseline_inputs, baseline_nodes, _ = _fit_on_split(
        tables, importances, monthly_clicks
    )
    baseline_split = baseline_inputs.filter("months = 1").select(
        *ENROLMENT_KEY, "split"
    )
    inputs, vocabulary = _point_in_time_inputs(tables, monthly_clicks, baseline_split)
    nodes = fit_tree_grid(
        inputs.filter(IS_TRAINING_ROW), vocabulary, importances, _POINT_IN_TIME_TREES
    )

    def prefix_metrics(prefix: str, scores: DataFrame) -> DataFrame:
        metric_exprs = [
            f"{name} AS {prefix}_{name.removeprefix('test_')}" for name in _TEST_METRICS
        ]
        return scores.selectExpr(*TREE_KEY, "n_test AS n_compared", *metric_exprs)

    # The comparison reports only test metrics, so there is no need to rescore the training rows.
    shared = inputs.filter(_IS_TEST_ROW).join(
        baseline_split.filter(_IS_TEST_ROW), ENROLMENT_KEY, "semi"
    )
    live = score_grid(shared, nodes, _POINT_IN_TIME_TREES)
    hindsight = score_grid(
        baseline_inputs.filter(_IS_TEST_ROW).filter(IS_STILL_REGISTERED), baseline_nodes
    )
    comparison = prefix_metrics("live", live).join(
        prefix_metrics("hindsight", hindsight), [*TREE_KEY, "n_compared"]
    )
    return score_grid(inputs, nodes, _POINT_IN_TIME_TREES).join(comparison, TREE_KEY)
