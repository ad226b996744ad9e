"""Find the earliest period in a course at which at-risk predictions are reliable."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, element_at, least, try_divide, when

from gradecast.models.tree_design import TreeDesign
from gradecast.models.tree_fitting import fit_tree_grid
from gradecast.operators import enrolments
from gradecast.operators.encoding import Vocabulary
from gradecast.operators.horizons import encode_for_trees
from gradecast.operators.periods import period_columns, period_inputs
from gradecast.operators.sampling import stratified_split
from gradecast.plans import derived
from gradecast.plans.training import IS_TRAINING_ROW, score_grid, write_scores
from gradecast.runtime import materialize, run_concurrently
from gradecast.schema import ENROLMENT_KEY, STUDENT_CATEGORIES, TREE_KEY, FeatureLayout
from gradecast.sources.outputs import OutputFolder
from gradecast.sources.tables import SourceTables


def mark_earliest_qualifying_period(scores: DataFrame, target: float) -> DataFrame:
    """Flag the first ``period`` per importance where both precision and recall reach the target."""
    qualifying_period = when(least("precision", "recall") >= target, col("period"))
    earliest_period = F.min(qualifying_period).over(Window.partitionBy("importance"))
    return scores.withColumn("earliest", col("period").eqNullSafe(earliest_period))


def _feature_coverage(inputs: DataFrame, layout: FeatureLayout) -> DataFrame:
    """Aggregate the assessment scores and clicks available to each period's trees."""
    period_clicks = element_at(array(layout.click_periods), col("months"))
    return inputs.groupBy("months").agg(
        F.sum("n_scores").alias("n_scores"),
        F.sum(period_clicks).alias("period_clicks"),
        try_divide(F.sum("score_sum"), F.sum("n_scores")).alias("mean_score"),
    )


def earliest_reliable_warning(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    days: int = 14,
    periods: int = 15,
    slots: int = 10,
    importances: Sequence[float] = (1, 1.5),
    target: float = 0.7,
) -> DataFrame:
    """Fit and evaluate a tree per period of ``days`` days, and find the earliest reliable one.

    Unlike the monthly trees, these use an assessment score only once it is submitted. ``earliest``
    flags the first period per importance where both precision and recall reach the target.
    ``n_scores``, ``mean_score`` and ``period_clicks`` show feature coverage for labelled students.

    Writes the feature table for this layout to ``extended``, plus the same results folder as
    `train_tree_grid`. The logs are scanned once, regardless of the number of periods.
    """
    layout = FeatureLayout(days, periods, slots)
    importances = sorted(set(map(float, importances)))
    output = OutputFolder.for_job(spark, output_dir, "earliest_reliable_warning")
    base = derived.build_base_features(
        SourceTables(spark, source_dir), layout=layout, with_slot_days=True
    )
    features = enrolments.with_course_difficulty(base)
    graded = enrolments.filter_graded(features)
    vocabulary, _ = run_concurrently(
        spark,
        partial(Vocabulary.fit, graded, STUDENT_CATEGORIES),
        partial(output.write, "extended", features.select(layout.columns)),
    )

    encoded = materialize(encode_for_trees(graded, vocabulary))
    inputs = period_inputs(stratified_split(encoded, "label", ENROLMENT_KEY), layout)
    design = TreeDesign(partial(period_columns, layout), n_horizons=periods)
    nodes = fit_tree_grid(
        inputs.filter(IS_TRAINING_ROW), vocabulary, importances, design
    )

    scores = score_grid(inputs, nodes, design)
    coverage = _feature_coverage(inputs, layout)
    report = (
        scores.join(coverage, "months", "left")
        .fillna(0, ["n_scores", "period_clicks"])
        .select(*TREE_KEY, *coverage.columns[1:], *scores.columns[len(TREE_KEY) :])
        .withColumnRenamed("months", "period")
    )
    return write_scores(
        mark_earliest_qualifying_period(report, target), importances, output, "period"
    )
