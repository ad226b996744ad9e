"""Reports on the predictive power of features and on feature drift between cohorts."""

from pyspark.sql import DataFrame, SparkSession

from gradecast.operators import feature_analysis
from gradecast.operators.horizons import labelled_rows, progress_features, tree_inputs
from gradecast.operators.profiling import melt
from gradecast.plans import derived
from gradecast.schema import CONTEXT_FEATURES, NUMERIC_FEATURES
from gradecast.sources.tables import SourceTables


def _labelled_values(tables: SourceTables, feature_cols: list[str]) -> DataFrame:
    """Unpivot to one row per labelled enrolment, horizon and non-null feature."""
    labelled = labelled_rows(derived.build_graded_features(tables))
    inputs = tree_inputs(labelled.filter("label IS NOT NULL"))
    melted = melt(
        inputs, feature_cols, "double", keep=["months", "label"], label="feature"
    )
    return melted.filter("value IS NOT NULL")


def best_single_cutoffs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find the threshold that best separates Fail from Pass, per horizon and progress feature."""
    melted = _labelled_values(SourceTables(spark, source_dir), progress_features())
    return feature_analysis.find_best_thresholds(melted, ["months", "feature"])


def feature_outcome_correlation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute each numeric feature's correlation with passing, per horizon."""
    feature_cols = [*CONTEXT_FEATURES, *progress_features()]
    melted = _labelled_values(SourceTables(spark, source_dir), feature_cols)
    return feature_analysis.label_correlations(melted, ["months", "feature"])


def cohort_feature_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Measure each presentation's feature drift from all earlier ones, to detect stale models."""
    graded = derived.build_graded_features(SourceTables(spark, source_dir))
    melted = melt(
        graded, NUMERIC_FEATURES, "double", keep=["code_presentation"], label="feature"
    )
    return feature_analysis.compute_cohort_drift(melted, "code_presentation")
