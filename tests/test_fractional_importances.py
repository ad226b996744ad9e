import pandas as pd

from gradecast.operators.metrics import importance_column, score_pivot
from gradecast.plans import explaining, scoring, training
from gradecast.plans.study import run_risk_study
from gradecast.runtime import local_table
from gradecast.schema import ENROLMENT_KEY
from tests.campus import CAMPUS_ROWS
from tests.support import assert_same_table, rows_of, write_sources


def test_distinct_importances_get_unique_sanitized_column_names():
    names = [importance_column(value) for value in (2, 2.0, 20, 1.5, 15, 0.15, 1e-5)]
    assert names == [
        f"importance_{suffix}" for suffix in "2 2 20 1_5 15 0_15 0_00001".split()
    ]


def test_pivot_scores_matches_manually_calculated_values(spark):
    rows = [(1.0, 1, 0.5), (1.5, 1, 0.7), (0.1, 1, 0.7), (1.0, 2, 0.6)]
    scores_df = local_table(spark, rows, "importance double, months int, recall double")
    pivot_df = score_pivot(scores_df, ["recall"], [0.1, 1, 1.0, 1.5])
    assert pivot_df.columns[2:-1] == [
        "importance_0_1",
        "importance_1",
        "importance_1_5",
    ]
    assert rows_of(pivot_df) == [
        ("recall", 1, 0.7, 0.5, 0.7, 0.1),
        ("recall", 2, None, 0.6, None, 1),
    ]


def test_class_weights_and_tree_grid_accept_fractional_importances(spark, tmp_path):
    source_dir = write_sources(tmp_path / "source", **CAMPUS_ROWS)
    # One of the two failing students is held out.
    assert rows_of(training.class_weights(spark, source_dir, [1.5])) == [
        (1.5, 0, 1, 2.25),
        (1.5, 1, 2, 0.75),
    ]
    scores_df = training.train_tree_grid(spark, source_dir, str(tmp_path), [1, 1.5])
    assert rows_of(scores_df.groupBy("importance").count()) == [(1, 7), (1.5, 7)]
    pivot_pdf = pd.concat(
        map(pd.read_csv, tmp_path.glob("results/pivots/metric=recall/*.csv"))
    )
    assert list(pivot_pdf.importance_1) == list(pivot_pdf.importance_1_5) == [1] * 7


def test_study_saves_fractional_importance_trees_for_downstream_jobs(
    spark, awkward, tmp_path
):
    study_df = run_risk_study(spark, awkward, str(tmp_path), [1.1])
    trees_dir = str(tmp_path / "trees")
    columns = [*ENROLMENT_KEY, "leaf_no", "prediction"]
    explanations_df = explaining.explain_predictions(
        spark, awkward, importance=1.1, trees_dir=trees_dir
    )
    assert not study_df.isEmpty()
    assert_same_table(
        explanations_df.join(study_df, ENROLMENT_KEY, "semi")[columns],
        study_df[columns],
    )
    pivot_df = scoring.score_pivot(spark, awkward, [1.1], trees_dir)
    assert (
        pivot_df.where("importance_1_1 > 0 AND best_importance = 1.1").count() == 3 * 7
    )
