import numpy as np
import pytest

from gradecast.operators.sampling import stratified_folds
from gradecast.plans import scoring, training
from gradecast.plans.tuning import choose_importances, tune_fail_importance
from gradecast.runtime import local_table
from gradecast.schema import ENROLMENT_KEY, TREE_KEY
from tests.brute_force import balanced, predict_greedy_tree
from tests.support import run_reference_query, rows_of
from tests.test_trees import feature_table


def test_folds_are_stratified_and_independent_of_partitioning(spark):
    input_df = spark.range(100).selectExpr("id", "int(id < 10) AS label")
    folds_df, repartitioned_folds_df = (
        stratified_folds(df, "label", ["id"], 3)
        for df in (input_df, input_df.repartition(5))
    )
    assert rows_of(folds_df) == rows_of(repartitioned_folds_df)
    assert [n for *_, n in rows_of(folds_df.groupBy("label", "fold").count())] == [
        30,
        30,
        30,
        4,
        3,
        3,
    ]


def test_chooses_smallest_importance_meeting_target_or_falls_back_to_max_recall(spark):
    rows = zip([1.0, 1.5, 2.0] * 2, [1, 1, 1, 2, 2, 2], [0.7, 0.8, 0.9, 0.5, 0.6, 0.6])
    metrics_df = local_table(
        spark, rows, "importance double, months int, recall double"
    )
    assert rows_of(choose_importances(metrics_df, 0.8).where("chosen"), *TREE_KEY) == [
        (1.5, 1),
        (1.5, 2),
    ]


def test_saved_trees_match_selection_and_reproduce_test_metrics(
    spark, medium, tmp_path
):
    result_df = tune_fail_importance(
        spark, medium, str(tmp_path), [0.5, 2.5], folds=2
    ).toPandas()
    split_df = training.stratified_split(spark, medium).toPandas()
    train_df = split_df[split_df.split == "train"]
    assert len(result_df) == 14
    assert set(result_df.n) == {len(train_df)} and set(result_df.n_fail) == {
        (train_df.label == 0).sum()
    }
    recall = result_df.groupby("importance").recall.mean()
    assert recall[2.5] > recall[0.5]
    assert (result_df.test_recall.notna() == result_df.chosen).all()

    predictions_df = scoring.predict_stored_trees(
        spark, medium, trees_dir=str(tmp_path / "trees")
    )
    test_df = predictions_df.toPandas().merge(
        split_df[split_df.split == "test"], on=[*ENROLMENT_KEY, "label"]
    )
    expected_recall = (
        1 - test_df[test_df.label == 0].groupby(TREE_KEY).prediction.mean()
    )
    chosen_df = result_df[result_df.chosen].set_index(TREE_KEY)
    assert len(chosen_df) == 7 and chosen_df.test_recall.to_dict() == pytest.approx(
        expected_recall.to_dict()
    )


def test_cross_validation_accuracy_is_comparable_to_reference_trees(spark, large):
    result_df = tune_fail_importance(
        spark, large, importances=[1.5], folds=2
    ).toPandas()
    train_df = training.stratified_split(spark, large).where("split = 'train'")
    folds_df = (
        stratified_folds(train_df, "label", ENROLMENT_KEY, 2)
        .select(*ENROLMENT_KEY, "fold")
        .toPandas()
    )
    input_df = (
        run_reference_query("build_tree_inputs", large).to_pandas().merge(folds_df)
    )
    for row in result_df.itertuples():
        horizon_df, features = input_df[input_df.months == row.months], feature_table(
            input_df, row.months
        )
        labels = horizon_df.label.to_numpy(int)
        reference_preds = np.zeros(len(horizon_df))
        for is_val in (horizon_df.fold.to_numpy() == fold for fold in (0, 1)):
            train_labels = labels[~is_val]
            train_features = features[~is_val]
            val_features = features[is_val]
            weights = balanced(train_labels) * np.where(train_labels == 0, 1.5, 1)
            reference_preds[is_val] = predict_greedy_tree(
                train_features.to_numpy(),
                train_labels,
                weights,
                val_features.to_numpy(),
            )
        reference_accuracy = (
            0.6 * (reference_preds == 0)[labels == 0].mean()
            + 0.4 * (reference_preds == 1)[labels == 1].mean()
        )
        model_accuracy = 0.6 * row.recall + 0.4 * (
            1 - row.false_fail / (row.n - row.n_fail)
        )
        assert row.n >= 10_000 and model_accuracy >= reference_accuracy - 0.03
