import time
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import DecisionTreeClassifier

from gradecast.models import tree_fitting
from gradecast.models.tree_design import TreeDesign
from gradecast.models.tree_fitting import assemble_features, fit_trees
from gradecast.models.tree_scoring import predict
from gradecast.operators.encoding import Vocabulary
from gradecast.operators.horizons import tree_columns
from gradecast.plans import derived, training
from gradecast.runtime import local_table
from gradecast.schema import ENROLMENT_KEY, HORIZONS, TREE_KEY
from tests.brute_force import balanced, predict_greedy_tree
from tests.campus import CAMPUS_ROWS
from tests.support import run_reference_query, rows_of, run_sql, write_sources

TOY_DESIGN = TreeDesign(
    lambda months: ["x", "y"][:months], category="shade", min_rows_to_split=2
)


def feature_table(inputs: pd.DataFrame, months: int) -> pd.DataFrame:
    horizon_df = inputs[inputs.months == months]
    region_dummies = pd.get_dummies(
        horizon_df.region.fillna("nan"), prefix="region", prefix_sep="__"
    )
    return pd.concat([horizon_df[tree_columns(months)], region_dummies], axis=1).astype(
        float
    )


def get_node_masks_and_depths(
    tree: pd.DataFrame, features: pd.DataFrame
) -> dict[int, tuple[np.ndarray, int]]:
    """Map each node number to a boolean mask of the rows that reach it and the node's depth."""
    masks_and_depths = {0: (np.ones(len(features), bool), 0)}
    for node in tree[tree.left_no >= 0].itertuples():
        mask, depth = masks_and_depths[node.node_no]
        goes_left = features[node.feature].to_numpy() <= node.threshold
        masks_and_depths[node.left_no] = mask & goes_left, depth + 1
        masks_and_depths[node.right_no] = mask & ~goes_left, depth + 1
    return masks_and_depths


def predict_with_tree(tree: pd.DataFrame, features: pd.DataFrame) -> np.ndarray:
    masks_and_depths = get_node_masks_and_depths(tree, features)
    pass_leaves = tree[(tree.left_no < 0) & (tree.pass_mass > tree.fail_mass)]
    return sum(
        (masks_and_depths[leaf][0] for leaf in pass_leaves.node_no),
        np.zeros(len(features), int),
    )


@pytest.fixture(scope="module")
def inputs(large):
    return run_reference_query("build_tree_inputs", large).to_pandas()


@pytest.fixture(scope="module")
def grid(spark, large, inputs):
    """Return each fitted tree with its features, labels, training mask and per-row class weights."""
    split_df = training.stratified_split(spark, large).drop("label").toPandas()
    labelled_df = inputs.merge(split_df, on=ENROLMENT_KEY)
    nodes_df = (
        training.export_fitted_trees(spark, large).toPandas().sort_values("node_no")
    )
    cases = {}
    for (importance, months), tree in nodes_df.groupby(TREE_KEY):
        horizon_df = labelled_df[labelled_df.months == months]
        labels = horizon_df.label.to_numpy(int)
        is_train = (horizon_df.split == "train").to_numpy()
        class_weights = (
            is_train.sum() / (2 * np.bincount(labels[is_train])) * [importance, 1]
        )
        features = feature_table(horizon_df, months)
        cases[importance, months] = (
            tree,
            features,
            labels,
            is_train,
            class_weights[labels],
        )
    assert len(cases) == 21
    return cases


def test_node_statistics_match_training_rows(grid):
    for tree, features, labels, is_train, weights in grid.values():
        masks_and_depths = get_node_masks_and_depths(tree, features)
        assert list(tree.node_no) == sorted(masks_and_depths) == list(range(len(tree)))
        for node in tree.itertuples():
            mask, depth = masks_and_depths[node.node_no]
            weighted_counts = np.bincount(
                labels[mask & is_train], weights[mask & is_train], minlength=2
            )
            assert node.n_rows == (mask & is_train).sum() > 0
            assert [node.fail_mass, node.pass_mass] == pytest.approx(weighted_counts)
            assert node.impurity == pytest.approx(
                2 * weighted_counts.prod() / weighted_counts.sum() ** 2
            )
            if node.left_no < 0:
                assert (node.right_no, node.feature, node.threshold) == (-1, "", -2)
            else:
                assert (
                    node.left_no == node.node_no + 1 and node.n_rows >= 50 and depth < 5
                )


def test_holdout_accuracy_is_comparable_to_exhaustive_split_search(grid):
    for tree, features, labels, is_train, weights in grid.values():
        values, is_test = features.to_numpy(), ~is_train
        reference_preds = predict_greedy_tree(
            values[is_train], labels[is_train], weights[is_train], values[is_test]
        )
        model_preds = predict_with_tree(tree, features)[is_test]
        accuracies = [
            np.average(preds == labels[is_test], weights=weights[is_test])
            for preds in (model_preds, reference_preds)
        ]
        assert accuracies[0] >= accuracies[1] - 0.03


def test_grid_metrics_match_exported_trees(spark, large, grid, tmp_path):
    metrics_df = training.train_tree_grid(
        spark, large, str(tmp_path), importances=[1, 3]
    ).toPandas()
    assert len(metrics_df) == 14
    for row in metrics_df.itertuples():
        tree, features, labels, is_train, _ = grid[row.importance, row.months]
        preds = predict_with_tree(tree, features)
        predicted_fail = (preds == 0) & ~is_train
        actual_fail = (labels == 0) & ~is_train
        assert (row.n_train, row.n_test) == (is_train.sum(), (~is_train).sum())
        assert row.test_fail == actual_fail.sum()
        assert (row.true_fail, row.false_fail) == (
            predicted_fail[actual_fail].sum(),
            predicted_fail[~actual_fail].sum(),
        )
        assert row.train_accuracy == pytest.approx((preds == labels)[is_train].mean())
        assert row.test_accuracy == pytest.approx((preds == labels)[~is_train].mean())
        assert row.precision == pytest.approx(actual_fail[predicted_fail].mean())
        assert row.recall == pytest.approx(predicted_fail[actual_fail].mean())
    recall = metrics_df.groupby("importance").recall.mean()
    assert recall[3] > recall[1]

    pivot_df = pd.concat(
        map(pd.read_csv, tmp_path.glob("results/pivots/metric=recall/*.csv"))
    )
    assert pivot_df.importance_3.mean() == pytest.approx(recall[3])
    assert (
        len(pd.concat(map(pd.read_csv, tmp_path.glob("results/scores_csv/*.csv"))))
        == 14
    )
    assert len(list(tmp_path.glob("results/curves/importance=*"))) == 2


def test_latest_cohort_accuracy_is_comparable_to_reference_tree(spark, large, inputs):
    result_df = training.score_new_cohort(spark, large).drop("label").toPandas()
    is_latest_cohort = inputs.code_presentation == inputs.code_presentation.max()
    assert len(result_df) == is_latest_cohort.sum()
    assert ((result_df.fail_share >= 0.5) == (result_df.prediction == 0)).all()

    labelled_df = inputs.dropna(subset="label").merge(
        result_df, "left", ["months", *ENROLMENT_KEY]
    )
    for months in HORIZONS:
        horizon_df = labelled_df[labelled_df.months == months]
        features = feature_table(labelled_df, months).to_numpy()
        labels, is_test = (
            horizon_df.label.to_numpy(int),
            horizon_df.prediction.notna().to_numpy(),
        )
        reference_preds = predict_greedy_tree(
            features[~is_test],
            labels[~is_test],
            balanced(labels[~is_test]),
            features[is_test],
        )
        balanced_accuracies = [
            np.average(preds == labels[is_test], weights=balanced(labels[is_test]))
            for preds in (horizon_df.prediction[is_test], reference_preds)
        ]
        assert balanced_accuracies[0] >= balanced_accuracies[1] - 0.03
        assert horizon_df.fail_share.nunique() <= 32


def test_point_in_time_trees_score_active_students_and_beat_random_baseline(
    spark, large
):
    metrics_df = (
        training.point_in_time_tree_scores(spark, large, [1])
        .orderBy("months")
        .toPandas()
    )
    active_counts = run_sql(
        """SELECT count(*) AS n
        FROM student_info NATURAL JOIN student_registration, range(1, 8) AS horizons(months)
        WHERE final_result IS NOT NULL AND coalesce(date_unregistration, 999) >= 30 * months
        GROUP BY months ORDER BY months""",
        large,
    )
    assert (
        list(metrics_df.n_train + metrics_df.n_test) == active_counts["n"].to_pylist()
    )
    false_positive_rate = metrics_df.false_fail / (
        metrics_df.n_test - metrics_df.test_fail
    )
    assert (metrics_df.recall - false_positive_rate > 0.2).all()
    assert metrics_df.n_compared.between(1000, metrics_df.n_test).all()
    assert (metrics_df[["live_accuracy", "hindsight_accuracy"]] > 0.55).all(axis=None)


def test_reports_all_trees_for_empty_input(spark, tmp_path):
    metrics_df = training.train_tree_grid(spark, write_sources(tmp_path))
    assert rows_of(metrics_df, "n_train", "n_test", "recall") == [(0, 0, 0)] * 21


@pytest.fixture(scope="module")
def toy(spark):
    rng = np.random.default_rng(3)
    xs, ys = rng.integers(12, size=(2, 2000)).tolist()
    shades = rng.choice(["dark", "nan", None], 2000).tolist()
    signal = np.add(xs, ys) + 6 * np.equal(shades, None) + rng.normal(0, 3, 2000)
    labels = (signal > np.median(signal)).astype(int).tolist()
    schema = "months int, id int, x int, y int, shade string, label int"
    df = local_table(
        spark, zip([2] * 2000, range(2000), xs, ys, shades, labels), schema
    )
    return df, Vocabulary.fit(df, ["shade"])


def test_predictions_match_spark_gini_classifier(toy):
    df, vocabulary = toy
    nodes_df = fit_trees(df, vocabulary, [(1, 2)], TOY_DESIGN, ["id"])
    assert ("shade__nan",) in rows_of(nodes_df, "feature")
    vectors_df = assemble_features(df, vocabulary, TOY_DESIGN, ["label"])
    expected = (
        DecisionTreeClassifier(maxDepth=5)
        .fit(vectors_df)
        .transform(vectors_df)
        .collect()
    )
    actual = rows_of(predict(df, nodes_df, ["id"], TOY_DESIGN), "id", "prediction")
    assert [prediction for _, prediction in actual] == [
        row.prediction for row in expected
    ]


def test_sparse_feature_vectors_omit_zeros(spark):
    rows = [
        (2, 0, 0, 7, "dark"),
        (2, 1, -3, 0, None),
        (2, 2, 0, 0, "nan"),
        (2, 3, 1, 2, "unseen"),
    ]
    df = local_table(spark, rows, "months int, id int, x int, y int, shade string")
    vectors_df = assemble_features(
        df, Vocabulary.fit(df.where("id < 3"), ["shade"]), TOY_DESIGN, ["id"]
    )
    actual = [
        (vec.size, dict(zip(vec.indices, vec.values)))
        for _, vec in sorted(vectors_df.collect())
    ]
    assert actual == [(5, {1: 7, 2: 1}), (5, {0: -3, 4: 1}), (5, {}), (5, {0: 1, 1: 2})]


def test_concurrency_is_limited_when_each_fit_can_saturate_all_cores(
    spark, toy, monkeypatch
):
    df, vocabulary = toy
    active_fits, concurrency_samples = [], []

    def slow_grow_stub(*_):
        active_fits.append(None)
        concurrency_samples.append(len(active_fits))
        time.sleep(1)
        active_fits.pop()
        return tree_fitting._Node()

    monkeypatch.setattr(tree_fitting, "_grow", slow_grow_stub)
    monkeypatch.setattr(
        tree_fitting, "_MIN_PARTITIONS", 2 * spark.sparkContext.defaultParallelism
    )
    fit_trees(
        df,
        vocabulary,
        [(importance, 2) for importance in range(1, 7)],
        TOY_DESIGN,
        ["id"],
    )
    assert (len(concurrency_samples), max(concurrency_samples)) == (6, 2)


def test_tree_with_sampled_thresholds_is_independent_of_partitioning(spark):
    df = spark.range(30_000).selectExpr(
        "2 AS months", "id", "sin(id) AS x", "cos(3 * id) AS y", "'dark' AS shade"
    )
    df = df.selectExpr("*", "int(x + y + sin(7 * id) > 0.5) AS label")
    design = replace(TOY_DESIGN, max_bins=32)
    vocabulary = Vocabulary.fit(df, ["shade"])
    first, second = (
        rows_of(fit_trees(df.repartition(n), vocabulary, [(3, 2)], design, ["id"]))
        for n in (1, 5)
    )
    assert first == second


def test_trees_are_independent_of_initial_category_limit(spark):
    # Shades 0 and 1 are frequent but uninformative. Each of the 58 rare shades has its own label bias.
    shade_expr = "if(id % 2 = 0, id % 4 div 2, pmod(hash(id), 60))"
    df = spark.range(6000).selectExpr(
        "1 AS months", "id", "id % 7 AS x", f"{shade_expr} AS number"
    )
    df = df.selectExpr(
        "*",
        "0 AS y",
        "CASE number WHEN 11 THEN NULL WHEN 33 THEN 'nan' ELSE string(number) END AS shade",
        "int(x / 20 + if(number < 2, 0, sin(number)) + sin(1.7 * id) > 0.2) AS label",
    )
    vocabulary = Vocabulary.fit(df, ["shade"])
    tree_keys = [(1, 1), (2.5, 1)]
    designs = [replace(TOY_DESIGN, max_depth=3, first_categories=n) for n in (2, 60)]
    limited_df, full_df = (
        fit_trees(df, vocabulary, tree_keys, design, ["id"]) for design in designs
    )
    assert rows_of(limited_df) == rows_of(full_df)
    assert (
        len(
            {row.feature for row in limited_df.collect()}
            - {"", "x", "shade__0", "shade__1"}
        )
        >= 3
    )


def test_multiclass_tree_splits_on_rare_category(spark):
    df = spark.range(900).selectExpr(
        "1 AS months",
        "id",
        "id % 2 AS x",
        "0 AS y",
        "string(if(id < 600, 0, id div 50)) AS shade",
    )
    df = df.selectExpr("*", "if(shade = '15', 2, int(x)) AS label")
    design = replace(TOY_DESIGN, masses=("a", "b", "c", "d"), first_categories=1)
    nodes_df = fit_trees(df, Vocabulary.fit(df, ["shade"]), [(1, 1)], design, ["id"])
    expected = [("shade__15", 900), ("x", 850), ("", 425), ("", 425), ("", 50)]
    assert [
        row[1:] for row in rows_of(nodes_df, "node_no", "feature", "n_rows")
    ] == expected


def test_insufficient_training_data_yields_single_leaf(toy):
    df, vocabulary = toy
    empty_input_tree = fit_trees(
        df.where("id < 0"), vocabulary, [(1.5, 2)], TOY_DESIGN, ["id"]
    )
    assert rows_of(empty_input_tree, "importance", "left_no", "n_rows") == [
        (1.5, -1, 0)
    ]
    single_class_tree = fit_trees(
        df.where("label = 1"), vocabulary, [(1, 2)], TOY_DESIGN, ["id"]
    )
    assert rows_of(single_class_tree, "left_no", "fail_mass", "pass_mass") == [
        (-1, 0, 1000)
    ]
    strict_design = replace(TOY_DESIGN, min_rows_to_split=50)
    small_sample_tree = fit_trees(
        df.where("id < 49"), vocabulary, [(1, 2)], strict_design, ["id"]
    )
    assert rows_of(small_sample_tree, "left_no", "fail_mass", "pass_mass") == [
        (-1, 24.5, 24.5)
    ]


def test_click_log_is_aggregated_once_for_live_and_hindsight_trees(
    spark, tmp_path, monkeypatch
):
    original_click_totals = derived.click_totals
    call_results = []

    def click_totals_spy(*args):
        call_results.append(original_click_totals(*args))
        return call_results[-1]

    monkeypatch.setattr(derived, "click_totals", click_totals_spy)
    metrics_df = training.point_in_time_tree_scores(
        spark, write_sources(tmp_path, **CAMPUS_ROWS), [1]
    )
    assert rows_of(metrics_df, "months") == [(months,) for months in HORIZONS]
    assert len(call_results) == 1
