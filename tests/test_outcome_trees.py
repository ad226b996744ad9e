from os.path import commonprefix

import numpy as np
import pandas as pd
import pytest

from gradecast.models.tree_design import OUTCOME_TREES
from gradecast.plans.outcome_trees import explain_four_outcomes
from gradecast.plans.training import stratified_split
from gradecast.schema import ENROLMENT_KEY
from tests.brute_force import balanced, predict_greedy_tree
from tests.campus import CAMPUS_ROWS
from tests.support import assert_same_table, run_reference_query, rows_of, write_sources
from tests.test_trees import feature_table


@pytest.fixture(scope="module")
def fitted(spark, large, tmp_path_factory):
    """Return the result rows, their features, and the saved tree's nodes keyed by path."""
    output_dir = tmp_path_factory.mktemp("outcomes")
    result = explain_four_outcomes(spark, large, str(output_dir))
    split_df = stratified_split(spark, large).drop("label")
    assert_same_table(result.select(split_df.columns).dropna(), split_df)

    inputs = (
        run_reference_query("build_tree_inputs", large).to_pandas().query("months == 6")
    )
    labels = run_reference_query("ordinal_codes", large).to_pandas()[
        [*ENROLMENT_KEY, "outcome"]
    ]
    rows = (
        pd.DataFrame(result.toArrow().to_pylist())
        .merge(labels)
        .merge(inputs, on=ENROLMENT_KEY)
    )
    assert len(rows) == len(inputs) == result.count()

    nodes = {
        node.node_no: node
        for node in pd.read_parquet(output_dir / "trees/nodes").itertuples()
    }
    nodes_by_path, stack = {}, [("", 0)]
    while stack:
        path, node_no = stack.pop()
        nodes_by_path[path] = node = nodes[node_no]
        if node.left_no >= 0:
            stack += [(f"{path}L", node.left_no), (f"{path}R", node.right_no)]
    return rows, feature_table(rows, 6), nodes_by_path


def get_class_masses(node) -> list[float]:
    return [getattr(node, name) for name in OUTCOME_TREES.masses]


def test_node_class_masses_match_balanced_training_weights(fitted):
    rows, _, nodes = fitted
    train = rows[rows.split == "train"]
    outcomes = train.outcome.to_numpy(int)
    for path, node in nodes.items():
        in_node = train.path.str.startswith(path).to_numpy()
        masses = np.bincount(
            outcomes[in_node], balanced(outcomes)[in_node], minlength=4
        )
        assert get_class_masses(node) == pytest.approx(masses)
        assert node.left_no < 0 or (in_node.sum() >= 50 and len(path) < 5)


def test_mean_recall_is_comparable_to_exhaustive_threshold_search(fitted):
    rows, features, _ = fitted
    is_train, is_test = ((rows.split == name).to_numpy() for name in ("train", "test"))
    y_train, y_test = (rows.outcome[mask].to_numpy(int) for mask in (is_train, is_test))
    X = features.to_numpy()
    baseline_pred = predict_greedy_tree(
        X[is_train], y_train, balanced(y_train), X[is_test]
    )
    mean_recall, baseline_recall = (
        np.average(y_pred == y_test, weights=balanced(y_test))
        for y_pred in (rows.prediction[is_test], baseline_pred)
    )
    assert len(y_test) >= 1000 and mean_recall >= baseline_recall - 0.04


def test_rules_and_foils_match_saved_tree_traversal(fitted):
    rows, features, nodes = fitted
    leaves = {
        path: np.argmax(get_class_masses(node))
        for path, node in nodes.items()
        if node.left_no < 0
    }

    def build_rules(path: str, start_depth: int, values: dict) -> list[tuple]:
        bounds = {}
        for depth in range(start_depth, len(path)):
            node = nodes[path[:depth]]
            thresholds = bounds.setdefault(node.feature, {"L": [], "R": []})
            thresholds[path[depth]].append(node.threshold)
        return [
            (
                name,
                max(thresholds["R"], default=None),
                min(thresholds["L"], default=None),
                values[name],
            )
            for name, thresholds in sorted(bounds.items())
        ]

    def is_satisfied(rule: tuple) -> bool:
        _, low, high, value = rule
        return (low is None or low < value) and (high is None or value <= high)

    def to_tuples(rules: list[dict]) -> list[tuple]:
        return [tuple(rule.values())[:4] for rule in rules]

    assert set(leaves.values()) == {0, 1, 2, 3}
    for row, values in zip(rows[::7].itertuples(), features[::7].to_dict("records")):
        assert row.prediction == leaves[row.path]
        assert to_tuples(row.rules) == build_rules(row.path, 0, values) and all(
            map(is_satisfied, to_tuples(row.rules))
        )
        assert [foil["outcome"] for foil in row.foils] == sorted(
            {0, 1, 2, 3} - {row.prediction}
        )
        for foil in row.foils:
            distance, path = min(
                (
                    len(row.path)
                    + len(path)
                    - 2 * len(commonprefix([row.path, path]))
                    - 1,
                    path,
                )
                for path, outcome in leaves.items()
                if outcome == foil["outcome"]
            )
            branch_rules = build_rules(
                path, len(commonprefix([row.path, path])), values
            )
            assert (foil["distance"], foil["path"]) == (distance, path)
            assert to_tuples(foil["contrastive"]) == [
                rule for rule in branch_rules if not is_satisfied(rule)
            ]


def test_handles_single_leaf_tree_and_unlabelled_data(spark, tmp_path):
    result = explain_four_outcomes(
        spark, write_sources(tmp_path / "few", **CAMPUS_ROWS), months=2
    )
    min_outcome = rows_of(result.where("split = 'train'"), "outcome")[0][0]
    assert (
        rows_of(result, "path", "prediction", "rules", "foils")
        == [("", min_outcome, [], [])] * 5
    )
    assert rows_of(result.where("id_student = 4"), "outcome", "split") == [(None, None)]

    unlabelled_info = [(*row[:-1], None) for row in CAMPUS_ROWS["student_info"]]
    pending_source = write_sources(
        tmp_path / "pending", **{**CAMPUS_ROWS, "student_info": unlabelled_info}
    )
    assert explain_four_outcomes(spark, pending_source).isEmpty()
