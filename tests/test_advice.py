import pandas as pd

from gradecast.plans.explaining import actionable_advice
from gradecast.schema import CLICK_MONTHS, ENROLMENT_KEY, SCORE_SLOTS
from tests.campus import CAMPUS_ROWS, NEW, OLD
from tests.support import run_reference_query, plan_of, rows_of, settings, write_sources


def find_leaf(tree: dict, row: dict) -> int:
    node = tree[0]
    while node.left_no >= 0:
        region = "nan" if row["region"] is None else row["region"]
        matches_region = node.feature == f"region__{region}"
        goes_left = row.get(node.feature, matches_region) <= node.threshold
        node = tree[node.left_no if goes_left else node.right_no]
    return node.node_no


def test_applying_advice_reaches_target_leaf(spark, medium):
    nodes = pd.read_parquet(f"{medium}/stored_trees.parquet").query("importance == 1")
    trees = {
        months: {node.node_no: node for node in tree.itertuples()}
        for months, tree in nodes.groupby("months")
    }
    inputs = {
        tuple(row[name] for name in ["months", *ENROLMENT_KEY]): row
        for row in run_reference_query("build_tree_inputs", medium).to_pylist()
    }
    advice_rows = actionable_advice(spark, medium).collect()
    current_leaves = [
        trees[key[0]][find_leaf(trees[key[0]], row)] for key, row in inputs.items()
    ]
    assert len(advice_rows) == sum(
        leaf.fail_mass >= leaf.pass_mass for leaf in current_leaves
    )
    assert (
        sum(advice.target_no is not None for advice in advice_rows)
        > len(advice_rows) / 2
    )

    for advice in advice_rows:
        row, tree = inputs[advice[:4]], trees[advice.months]
        assert find_leaf(tree, row) == advice.leaf_no
        assert bool(advice.changes) == (advice.target_no is not None)
        for feature, current_value, advised_value in advice.changes:
            assert row[feature] == current_value < advised_value == int(advised_value)
            assert feature in CLICK_MONTHS or (
                feature in SCORE_SLOTS and advised_value <= 100
            )
            row[feature] = advised_value
        for mean_feature, source_features in [
            ("average_score", SCORE_SLOTS),
            ("vle_click_average", CLICK_MONTHS),
        ]:
            row[mean_feature] = (
                sum(row[name] for name in source_features[: advice.months])
                / advice.months
            )
        if advice.changes:
            assert (
                find_leaf(tree, row) == advice.target_no
                and advice.target_fail_share < 0.5
            )


def test_leaf_is_unreachable_if_advice_exceeds_upper_bound_on_mean(spark, tmp_path):
    # Passing requires more than 25 clicks in month 2 and a monthly average of at most 16.
    tree = [
        (1, 2, 0, 1, 2, "vle_click_month_2", 25.0, 2.0, 1.0),
        (1, 2, 1, -1, -1, "", -2.0, 1.0, 0.0),
        (1, 2, 2, 3, 4, "vle_click_average", 16.0, 1.0, 1.0),
        (1, 2, 3, -1, -1, "", -2.0, 0.0, 1.0),
        (1, 2, 4, -1, -1, "", -2.0, 1.0, 0.0),
    ]
    advice_df = actionable_advice(
        spark, write_sources(tmp_path, **{**CAMPUS_ROWS, "stored_trees": tree})
    )
    assert {row[1:4]: list(map(tuple, row.changes)) for row in advice_df.collect()} == {
        (*OLD, 1): [("vle_click_month_2", 0, 26)],
        (*OLD, 2): [],
        (*NEW, 1): [],
        (*NEW, 3): [("vle_click_month_2", 0, 26)],
        (*NEW, 4): [],
    }


def test_advice_only_increases_actionable_features(spark, tmp_path):
    # Gender code 0 always fails. Other codes pass with a mean score above 85.
    tree = [
        (1, 1, 0, 1, 2, "gender", 0.5, 2.0, 1.0),
        (1, 1, 1, -1, -1, "", -2.0, 1.0, 0.0),
        (1, 1, 2, 3, 4, "average_score", 85.0, 1.0, 1.0),
        (1, 1, 3, -1, -1, "", -2.0, 1.0, 0.0),
        (1, 1, 4, -1, -1, "", -2.0, 0.0, 1.0),
    ]
    advice_df = actionable_advice(
        spark, write_sources(tmp_path, **{**CAMPUS_ROWS, "stored_trees": tree})
    )
    assert {
        row[1:4]: (row.target_no, *map(tuple, row.changes))
        for row in advice_df.collect()
    } == {
        (*OLD, 1): (None,),
        (*OLD, 2): (4, ("assessment_1_score", 80, 86)),
        (*NEW, 1): (None,),
        (*NEW, 3): (4, ("assessment_1_score", 40, 86)),
    }


def test_advice_increases_multiple_scores_when_one_cannot_reach_target_mean(
    spark, tmp_path
):
    tree = [
        (1, 3, 0, 1, 2, "average_score", 98.0, 1.0, 1.0),
        (1, 3, 1, -1, -1, "", -2.0, 1.0, 0.0),
        (1, 3, 2, -1, -1, "", -2.0, 0.0, 1.0),
        # Scores are capped at 100, so a mean above 100 is unreachable.
        (1, 2, 0, 1, 2, "average_score", 100.0, 1.0, 1.0),
        (1, 2, 1, -1, -1, "", -2.0, 1.0, 0.0),
        (1, 2, 2, -1, -1, "", -2.0, 0.0, 1.0),
    ]
    advice_df = actionable_advice(
        spark, write_sources(tmp_path, **{**CAMPUS_ROWS, "stored_trees": tree})
    )
    assert {
        (row.months, row.target_no, *sorted(change.advised for change in row.changes))
        for row in advice_df.collect()
    } == {(3, 2, 95, 100, 100), (2, None)}


def test_advice_is_batched_and_independent_of_batch_size(spark, tmp_path):
    # Increasing one score reaches leaf 4; increasing one month's clicks reaches lower-risk leaf 3.
    tree = [
        (1, 1, 0, 1, 4, "average_score", 99.0, 2.0, 5.0),
        (1, 1, 1, 2, 3, "vle_click_average", 5000.0, 1.0, 2.0),
        (1, 1, 2, -1, -1, "", -2.0, 1.0, 0.0),
        (1, 1, 3, -1, -1, "", -2.0, 0.0, 2.0),
        (1, 1, 4, -1, -1, "", -2.0, 1.0, 3.0),
    ]
    advice_df = actionable_advice(
        spark, write_sources(tmp_path, **{**CAMPUS_ROWS, "stored_trees": tree})
    )
    # Avoid higher-order functions: Spark would interpret the lambda for every row, leaf and feature.
    assert "lambdafunction" not in plan_of(advice_df)
    default_batch_rows = rows_of(advice_df)
    assert {
        (row[-3], *[change.advised for change in row[-1]]) for row in default_batch_rows
    } == {(3, 5001)}
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "1"}):
        assert rows_of(advice_df) == default_batch_rows
