from fractions import Fraction

import pytest

from gradecast.operators.metrics import count_labels, outcome_scores, pass_fail_scores
from gradecast.operators.sampling import (
    balanced_weights,
    class_quotas,
    stratified_split,
)
from gradecast.plans import training
from gradecast.runtime import local_table
from gradecast.schema import ENROLMENT_KEY
from tests.support import run_reference_query, plan_of, rows_of


def held_out(df, **options):
    return stratified_split(df, "label", ["id"], **options).filter("split = 'test'")


@pytest.mark.parametrize(
    "sizes, share, quotas",
    [
        ({0: 30, 1: 70}, 0.1, {0: 3, 1: 7}),
        ({0: 15, 1: 15}, 0.1, {0: 2, 1: 1}),
        ({0: 1, 1: 10}, 0.1, {0: 0, 1: 2}),
        ({0: 3, 1: 3, 2: 3, 3: 2}, 0.2, {0: 1, 1: 1, 2: 1, 3: 0}),
        ({0: 10**12, 1: 2 * 10**12 + 1}, 0.1, {0: 10**11, 1: 2 * 10**11 + 1}),
        ({}, 0.1, {}),
    ],
)
def test_class_quotas_use_largest_remainder_method(sizes, share, quotas):
    assert class_quotas(sizes, share) == quotas


def test_split_is_exact_deterministic_and_uniform(spark):
    df = spark.range(50_001).selectExpr(
        "id", "int(nullif(least(id % 10, 3), 2)) AS label"
    )
    test_df = held_out(df)
    assert rows_of(test_df.groupBy("label").count()) == [(0, 500), (1, 500), (3, 3501)]
    assert rows_of(test_df) == rows_of(held_out(df.repartition(7)))
    assert "Exchange" not in plan_of(test_df)

    quintile_counts = rows_of(
        test_df.selectExpr("id div 10001 AS fifth").groupBy("fifth").count()
    )
    assert all(800 < n < 1000 for _, n in quintile_counts)
    assert 350 < test_df.intersect(held_out(df, seed=1)).count() < 550


@pytest.mark.parametrize(
    "size, share, expected", [(0, 0.1, 0), (1, 0.1, 1), (9, 0, 0), (9, 1, 9)]
)
def test_split_edge_cases(spark, size, share, expected):
    df = spark.range(size).selectExpr("id", "int(id % 2) AS label")
    assert held_out(df, test_share=share).count() == expected


def test_split_rejects_duplicate_keys(spark):
    with pytest.raises(ValueError, match="not unique"):
        held_out(spark.range(100).selectExpr("id % 2 AS id", "0 AS label"))


def test_split_covers_all_labelled_tree_inputs(spark, awkward):
    split_df = training.stratified_split(spark, awkward, test_share=0.25, seed=5)
    inputs_df = spark.createDataFrame(run_reference_query("build_tree_inputs", awkward))
    labelled = rows_of(
        inputs_df.filter("months = 1 AND label IS NOT NULL"), *ENROLMENT_KEY, "label"
    )
    assert rows_of(split_df, *ENROLMENT_KEY, "label") == labelled
    assert split_df.filter("split = 'test'").count() == -(-len(labelled) // 4)


def test_importance_scales_fail_class_weight():
    assert balanced_weights({0: 30, 1: 70}) == {0: Fraction(5, 3), 1: Fraction(5, 7)}
    assert balanced_weights({0: 30, 1: 70}, 2) == {
        0: Fraction(10, 3),
        1: Fraction(5, 7),
    }


def test_fail_is_the_positive_class(spark):
    scored_df = local_table(
        spark, zip([0, 0, 0, 1, 1], [0, 1, 1, 0, 1]), "label int, prediction int"
    )
    scores = pass_fail_scores(count_labels(scored_df, ["prediction"]), [])
    assert rows_of(scores, "accuracy", "precision", "recall") == [(0.4, 0.5, 1 / 3)]


def test_four_class_scores(spark):
    scored_df = local_table(
        spark, zip([0, 1, 2, 2], [0, 0, 3, 1]), "outcome int, prediction int"
    )
    assert rows_of(outcome_scores(scored_df, [])) == [(4, 0.25, 0.75, 0.75, 0.5)]
