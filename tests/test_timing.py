import numpy as np
import pandas as pd
import pytest

from gradecast.operators.horizons import ORDINAL_CATEGORIES
from gradecast.operators.periods import period_inputs
from gradecast.plans.features import extend_features, prepare_enrolments
from gradecast.plans.timing import (
    earliest_reliable_warning,
    mark_earliest_qualifying_period,
)
from gradecast.plans.training import stratified_split
from gradecast.runtime import local_table
from gradecast.schema import CONTEXT_FEATURES, ENROLMENT_KEY, FeatureLayout
from tests.brute_force import predict_greedy_tree
from tests.support import assert_same_table, run_reference_query, rows_of, write_sources


def test_period_inputs_include_scores_only_after_submission_day(spark):
    layout = FeatureLayout(days=10, periods=3, slots=4)
    fields = [f"{name} double" for name in (*layout.score_slots, *layout.click_periods)]
    row = ([10, 29, None], 40, 80, 99, None, 3, 0, 6)
    df = local_table(spark, [row], ", ".join(["slot_days array<int>", *fields]))
    columns = [
        "months",
        "n_scores",
        "average_score",
        *layout.score_slots,
        "vle_click_average",
    ]
    assert rows_of(period_inputs(df, layout), *columns, "vle_click_period_2") == [
        (1, 0, -1, -1, -1, -1, -1, 3, None),
        (2, 1, 40, 40, 40, 40, 40, 1.5, 0),
        (3, 2, 60, 40, 80, 60, 60, 3, 0),
    ]


def test_period_inputs_codegen_has_no_overflow_checks(spark, capsys):
    layout = FeatureLayout(days=10, periods=3, slots=4)
    feature_exprs = [
        f"nullif(id, 1) AS {name}"
        for name in (*layout.score_slots, *layout.click_periods)
    ]
    df = spark.range(3).selectExpr("double(id) AS id")
    df = df.selectExpr(
        "array_repeat(try_cast(id AS INT), 4) AS slot_days", *feature_exprs
    )
    period_inputs(df, layout).explain("codegen")
    generated_code = capsys.readouterr().out
    assert "generate_doConsume" in generated_code
    assert "addExact" not in generated_code and "multiplyExact" not in generated_code


def test_marks_only_first_period_meeting_precision_and_recall_targets(spark):
    rows = [(1, 1, 0.9, 0.6), (1, 2, 0.7, 0.7), (1, 3, 0.8, 0.8), (2, 1, 0.6, 0.9)]
    metrics_df = local_table(
        spark, rows, "importance int, period int, precision double, recall double"
    )
    marked_rows = rows_of(mark_earliest_qualifying_period(metrics_df, 0.7))
    assert [row[-1] for row in marked_rows] == [False, True, False, False]


def test_period_metrics_match_nested_histories_and_reference_tree(
    spark, large, tmp_path
):
    days, periods, slots = 45, 3, 9
    result_df = earliest_reliable_warning(
        spark, large, str(tmp_path), days, periods, slots
    ).toPandas()
    histories = run_reference_query("prepare_enrolments", large).select(
        [*ENROLMENT_KEY, "assessments"]
    )
    clicks = run_reference_query("daily_clicks", large).to_pandas()
    clicks = clicks.groupby(
        [*ENROLMENT_KEY, clicks.date.clip(0) // days + 1]
    ).sum_click.sum()
    df = (
        run_reference_query("build_tree_inputs", large)
        .to_pandas()
        .query("months == 1")
        .merge(stratified_split(spark, large).drop("label").toPandas())
        .merge(histories.to_pandas())
        .join(clicks.unstack(fill_value=0), ENROLMENT_KEY)
    )
    static_df = df[[*ORDINAL_CATEGORIES, *CONTEXT_FEATURES]].join(
        pd.get_dummies(df.region)
    )
    labels = df.label.to_numpy(int)
    is_train = (df.split == "train").to_numpy()

    assert len(result_df) == 2 * periods
    for row in result_df.itertuples():
        scores = np.full((len(df), slots), np.nan)
        for student_scores, submissions in zip(scores, df.assessments):
            for slot, submission in enumerate(submissions[:slots]):
                if (
                    pd.notna(day := submission["date_submitted"])
                    and day < days * row.period
                ):
                    student_scores[slot] = submission["score"]
        assert row.n_scores == np.isfinite(scores).sum()
        assert row.mean_score == pytest.approx(np.nanmean(scores))
        assert row.period_clicks == df[row.period].sum()
        assert (row.n_train, row.n_test) == (is_train.sum(), (~is_train).sum())

        mean_scores = pd.DataFrame(scores).mean(axis=1).fillna(-1).to_numpy()[:, None]
        clicks_to_date = df[list(range(1, row.period + 1))]
        imputed_scores = np.where(np.isnan(scores), mean_scores, scores)
        features = np.column_stack(
            [
                static_df,
                mean_scores,
                imputed_scores,
                clicks_to_date,
                clicks_to_date.mean(axis=1),
            ]
        ).astype(float)
        class_weights = np.array([row.importance, 1]) / np.bincount(labels[is_train])
        reference_preds = predict_greedy_tree(
            features[is_train],
            labels[is_train],
            class_weights[labels[is_train]],
            features[~is_train],
        )
        n_pass = row.n_test - row.test_fail
        correct_counts = [row.true_fail, n_pass - row.false_fail]
        class_counts = [row.test_fail, n_pass]
        reference_accuracy = np.average(
            reference_preds == labels[~is_train],
            weights=class_weights[labels[~is_train]],
        )
        assert (class_weights @ correct_counts) / (
            class_weights @ class_counts
        ) >= reference_accuracy - 0.03

    pivot_df = pd.concat(
        map(pd.read_csv, tmp_path.glob("results/pivots/metric=recall/*.csv"))
    )
    assert list(pivot_df.columns) == [
        "period",
        "importance_1",
        "importance_1_5",
        "best_importance",
    ]
    columns = spark.read.parquet(str(tmp_path / "extended")).columns
    assert columns[-4:] == [
        "assessment_9_score",
        *[f"vle_click_period_{n}" for n in (1, 2, 3)],
    ]


def test_monthly_layout_matches_default_feature_table(spark, awkward, tmp_path):
    earliest_reliable_warning(
        spark, awkward, str(tmp_path), 30, 7, 7, importances=[0.5]
    )
    extended_df = spark.read.parquet(str(tmp_path / "extended"))
    assert_same_table(extended_df, run_reference_query("extend_features", awkward))


def test_features_from_logs_and_histories_match_with_custom_layout(
    spark, awkward, tmp_path
):
    prepare_enrolments(spark, awkward, str(tmp_path))
    layout = {"days": 7, "periods": 40, "slots": 2}
    history_features_df = extend_features(
        spark, awkward, prepared_dir=str(tmp_path), **layout
    )
    assert_same_table(extend_features(spark, awkward, **layout), history_features_df)


def test_reports_all_periods_for_empty_input(spark, tmp_path):
    result_df = earliest_reliable_warning(spark, write_sources(tmp_path), periods=2)
    metrics = rows_of(
        result_df, "n_scores", "period_clicks", "mean_score", "n_test", "earliest"
    )
    assert metrics == [(0, 0, None, 0, False)] * 4
