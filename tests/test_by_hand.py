"""Test reports on the synthetic `tests.campus` dataset against manually calculated values."""

from math import sqrt

import pytest

from gradecast.jobs import JOBS
from tests.campus import CAMPUS_ROWS, IDLE, NEW, OLD, UNLISTED
from tests.support import rows_of, write_sources

ALL_ROWS_FILTER = "true"
LATER_MONTHS = (0,) * 5

# Maps each job name to a filter condition followed by the expected rows in ascending order.
EXPECTED = {
    "leaf_paths": (
        ALL_ROWS_FILTER,
        (1, 1, 1, 1, 0, "average_score", 50, "left"),
        (1, 1, 2, 1, 0, "average_score", 50, "right"),
        (1, 2, 1, 1, 0, "vle_click_month_1", 9, "left"),
        (1, 2, 2, 1, 0, "vle_click_month_1", 9, "right"),
    ),
    "leaf_summary": (
        "importance + months = 3",
        (1, 2, 1, 1, 0, 4, 1, 0.8, 0.32),
        (1, 2, 2, 1, 1, 0, 3, 0, 0),
        (2, 1, 0, 0, 0, 1, 1, 0.5, 0.5),
    ),
    "leaf_rules": (
        "months = 1",
        (1, 1, 1, "average_score", None, 50, "at_most", "smaller or equal to 50.0"),
        (1, 1, 2, "average_score", 50, None, "larger", "larger than 50.0"),
    ),
    "nearest_foils": ("months = 1", (1, 1, 1, 0, 2, 0, 1), (1, 1, 2, 1, 1, 0, 1)),
    "decision_paths": (
        "id_student = 4",
        (
            *(1, *NEW, 4, 1, 0, "average_score", 50, 100),
            "The average score was larger than 50.0 for the sample, namely 100.0.",
        ),
        (
            *(2, *NEW, 4, 1, 0, "vle_click_month_1", 9, 8),
            "The vle click month 1 was smaller or equal to 9.0 for the sample, namely 8.0.",
        ),
    ),
    "stream_effort_before_submission": (
        ALL_ROWS_FILTER,
        (1, 1, 12, *OLD, 30, 0, 0),
        (1, 2, 10, *OLD, 80, 10, 1),
        (2, 9, 1, *OLD, None, 0, 0),
        (3, 1, 5, *NEW, 40, 30, 1),
        (3, 3, 11, *NEW, 40, 0, 0),
    ),
    "course_outcome_summary": (
        ALL_ROWS_FILTER,
        (*OLD, "Fail", 1, 1, 30, 5, 5, 0, *LATER_MONTHS),
        (*OLD, "Pass", 1, 1, 80, 30, 10, 20, *LATER_MONTHS),
        (*NEW, "Pass", 1, 1, 40, 30, 30, 0, *LATER_MONTHS),
        (*NEW, "Withdrawn", 1, 1, 40, 0, 0, 0, *LATER_MONTHS),
        (*NEW, "unknown", 1, 1, 100, 8, 8, 0, *LATER_MONTHS),
    ),
    "course_difficulty_trend": (
        ALL_ROWS_FILTER,
        (*OLD, 2, 55, 0.5, None, None, None),
        (*NEW, 3, 60, 0.5, "2023J", 55, 0.5),
    ),
    "activity_mix_by_outcome": (
        ALL_ROWS_FILTER,
        ("Fail", 1, "forum", 5, 1, 1),
        ("Pass", 1, "forum", 40, 2, 1),
        ("Pass", 2, "forum", 20, 1, 1),
        ("Withdrawn", 2, "quiz", 0, 1, None),
        ("unknown", 1, "forum", 6, 1, 0.75),
        ("unknown", 1, "quiz", 2, 1, 0.25),
    ),
    "assessment_results": (
        ALL_ROWS_FILTER,
        (1, *OLD, "TMA", 2, 2, 0, 1, 1, 1, 55, 55),
        (2, *OLD, "Exam", 1, 1, 1, 0, 0, 0, None, None),
        (3, *NEW, "TMA", 3, 3, 0, 0, 0, 1, 60, 40),
        (4, *UNLISTED, "CMA", 0, 0, 0, 0, 0, 0, None, None),
    ),
    "material_usage": (
        ALL_ROWS_FILTER,
        (1, *OLD, "forum", 2, 35, -1, 30, 10),
        (2, *NEW, "forum", 2, 36, 0, 1, None),
        (3, *NEW, "quiz", 2, 2, 2, 35, 0),
        (4, *NEW, "Quiz", 0, 0, None, None, 0),
    ),
    "withdrawals_by_month": (
        "code_presentation = '2024J' AND month <= 3",
        (*NEW, 1, 3, 0, 0, 1),
        (*NEW, 2, 3, 1, 1 / 3, 2 / 3),
        (*NEW, 3, 2, 0, 0, 2 / 3),
    ),
    "repeat_attempt_progress": (
        ALL_ROWS_FILTER,
        (*NEW, 1, 2, "Pass", 40, 30, "2023J", "Fail", 30, 5),
    ),
    "audit_assessment_weights": (
        ALL_ROWS_FILTER,
        (*OLD, True, 1, 1, 100, 100, 1, 0, True),
        (*NEW, True, 0, 1, 0, 50, 0, 0, False),
        (*IDLE, True, 0, 0, 0, 0, 0, 0, False),
        (*UNLISTED, False, 0, 1, 0, 0, 0, 1, False),
    ),
    "source_value_counts": (
        "column_name IN ('activity_type', 'final_result')",
        ("activity_type", "Quiz", 1, 2),
        ("activity_type", "forum", 2, 1),
        ("activity_type", "quiz", 1, 3),
        ("final_result", "Fail", 1, 2),
        ("final_result", "Pass", 2, 1),
        ("final_result", "Withdrawn", 1, 3),
    ),
    "describe_feature_table": (
        "column_name IN ('average_score', 'region', 'region__nan')",
        ("average_score", 5, 58, sqrt(920), 30, 40, 40, 80, 100, None, None, None),
        ("region", 4, *[None] * 7, 2, "N", 3),
        ("region__nan", 5, 0.4, sqrt(0.3), 0, 0, 0, 1, 1, None, None, None),
    ),
    "approx_busiest_materials": (
        ALL_ROWS_FILTER,
        (1, "forum", 5),
        (2, "forum", 3),
        (3, "quiz", 2),
        (77, None, 1),
    ),
    "daily_clicks": (
        ALL_ROWS_FILTER,
        (*OLD, 1, 1, -1, "forum", 5),
        (*OLD, 2, 1, 6, "forum", 10),
        (*OLD, 2, 1, 30, "forum", 20),
        (*NEW, 1, 2, 0, "forum", 30),
        (*NEW, 3, 3, 35, "quiz", 0),
        (*NEW, 4, 2, 1, "forum", 6),
        (*NEW, 4, 3, 2, "quiz", 2),
    ),
    "score_pivot": (
        "metric != 'precision'",
        ("accuracy", 1, 0.75, 0.5, None, 1),
        ("accuracy", 2, 1, None, None, 1),
        ("recall", 1, 1, 1, None, 1),
        ("recall", 2, 1, None, None, 1),
    ),
    "score_curves": (
        "metric = 'precision'",
        (1, 1, "precision", 2 / 3, None),
        (1, 2, "precision", 1, 2 / 3),
        (2, 1, "precision", 0.5, None),
    ),
    "scores_by_student_group": (
        "importance = 1 AND months = 1 AND group_name RLIKE '^(gender|region)'",
        (1, 1, "gender__F", 2, 1, 2, 0.5, 0.5, 1, 1),
        (1, 1, "gender__M", 2, 1, 1, 1, 1, 1, 0),
        (1, 1, "region__N", 2, 1, 2, 0.5, 0.5, 1, 1),
        (1, 1, "region__nan", 2, 1, 1, 1, 1, 1, 0),
    ),
    "fail_threshold_sweep": (
        "importance = 1 AND percent IN (20, 80)",
        (1, 1, 20, 4, 2, 0.5, 1),
        (1, 1, 80, 0, 0, 0, 0),
        (1, 2, 20, 2, 2, 1, 1),
        (1, 2, 80, 2, 2, 1, 1),
    ),
    "leaf_calibration": (
        "months = 1",
        (1, 1, 1, 2, 1, 0.75, 2 / 3, 2 / 3),
        (1, 1, 2, 0, 1, 0.25, 0, 0),
        (2, 1, 0, 2, 2, 0.5, 0.5, 2 / 3),
    ),
    "first_flagged_month": (
        "importance = 1",
        (1, *OLD, 1, 1, 2, 0, 1, None, 0),
        (1, *OLD, 2, None, 0, 0, None, None, 1),
        (1, *NEW, 1, 1, 1, 1, None, None, 1),
        (1, *NEW, 3, 1, 2, 0, 1, 10, 0),
        (1, *NEW, 4, 2, 1, 1, 2, None, None),
    ),
    "course_watch_list": (
        "code_presentation = '2024J'",
        (*NEW, 1, 1, 1, 0.75, 40),
        (*NEW, 1, 2, 3, 0.75, 40),
        (*NEW, 2, 1, 4, 0.8, 100),
    ),
    "common_fail_reasons": (
        ALL_ROWS_FILTER,
        (*OLD, 1, "average_score", 1, 1, 20, 1),
        (*OLD, 2, "vle_click_month_1", 1, 1, 4, 1),
        (*NEW, 1, "average_score", 2, 1, 10, 1),
        (*NEW, 2, "vle_click_month_1", 2, 1, 5, 1),
    ),
    "tree_feature_shares": (
        ALL_ROWS_FILTER,
        (1, 1, "average_score", 1, 0, 1, 1),
        (1, 2, "vle_click_month_1", 1, 0, 2.4, 1),
    ),
    "tree_ranking_quality": (
        ALL_ROWS_FILTER,
        (1, 1, 2, 2, 0.75),
        (1, 2, 2, 2, 1),
        (2, 1, 2, 2, 0.5),
    ),
    "feature_outcome_correlation": (
        "months = 1 AND feature IN ('average_score', 'studied_credits')",
        (1, "average_score", 4, 35, 60, 25 / sqrt(1475)),
        (1, "studied_credits", 4, 60, 60, None),
    ),
    "cohort_feature_drift": (
        "feature = 'average_score'",
        ("2023J", "average_score", 2, 55, 0, None, None, None),
        ("2024J", "average_score", 3, 60, 2, 55, sqrt(1250), 1),
    ),
    # NEW 1 shares more feature values with OLD 1. NEW 3 matches both equally; ties resolve to Fail.
    "naive_bayes_backtest": (ALL_ROWS_FILTER, ("2024J", 2, 2, 0, 1, 0.5)),
    "engagement_by_period": (
        "code_presentation = '2024J' AND period IN (1, 6)",
        (*NEW, 1, 1, 30, 1, 1, 40, 30, 2 / 3),
        (*NEW, 1, 6, 0, 0, 0, None, 30, 2 / 3),
        (*NEW, 3, 1, 0, 0, 0, None, 0, 0),
        (*NEW, 3, 6, 0, 1, 0, None, 0, 0),
        (*NEW, 4, 1, 8, 2, 0, None, 8, 1 / 3),
        (*NEW, 4, 6, 0, 0, 0, None, 8, 1 / 3),
    ),
}


@pytest.fixture(scope="module")
def campus(tmp_path_factory):
    return write_sources(tmp_path_factory.mktemp("campus"), **CAMPUS_ROWS)


@pytest.mark.parametrize("name", EXPECTED)
def test_job_matches_manually_calculated_values(spark, campus, name):
    condition, *expected = EXPECTED[name]
    assert rows_of(JOBS[name](spark, campus).filter(condition)) == list(
        map(pytest.approx, expected)
    )


def test_new_cohort_uses_encoding_fitted_on_previous_cohort(spark, campus):
    [row] = JOBS["encode_new_cohort"](spark, campus).filter("id_student = 4").collect()
    # The old cohort has grades of 30 and 80, 5 and 30 clicks, a course mean of 55 and no region N.
    assert row[3:10] == pytest.approx((0, 0, 0, 70 / 50, 3 / 25, 60 - 55, 70 / 50))
    assert (row.assessment_2_score, row.vle_click_month_1, row.vle_click_month_2) == (
        None,
        0.6,
        0,
    )
    assert (row.indicators, row.n_unseen) == ([0, 1, 0, 0, 1, 1, 1, 1], 1)


def test_supporting_rules_come_from_splits_below_fork_node(spark, tmp_path):
    tree_nodes = [
        (1, 1, 0, 1, 4, "average_score", 50.0, 4.0, 4.0),
        (1, 1, 1, 2, 3, "vle_click_month_1", 9.25, 4.0, 0.0),
        *[(1, 1, node_id, -1, -1, "", -2.0, 2.0, 0.0) for node_id in (2, 3)],
        (1, 1, 4, -1, -1, "", -2.0, 0.0, 4.0),
    ]
    source_dir = write_sources(tmp_path, **{**CAMPUS_ROWS, "stored_trees": tree_nodes})
    rules_df = JOBS["supporting_rules"](spark, source_dir)
    assert rows_of(
        rules_df, "code_presentation", "id_student", "low", "high", "value", "wording"
    ) == [
        ("2023J", 1, None, 9.25, 5, "smaller or equal to 9.2"),
        ("2024J", 1, 9.25, None, 30, "larger than 9.2"),
        ("2024J", 3, None, 9.25, 0, "smaller or equal to 9.2"),
    ]


def test_streamed_csv_lines_are_counted_per_file(spark, tmp_path):
    csv_lines = [
        "the header",
        "A,2024J,7,0,",
        "",
        "A,2024J,x,0,",
        '"A",2024J,8,,',
        "A,2024J",
    ]
    line_rows = [
        (n, "studentRegistration", "a.csv", n, line)
        for n, line in enumerate(csv_lines, 1)
    ]
    source_dir = write_sources(
        tmp_path, csv_lines=[*line_rows, (9, "studentVle", "A.csv", 1, "header")]
    )
    counts_df = JOBS["stream_csv_deliveries"](spark, source_dir)
    assert rows_of(counts_df) == [("A.csv", 1, 0, 1, 0, None), ("a.csv", 6, 2, 2, 2, 4)]


def test_click_benchmarks_are_exact_beyond_double_precision(spark, tmp_path):
    large_count = 2**53 + 1
    row = (
        *CAMPUS_ROWS["student_vle"][0][:5],
        large_count,
        CAMPUS_ROWS["student_vle"][0][6],
    )
    source_dir = write_sources(tmp_path, vle=CAMPUS_ROWS["vle"], student_vle=[row])
    benchmarks_df = JOBS["approx_click_benchmarks"](spark, source_dir).filter(
        "month = 1"
    )
    assert rows_of(benchmarks_df, "p10", "p50", "p90") == [(large_count,) * 3]


def test_histograms_exclude_infinite_values(spark, tmp_path):
    first_row, *other_rows = CAMPUS_ROWS["student_assessment"]
    infinite_score_row = (*first_row[:4], float("inf"), first_row[5])
    source_dir = write_sources(
        tmp_path, student_assessment=[infinite_score_row, *other_rows]
    )
    bins_df = JOBS["source_histograms"](
        spark, source_dir, {"student_assessment": {"score": 2}}
    )
    assert rows_of(bins_df, "bin_low", "bin_high", "n") == [(40, 70, 2), (70, 100, 2)]
