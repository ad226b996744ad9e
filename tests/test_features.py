import pytest

from gradecast.jobs import JOBS
from gradecast.operators.enrolments import extend, features_from_histories
from gradecast.operators.horizons import TREE_INPUT_COLUMNS, tree_inputs
from gradecast.plans import derived
from gradecast.plans.features import (
    extend_features,
    features_keep_inactive,
    point_in_time_features,
    prepare_enrolments,
)
from gradecast.plans.quality import check_source_rules, enrolment_attrition
from gradecast.schema import CLICK_MONTHS, SCORE_SLOTS
from gradecast.sources.tables import SourceTables
from tests.awkward import EARLY
from tests.support import assert_same_table, run_reference_query, rows_of, write_sources

ART = ("ART", "2024J")


@pytest.fixture(scope="module")
def five_students(tmp_path_factory):
    """Write source tables for five students.

    Student 1 is the baseline, 2 has only zero-weight submissions, 3 has an unscored submission,
    4 has no submissions and 5 has no clicks.
    """
    weights = {1: 10.0, 2: 30.0, 3: 0.0, 4: 0.0}
    submissions = [
        (1, 1, 80.0),
        (1, 2, 60.0),
        (2, 3, 50.0),
        (2, 4, 70.0),
        (3, 1, 90.0),
        (3, 3, None),
    ]
    submissions.append((5, 1, 10.0))
    clicks = [(1, -5, 3), (1, 0, 2), (1, 29, 1), (1, 30, 4), (1, 209, 5), (1, 210, 7)]
    clicks += [(2, 10, 2), (2, 10, 3), (3, 1, 1), (4, 1, 1), (6, None, 1)]
    return write_sources(
        tmp_path_factory.mktemp("five"),
        courses=[(*ART, 240)],
        assessments=[(n, *ART, "TMA", 20 * n, weight) for n, weight in weights.items()],
        vle=[(1, *ART, "forum", None, None)],
        student_info=[
            (*ART, n, "F", "r", "e", "i", "a", 0, 60, "N", "Pass") for n in range(1, 6)
        ],
        student_registration=[(*ART, n, 0, None) for n in range(1, 6)],
        student_assessment=[
            (n, student_id, 20 * n, 0, score, EARLY)
            for student_id, n, score in submissions
        ],
        student_vle=[
            (*ART, student_id, 1, day, count, EARLY)
            for student_id, day, count in clicks
        ],
    )


def test_features_match_manually_calculated_values(spark, five_students, tmp_path):
    features_df = extend_features(spark, five_students, str(tmp_path))
    aggregate_columns = [
        "assessments_amount",
        "average_score",
        "sum_clicks",
        "course_difficulty",
    ]
    expected = [(1, 2, 65, 22, 62.5), (2, 2, 60, 5, 62.5), (3, 2, None, 1, 62.5)]
    assert rows_of(features_df, "id_student", *aggregate_columns) == expected
    assert rows_of(features_df.filter("id_student = 1"), *CLICK_MONTHS) == [
        (6, 4, 0, 0, 0, 0, 5)
    ]

    weights_df = spark.read.csv(
        str(tmp_path / "reports/max_course_weight"), header=True
    )
    assert rows_of(weights_df, "max_weight", "n_enrolments") == [("40.0", "3")]
    assessment_stats_df = spark.read.csv(
        str(tmp_path / "reports/assessments_amount"), header=True
    )
    assert rows_of(assessment_stats_df, "n", "mean") == [("3", "2.0")]


def test_tree_inputs_impute_missing_scores_with_unweighted_horizon_mean(
    spark, five_students
):
    features_df, _ = derived.build_tree_rows(SourceTables(spark, five_students))
    student_df = tree_inputs(features_df, [3]).filter("id_student = 1")
    columns = [*SCORE_SLOTS[:4], "average_score", "vle_click_average"]
    assert rows_of(student_df, *columns) == [(80, 60, 70, None, 70, 10 / 3)]


def test_attrition_assigns_status_to_every_enrolment(spark, five_students):
    statuses = [
        row.fate for row in sorted(enrolment_attrition(spark, five_students).collect())
    ]
    assert statuses == ["kept", "kept", "ungraded", "no_submissions", "no_clicks"]


def test_features_can_include_inactive_students(spark, five_students):
    features_df = features_keep_inactive(spark, five_students)
    expected = [(1, 65, 22), (2, 60, 5), (3, 90, 1), (4, None, 1), (5, 10, 0)]
    assert rows_of(features_df, "id_student", "average_score", "sum_clicks") == expected


def test_point_in_time_features_do_not_leak_future_data(spark, five_students):
    student_df = point_in_time_features(spark, five_students).filter(
        "id_student = 1 AND months <= 3"
    )
    columns = ["months", "sum_clicks", "n_submitted", "n_missed", "grade"]
    assert rows_of(student_df, *columns) == [
        (1, 6, 1, 0, 80),
        (2, 10, 2, 0, 65),
        (3, 10, 2, 2, 65),
    ]


def test_invalid_rows_are_quarantined_with_all_violated_rules(
    spark, five_students, tmp_path
):
    check_source_rules(spark, five_students, str(tmp_path))
    quarantined_df = spark.read.parquet(str(tmp_path / "offending/student_vle"))
    expected = [(6, ["unknown_enrolment", "incomplete_click"])]
    assert rows_of(quarantined_df, "id_student", "broken_rules") == expected


def test_features_from_histories_match_features_from_logs(spark, awkward, tmp_path):
    prepared_df = prepare_enrolments(spark, awkward, str(tmp_path))
    base_features_df = derived.build_base_features(SourceTables(spark, awkward))
    assert_same_table(features_from_histories(prepared_df), base_features_df)
    extended_df = JOBS["extend_features"](spark, "not read", prepared_dir=str(tmp_path))
    assert_same_table(extended_df, extend(base_features_df))
    reader = spark.read.options(header=True, multiLine=True, escape='"')
    exported_df = reader.csv(str(tmp_path / "prepared_csv"))
    assert (exported_df.columns, exported_df.count()) == (
        prepared_df.columns,
        prepared_df.count(),
    )


def test_tree_inputs_do_not_require_stored_horizons(spark, awkward):
    features_df, _ = derived.build_tree_rows(SourceTables(spark, awkward))
    inputs_df = tree_inputs(features_df).select(TREE_INPUT_COLUMNS)
    assert_same_table(inputs_df, run_reference_query("build_tree_inputs", awkward))
