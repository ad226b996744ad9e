"""Test high-cardinality categories using a synthetic course with a unique region per student."""

import pytest

from gradecast.jobs import JOBS
from gradecast.operators.encoding import Vocabulary
from gradecast.sources.tables import read_table
from tests.awkward import EARLY
from tests.campus import CAMPUS_ROWS, OLD
from tests.support import rows_of, write_sources

N = 50_100


def write_high_cardinality_sources(source_dir, n_pending: int = 0) -> str:
    results = [None if n < n_pending else "Pass" if n % 2 else "Fail" for n in range(N)]
    student_info = [
        (*OLD, n, "F", f"{n:06}", "e", "i", "a", 0, 60, "N", results[n])
        for n in range(N)
    ]
    tables = {
        "student_info": student_info,
        "student_registration": [(*OLD, n, 0, None) for n in range(N)],
        "student_assessment": [
            (1, n, 5, 0, 30.0 + 40 * (n % 2), EARLY) for n in range(N)
        ],
        "student_vle": [(*OLD, n, 1, 0, n % 20, EARLY) for n in range(N)],
    }
    return write_sources(source_dir, **{**CAMPUS_ROWS, **tables})


@pytest.fixture(scope="module")
def crowd(tmp_path_factory):
    return write_high_cardinality_sources(tmp_path_factory.mktemp("crowd"))


@pytest.mark.parametrize(
    "name, figure, expected",
    [
        ("stratified_split", "count_if(split = 'test')", N // 10),
        ("class_weights", "max(n_rows)", N * 9 // 20),
        ("best_single_cutoffs", "count(DISTINCT months)", 7),
        ("feature_outcome_correlation", "min(n)", N),
        ("category_vocabulary", "count_if(try_cast(value AS INT) = code)", N),
        (
            "describe_feature_table",
            f"count_if(column_name LIKE 'region__%' AND n = {N})",
            N,
        ),
        ("scores_by_student_group", "count_if(n = 1)", 3 * N),
        ("stream_risk_scores", "count_if(prediction = 0)", N),
        (
            "train_tree_grid",
            f"count_if(n_train + n_test = {N} AND test_accuracy = 1)",
            21,
        ),
        ("network_outcomes", "count_if(prediction = outcome)", N),
        ("weighted_network_outcomes", "count_if(prediction = outcome)", N),
        (
            "network_training_loss",
            f"count_if(n_train + n_test = {N} AND test_accuracy = 1)",
            50,
        ),
        ("compare_outcome_models", "sum(if(accuracy = 1, n, 0))", 3 * N),
    ],
)
def test_jobs_handle_high_cardinality_categories(spark, crowd, name, figure, expected):
    assert rows_of(JOBS[name](spark, crowd).selectExpr(figure)) == [(expected,)]


def test_saved_network_has_one_weight_row_per_training_category(spark, tmp_path):
    source_dir = write_high_cardinality_sources(tmp_path / "source", n_pending=100)
    output_dir = str(tmp_path / "output")
    predictions_df = JOBS["predict_pending_outcomes"](spark, source_dir, output_dir)
    assert rows_of(predictions_df, "id_student", "prediction") == [
        (n, n % 2 * 2) for n in range(100)
    ]
    # One row per training-set region, plus 5 other categories, 20 numeric features and 6 fixed rows.
    assert (
        spark.read.parquet(f"{output_dir}/network/weights").count()
        == 40_000 + 5 + 20 + 6
    )


def test_encoder_handles_high_cardinality_categories(spark, crowd):
    student_info_df = read_table(spark, crowd, "student_info")
    vocabulary = Vocabulary.fit(student_info_df, ["gender", "region"])
    last_student_df = vocabulary.with_codes(
        student_info_df.filter(f"id_student = {N - 1}")
    )
    assert last_student_df.select(vocabulary.one_hot()).first()[0] == [
        1,
        *[0] * (N - 1),
        1,
    ]
    unseen_gender_df = last_student_df.selectExpr("-1 AS gender", "region")
    assert unseen_gender_df.select(vocabulary.one_hot_places(20)).first()[0] == [
        -1,
        20 + N,
    ]
