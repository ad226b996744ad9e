import re

import pytest
from pyspark.sql import DataFrameWriter

from gradecast.plans.scoring import predict_stored_trees
from gradecast.plans.updates import rescore_after_deliveries
from gradecast.schema import CSV_NAMES, ENROLMENT_KEY, csv_schema
from tests.awkward import EARLY
from tests.campus import CAMPUS_ROWS, NEW, OLD
from tests.support import plan_of, rows_of, write_sources

# Synthetic deliveries. The new student's gender sorts before all others, and one line is malformed.
DELIVERED_LINES = {
    "student_info": ["A,2024J,5,!,N,e,i,a,0,60,N,", "A,2024J,4,M,N,e,i,a,0,,N,"],
    "student_registration": ["A,2024J,5,0,"],
    "student_assessment": [
        "3,1,5,0,10",
        "3,1,5,0,90",
        "1,2,10,0,20",
        "3,5,1,0,70",
        "damaged",
    ],
    "student_vle": [
        "A,2023J,1,1,0,3",
        "A,2023J,1,1,0,3",
        "A,2024J,5,2,0,1",
        "A,2024J,3,2,0,9",
    ],
}
GENDER_TREE = [
    (1, 3, 0, 1, 2, "gender", 0.5, 1.0, 1.0),
    (1, 3, 1, -1, -1, "", -2.0, 1.0, 0.0),
    (1, 3, 2, -1, -1, "", -2.0, 0.0, 1.0),
]
NULL_KEY_CLICKS = [(*NEW, None, 2, 0, 7, EARLY), (None, None, 4, 2, 0, 7, EARLY)]


def write_rescoring_sources(source_dir, n_copies: int) -> str:
    lines = [
        (CSV_NAMES[table], f"{table}.csv", line_no, text)
        for table, data_lines in DELIVERED_LINES.items()
        for line_no, text in enumerate(
            [",".join(csv_schema(table).names), *data_lines], start=1
        )
    ]
    tables = {**CAMPUS_ROWS, "stored_trees": CAMPUS_ROWS["stored_trees"] + GENDER_TREE}
    lines_with_ids = [(line_id, *line) for line_id, line in enumerate(lines * n_copies)]
    return write_sources(source_dir, **tables, csv_lines=lines_with_ids)


def test_rescoring_is_idempotent_across_interruptions_and_duplicate_files(
    spark, tmp_path, despite_stops
):
    expected = [
        (1, *OLD, 2, 1, 0.25, 0, 0.75, "flagged"),
        (1, *NEW, 1, 0, 0.75, 1, 0.25, "cleared"),
        (1, *NEW, 4, 1, 0.25, None, None, "removed"),
        (1, *NEW, 5, None, None, 1, 0.25, "added"),
        (2, *OLD, 1, 0, 0.8, 1, 0.0, "cleared"),
        (2, *NEW, 4, 0, 0.8, None, None, "removed"),
        (2, *NEW, 5, None, None, 0, 0.8, "added"),
        (3, *NEW, 4, 1, 0.0, None, None, "removed"),
        (3, *NEW, 5, None, None, 0, 1.0, "added"),
    ]
    output = str(tmp_path / "output")
    for n_copies in (1, 2):
        source = write_rescoring_sources(tmp_path / f"offered-{n_copies}", n_copies)
        result = despite_stops(lambda: rescore_after_deliveries(spark, source, output))
        assert rows_of(result.filter("change != 'same'")) == expected
        assert result.count() == 18
    assert rows_of(spark.read.parquet(f"{output}/changed_warnings")) == expected
    assert rows_of(spark.read.parquet(f"{output}/quarantine"), "line_text") == [
        ("damaged",)
    ]


def test_click_log_is_scanned_once_and_scores_are_joined_once(
    spark, tmp_path, monkeypatch
):
    original_write = DataFrameWriter.parquet
    plans = []

    def write_spy(writer, path):
        plans.append(plan_of(writer._df))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_spy)
    result = rescore_after_deliveries(
        spark, write_rescoring_sources(tmp_path / "source", 1), str(tmp_path / "out")
    )
    plan_text = "".join([*plans, plan_of(result)])
    log_scans = re.findall(
        r"Location: .*/(student_vle\.parquet|student_vle/batch=0)", plan_text
    )
    assert log_scans == ["student_vle.parquet", "student_vle/batch=0"]
    assert plan_text.count("Join type: FullOuter") == 1


def test_baseline_scores_for_new_importance_use_current_source(spark, tmp_path):
    output = str(tmp_path / "output")
    rescore_after_deliveries(
        spark, write_sources(tmp_path / "first", **CAMPUS_ROWS), output
    )
    tables_missing_student = {
        **CAMPUS_ROWS,
        "student_vle": CAMPUS_ROWS["student_vle"][2:],
    }
    updated_source = write_sources(tmp_path / "later", **tables_missing_student)
    result = rescore_after_deliveries(spark, updated_source, output, importance=2)
    assert rows_of(result.filter("change != 'same'")) == [
        (1, *OLD, 1, None, None, 0, 0.5, "added")
    ]
    assert result.count() == 5


@pytest.mark.parametrize("log", [[], CAMPUS_ROWS["student_vle"] * 2 + NULL_KEY_CLICKS])
def test_scores_are_unchanged_with_empty_log_duplicates_and_null_keys(
    spark, tmp_path, log
):
    source = write_sources(tmp_path, **{**CAMPUS_ROWS, "student_vle": log})
    result = rescore_after_deliveries(spark, source)
    baseline_df = predict_stored_trees(spark, source).filter("importance = 1")
    scores = rows_of(baseline_df, "months", *ENROLMENT_KEY, "prediction", "fail_share")
    assert bool(scores) == bool(log)
    assert rows_of(result) == [(*score, *score[-2:], "same") for score in scores]
