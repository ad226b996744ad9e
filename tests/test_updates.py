import shutil
from pathlib import Path

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from gradecast.jobs import JOBS
from gradecast.plans.updates import ingest_csv_deliveries, refresh_changed_courses
from gradecast.schema import COURSE_KEY, EXTENDED_SCHEMA
from gradecast.sources.deliveries import DeliveryStore, validate_lines, parse_feed_rows
from gradecast.sources.incremental import KeyedTable
from gradecast.sources.outputs import OutputFolder
from tests.support import assert_same_table, run_reference_query, rows_of, source_rows

# Synthetic registration feed lines and their expected statuses. Most are intentionally malformed.
LINE_CASES = {
    "A,B,1,-2,": "ok",
    '"A,""x""", B ,"1","",-0': "ok",
    "A,B,9223372036854775807,-2147483648,007": "ok",
    "": "blank",
    None: "blank",
    " ": "bad_shape",
    "A,B,1,2": "bad_shape",
    "A,B,1,2,3,": "bad_shape",
    '"A,B,1,2,3': "bad_shape",
    'A"A,B,1,2,3': "bad_shape",
    '"A"A,B,1,2,3': "bad_shape",
    'A,B,1,2,"3"\n': "bad_shape",
    '"x",' * 100_000: "bad_shape",
    '"' + 'x""' * 100_000: "bad_shape",
    "A,B,9223372036854775808,2,3": "bad_number",
    "A,B,1,2147483648,3": "bad_number",
    "A,B,1, 2,3": "bad_number",
    "A,B,1,+2,3": "bad_number",
    "A,B,1,2.0,3": "bad_number",
    "A,B,1,-,3": "bad_number",
    "A,B,1,٣,3": "bad_number",
    "A,B,1,2,3\n": "bad_number",
    ",B,x,2,3": "bad_number",
    '"",B,1,2,3': "missing_key",
    "A,B,,2,3": "missing_key",
}
SCORE_CASES = {
    **dict.fromkeys(["1", "-1.50"], "ok"),
    **dict.fromkeys(["1.", ".5", "1e2", "NaN", "9" * 400], "bad_number"),
}


def validate_feed_lines(spark, feed, lines):
    rows = [
        (line_id, feed, "file.csv", line_id + 2, line)
        for line_id, line in enumerate(lines)
    ]
    return validate_lines(spark.createDataFrame(source_rows("csv_lines", rows)))


def test_validate_lines_assigns_first_matching_status(spark):
    statuses = rows_of(
        validate_feed_lines(spark, "studentRegistration", LINE_CASES),
        "line_id",
        "status",
    )
    assert statuses == list(enumerate(LINE_CASES.values()))


def test_score_validation_accepts_only_plain_decimals(spark):
    validated_df = validate_feed_lines(
        spark, "studentAssessment", [f"1,2,3,0,{score}" for score in SCORE_CASES]
    )
    assert rows_of(validated_df, "line_id", "status") == list(
        enumerate(SCORE_CASES.values())
    )


def test_parse_feed_rows_casts_valid_lines_without_trimming(spark):
    parsed_df = parse_feed_rows(
        validate_feed_lines(spark, "studentRegistration", LINE_CASES),
        "studentRegistration",
    )
    assert rows_of(parsed_df) == [
        ("A", "B", 1, -2, None, 0),
        ("A", "B", 2**63 - 1, -(2**31), 7, 2),
        ('A,"x"', " B ", 1, None, 0, 1),
    ]


def test_lines_are_loaded_or_quarantined_exactly_once(
    spark, awkward, tmp_path, despite_stops
):
    for _ in range(2):
        result_df = despite_stops(
            lambda: ingest_csv_deliveries(spark, awkward, str(tmp_path))
        )
    store = DeliveryStore(OutputFolder(spark, str(tmp_path)))
    loaded_ids = [
        row
        for table in store.feeds.values()
        for row in rows_of(table.read(), "line_id")
    ]
    assert sorted(loaded_ids) == rows_of(result_df.filter("status = 'ok'"), "line_id")

    rejected_df = result_df.filter("status NOT IN ('ok', 'header', 'blank')").select(
        "line_id", "status"
    )
    expected_df = spark.read.parquet(f"{awkward}/csv_lines.parquet").join(
        rejected_df, "line_id"
    )
    assert_same_table(store.quarantine.read().select(expected_df.columns), expected_df)
    assert store.ledger.batches() == [1]


@pytest.mark.parametrize(
    "name, column",
    [
        ("ingest_csv_deliveries", "line_id"),
        ("upsert_student_records", "line_id"),
        ("upsert_remarked_scores", "line_id"),
        ("merge_click_deliveries", "file_name"),
    ],
)
def test_handles_out_of_order_and_duplicate_deliveries(
    spark, medium, tmp_path, despite_stops, name, column
):
    source_dir = tmp_path / "source"
    source_dir.mkdir()
    for table in (
        "student_info",
        "student_assessment",
        "assessments",
        "student_vle",
        "vle",
    ):
        shutil.copyfile(
            Path(medium) / f"{table}.parquet", source_dir / f"{table}.parquet"
        )
    lines = pq.read_table(f"{medium}/csv_lines.parquet")
    out_of_order_lines = lines.filter(
        pc.is_in(lines[column], lines[column].unique()[1::2])
    )

    for delivery in (out_of_order_lines, lines, lines):
        pq.write_table(delivery, source_dir / "csv_lines.parquet")
        result_df = despite_stops(
            lambda: JOBS[name](spark, str(source_dir), str(tmp_path / "output"))
        )
    assert_same_table(result_df, run_reference_query(name, medium))


def test_refresh_rewrites_only_changed_courses_and_is_idempotent(
    spark, awkward, tmp_path, despite_stops
):
    for _ in range(2):
        result_df = despite_stops(
            lambda: refresh_changed_courses(spark, awkward, str(tmp_path))
        )
    assert_same_table(
        result_df, run_reference_query("refresh_changed_courses", awkward)
    )

    feature_table = KeyedTable(
        spark, str(tmp_path / "features"), EXTENDED_SCHEMA, COURSE_KEY
    )
    assert_same_table(
        feature_table.read(), run_reference_query("extend_features", awkward)
    )
    unchanged_keys = set(rows_of(result_df.filter("NOT touched"), *COURSE_KEY))
    assert unchanged_keys and unchanged_keys.isdisjoint(
        rows_of(feature_table.changed_keys(feature_table.last_batch()))
    )
