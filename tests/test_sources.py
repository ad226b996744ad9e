import csv
import json

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import StructType

from gradecast import runtime
from gradecast.plans.features import extend_features
from gradecast.plans.loading import load_source_csv
from gradecast.runtime import KeyFilter, local_table, materialize_lookup, materialize
from gradecast.schema import SOURCE_TABLES, csv_schema
from gradecast.sources import folders
from gradecast.sources.csv_files import export_csv, read_csv
from gradecast.sources.outputs import OutputFolder
from gradecast.sources.tables import check_schemas, read_table
from tests.awkward import NAN, EDGE_CASE_STRINGS
from tests.support import (
    assert_same_table,
    run_reference_query,
    plan_of,
    rows_of,
    settings,
    write_sources,
)

COURSE_HEADER = "code_module,code_presentation,module_presentation_length\n"


def test_csv_round_trip_preserves_strings(spark, tmp_path):
    rows = [
        (i, text, i / 3)
        for i, text in enumerate([*EDGE_CASE_STRINGS, "x" * 50_000, " "])
    ]
    missing_value_rows = [(98, "", NAN), (99, None, None)]
    df = local_table(spark, rows + missing_value_rows, "n int, t string, x double")
    export_csv(df, str(tmp_path / "table"))
    loaded_df = read_csv(spark, str(tmp_path / "table"), df.schema)
    assert rows_of(loaded_df) == [*rows, (98, None, None), (99, None, None)]


def test_read_csv_handles_mixed_line_endings_and_preserves_quoted_newlines(
    spark, tmp_path
):
    files = {
        "lf": 'n,t\n1,Pass\n2,5" disk\n',
        "crlf": 'n,t\r\n3,Pass\r\n4,"a,b"\r\n',
        "lf then crlf": "n,t\n5,Pass\r\n6,\r\n",
        "crlf then lf": "n,t\r\n7,Pass\n8,Pass",
        "with breaks": 'n,t\r\n9,"a\r\nb"\r\n10,Pass\r\n\r\n11,"""\n\n12,c"\n13,"d\r"\r\n14,\n',
    }
    for name, text in files.items():
        (tmp_path / f"{name}.csv").write_bytes(text.encode())
    loaded_df = read_csv(spark, str(tmp_path), StructType.fromDDL("n int, t string"))
    assert dict(rows_of(loaded_df)) == {
        **dict.fromkeys([1, 3, 5, 7, 8, 10], "Pass"),
        **{
            2: '5" disk',
            4: "a,b",
            6: None,
            9: "a\r\nb",
            11: '"\n\n12,c',
            13: "d\r",
            14: None,
        },
    }


def test_read_csv_splits_files_into_partitions_with_or_without_quoted_newlines(
    spark, tmp_path
):
    (tmp_path / "plain.csv").write_text(COURSE_HEADER + '"A,""B""",2013J,268\n' * 500)
    (tmp_path / "breaks.csv").write_text(COURSE_HEADER + '"C\n\nD",2013J,268\n' * 500)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        df = read_csv(spark, str(tmp_path), csv_schema("courses"))
        assert (
            rows_of(df)
            == [('A,"B"', "2013J", 268)] * 500 + [("C\n\nD", "2013J", 268)] * 500
        )
        single_line_df = df.filter("code_module < 'C'")
        assert single_line_df.selectExpr("spark_partition_id()").distinct().count() > 5


def test_export_csv_serializes_arrays_as_json(spark, tmp_path):
    nested_df = spark.sql(
        """SELECT array(struct('a,"b' AS kind, double(NULL) AS score)) AS items"""
    )
    export_csv(nested_df, str(tmp_path / "table"))
    with next(tmp_path.glob("table/*.csv")).open(newline="") as file:
        (row,) = csv.DictReader(file)
    assert json.loads(row["items"]) == [{"kind": 'a,"b', "score": None}]


def test_csv_columns_are_resolved_by_name(spark, tmp_path):
    text = '"module_presentation_length","code_module","code_presentation"\r\n"268","A","2013J"\r\n'
    (tmp_path / "courses.csv").write_bytes(text.encode())
    assert rows_of(read_table(spark, str(tmp_path), "courses")) == [("A", "2013J", 268)]


def test_read_table_rejects_invalid_header(spark, tmp_path):
    (tmp_path / "courses.csv").write_text(
        "code_module,code_presentation,length\nA,2013J,268\n"
    )
    with pytest.raises(ValueError, match="header"):
        read_table(spark, str(tmp_path), "courses")


# These files are intentionally malformed.
@pytest.mark.parametrize(
    "second_file",
    ["a,b,c\nA,B,1\n", 'a,b,c\n"A\nA",B,1\n', COURSE_HEADER + "A,B,long\n"],
)
def test_read_csv_fails_if_any_file_is_malformed(spark, tmp_path, second_file):
    (tmp_path / "1.csv").write_text(COURSE_HEADER + "A,2013J,268\n" * 20)
    (tmp_path / "2.csv").write_text(second_file)
    with pytest.raises(Exception, match="2.csv"):
        read_csv(spark, str(tmp_path), csv_schema("courses")).collect()


def test_loaded_tables_match_sources_and_csv_export_is_valid_source(
    spark, data_dir, tmp_path
):
    source_dir = str(data_dir / "sf0.001")
    load_source_csv(spark, source_dir, str(tmp_path))
    for name in SOURCE_TABLES:
        loaded_df, source_df = (
            read_table(spark, str(d), name) for d in (tmp_path / "tables", source_dir)
        )
        assert_same_table(loaded_df.drop("loaded_at"), source_df.drop("loaded_at"))
    csv_features_df = extend_features(spark, str(tmp_path / "csv"))
    assert_same_table(
        csv_features_df, run_reference_query("extend_features", source_dir)
    )


def test_check_schemas_reports_all_mismatches(spark, tmp_path):
    source_dir = write_sources(tmp_path)
    check_schemas(spark, source_dir, SOURCE_TABLES)
    invalid_table = pa.table({"code_module": [1], "code_presentation": ["2013J"]})
    pq.write_table(invalid_table, tmp_path / "courses.parquet")
    with pytest.raises(ValueError, match="code_module is bigint.*length is missing"):
        check_schemas(spark, source_dir, SOURCE_TABLES)


def test_read_table_raises_on_missing_table(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="studentInfo.csv"):
        read_table(spark, str(tmp_path), "student_info")


def test_overwrite_archives_previous_dataset_and_keeps_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("mine")
    output = OutputFolder(spark, str(tmp_path))
    output.write("numbers", spark.range(5))
    assert output.write("numbers", spark.range(2)).count() == 2
    assert (tmp_path / "notes.txt").read_text() == "mine"
    assert (
        sum(
            map(len, map(pq.read_table, tmp_path.glob("_replaced/*-numbers/*.parquet")))
        )
        == 5
    )


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_scratch_scope_deletes_only_files_created_in_scope(spark):
    outer_df = materialize(spark.range(3))
    with folders.scratch_scope(spark):
        (scratch_files,) = runtime.run_concurrently(
            spark, lambda: materialize(outer_df).inputFiles()
        )
    assert outer_df.count() == 3
    assert not any(folders.exists(spark, file) for file in scratch_files)


def test_lookup_gets_broadcast_hint_only_below_size_threshold(spark, monkeypatch):
    assert "broadcast" in plan_of(materialize_lookup(spark.range(10)), "extended")
    monkeypatch.setattr(runtime, "MAX_BROADCAST_BYTES", 10)
    assert "broadcast" not in plan_of(materialize_lookup(spark.range(10)), "extended")


def test_broadcast_if_small_skips_join_result_of_uncertain_size(spark):
    large_df = spark.range(10**12)
    joined_df = runtime.broadcast_if_small(large_df.join(large_df, "id"))
    assert "broadcast" not in plan_of(joined_df, "extended")


def test_shared_folder_falls_back_to_warehouse_without_checkpoint_dir(
    spark, monkeypatch
):
    warehouse_conf = {"spark.sql.warehouse.dir": "hdfs:///warehouse"}
    monkeypatch.setattr(spark.conf, "get", warehouse_conf.get)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    assert folders.new_shared_folder(spark, "x").startswith("hdfs:///warehouse/")


def test_key_filter_is_pushed_down_to_scan(spark):
    df = materialize(spark.range(10))
    filtered_df = KeyFilter(df.filter("id IN (3, 7)"), ["id"]).apply(df)
    assert rows_of(filtered_df) == [(3,), (7,)]
    assert "GreaterThanOrEqual(id,3), LessThanOrEqual(id,7)" in plan_of(filtered_df)
    assert KeyFilter(df.filter("id < 0"), ["id"]).apply(df).isEmpty()
