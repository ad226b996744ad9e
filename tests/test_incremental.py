import random
import shutil

import pyarrow.parquet as pq
import pytest

from gradecast.runtime import local_table
from gradecast.sources.incremental import AppendTable, KeyedTable
from tests.support import plan_of, rows_of, settings

SCHEMA = "key int, value bigint"


@pytest.fixture
def rows(spark):
    return lambda *values: local_table(spark, values, SCHEMA)


def test_append_is_idempotent_per_batch(spark, tmp_path, rows):
    table = AppendTable(spark, str(tmp_path), SCHEMA)
    assert rows_of(table.read()) == []
    table.append(0, rows((1, 10)))
    table.append(0, rows((1, 99)))
    table.append(10, rows((1, 10)))
    assert table.batches() == [0, 10]
    assert rows_of(table.read()) == [(1, 10), (1, 10)]


def test_uncommitted_batch_is_ignored_on_read_and_overwritten_on_retry(
    spark, tmp_path, rows
):
    table = AppendTable(spark, str(tmp_path), SCHEMA)
    rows((1, 99)).write.parquet(table.folder_of(0))
    assert rows_of(table.read()) == []
    table.append(0, rows((1, 10)))
    assert rows_of(table.read()) == [(1, 10)]


def test_upserts_deletes_and_snapshots_match_in_memory_reference(spark, tmp_path, rows):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"], snapshot_every=3)
    rng, expected = random.Random(1), []
    for batch_id in range(9):
        previous_rows = sorted(expected)
        upserts = [(rng.randrange(6), batch_id) for _ in range(rng.randrange(5))]
        deletes = [(rng.randrange(6), None)]
        changed_keys = {key for key, _ in upserts + deletes}
        expected = [row for row in expected if row[0] not in changed_keys] + upserts
        table.upsert(batch_id, rows(*upserts), replacing=rows(*deletes))
        table.upsert(batch_id, rows((0, -1)))
        assert rows_of(table.read()) == sorted(expected)
        assert rows_of(table.read(before=batch_id)) == previous_rows

    superseded_dirs = table.superseded_folders()
    assert superseded_dirs
    for directory in superseded_dirs:
        shutil.rmtree(directory)
    assert rows_of(table.read()) == sorted(expected)
    assert table.has(1)


def test_accumulate_is_idempotent_per_batch(spark, tmp_path, rows):
    def sum_by_key(df):
        return df.groupBy("key").sum("value").toDF("key", "value")

    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"])
    table.accumulate(0, rows((1, 1), (2, 2)), sum_by_key)
    for _ in range(2):
        table.accumulate(1, rows((2, 20), (3, 30)), sum_by_key)
    assert rows_of(table.read()) == [(1, 1), (2, 22), (3, 30)]
    assert rows_of(table.changed_keys(1)) == [(2,), (3,)]


def test_read_avoids_shuffle_and_scans_bounded_number_of_directories(
    spark, tmp_path, rows
):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"], snapshot_every=3)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        for batch_id in range(9):
            table.upsert(batch_id, rows((batch_id, 0)))
            current_df = table.read()
            scanned_dirs = {
                file.rpartition("/")[0]
                for file in current_df.inputFiles()
                if "batch=" in file
            }
            assert len(scanned_dirs) <= 3 and "hashpartitioning" not in plan_of(
                current_df
            )


def test_read_skips_latest_version_lookup_for_single_delta_batch(spark, tmp_path, rows):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"])
    for batch_id in range(2):
        table.upsert(batch_id, rows((batch_id, 0), (9, batch_id)))
    current_df = table.read()
    assert rows_of(current_df) == [(0, 0), (1, 0), (9, 1)]
    assert plan_of(current_df, "simple").count("Join") == 1


def test_upsert_preserves_duplicates_and_never_replaces_null_keys(
    spark, tmp_path, rows
):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"])
    table.upsert(0, rows((None, 1), (1, 1), (1, 1), (2, 1)))
    for batch_id, changes_df in enumerate(
        [rows((None, 2), (2, None), (2, None)), rows()], start=1
    ):
        table.upsert(batch_id, changes_df)
        assert rows_of(table.read()) == [
            (None, 1),
            (1, 1),
            (1, 1),
            (2, None),
            (2, None),
        ]


def test_clustered_snapshot_files_have_non_overlapping_key_ranges(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"], cluster_by=["key"])
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        table.upsert(
            0,
            spark.range(400).selectExpr("int(id) AS key", "id AS value").repartition(4),
        )
    files = sorted(tmp_path.glob("snapshots/*/*.parquet"))
    assert len(files) > 1
    keys = [key for file in files for key in pq.read_table(file)["key"].to_pylist()]
    assert keys == list(range(400))
