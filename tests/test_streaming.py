import shutil
import threading
import time
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from gradecast.jobs import JOBS
from gradecast.operators.encoding import Vocabulary
from gradecast.plans.stored_trees import save_trees
from gradecast.schema import STUDENT_CATEGORIES
from gradecast.sources.outputs import OutputFolder
from gradecast.sources.tables import read_table
from gradecast.streaming.clicks import stream_monthly_clicks, stream_study_spells
from gradecast.streaming.risk import stream_risk_scores
from gradecast.streaming.runner import TriggerSettings
from tests.awkward import EARLY
from tests.support import (
    assert_same_table,
    run_reference_query,
    rows_of,
    source_rows,
    write_sources,
)

LOG_TABLES = ("student_vle", "student_assessment", "csv_lines")
ART, LAW = ("ART", "2024J"), ("LAW", "2024J")


class StreamingSourceFolder:
    """A source directory whose log tables start empty and are appended to one file at a time."""

    def __init__(self, folder: Path, static_dir: str):
        self.folder = folder
        self.path = str(folder)
        ignore_logs = shutil.ignore_patterns(
            *[f"{name}.parquet" for name in LOG_TABLES]
        )
        shutil.copytree(static_dir, folder, ignore=ignore_logs)
        for name in LOG_TABLES:
            (folder / f"{name}.parquet").mkdir()

    def add(self, table_name, rows):
        table = source_rows(table_name, rows) if isinstance(rows, list) else rows
        table_dir = self.folder / f"{table_name}.parquet"
        pq.write_table(table, table_dir / f"{len(list(table_dir.iterdir()))}.parquet")


@pytest.mark.parametrize("name", [name for name in JOBS if name.startswith("stream_")])
def test_output_is_independent_of_order_batching_and_restarts(
    spark, awkward, tmp_path, despite_stops, name
):
    source = StreamingSourceFolder(tmp_path / "source", awkward)

    def run_job():
        return JOBS[name](
            spark,
            source.path,
            str(tmp_path / "output"),
            TriggerSettings(files_per_batch=1),
        )

    assert run_job().isEmpty()
    for chunks in ([0, 1], [2]):
        for table_name in LOG_TABLES:
            table = pq.read_table(f"{awkward}/{table_name}.parquet")
            chunk_by_row = np.random.default_rng(7).integers(3, size=table.num_rows)
            for chunk in chunks:
                source.add(table_name, table.filter(chunk_by_row == chunk))
        result_df = despite_stops(run_job)
    assert_same_table(result_df, run_reference_query(name, awkward))


@pytest.fixture
def campus(tmp_path):
    """Create a source with two single-student courses and a tree that predicts fail for gender code 0."""
    students = [(*ART, 1, "M"), (*LAW, 2, "F")]
    static_dir = write_sources(
        tmp_path / "static",
        courses=[(*ART, 240), (*LAW, 240)],
        assessments=[(1, *ART, "TMA", 10, 100.0), (2, *LAW, "TMA", 10, 100.0)],
        vle=[(1, *ART, "forum", None, None), (2, *LAW, "forum", None, None)],
        student_info=[
            (*student, "r", "e", "i", "a", 0, 60, "N", None) for student in students
        ],
        student_registration=[(*student[:3], 0, None) for student in students],
        stored_trees=[
            (1, 1, 0, 1, 2, "gender", 0.5, 1.0, 1.0),
            (1, 1, 1, -1, -1, "", -2.0, 1.0, 0.0),
            (1, 1, 2, -1, -1, "", -2.0, 0.0, 1.0),
        ],
    )
    return StreamingSourceFolder(tmp_path / "source", static_dir)


def test_late_arriving_row_merges_two_study_spells(spark, campus, tmp_path):
    def collect_spells():
        result_df = stream_study_spells(spark, campus.path, str(tmp_path / "output"))
        return rows_of(result_df, "first_day", "last_day", "active_days", "sum_clicks")

    campus.add("student_vle", [(*ART, 1, 1, day, 1, EARLY) for day in (0, 28, 43)])
    assert collect_spells() == [(0, 0, 1, 1), (28, 28, 1, 1), (43, 43, 1, 1)]
    campus.add("student_vle", [(*ART, 1, 1, day, 1, EARLY) for day in (14, 28)])
    assert collect_spells() == [(0, 28, 3, 4), (43, 43, 1, 1)]


def test_predictions_update_when_other_courses_change_vocabulary(
    spark, campus, tmp_path
):
    def collect_predictions():
        result_df = stream_risk_scores(spark, campus.path, str(tmp_path / "output"))
        return rows_of(result_df, "id_student", "prediction")

    campus.add("student_vle", [(*ART, 1, 1, 0, 1, EARLY), (*LAW, 2, 2, 0, 1, EARLY)])
    campus.add("student_assessment", [(1, 1, 5, 0, 70.0, EARLY)])
    assert collect_predictions() == [(1, 0)]
    # A new category sorts first, which changes the encoding for a student with no new events.
    campus.add("student_assessment", [(2, 2, 5, 0, 70.0, EARLY)])
    assert collect_predictions() == [(1, 1), (2, 0)]
    # A submission with a null score excludes the student and drops their category from the vocabulary.
    campus.add("student_assessment", [(2, 2, 6, 0, None, EARLY)])
    assert collect_predictions() == [(1, 0)]


def test_stream_uses_vocabulary_saved_with_trees(spark, campus, tmp_path):
    vocabulary = Vocabulary.fit(
        read_table(spark, campus.path, "student_info"), STUDENT_CATEGORIES
    )
    nodes_df = read_table(spark, campus.path, "stored_trees")
    save_trees(nodes_df, vocabulary, OutputFolder(spark, str(tmp_path)))
    campus.add("student_vle", [(*ART, 1, 1, 0, 1, EARLY)])
    campus.add("student_assessment", [(1, 1, 5, 0, 70.0, EARLY)])
    result_df = stream_risk_scores(
        spark, campus.path, trees_dir=str(tmp_path / "trees")
    )
    assert rows_of(result_df, "id_student", "prediction") == [(1, 1)]


def test_stream_uses_rocksdb_state_store_without_leaking_session_conf(
    spark, campus, tmp_path
):
    campus.add("student_vle", [(*ART, 1, 1, 0, 4, EARLY)])
    stream_monthly_clicks(spark, campus.path, str(tmp_path / "output"))
    assert (
        "RocksDBStateStoreProvider"
        in (tmp_path / "output/checkpoint/offsets/0").read_text()
    )
    assert "RocksDB" not in spark.conf.get(
        "spark.sql.streaming.stateStore.providerClass"
    )


def test_stream_rejects_existing_output_without_checkpoint(spark, campus, tmp_path):
    campus.add("student_vle", [(*ART, 1, 1, 0, 4, EARLY)])
    stream_monthly_clicks(spark, campus.path, str(tmp_path / "output"))
    ignore = shutil.ignore_patterns("checkpoint")
    shutil.copytree(tmp_path / "output", tmp_path / "tables only", ignore=ignore)
    with pytest.raises(RuntimeError, match="is gone"):
        stream_monthly_clicks(spark, campus.path, str(tmp_path / "tables only"))


def test_stream_with_trigger_interval_runs_until_stopped(spark, campus, tmp_path):
    output_dir, results = tmp_path / "output", []

    def run_stream():
        trigger = TriggerSettings(interval="1 second")
        results.append(
            stream_monthly_clicks(spark, campus.path, str(output_dir), trigger)
        )

    campus.add("student_vle", [(*ART, 1, 1, 0, 4, EARLY)])
    stream_thread = threading.Thread(target=run_stream)
    stream_thread.start()
    deadline = time.monotonic() + 120
    while (
        not (output_dir / "checkpoint/commits/0").exists()
        and time.monotonic() < deadline
    ):
        time.sleep(0.2)
    (query,) = spark.streams.active
    query.stop()
    stream_thread.join()
    assert rows_of(results[0], "sum_clicks") == [(4,)]
