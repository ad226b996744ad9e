import os
from collections.abc import Callable
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from gradecast.session import build_session
from gradecast.sources import folders
from tests.awkward import EDGE_CASE_ROWS
from tests.support import source_rows


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "4",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        }
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1."
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def medium(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def large(data_dir) -> str:
    """Return the path to a dataset with enough students for meaningful holdout metrics."""
    return str(data_dir / "sf0.1")


@pytest.fixture(scope="session")
def awkward(data_dir, tmp_path_factory) -> str:
    """Return the path to a copy of the smallest dataset with edge-case rows appended."""
    source_dir = tmp_path_factory.mktemp("awkward")
    for name, rows in EDGE_CASE_ROWS.items():
        edge_cases = source_rows(name, rows)
        sample = pq.read_table(data_dir / "sf0.001" / f"{name}.parquet").cast(
            edge_cases.schema
        )
        pq.write_table(
            pa.concat_tables([sample, edge_cases]), source_dir / f"{name}.parquet"
        )
    return str(source_dir)


class SimulatedCrash(Exception):
    """A made-up crash."""


@pytest.fixture
def despite_stops(monkeypatch):
    """Inject one crash just before or after each commit, and retry the job until it completes."""
    write_marker = folders.write_marker
    crashed_paths = set()
    crash_counter = count()

    def write_marker_with_crash(spark, path, text=""):
        if path in crashed_paths:
            return write_marker(spark, path, text)
        crashed_paths.add(path)
        if next(crash_counter) % 2:
            write_marker(spark, path, text)
        raise SimulatedCrash("made-up crash")

    def run_with_retries(job: Callable[[], DataFrame]) -> DataFrame:
        while True:
            try:
                return job()
            except (SimulatedCrash, StreamingQueryException) as error:
                if "made-up crash" not in str(error):
                    raise

    monkeypatch.setattr(folders, "write_marker", write_marker_with_crash)
    yield run_with_retries
    assert crashed_paths
