import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from gradecast import runtime
from gradecast.llm.common import tables
from gradecast.llm.common.tokens import load_tokenizer
from gradecast.session import settings
from tests.llm.support import executed_plan


@pytest.fixture(scope="session")
def sample_texts(medium) -> list[tuple[int, str]]:
    table = pq.read_table(f"{medium}/documents.parquet", columns=["doc_id", "text"])
    return list(zip(*table.to_pydict().values()))


@pytest.fixture(scope="session")
def tokenizer(spark):
    return load_tokenizer(spark)


@pytest.fixture
def as_if_large(spark, monkeypatch):
    """Force the large-corpus code paths: disable broadcast joins and salt frequent keys."""
    monkeypatch.setattr(runtime, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(tables, "ROWS_PER_SALT", 3)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture
def plans(monkeypatch) -> list[str]:
    """Capture the physical plan of every Parquet write in the test."""
    write_parquet, plans = DataFrameWriter.parquet, []

    def capture_plan_and_write(writer, *args, **options):
        plans.append(executed_plan(writer._df))
        return write_parquet(writer, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    return plans


@pytest.fixture
def without_python(plans):
    """Fail if any captured write plan runs Python on the executors."""
    yield plans
    assert plans
    assert not [
        plan
        for plan in plans
        if "Python" in plan or "InArrow" in plan or "Pandas" in plan
    ]
