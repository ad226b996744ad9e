"""Tests for shared folder validation on a simulated multi-node cluster."""

import pytest
from pyspark.sql import DataFrameWriter

from gradecast.runtime import materialize
from gradecast.sources import folders
from gradecast.sources.outputs import OutputFolder


@pytest.fixture
def cluster(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    return spark


def use_warehouse_only(spark, monkeypatch, warehouse_dir: str) -> None:
    monkeypatch.setattr(
        spark.conf, "get", {"spark.sql.warehouse.dir": warehouse_dir}.get
    )
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)


def test_default_warehouse_is_accepted_locally_but_rejected_on_cluster(
    spark, monkeypatch
):
    default_dir = spark.conf.get("spark.sql.warehouse.dir")
    use_warehouse_only(spark, monkeypatch, default_dir)
    assert default_dir.startswith("file:") and folders.new_shared_folder(
        spark, "x"
    ).startswith(default_dir)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(folders.FolderNotSharedError, match="Set spark.checkpoint.dir"):
        materialize(spark.range(3))


def test_distributed_file_system_is_assumed_shared(cluster, monkeypatch):
    use_warehouse_only(cluster, monkeypatch, "hdfs:///spark-warehouse")
    assert folders.new_shared_folder(cluster, "x").startswith(
        "hdfs:///spark-warehouse/"
    )


def test_mounted_folder_is_validated_once_and_reused(cluster, tmp_path, monkeypatch):
    monkeypatch.setattr(
        cluster.conf, "get", {"spark.checkpoint.dir": f"file://{tmp_path}"}.get
    )
    assert materialize(cluster.range(3)).count() == 3
    assert [path.name for path in tmp_path.iterdir()] == ["gradecast"]
    monkeypatch.delattr(DataFrameWriter, "csv")
    assert materialize(cluster.range(4)).count() == 4


def test_folder_missing_executor_files_is_rejected(cluster, tmp_path, monkeypatch):
    original_write = DataFrameWriter.csv

    def simulate_unshared_write(writer, path):
        original_write(writer._df.filter("id % 2 = 0").write, path)

    monkeypatch.setattr(DataFrameWriter, "csv", simulate_unshared_write)
    (tmp_path / "notes.txt").write_text("mine")
    with pytest.raises(
        folders.FolderNotSharedError, match="files that executors wrote"
    ):
        OutputFolder.for_job(cluster, str(tmp_path), "job")
    monkeypatch.setattr(
        cluster.conf, "get", {"spark.checkpoint.dir": str(tmp_path)}.get
    )
    with pytest.raises(
        folders.FolderNotSharedError, match="files that executors wrote"
    ):
        materialize(cluster.range(3))
    assert [path.name for path in tmp_path.iterdir()] == ["notes.txt"]
