"""Folder operations on any Hadoop-compatible file system: local disk, HDFS or an object store."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from datetime import UTC, datetime
from urllib.parse import urlparse

from pyspark.sql import SparkSession

_scoped_scratch: ContextVar[list[str]] = ContextVar("scoped_scratch")

# The (application ID, folder) pairs already verified by `require_shared_storage`.
_verified_shared_folders: set[tuple[str, str]] = set()


class FolderNotSharedError(OSError):
    """A folder is not shared across cluster nodes, so results written to it would be lost."""


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or []]


def size_in_bytes(spark: SparkSession, path: str) -> int:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def fingerprint(spark: SparkSession, path: str) -> str:
    """Fingerprint a file or folder by path, size and modification time, without reading data."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    mtime = fs.getFileStatus(hadoop_path).getModificationTime()
    return f"{path}:{size_in_bytes(spark, path)}:{mtime}"


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    fs, source = _resolve_hadoop_path(spark, path)
    _, target = _resolve_hadoop_path(spark, new_path)
    fs.mkdirs(target.getParent())
    if not fs.rename(source, target):
        raise OSError(f"Could not move {path} to {new_path}.")


def archive_path(spark: SparkSession, path: str, shelf: str) -> None:
    """Move ``path``, if it exists, into the archive folder ``shelf`` under a timestamped name."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if fs.exists(hadoop_path):
        prefix = f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
        rename(spark, path, f"{shelf}/{prefix}-{hadoop_path.getName()}")


def write_marker(spark: SparkSession, path: str, text: str = "") -> None:
    """Write a small marker file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_marker(spark: SparkSession, path: str) -> str | None:
    """Return the contents of a small marker file, or None if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def _is_node_local_path(spark: SparkSession, path: str) -> bool:
    """Return whether a path uses the local file system while Spark is running on a cluster."""
    if spark.sparkContext.master.startswith("local"):
        return False
    default_fs = spark._jsc.hadoopConfiguration().get("fs.defaultFS")
    return (urlparse(path).scheme or urlparse(default_fs).scheme) == "file"


def require_shared_storage(spark: SparkSession, folder: str) -> None:
    """Raise unless the files that executors write to a folder are visible to the driver.

    A ``file:`` path may be a network mount or a separate disk on each node. In the latter case,
    Spark reports success but keeps only the files on the driver's node. Such a folder is therefore
    probed once, with a small file from every task slot, before any results are written to it.
    """
    sc = spark.sparkContext
    cache_key = sc.applicationId, folder
    if cache_key in _verified_shared_folders or not _is_node_local_path(spark, folder):
        return
    probe_path = f"{folder}/_trial-{uuid.uuid4().hex}"
    n_tasks = 2 * sc.defaultParallelism
    fs, hadoop_path = _resolve_hadoop_path(spark, probe_path)
    try:
        spark.range(n_tasks, numPartitions=n_tasks).write.csv(probe_path)
        file_names = [
            status.getPath().getName() for status in fs.listStatus(hadoop_path)
        ]
    finally:
        fs.delete(hadoop_path, True)
    n_visible = sum(name.startswith("part-") for name in file_names)
    if n_visible < n_tasks:
        raise FolderNotSharedError(
            f"Only {n_visible} of {n_tasks} files that executors wrote to {folder} arrived. Use a"
            " folder that all machines share, such as one on HDFS or in an object store."
        )
    _verified_shared_folders.add(cache_key)


def _shared_root(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    root = (checkpoint_dir or spark.conf.get("spark.sql.warehouse.dir")).rstrip("/")
    if (
        not checkpoint_dir
        and root.endswith("spark-warehouse")
        and _is_node_local_path(spark, root)
    ):
        raise FolderNotSharedError(
            f"Set spark.checkpoint.dir to a folder that all machines of {spark.sparkContext.master}"
            f" share. Spark's default warehouse, {root}, is on the driver's own disk."
        )
    require_shared_storage(spark, root)
    return root


def new_shared_folder(spark: SparkSession, purpose: str) -> str:
    """An unused path that all executors share: in ``spark.checkpoint.dir``, or the warehouse."""
    return f"{_shared_root(spark)}/gradecast/{purpose}-{uuid.uuid4().hex}"


def new_scratch_folder(spark: SparkSession) -> str:
    """Create a shared folder for an intermediate result, deleted when the application exits."""
    path = new_shared_folder(spark, "scratch")
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    _scoped_scratch.get([]).append(path)
    return path


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch folders created in a block when it exits, for long-running streams."""
    scratch_paths: list[str] = []
    token = _scoped_scratch.set(scratch_paths)
    try:
        yield
    finally:
        _scoped_scratch.reset(token)
        for path in scratch_paths:
            fs, hadoop_path = _resolve_hadoop_path(spark, path)
            fs.cancelDeleteOnExit(hadoop_path)
            fs.delete(hadoop_path, True)
