"""Spark execution helpers for materialization, broadcast joins and concurrent actions."""

import math
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, col, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gradecast.sources import folders

MAX_BROADCAST_BYTES = 8 * 1024 * 1024
MAX_CONCURRENT_ACTIONS = 8


def materialize(df: DataFrame) -> DataFrame:
    """Compute a DataFrame once by writing it to Parquet on shared storage and reading it back.

    Unlike caching, this survives executor loss, and subsequent scans benefit from column
    pruning.
    """
    path = folders.new_scratch_folder(df.sparkSession)
    df.write.mode("append").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame. Use instead of `materialize` to preserve its exact partitioning."""
    sc = df.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folders.new_shared_folder(df.sparkSession, "checkpoints"))
    return df.checkpoint()


def partitions_for(df: DataFrame, rows_per_partition: int) -> int:
    """Return the shuffle partition count, raised as needed to respect ``rows_per_partition``."""
    shuffle_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, math.ceil(df.count() / rows_per_partition))


def is_broadcastable(df: DataFrame, size: int | None = None) -> bool:
    """Return whether ``size`` (by default the plan's estimate) is within the broadcast limit."""
    if size is None:
        size = int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    return size <= MAX_BROADCAST_BYTES


def broadcast_if_small(df: DataFrame, size: int | None = None) -> DataFrame:
    """Add a broadcast hint if the table's measured ``size``, or its file size, is within the limit.

    Larger tables and tables of unknown size use a shuffle join, where adaptive query execution
    handles skewed keys.
    """
    return broadcast(df) if is_broadcastable(df, size) else df


def materialize_lookup(df: DataFrame) -> DataFrame:
    """Materialize a computed table so that its size is known, then apply `broadcast_if_small`."""
    return broadcast_if_small(materialize(df))


class KeyFilter:
    """Filters large tables to the keys present in ``keys_df``.

    In addition to the semi-join, a min/max predicate on each key column is pushed down to the scan
    to skip entire files, such as those for old presentations.
    """

    def __init__(self, keys_df: DataFrame, keys: Sequence[str]):
        distinct_keys = materialize(keys_df.select(*keys).distinct())
        ranges = distinct_keys.agg(
            *[array(F.min(key), F.max(key)) for key in keys]
        ).first()
        self.table = broadcast_if_small(distinct_keys)
        self._ranges = dict(zip(keys, ranges))

    def apply(self, df: DataFrame) -> DataFrame:
        for key, (low, high) in self._ranges.items():
            df = df.where(col(key).between(lit(low), lit(high)))
        return df.join(self.table, list(self._ranges), "left_semi")


def local_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from local rows, using Arrow to avoid starting Python workers."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row)) for row in rows]
    table = pa.Table.from_pylist(records, to_arrow_schema(struct))
    return spark.createDataFrame(table, struct).coalesce(1)


def run_concurrently(
    spark: SparkSession,
    *actions: Callable[[], Any],
    at_most: int = MAX_CONCURRENT_ACTIONS
) -> list[Any]:
    """Run independent Spark actions concurrently so straggler tasks do not idle the cluster."""
    with ThreadPoolExecutor(min(at_most, MAX_CONCURRENT_ACTIONS)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
