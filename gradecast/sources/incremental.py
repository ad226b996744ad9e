"""Parquet tables that are updated in numbered batches, each applied exactly once.

Each batch is a folder that becomes visible once its commit marker exists. Replaying a committed
batch is a no-op and an interrupted one is rewritten, so a job can be rerun after stopping at any
point. Committed files are immutable.
"""

import re
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from gradecast.runtime import KeyFilter, materialize_lookup, materialize
from gradecast.sources import folders

SNAPSHOT_EVERY = 16

_COMMIT_MARKER = "_COMMITTED"


def _as_struct(schema: StructType | str) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


class AppendTable:
    """An append-only table."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType | str):
        self.spark = spark
        self.path = path
        self.schema = _as_struct(schema)

    def folder_of(self, batch_id: int) -> str:
        return f"{self.path}/batch={batch_id}"

    def batches(self) -> list[int]:
        """Return the committed batch IDs in ascending order."""
        markers = folders.glob_paths(
            self.spark, f"{self.path}/batch=*/{_COMMIT_MARKER}"
        )
        return sorted(int(re.findall(r"batch=(\d+)", marker)[-1]) for marker in markers)

    def has(self, batch_id: int) -> bool:
        """Return whether the batch is committed."""
        return folders.exists(
            self.spark, f"{self.folder_of(batch_id)}/{_COMMIT_MARKER}"
        )

    def append(self, batch_id: int, df: DataFrame) -> None:
        """Write and commit a batch, unless it is already committed."""
        if not self.has(batch_id):
            folder = self.folder_of(batch_id)
            folders.archive_path(self.spark, folder, f"{self.path}/_interrupted")
            df.select(self.schema.names).write.parquet(folder)
            folders.write_marker(self.spark, f"{folder}/{_COMMIT_MARKER}")

    def read_numbered(self, batch_ids: Sequence[int]) -> DataFrame:
        """Read the given committed batches, with the batch ID in a ``batch`` column."""
        schema = StructType([*self.schema, StructField("batch", LongType())])
        reader = self.spark.read.schema(schema)
        if batch_ids:
            reader = reader.option("basePath", self.path)
        return reader.parquet(*map(self.folder_of, batch_ids))

    def read(self, batch_ids: Sequence[int] | None = None) -> DataFrame:
        """Read the given committed batches, or all of them by default."""
        return self.read_numbered(
            self.batches() if batch_ids is None else batch_ids
        ).drop("batch")


class KeyedTable:
    """A merge-on-read table with upserts by key. Keys are non-null but need not be unique.

    A batch stores only the keys it changes, so update cost scales with the change rather than the
    table size. Readers merge the changes into the latest snapshot, and a new snapshot is taken
    every ``snapshot_every`` batches to keep reads cheap. With ``cluster_by``, snapshots are
    range-partitioned on those columns so that a `KeyFilter` can skip files.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        keys: Sequence[str],
        snapshot_every: int = SNAPSHOT_EVERY,
        cluster_by: Sequence[str] = (),
    ):
        self.schema = _as_struct(schema)
        self.keys = list(keys)
        self._snapshot_every = snapshot_every
        self._cluster_by = cluster_by
        self._snapshots = AppendTable(spark, f"{path}/snapshots", self.schema)
        change_schema = StructType(
            [*self.schema, StructField("is_removal", BooleanType())]
        )
        self._changes = AppendTable(spark, f"{path}/changes", change_schema)

    def _live_batches(
        self, before: float = float("inf")
    ) -> tuple[list[int], list[int]]:
        """Return the batch IDs of the latest snapshot, if any, and of the subsequent changes."""
        snapshot_ids = [
            batch_id for batch_id in self._snapshots.batches() if batch_id < before
        ][-1:]
        start = max(snapshot_ids, default=-1)
        return snapshot_ids, [
            batch_id
            for batch_id in self._changes.batches()
            if start < batch_id < before
        ]

    def last_batch(self) -> int:
        """Return the last applied batch ID, or -1. Batches are applied in ascending order."""
        snapshot_ids, change_ids = self._live_batches()
        return max(snapshot_ids + change_ids, default=-1)

    def has(self, batch_id: int) -> bool:
        """Return whether the batch has been applied."""
        return batch_id <= self.last_batch()

    def pending(self, batch_ids: Sequence[int]) -> list[int]:
        """Return the given batch IDs that have not been applied yet."""
        last_applied = self.last_batch()
        return [batch_id for batch_id in batch_ids if batch_id > last_applied]

    def is_new(self) -> bool:
        """Return True if no batch has been applied yet."""
        return not self._snapshots.batches()

    def read(self, before: float = float("inf")) -> DataFrame:
        """Read the current table state, or its state before the given batch."""
        snapshot_ids, change_ids = self._live_batches(before)
        snapshot = self._snapshots.read(snapshot_ids)
        if not change_ids:
            return snapshot
        changes = self._changes.read_numbered(change_ids)
        latest_by_key = materialize_lookup(
            changes.groupBy(self.keys).agg(F.max("batch").alias("batch"))
        )
        upserts = changes.filter("NOT is_removal").dropna(subset=self.keys)
        if len(change_ids) > 1:
            upserts = upserts.join(latest_by_key, [*self.keys, "batch"], "left_semi")
        unchanged = snapshot.join(latest_by_key, self.keys, "left_anti")
        return upserts.select(self.schema.names).unionByName(unchanged)

    def changed_keys(self, batch_id: int) -> DataFrame:
        """Return the keys written or deleted by an applied batch, possibly with duplicates."""
        table = self._changes if self._changes.has(batch_id) else self._snapshots
        return table.read([batch_id]).select(self.keys)

    def written_rows(self, batch_id: int) -> DataFrame:
        """Return the rows written by an applied batch."""
        if self._changes.has(batch_id):
            return (
                self._changes.read([batch_id])
                .filter("NOT is_removal")
                .drop("is_removal")
            )
        return self._snapshots.read([batch_id])

    def _take_snapshot(self, batch_id: int, df: DataFrame) -> None:
        if sort_keys := self._cluster_by:
            # Materialize first because range partitioning takes an extra pass to find the bounds.
            df = (
                materialize(df)
                .repartitionByRange(*sort_keys)
                .sortWithinPartitions(*sort_keys)
            )
        self._snapshots.append(batch_id, df)

    def upsert(
        self, batch_id: int, df: DataFrame, replacing: DataFrame | None = None
    ) -> None:
        """Insert or replace all rows for the keys in ``df``. Delete other keys in ``replacing``."""
        if self.has(batch_id):
            return
        if self.is_new():
            self._take_snapshot(batch_id, df)
            return
        changes = df.withColumn("is_removal", lit(False))
        if replacing is not None:
            tombstones = replacing.select(*self.keys, lit(True).alias("is_removal"))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        self._changes.append(batch_id, changes)
        if len(self._live_batches()[1]) >= self._snapshot_every:
            self._take_snapshot(batch_id, self.read())

    def accumulate(
        self,
        batch_id: int,
        partials: DataFrame,
        combine: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Add partial aggregates to the stored ones. ``combine`` merges the rows of each key."""
        if self.has(batch_id):
            return
        if not self.is_new():
            delta = materialize(partials)
            partials = combine(
                KeyFilter(delta, self.keys).apply(self.read()).unionByName(delta)
            )
        self.upsert(batch_id, partials)

    def superseded_folders(self) -> list[str]:
        """Return folders older than the last two snapshots, which a retention policy may expire."""
        snapshot_ids = self._snapshots.batches()
        oldest_retained = min(snapshot_ids[-2:], default=-1)
        return [
            self._snapshots.folder_of(batch_id) for batch_id in snapshot_ids[:-2]
        ] + [
            self._changes.folder_of(batch_id)
            for batch_id in self._changes.batches()
            if batch_id <= oldest_retained
        ]
