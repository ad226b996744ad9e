"""Helpers for running streaming queries and writing their micro-batches to tables."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from gradecast.session import settings
from gradecast.sources import folders
from gradecast.sources.incremental import KeyedTable
from gradecast.sources.outputs import OutputFolder
from gradecast.sources.tables import SourceTables, stream_table

# State never expires because the streams accept arbitrarily late rows. RocksDB keeps it off-heap.
_STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class TriggerSettings:
    """Batch size and trigger interval for a file stream.

    Without an ``interval``, the stream processes the available files and stops, which suits a
    nightly schedule. With one, such as "5 minutes", it polls for new files until it is stopped.
    """

    files_per_batch: int = 10_000
    interval: str | None = None


def streaming_tables(
    spark: SparkSession, source_dir: str, trigger: TriggerSettings, *names: str
) -> SourceTables:
    """Return the source tables, reading the named ones as streams and the rest as static tables."""
    streams = {
        name: stream_table(spark, source_dir, name, trigger.files_per_batch)
        for name in names
    }
    return SourceTables(spark, source_dir, **streams)


def run_stream(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    output: OutputFolder,
    trigger: TriggerSettings,
) -> None:
    """Call ``process_batch`` with each micro-batch and its ID. A batch may be replayed on restart."""
    spark = output.spark
    checkpoint_path = output.path_of("checkpoint")
    start_marker_path = output.path_of("_STREAM_STARTED")
    # Without the checkpoint, batch IDs restart at 0 and the tables would skip them as committed.
    if folders.exists(spark, start_marker_path) and not folders.exists(
        spark, checkpoint_path
    ):
        raise RuntimeError(
            f"{checkpoint_path} is gone. Restore it, or start in a new output folder."
        )

    def run_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id == 0:
            folders.write_marker(spark, start_marker_path)
        with folders.scratch_scope(spark):
            process_batch(batch_df, batch_id)

    trigger_options = (
        {"processingTime": trigger.interval}
        if trigger.interval
        else {"availableNow": True}
    )
    writer = stream_df.writeStream.outputMode("update").option(
        "checkpointLocation", checkpoint_path
    )
    state_store_conf = {
        name: spark.conf.get(name, default) for name, default in _STATE_STORE.items()
    }
    with settings(spark, state_store_conf):
        query = writer.trigger(**trigger_options).foreachBatch(run_batch).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def maintain_aggregate(
    aggregate_df: DataFrame,
    keys: Sequence[str],
    table_name: str,
    output: OutputFolder,
    trigger: TriggerSettings,
) -> DataFrame:
    """Upsert the changed rows of a streaming aggregate into a table and return its contents."""
    table = KeyedTable(
        output.spark, output.path_of(table_name), aggregate_df.schema, keys
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.has(batch_id):
            # Spark only commits a batch's state once the batch has been fully consumed.
            batch_df.write.format("noop").mode("append").save()
        else:
            table.upsert(batch_id, batch_df)

    run_stream(aggregate_df, upsert_batch, output, trigger)
    return table.read()
