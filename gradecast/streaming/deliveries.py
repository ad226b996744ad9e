"""Streaming ingestion of CSV deliveries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from gradecast.sources.deliveries import IS_REJECTED, IS_SKIPPED, DeliveryStore
from gradecast.sources.outputs import OutputFolder
from gradecast.streaming.runner import TriggerSettings, run_stream, streaming_tables


def stream_csv_deliveries(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    pace: TriggerSettings = TriggerSettings(),
) -> DataFrame:
    """Load each delivered line exactly once into its feed's table or the quarantine.

    Returns the counts of valid, skipped and rejected lines per file.
    """
    lines_df = streaming_tables(spark, source_dir, pace, "csv_lines")["csv_lines"]
    output = OutputFolder.for_job(spark, output_dir, "stream_csv_deliveries")
    store = DeliveryStore(output)
    run_stream(
        lines_df,
        lambda batch_df, batch_id: store.load(batch_id, batch_df),
        output,
        pace,
    )
    return (
        store.ledger.read()
        .groupBy("file_name")
        .agg(
            expr("count(*) AS n_lines"),
            expr("count_if(status = 'ok') AS n_ok"),
            expr(f"count_if({IS_SKIPPED}) AS n_skipped"),
            expr(f"count_if({IS_REJECTED}) AS n_rejected"),
            expr(f"min(if({IS_REJECTED}, line_no, NULL)) AS first_rejected_line"),
        )
    )
