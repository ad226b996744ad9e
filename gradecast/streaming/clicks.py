"""Streaming jobs over the click log."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, zeroifnull

from gradecast.functions.periods import utc_day
from gradecast.operators import clicks
from gradecast.plans import derived
from gradecast.runtime import broadcast_if_small
from gradecast.schema import (
    COURSE_KEY,
    ENROLMENT_KEY,
    PRESENTATION_FIRST_KEY,
    STUDENT_FIRST_KEY,
)
from gradecast.sources.incremental import KeyedTable
from gradecast.sources.outputs import OutputFolder
from gradecast.streaming.runner import (
    TriggerSettings,
    maintain_aggregate,
    run_stream,
    streaming_tables,
)


def stream_monthly_clicks(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    pace: TriggerSettings = TriggerSettings(),
) -> DataFrame:
    """Maintain monthly click totals and the latest load timestamp for each enrolment."""
    clicks_df = derived.counted_clicks(
        streaming_tables(spark, source_dir, pace, "student_vle")
    )
    totals_df = clicks.monthly_clicks(
        clicks_df, F.max("loaded_at").alias("last_loaded_at")
    )
    output = OutputFolder.for_job(spark, output_dir, "stream_monthly_clicks")
    return maintain_aggregate(totals_df, ENROLMENT_KEY, "monthly_clicks", output, pace)


def stream_load_monitor(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    pace: TriggerSettings = TriggerSettings(),
) -> DataFrame:
    """Monitor click loads per course and UTC load day: volume, invalid rows and date range.

    A wide range from ``first_day`` to ``last_day`` indicates that a load had late-arriving rows.
    """
    tables = streaming_tables(spark, source_dir, pace, "student_vle")
    site_key = [*COURSE_KEY, "id_site"]
    group_keys = [*COURSE_KEY, "load_day"]
    metrics_df = (
        tables["student_vle"]
        .join(
            broadcast_if_small(tables["vle"]).selectExpr(*site_key, "true AS is_known"),
            site_key,
            "left",
        )
        .withColumn("load_day", utc_day("loaded_at"))
        .groupBy(group_keys)
        .agg(
            expr("count(*) AS n_rows"),
            expr("count_if(is_known IS NULL) AS n_unknown_site"),
            expr("count_if(date IS NULL OR sum_click IS NULL) AS n_incomplete"),
            expr("sum(coalesce(sum_click, 0)) AS sum_clicks"),
            expr("min(date) AS first_day"),
            expr("max(date) AS last_day"),
        )
    )
    output = OutputFolder.for_job(spark, output_dir, "stream_load_monitor")
    return maintain_aggregate(metrics_df, group_keys, "daily_loads", output, pace)


def _maintain_from_daily_totals(
    stream_df: DataFrame,
    aggregate_daily: Callable[[DataFrame], DataFrame],
    compute_result: Callable[[DataFrame], DataFrame],
    table_name: str,
    output: OutputFolder,
    pace: TriggerSettings,
) -> DataFrame:
    """Maintain a result that late-arriving rows can change at any point in an enrolment's history.

    ``aggregate_daily`` must both aggregate rows into daily totals and merge partial totals. Each
    batch's totals are merged into a history table, and ``compute_result`` is rerun only for the
    enrolments in that batch.
    """
    spark = output.spark
    schema = aggregate_daily(stream_df).schema
    history_table = KeyedTable(
        spark,
        output.path_of("days"),
        schema,
        ENROLMENT_KEY,
        cluster_by=PRESENTATION_FIRST_KEY,
    )
    result_table = KeyedTable(
        spark,
        output.path_of(table_name),
        compute_result(history_table.read(0)).schema,
        ENROLMENT_KEY,
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        history_table.accumulate(batch_id, aggregate_daily(batch_df), aggregate_daily)
        result_table.upsert(
            batch_id, compute_result(history_table.written_rows(batch_id))
        )

    run_stream(stream_df, process_batch, output, pace)
    return result_table.read()


def stream_study_spells(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    pace: TriggerSettings = TriggerSettings(),
    max_gap: int = 14,
) -> DataFrame:
    """Sessionize each enrolment's activity into spells of active days at most ``max_gap`` days apart.

    A late-arriving row can bridge two spells, in which case the merged spell replaces both.
    """
    clicks_df = derived.counted_clicks(
        streaming_tables(spark, source_dir, pace, "student_vle")
    )
    return _maintain_from_daily_totals(
        clicks_df.select(*ENROLMENT_KEY, "date", "sum_click"),
        clicks.clicks_per_day,
        lambda days: clicks.sessionize_study_days(days, max_gap),
        "spells",
        OutputFolder.for_job(spark, output_dir, "stream_study_spells"),
        pace,
    )


def stream_effort_before_submission(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    pace: TriggerSettings = TriggerSettings(),
    days: int = 7,
) -> DataFrame:
    """Sum the student's clicks over the ``days`` days up to and including each submission date.

    Clicks and submissions are unioned into one timeline per enrolment, so a rolling sum can replace
    a range join. Late-arriving clicks are counted no matter how long after the submission they land.
    """
    tables = streaming_tables(
        spark, source_dir, pace, "student_vle", "student_assessment"
    )
    clicks_df = derived.counted_clicks(tables).select(
        *ENROLMENT_KEY, "date", "sum_click"
    )
    submissions_df = derived.build_submissions(tables).selectExpr(
        *ENROLMENT_KEY, "date_submitted AS date", "id_assessment", "score"
    )
    events_df = clicks_df.unionByName(
        submissions_df.filter("date IS NOT NULL"), allowMissingColumns=True
    )

    def aggregate_daily(df: DataFrame) -> DataFrame:
        return df.groupBy(*ENROLMENT_KEY, "date", "id_assessment").agg(
            F.sum("sum_click").alias("sum_click"), F.max("score").alias("score")
        )

    def compute_effort(totals_df: DataFrame) -> DataFrame:
        enrolment_window = Window.partitionBy(STUDENT_FIRST_KEY).orderBy(
            col("date").cast("bigint")
        )
        lookback_window = enrolment_window.rangeBetween(1 - days, 0)
        return totals_df.select(
            "id_assessment",
            "id_student",
            col("date").alias("date_submitted"),
            *COURSE_KEY,
            col("score").alias("best_score"),
            zeroifnull(F.sum("sum_click").over(lookback_window)).alias("week_clicks"),
            count("sum_click").over(lookback_window).alias("active_days"),
        ).filter("id_assessment IS NOT NULL")

    output = OutputFolder.for_job(spark, output_dir, "stream_effort_before_submission")
    return _maintain_from_daily_totals(
        events_df, aggregate_daily, compute_effort, "effort", output, pace
    )
