"""Incremental grade updates from the submission stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradecast.operators import grades
from gradecast.plans import derived
from gradecast.schema import ENROLMENT_KEY, PRESENTATION_FIRST_KEY
from gradecast.sources.incremental import KeyedTable
from gradecast.sources.outputs import OutputFolder
from gradecast.streaming.runner import TriggerSettings, run_stream, streaming_tables

SUBMISSION_COLUMNS = [
    *ENROLMENT_KEY,
    "id_assessment",
    "date_submitted",
    "score",
    "weight",
    "loaded_at",
]


class RunningGrades:
    """A table of fixed-size summaries per enrolment, into which submission batches are merged.

    Spark has no streaming aggregate for the first seven scores, and a custom stateful operator
    would receive an enrolment's rows without partial aggregation. Instead, each batch is
    pre-aggregated and the table holds the state.
    """

    def __init__(self, output: OutputFolder):
        schema = f"{grades.SUMMARY_SCHEMA}, last_loaded_at timestamp"
        path = output.path_of("summaries")
        self.table = KeyedTable(
            output.spark, path, schema, ENROLMENT_KEY, cluster_by=PRESENTATION_FIRST_KEY
        )

    def add(self, submissions_df: DataFrame, batch_id: int) -> None:
        last_loaded_at = F.max("last_loaded_at").alias("last_loaded_at")
        renamed_df = submissions_df.withColumnRenamed("loaded_at", "last_loaded_at")
        self.table.accumulate(
            batch_id,
            grades.summarize_submissions(renamed_df, last_loaded_at),
            lambda summaries_df: grades.merge_summaries(summaries_df, last_loaded_at),
        )


def stream_running_grades(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    pace: TriggerSettings = TriggerSettings(),
) -> DataFrame:
    """Maintain each enrolment's grade and first seven scores, regardless of arrival order."""
    tables = streaming_tables(spark, source_dir, pace, "student_assessment")
    output = OutputFolder.for_job(spark, output_dir, "stream_running_grades")
    running_grades = RunningGrades(output)
    run_stream(
        derived.build_submissions(tables).select(SUBMISSION_COLUMNS),
        running_grades.add,
        output,
        pace,
    )
    return grades.format_grade_summaries(running_grades.table.read(), "last_loaded_at")
