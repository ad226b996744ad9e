"""Jobs that profile the source tables and the feature table with exact statistics."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from gradecast.operators import profiling
from gradecast.operators.encoding import Vocabulary
from gradecast.operators.ordering import preview
from gradecast.operators.profiling import (
    count_numeric_values,
    count_values,
    union_tables,
)
from gradecast.plans import derived
from gradecast.runtime import run_concurrently
from gradecast.schema import (
    ENCODED_CATEGORIES,
    ENROLMENT_KEY,
    NUMERIC_FEATURES,
    SOURCE_TABLES,
)
from gradecast.sources.outputs import OutputFolder
from gradecast.sources.tables import SourceTables, read_table

# Default histogram columns for each table, with their bin counts.
HISTOGRAM_BINS = {
    "student_registration": {"date_registration": 30},
    "assessments": {"date": 30},
    "courses": {"module_presentation_length": 30},
    "student_info": {"studied_credits": 40},
    "student_assessment": {"date_submitted": 30, "score": 50},
}
FREQUENCY_COLUMNS = {
    "vle": ["activity_type"],
    "student_info": [
        "num_of_prev_attempts",
        "gender",
        "region",
        "highest_education",
        "final_result",
    ],
}


def source_histograms(
    spark: SparkSession,
    source_dir: str,
    bins: Mapping[str, Mapping[str, int]] = HISTOGRAM_BINS,
) -> DataFrame:
    """Compute equal-width histograms: one row per source column and bin, including empty bins."""
    tables = SourceTables(spark, source_dir)
    counts = {
        name: count_values(tables[name], list(bins[name]), "double") for name in bins
    }
    return profiling.histograms(union_tables(counts), bins)


def source_value_counts(
    spark: SparkSession,
    source_dir: str,
    columns: Mapping[str, Sequence[str]] = FREQUENCY_COLUMNS,
) -> DataFrame:
    """Compute value counts for categorical source columns, with the most frequent at rank 1."""
    tables = SourceTables(spark, source_dir)
    counts = {
        name: count_values(tables[name], columns[name], "string") for name in columns
    }
    return profiling.rank_values(union_tables(counts))


def profile_source_tables(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute count, mean, stddev, min, max and exact quartiles for every numeric source column.

    Also writes five example rows per table, the histograms and the value counts to the report
    folder.
    """
    tables = SourceTables(spark, source_dir)
    report = OutputFolder.for_job(spark, output_dir, "profile_source_tables")

    def write_statistics() -> DataFrame:
        counts = {
            name: count_numeric_values(
                tables[name], profiling.numeric_columns(tables[name])
            )
            for name in SOURCE_TABLES
        }
        summary_df = profiling.describe_counts(
            union_tables(counts), ["table_name", "column_name"]
        )
        return report.write("statistics", summary_df)

    def write_examples(name: str) -> None:
        report.write_csv(f"examples/{name}", profiling.example_rows(tables[name]))

    statistics_df, *_ = run_concurrently(
        spark,
        write_statistics,
        lambda: report.write("histograms", source_histograms(spark, source_dir)),
        lambda: report.write("value_counts", source_value_counts(spark, source_dir)),
        *[partial(write_examples, name) for name in SOURCE_TABLES],
    )
    return statistics_df


def preview_click_log(spark: SparkSession, source_dir: str, n: int = 5) -> DataFrame:
    """Return the first ``n`` click log rows by load time, breaking ties deterministically."""
    sort_cols = ["loaded_at", *ENROLMENT_KEY, "id_site", "date", "sum_click"]
    return preview(read_table(spark, source_dir, "student_vle"), sort_cols, n)


def describe_feature_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summarise each numeric, indicator and string column of the unscaled feature table."""
    graded_df = derived.build_graded_features(SourceTables(spark, source_dir))
    indicators_df = Vocabulary.fit(graded_df, ENCODED_CATEGORIES).indicator_counts(
        graded_df.count()
    )
    counts_df = count_numeric_values(graded_df, NUMERIC_FEATURES).unionByName(
        indicators_df
    )
    return profiling.describe_counts(counts_df, ["column_name"]).unionByName(
        profiling.describe_text(graded_df, ENCODED_CATEGORIES), allowMissingColumns=True
    )
