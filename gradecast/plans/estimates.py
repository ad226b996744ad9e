"""Single-pass approximate statistics with known error bounds, for tables too large to sort."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_position, col, count, expr, lit

from gradecast.functions.periods import month_bucket
from gradecast.operators.profiling import numeric_columns, union_tables
from gradecast.operators.sketches import approx_distinct_by_period, approx_percentiles
from gradecast.plans import derived
from gradecast.schema import CLICK_MONTHS, COURSE_KEY, SOURCE_TABLES
from gradecast.sources.tables import SourceTables


def approx_source_quartiles(
    spark: SparkSession, source_dir: str, percents: Sequence[int] = (25, 50, 75)
) -> DataFrame:
    """Estimate the quartiles of every numeric source column, within 0.1% rank error."""
    tables = SourceTables(spark, source_dir)
    estimates = {
        name: approx_percentiles(tables[name], numeric_columns(tables[name]), percents)
        for name in SOURCE_TABLES
    }
    return (
        union_tables(estimates)
        .selectExpr("*", "explode(percentiles) AS (percent, value)")
        .select("table_name", "column_name", "percent", "n", "value")
    )


def approx_active_students(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate distinct students with clicks per course and month. Month 0 is the whole course."""
    clicks = derived.counted_clicks(SourceTables(spark, source_dir))
    clicks_with_month = clicks.withColumn("month", month_bucket("date"))
    estimates = approx_distinct_by_period(
        clicks_with_month, COURSE_KEY, "month", "id_student"
    )
    return estimates.withColumnRenamed("n_distinct", "n_students")


def approx_busiest_materials(
    spark: SparkSession, source_dir: str, one_in: int = 500
) -> DataFrame:
    """Return the sites that account for at least ``1 / one_in`` of the click log's rows.

    Site cardinality is low relative to the log, so exact per-task counts use no more memory than a
    frequent-items sketch, and they merge in parallel. The returned counts are therefore exact.
    """
    tables = SourceTables(spark, source_dir)
    click_log = tables["student_vle"]
    return (
        click_log.groupBy("id_site")
        .agg(count("*").alias("n_rows"))
        .filter(col("n_rows") * one_in >= click_log.count())
        .join(tables["vle"], "id_site", "left")
        .select("id_site", "activity_type", "n_rows")
    )


def approx_click_benchmarks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate p10, p50 and p90 clicks per course and month, within 0.1% rank error."""
    monthly_clicks = derived.click_totals(SourceTables(spark, source_dir))
    percents = (10, 50, 90)
    return approx_percentiles(
        monthly_clicks, CLICK_MONTHS, percents, by=COURSE_KEY
    ).select(
        *COURSE_KEY,
        array_position(lit(CLICK_MONTHS), col("column_name"))
        .cast("int")
        .alias("month"),
        "n",
        *[expr(f"percentiles[{percent}] AS p{percent}") for percent in percents],
    )
