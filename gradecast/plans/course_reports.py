"""Reports on courses, assessments, learning materials, withdrawals and repeat attempts."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    lag,
    row_number,
    try_divide,
    when,
    zeroifnull,
)

from gradecast.functions.outcomes import FAIL, encode_label
from gradecast.functions.periods import month_bucket, week_bucket
from gradecast.operators import enrolments, grades
from gradecast.operators.profiling import describe_counts
from gradecast.plans import derived
from gradecast.schema import CLICK_MONTHS, COURSE_KEY, ENROLMENT_KEY, HORIZONS
from gradecast.sources.tables import SourceTables, read_table

PASS_MARK = 40

_RESULT_OR_UNKNOWN = "coalesce(final_result, 'unknown') AS final_result"


def course_outcome_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summarize active enrolments, mean grade and monthly clicks by course and final result."""
    return (
        derived.active_enrolments(SourceTables(spark, source_dir))
        .groupBy(*COURSE_KEY, F.expr(_RESULT_OR_UNKNOWN))
        .agg(
            F.expr("count(*) AS n_enrolments"),
            F.expr("count(average_score) AS n_graded"),
            F.expr("avg(average_score) AS mean_grade"),
            *[
                F.expr(f"sum({name}) AS {name}")
                for name in ("sum_clicks", *CLICK_MONTHS)
            ],
        )
    )


def course_difficulty_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare each course's mean grade and failure rate with the previous presentation's."""
    course_stats = (
        derived.active_enrolments(SourceTables(spark, source_dir))
        .groupBy(COURSE_KEY)
        .agg(
            count("average_score").alias("n_graded"),
            avg("average_score").alias("course_difficulty"),
            avg((encode_label() == FAIL).cast("int")).alias("fail_rate"),
        )
    )
    module_window = Window.partitionBy("code_module").orderBy("code_presentation")
    return course_stats.withColumns(
        {
            "previous_presentation": lag("code_presentation").over(module_window),
            "previous_difficulty": lag("course_difficulty").over(module_window),
            "previous_fail_rate": lag("fail_rate").over(module_window),
        }
    )


def activity_mix_by_outcome(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each activity type's clicks and click share by final result and month."""
    tables = SourceTables(spark, source_dir)
    month_total = F.sum("sum_clicks").over(Window.partitionBy("final_result", "month"))
    return (
        derived.counted_clicks(tables)
        .groupBy(*ENROLMENT_KEY, month_bucket("date").alias("month"), "activity_type")
        .agg(F.sum("sum_click").alias("clicks"))
        .join(
            tables["student_info"].selectExpr(*ENROLMENT_KEY, _RESULT_OR_UNKNOWN),
            ENROLMENT_KEY,
        )
        .groupBy("final_result", "month", "activity_type")
        .agg(F.sum("clicks").alias("sum_clicks"), count("*").alias("n_enrolments"))
        .withColumn("share", try_divide("sum_clicks", month_total))
    )


def assessment_results(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return submission counts, mean score and exact median score per assessment.

    Unscored, failed, late and banked (carried-over) submissions are also counted separately.
    """
    tables = SourceTables(spark, source_dir)
    submissions = derived.build_submissions(tables)
    count_exprs = {
        "n_submissions": "count(*)",
        "n_students": "count(DISTINCT id_student)",
        "n_unscored": "count_if(score IS NULL)",
        "n_failed": f"count_if(score < {PASS_MARK})",
        "n_banked": "count_if(is_banked = 1)",
        "n_late": "count_if(date_submitted > date)",
    }
    submission_counts = submissions.groupBy("id_assessment").agg(
        *[F.expr(f"{expr} AS {name}") for name, expr in count_exprs.items()]
    )
    score_counts = submissions.groupBy(
        "id_assessment", col("score").alias("value")
    ).agg(count("*").alias("n"))
    score_stats = describe_counts(score_counts, ["id_assessment"]).selectExpr(
        "id_assessment", "mean AS mean_score", "p50 AS median_score"
    )
    return (
        tables["assessments"]
        .select("id_assessment", *COURSE_KEY, "assessment_type")
        .join(submission_counts, "id_assessment", "left")
        .join(score_stats, "id_assessment", "left")
        .fillna(0, list(count_exprs))
    )


def material_usage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return distinct students, total clicks and planned-week clicks per learning material."""
    tables = SourceTables(spark, source_dir)
    in_planned_weeks = week_bucket("date").between(col("week_from"), col("week_to"))
    has_planned_weeks = F.expr("week_from IS NOT NULL AND week_to IS NOT NULL")
    usage = (
        derived.counted_clicks(tables)
        .groupBy("id_site")
        .agg(
            count_distinct("id_student").alias("n_students"),
            F.sum("sum_click").alias("sum_clicks"),
            F.min("date").alias("first_day"),
            F.max("date").alias("last_day"),
            F.sum(when(in_planned_weeks, col("sum_click"))).alias("planned_clicks"),
        )
    )
    return (
        tables["vle"]
        .join(usage, "id_site", "left")
        .fillna(0, ["n_students", "sum_clicks"])
        .withColumn(
            "planned_clicks", when(has_planned_weeks, zeroifnull("planned_clicks"))
        )
        .drop("week_from", "week_to")
    )


def withdrawals_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the withdrawal count, withdrawal rate and retention rate per course and month."""
    month_structs = ", ".join(
        f"struct({month} AS month, count_if(left_in IS NULL OR left_in >= {month}) AS n_at_start,"
        f" count_if(left_in = {month}) AS n_left)"
        for month in HORIZONS
    )
    return (
        read_table(spark, source_dir, "student_registration")
        .withColumn("left_in", month_bucket("date_unregistration"))
        .groupBy(COURSE_KEY)
        .agg(F.expr("count(*) AS n"), F.expr(f"array({month_structs}) AS by_month"))
        .selectExpr(*COURSE_KEY, "n", "inline(by_month)")
        .selectExpr(
            *COURSE_KEY,
            "month",
            "n_at_start",
            "n_left",
            "try_divide(n_left, n_at_start) AS leave_rate",
            "(n_at_start - n_left) / n AS remaining_share",
        )
    )


def repeat_attempt_progress(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare each repeat attempt at a module with the student's previous attempt."""
    tables = SourceTables(spark, source_dir)
    attempts = enrolments.join_activity(
        tables["student_info"],
        grades.grade_sums(derived.build_submissions(tables)),
        derived.click_totals(tables),
        how="left",
    ).withColumns(
        {"grade": grades.weighted_grade(), "sum_clicks": zeroifnull("sum_clicks")}
    )
    # A student has at most one attempt per presentation, so window partitions stay small.
    attempt_window = Window.partitionBy("code_module", "id_student").orderBy(
        "code_presentation"
    )
    return attempts.select(
        *ENROLMENT_KEY,
        row_number().over(attempt_window).alias("attempt_no"),
        "final_result",
        "grade",
        "sum_clicks",
        lag("code_presentation").over(attempt_window).alias("previous_presentation"),
        lag("final_result").over(attempt_window).alias("previous_result"),
        lag("grade").over(attempt_window).alias("previous_grade"),
        lag("sum_clicks").over(attempt_window).alias("previous_clicks"),
    ).filter("attempt_no > 1")
