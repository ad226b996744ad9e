"""Point-in-time features that use only the data available at the end of each horizon."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, greatest

from gradecast.functions.numbers import weighted_mean
from gradecast.functions.periods import month_bucket
from gradecast.operators.enrolments import join_activity, with_group_mean
from gradecast.operators.horizons import explode_horizons
from gradecast.runtime import materialize_lookup, materialize
from gradecast.schema import CLICK_MONTHS, COURSE_KEY, ENROLMENT_KEY, HORIZONS

AS_OF_FEATURES = ["sum_clicks", "n_submitted", "n_missed", "grade", "course_grade"]


def _cumulative_sum_by_horizon(measure: str, alias: str) -> Column:
    """Aggregate a measure into an array of cumulative sums, one per horizon."""
    totals = ", ".join(
        f"sum(if(month <= {months}, {measure}, NULL))" for months in HORIZONS
    )
    return expr(f"array({totals}) AS {alias}")


def _at_horizon(totals: str) -> Column:
    return expr(f"coalesce(element_at({totals}, months), 0)")


def features_as_of_horizons(
    enrolments: DataFrame,
    monthly_clicks: DataFrame,
    submissions: DataFrame,
    assessments: DataFrame,
) -> DataFrame:
    """Compute clicks, submitted and missed counts, grade and course mean per enrolment and horizon.

    The logs are aggregated once into arrays of totals per enrolment, then exploded by horizon.
    The missed count is assessments due minus those completed, which avoids joining students to the
    assessments they skipped. Additional columns of ``enrolments`` are preserved.
    """
    dated_submissions = submissions.withColumn(
        "month", month_bucket("date_submitted")
    ).filter(f"month <= {HORIZONS[-1]}")
    submission_totals = dated_submissions.groupBy(ENROLMENT_KEY).agg(
        _cumulative_sum_by_horizon("1", "submitted"),
        _cumulative_sum_by_horizon("int(score IS NOT NULL)", "scored"),
        _cumulative_sum_by_horizon("if(score IS NULL, 0, weight)", "scored_weight"),
        _cumulative_sum_by_horizon("score", "score_sum"),
        _cumulative_sum_by_horizon("score * weight", "weighted_sum"),
    )
    # An assessment counts as completed ("met") from the first month it is both due and submitted.
    completed_counts = (
        dated_submissions.filter("date IS NOT NULL")
        .groupBy(*ENROLMENT_KEY, "id_assessment")
        .agg(F.min(greatest("month", month_bucket("date"))).alias("month"))
        .groupBy(ENROLMENT_KEY)
        .agg(_cumulative_sum_by_horizon("1", "met"))
    )
    due_counts = (
        assessments.withColumn("month", month_bucket("date"))
        .groupBy(COURSE_KEY)
        .agg(_cumulative_sum_by_horizon("1", "due"))
    )
    totals = materialize(
        join_activity(
            enrolments, monthly_clicks, submission_totals, completed_counts, how="left"
        ).join(materialize_lookup(due_counts), COURSE_KEY, "left")
    )

    cumulative_clicks = " + ".join(
        f"if(months >= {month}, {column}, 0)"
        for month, column in enumerate(CLICK_MONTHS, start=1)
    )
    sums = map(_at_horizon, ["weighted_sum", "scored_weight", "score_sum", "scored"])
    features = explode_horizons(totals).select(
        "months",
        *enrolments.columns,
        expr(f"coalesce({cumulative_clicks}, 0) AS sum_clicks"),
        _at_horizon("submitted").alias("n_submitted"),
        (_at_horizon("due") - _at_horizon("met")).alias("n_missed"),
        weighted_mean(*sums).alias("grade"),
    )
    return with_group_mean(features, ["months", *COURSE_KEY], "grade", "course_grade")
