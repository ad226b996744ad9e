"""Build the feature table, with one row per enrolment."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, expr

from gradecast.functions import histories
from gradecast.operators.grades import score_slots
from gradecast.runtime import broadcast_if_small, materialize_lookup
from gradecast.schema import COURSE_KEY, ENROLMENT_KEY, MONTHLY_LAYOUT, FeatureLayout


def _base_feature_columns(layout: FeatureLayout) -> list[str]:
    """Return the layout's columns without the course-level mean, plus ``total_weight``."""
    return [
        *(column for column in layout.columns if column != "course_difficulty"),
        "total_weight",
    ]


def join_registration(student_info: DataFrame, registration: DataFrame) -> DataFrame:
    """Add registration dates, dropping students without a registration."""
    return student_info.join(registration, ENROLMENT_KEY)


def join_courses(students: DataFrame, courses: DataFrame) -> DataFrame:
    """Add the course length, dropping students without a matching course."""
    return students.join(broadcast_if_small(courses), COURSE_KEY)


def join_activity(
    students: DataFrame, *activity_tables: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join activity tables that are pre-aggregated to one row per enrolment to avoid key skew.

    The default inner join drops students without activity; ``how="left"`` keeps them.
    """
    for table in activity_tables:
        students = students.join(table, ENROLMENT_KEY, how)
    return students


def features_from_totals(
    students: DataFrame,
    monthly_clicks: DataFrame,
    submission_summaries: DataFrame,
    layout: FeatureLayout = MONTHLY_LAYOUT,
    with_slot_days: bool = False,
) -> DataFrame:
    """Build base features for active enrolments from monthly clicks and submission summaries.

    If ``with_slot_days`` is set, add ``slot_days``, the submission day for each assessment slot.
    """
    slot_columns = score_slots("earliest", layout)
    features = join_activity(
        students, monthly_clicks, submission_summaries
    ).withColumns(slot_columns)
    extra_columns = ["earliest.date_submitted AS slot_days"] if with_slot_days else []
    return features.selectExpr(*_base_feature_columns(layout), *extra_columns)


def features_from_histories(
    prepared: DataFrame, layout: FeatureLayout = MONTHLY_LAYOUT
) -> DataFrame:
    """Build the same table as `features_from_totals` from nested histories, without a shuffle."""
    clicks = col("vles")
    submissions = col("assessments")
    period_sums = {
        column: histories.clicks_in_month(clicks, month, layout.days)
        for month, column in enumerate(layout.click_periods, start=1)
    }
    return prepared.withColumns(
        {
            "assessments_amount": histories.assessment_count(submissions),
            "average_score": histories.weighted_score(submissions),
            "sum_clicks": histories.total_clicks(clicks),
            "total_weight": histories.total_weight(submissions),
            **score_slots("assessments", layout),
            **period_sums,
        }
    ).selectExpr(*_base_feature_columns(layout))


def with_group_mean(
    df: DataFrame, group_keys: Sequence[str], column: str, output_column: str
) -> DataFrame:
    """Add the group mean of ``column`` to each row. The input is read twice.

    Uses map-side aggregation and a join, since a window would send a whole group to one task.
    """
    means = materialize_lookup(
        df.groupBy(*group_keys).agg(avg(column).alias(output_column))
    )
    return df.join(means, list(group_keys), "left")


def with_course_difficulty(features: DataFrame) -> DataFrame:
    """Add the mean grade of each row's course. A higher value means an easier course."""
    return with_group_mean(features, COURSE_KEY, "average_score", "course_difficulty")


def extend(
    base_features: DataFrame, layout: FeatureLayout = MONTHLY_LAYOUT
) -> DataFrame:
    """Add course difficulty and select the final feature columns. The input is read twice."""
    return with_course_difficulty(base_features).selectExpr(*layout.columns)


def filter_graded(features: DataFrame) -> DataFrame:
    return features.filter("average_score IS NOT NULL")


def max_total_weight_by_course(enrolments: DataFrame) -> DataFrame:
    """Return the maximum ``total_weight`` (at least 0) and the enrolment count per course."""
    return enrolments.groupBy(COURSE_KEY).agg(
        expr("greatest(max(total_weight), 0D) AS max_weight"),
        expr("count(*) AS n_enrolments"),
    )
