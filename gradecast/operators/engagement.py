"""Per-period student activity metrics and percentile ranks within each course."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    lead,
    row_number,
    sequence,
    when,
)

from gradecast.functions.periods import month_bucket
from gradecast.operators.clicks import clicks_per_day
from gradecast.operators.ordering import running_totals
from gradecast.runtime import materialize_lookup, materialize, partitions_for
from gradecast.schema import COURSE_KEY, ENROLMENT_KEY, STUDENT_FIRST_KEY

_KEY = [*ENROLMENT_KEY, "period"]
_COUNTS = ["clicks", "active_days", "n_submitted"]

# Number of enrolment periods a task can aggregate and sort without spilling to disk.
_PERIODS_PER_TASK = 500_000


def _fill_inactive_periods(
    enrolments: DataFrame, active_periods: DataFrame, periods: int
) -> DataFrame:
    """Gap-fill each enrolment's inactive periods and add the running total ``clicks_so_far``.

    Each active period is exploded to cover the gap before the next one, and the first also covers
    any leading gap. Inactive periods are generated last, so they are never shuffled or sorted here.
    """
    enrolment_window = Window.partitionBy(STUDENT_FIRST_KEY)
    period_window = enrolment_window.orderBy("active_period")
    period_ranges = active_periods.withColumnRenamed(
        "period", "active_period"
    ).withColumns(
        {
            "since": when(row_number().over(period_window) > 1, col("active_period")),
            "until": lead("active_period").over(period_window) - 1,
            "total": F.sum("clicks").over(period_window),
        }
    )
    count_exprs = [
        f"if(period = active_period, {name}, 0) AS {name}" for name in _COUNTS
    ]
    return (
        # For duplicate enrolments, the running total counts the clicks once per row.
        enrolments.select(
            *ENROLMENT_KEY, count("*").over(enrolment_window).alias("copies")
        )
        .join(period_ranges, STUDENT_FIRST_KEY, "left")
        .fillna({"since": 1, "until": periods})
        .withColumn("period", explode(sequence("since", "until")))
        .selectExpr(
            *_KEY,
            *count_exprs,
            "if(period = active_period, mean_score, NULL) AS mean_score",
            "if(period >= active_period, total * copies, 0) AS clicks_so_far",
        )
        .fillna(0, [*_COUNTS, "clicks_so_far"])
    )


def activity_by_period(
    enrolments: DataFrame,
    valid_clicks: DataFrame,
    submissions: DataFrame,
    days: int,
    periods: int,
) -> DataFrame:
    """Aggregate clicks and submissions per enrolment for each period up to ``periods``.

    Inactive periods are included. Both logs are pre-aggregated by day or period, so no enrolment
    can be a hot key. The sums, running total and join then share one shuffle by enrolment.
    """
    if days < 1 or periods < 1:
        raise ValueError(
            f"Need at least one period of one day, but got {periods} of {days}."
        )

    def with_period(df: DataFrame, date_column: str) -> DataFrame:
        return df.withColumn("period", month_bucket(date_column, days)).filter(
            f"period <= {periods}"
        )

    click_activity = with_period(clicks_per_day(valid_clicks), "date").selectExpr(
        *_KEY, "sum_click AS clicks", "1 AS active_days"
    )
    submission_activity = (
        with_period(submissions, "date_submitted")
        .groupBy(_KEY)
        .agg(expr("count(*) AS n_submitted"), expr("avg(score) AS mean_score"))
    )
    n_partitions = partitions_for(enrolments, max(1, _PERIODS_PER_TASK // periods))
    sums = [expr(f"sum({name}) AS {name}") for name in _COUNTS]
    active_periods = (
        click_activity.unionByName(submission_activity, allowMissingColumns=True)
        .repartition(n_partitions, *STUDENT_FIRST_KEY)
        .groupBy(_KEY)
        .agg(*sums, expr("max(mean_score) AS mean_score"))
    )
    return _fill_inactive_periods(
        enrolments.repartition(n_partitions, *STUDENT_FIRST_KEY),
        active_periods,
        periods,
    )


def with_click_percentile_rank(activity: DataFrame) -> DataFrame:
    """Add the share of students in the same course and period with fewer ``clicks_so_far``.

    Only distinct totals and their counts are ranked, which avoids sorting all rows of a course.
    """
    activity = materialize(activity)
    group_keys = [*COURSE_KEY, "period"]
    # Materialize the counts, since ranking needs an extra pass to find its range boundaries.
    counts = materialize(activity.groupBy(*group_keys, "clicks_so_far").count())
    ranked = running_totals(counts, group_keys, ["clicks_so_far"], {"n": col("count")})
    percentiles = ranked.selectExpr(
        *group_keys, "clicks_so_far", "n_before / n_total AS share_below"
    )
    joined = activity.join(
        materialize_lookup(percentiles), [*group_keys, "clicks_so_far"]
    )
    return joined.select(*activity.columns, "share_below")
