"""Aggregations over the click log, by far the largest table.

Totals use map-side aggregation before the shuffle, so popular pages and highly active students do
not cause skew. Only histories, which are nearly as large as the log itself, are repartitioned by
enrolment first.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    expr,
    lag,
    sort_array,
    struct,
)

from gradecast.functions.periods import month_bucket
from gradecast.runtime import broadcast_if_small, partitions_for
from gradecast.schema import (
    CLICK_MONTHS,
    COURSE_KEY,
    ENROLMENT_KEY,
    MONTHLY_LAYOUT,
    STUDENT_FIRST_KEY,
    FeatureLayout,
)

CLICK_TOTALS = [*CLICK_MONTHS, "sum_clicks"]

# Number of log rows a task can aggregate and nest without spilling to disk.
_NESTED_ROWS_PER_TASK = 500_000


def join_click_sites(clicks: DataFrame, sites: DataFrame) -> DataFrame:
    """Join clicks to sites, keeping only clicks that have a date and match the site's course."""
    dated_clicks = clicks.filter("date IS NOT NULL").fillna(0, ["sum_click"])
    site_aliases = {column: f"site_{column}" for column in COURSE_KEY}
    # An equality would add the course to the hash join key and disable the fast integer lookup.
    same_course = [
        f"{name} BETWEEN {alias} AND {alias}" for name, alias in site_aliases.items()
    ]
    return (
        dated_clicks.join(
            broadcast_if_small(sites).withColumnsRenamed(site_aliases), "id_site"
        )
        .filter(" AND ".join(same_course))
        .drop(*site_aliases.values())
    )


def daily_clicks(
    clicks: DataFrame, sites: DataFrame, by_enrolment: bool = False
) -> DataFrame:
    """Aggregate valid clicks to one row per enrolment, site and day.

    The site determines the course and activity type, so only numeric columns are shuffled. With
    ``by_enrolment``, the course is included and rows are partitioned by enrolment. They can then be
    nested and joined to students without being shuffled again.
    """
    valid_clicks = join_click_sites(clicks, sites)
    group_keys = ["id_student"]
    if by_enrolment:
        valid_clicks = valid_clicks.repartition(
            partitions_for(clicks, _NESTED_ROWS_PER_TASK), *ENROLMENT_KEY
        )
        group_keys = STUDENT_FIRST_KEY
    return (
        valid_clicks.groupBy(*group_keys, "id_site", "date")
        .agg(expr("sum(sum_click) AS sum_click"))
        .join(broadcast_if_small(sites).drop(*group_keys), "id_site")
        .select(*ENROLMENT_KEY, "id_site", "date", "activity_type", "sum_click")
    )


def monthly_clicks(
    counted: DataFrame, *extra_aggs: Column, layout: FeatureLayout = MONTHLY_LAYOUT
) -> DataFrame:
    """Pivot each enrolment's clicks by period, adding the overall total and ``extra_aggs``."""
    period_sums = [
        expr(f"sum(if(month = {month}, sum_click, 0)) AS {column}")
        for month, column in enumerate(layout.click_periods, start=1)
    ]
    return (
        counted.withColumn("month", month_bucket("date", layout.days))
        .groupBy(ENROLMENT_KEY)
        .agg(*period_sums, expr("sum(sum_click) AS sum_clicks"), *extra_aggs)
    )


def add_up_totals(totals: DataFrame) -> DataFrame:
    """Sum partial click totals into one row per enrolment."""
    value_columns = [column for column in totals.columns if column not in ENROLMENT_KEY]
    return totals.groupBy(ENROLMENT_KEY).agg(
        *[expr(f"sum({name}) AS {name}") for name in value_columns]
    )


def nest_clicks(daily_totals: DataFrame) -> DataFrame:
    """Collect each enrolment's `daily_clicks` into the array ``vles``, sorted by site and day.

    The array size is bounded by the course's sites times its days, regardless of log size. Input
    aggregated with ``by_enrolment`` needs no further shuffle.
    """
    entry = struct("id_site", "date", "activity_type", "sum_click")
    return daily_totals.groupBy(STUDENT_FIRST_KEY).agg(
        sort_array(collect_list(entry)).alias("vles")
    )


def clicks_per_day(counted: DataFrame) -> DataFrame:
    """Sum clicks per enrolment and active day."""
    return counted.groupBy(*ENROLMENT_KEY, "date").agg(
        expr("sum(sum_click) AS sum_click")
    )


def sessionize_study_days(daily_totals: DataFrame, max_gap: int) -> DataFrame:
    """Group `clicks_per_day` output into sessions, splitting on gaps over ``max_gap`` days."""
    date_window = Window.partitionBy(STUDENT_FIRST_KEY).orderBy("date")
    gap = col("date").cast("bigint") - lag("date").over(date_window)
    return (
        daily_totals.withColumn("starts_spell", gap > max_gap)
        .withColumn("spell", count_if("starts_spell").over(date_window))
        .groupBy(*ENROLMENT_KEY, "spell")
        .agg(
            F.min("date").alias("first_day"),
            F.max("date").alias("last_day"),
            count("*").alias("active_days"),
            F.sum("sum_click").alias("sum_clicks"),
        )
        .drop("spell")
    )
