"""Aggregation of submissions into grades, first scores and submission histories."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    collect_list,
    expr,
    flatten,
    row_number,
    sort_array,
    struct,
    when,
)

from gradecast.functions.numbers import weighted_mean
from gradecast.runtime import broadcast_if_small
from gradecast.schema import (
    ENROLMENT_KEY,
    ENROLMENT_DDL,
    MONTHLY_LAYOUT,
    SCORE_SLOTS,
    FeatureLayout,
)

# Partial aggregates from which all grades are derived. They are additive across batches.
_GRADE_SUMS = {
    "assessments_amount": "count(*)",
    "total_weight": "sum(weight)",
    "n_scored": "count(score)",
    "scored_weight": "sum(if(score IS NULL, 0, weight))",
    "score_sum": "sum(score)",
    "weighted_sum": "sum(score * weight)",
}

# Sort key: submission day, assessment, score. Structs sort nulls first; the flags put them last.
_SUBMISSION_ORDER = """struct(
    date_submitted IS NULL AS is_undated, date_submitted, id_assessment,
    score IS NULL AS is_unscored, score)"""

SUMMARY_SCHEMA = f"""{ENROLMENT_DDL}, assessments_amount bigint, total_weight double,
    n_scored bigint, scored_weight double, score_sum double, weighted_sum double,
    average_score double, earliest array<struct<is_undated: boolean, date_submitted: int,
    id_assessment: bigint, is_unscored: boolean, score: double>>"""


def join_assessment_meta(submissions: DataFrame, assessments: DataFrame) -> DataFrame:
    """Inner-join submissions to assessments to add the course, type, due day and weight."""
    return submissions.join(broadcast_if_small(assessments), "id_assessment")


def grade_sums(submissions: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute the sums required by `weighted_grade`, plus ``extra_aggs``, for each enrolment."""
    sums = [expr(f"{aggregate} AS {name}") for name, aggregate in _GRADE_SUMS.items()]
    return submissions.groupBy(ENROLMENT_KEY).agg(*sums, *extra_aggs)


def weighted_grade(skip_unscored: bool = False) -> Column:
    """Compute the course grade from a `grade_sums` row.

    By default, any unscored submission makes the grade null, even if it has zero weight.
    """
    sums = map(col, ["weighted_sum", "scored_weight", "score_sum", "n_scored"])
    grade = weighted_mean(*sums)
    return (
        grade if skip_unscored else when(expr("n_scored = assessments_amount"), grade)
    )


def first_submissions(submissions: DataFrame, n: int = len(SCORE_SLOTS)) -> DataFrame:
    """Collect each enrolment's first ``n`` submissions into the sorted array ``earliest``.

    Spark also applies the rank filter on the map side, so each task shuffles at most ``n`` rows
    per enrolment.
    """
    submission_window = Window.partitionBy(ENROLMENT_KEY).orderBy(
        asc_nulls_last("date_submitted"), "id_assessment", asc_nulls_last("score")
    )
    return (
        submissions.withColumn("slot", row_number().over(submission_window))
        .filter(f"slot <= {n}")
        .groupBy(ENROLMENT_KEY)
        .agg(expr(f"sort_array(collect_list({_SUBMISSION_ORDER})) AS earliest"))
    )


def score_slots(
    history_col: str, layout: FeatureLayout = MONTHLY_LAYOUT
) -> dict[str, Column]:
    """Extract the first scores of a sorted submission array as columns; unused slots are null."""
    slots = enumerate(layout.score_slots)
    return {
        column: expr(f"get({history_col}.score, {index})") for index, column in slots
    }


def summarize_submissions(
    submissions: DataFrame, *extra_aggs: Column, layout: FeatureLayout = MONTHLY_LAYOUT
) -> DataFrame:
    """Build a fixed-size summary of each enrolment: grade sums, grade and first submissions."""
    sums = grade_sums(submissions, *extra_aggs).withColumn(
        "average_score", weighted_grade()
    )
    return sums.join(first_submissions(submissions, layout.slots), ENROLMENT_KEY)


def merge_summaries(summaries: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Merge a few partial summaries per enrolment; equivalent to summarizing all submissions."""
    sums = [expr(f"sum({name}) AS {name}") for name in _GRADE_SUMS]
    earliest = F.slice(
        sort_array(flatten(collect_list("earliest"))), 1, len(SCORE_SLOTS)
    )
    merged = summaries.groupBy(ENROLMENT_KEY).agg(
        *sums, *extra_aggs, earliest.alias("earliest")
    )
    return merged.withColumn("average_score", weighted_grade())


def format_grade_summaries(summaries: DataFrame, *extra_cols: str) -> DataFrame:
    """Select the output columns: submission count, total weight, grade and first scores."""
    return summaries.select(
        *ENROLMENT_KEY,
        "assessments_amount",
        "total_weight",
        "average_score",
        col("earliest.score").alias("first_scores"),
        *extra_cols,
    )


def nest_assessments(submissions: DataFrame) -> DataFrame:
    """Collect all submissions per enrolment into the ``assessments`` array, in submission order.

    Duplicate rows are shuffled as a single row with a count and only expanded in the final array.
    """
    fields = [
        "id_assessment",
        "date_submitted",
        "score",
        "assessment_type",
        "date",
        "weight",
    ]
    item = struct(expr(_SUBMISSION_ORDER), struct(fields).alias("entry"), "count")
    return (
        submissions.groupBy(*ENROLMENT_KEY, *fields)
        .count()
        .groupBy(ENROLMENT_KEY)
        .agg(sort_array(collect_list(item)).alias("items"))
        .selectExpr(
            *ENROLMENT_KEY,
            "flatten(transform(items, i -> array_repeat(i.entry, int(i.count)))) AS assessments",
        )
    )
