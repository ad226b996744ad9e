"""Features derived from the nested click and submission histories of a prepared enrolment."""

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, lit, size, transform, when, zip_with

from gradecast.functions.numbers import weighted_mean
from gradecast.schema import DAYS_PER_MONTH


def _array_sum(values: Column, data_type: str) -> Column:
    return aggregate(values, lit(0).cast(data_type), lambda total, value: total + value)


def assessment_count(submissions: Column) -> Column:
    """Count submissions, including unscored ones."""
    return size(submissions).cast("bigint")


def total_weight(submissions: Column) -> Column:
    return _array_sum(submissions["weight"], "double")


def weighted_score(submissions: Column) -> Column:
    """Return the course grade, or null if any submission is unscored, regardless of its weight."""
    products = transform(submissions, lambda entry: entry["score"] * entry["weight"])
    return weighted_mean(
        _array_sum(products, "double"),
        total_weight(submissions),
        _array_sum(submissions["score"], "double"),
        size(submissions),
    )


def total_clicks(clicks: Column) -> Column:
    return _array_sum(clicks["sum_click"], "bigint")


def clicks_in_month(
    clicks: Column, month: int, days_per_month: int = DAYS_PER_MONTH
) -> Column:
    """Sum the clicks in a course month. Days before the course starts count towards month 1."""

    def clicks_if_in_month(day: Column, click_count: Column) -> Column:
        first_day = (month - 1) * days_per_month
        is_in_month = day < first_day + days_per_month
        if month > 1:
            is_in_month &= day >= first_day
        return when(is_in_month, click_count).otherwise(0)

    return _array_sum(
        zip_with(clicks["date"], clicks["sum_click"], clicks_if_in_month), "bigint"
    )
