"""Arithmetic helpers with consistent handling of missing values and division by zero."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, expr, lit, try_divide, when

from gradecast.functions.sql import quoted


def nan_to_null(column: str) -> Column:
    return expr(f"nanvl({quoted(column)}, CAST(NULL AS DOUBLE))")


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator``, or 0 if the denominator is 0 or either input is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def row_non_null_count(columns: Sequence[str]) -> Column:
    """Count each row's non-null values across ``columns``, as a double.

    Doubles avoid Spark's overflow check on integer addition, which is slow in wide projections.
    """
    return expr(
        " + ".join(f"double({quoted(column)} IS NOT NULL)" for column in columns)
    )


def row_mean(columns: Sequence[str]) -> Column:
    """Return the row-wise mean of the non-null values in ``columns``, or null if all are null."""
    sum_sql = " + ".join(f"coalesce(double({quoted(column)}), 0)" for column in columns)
    return try_divide(expr(sum_sql), row_non_null_count(columns))


def weighted_mean(
    weighted_sum: Column, weight_sum: Column, value_sum: Column, n: Column
) -> Column:
    """Compute a weighted mean from sums, or the unweighted mean if total weight is not positive."""
    return when(weight_sum > 0, try_divide(weighted_sum, weight_sum)).otherwise(
        try_divide(value_sum, n)
    )


def weighted_gini_impurity(weight_a: Column, weight_b: Column) -> Column:
    """Return the Gini impurity of two classes, multiplied by their total weight."""
    return safe_divide(2 * weight_a * weight_b, weight_a + weight_b)
