import pytest
from pyspark.sql.functions import col, expr, lit

from gradecast.functions.numbers import row_mean
from gradecast.functions.outcomes import encode_label, encode_outcome
from gradecast.functions.periods import month_bucket, week_bucket
from gradecast.functions.rules import (
    describe_violated_rule,
    is_rule_satisfied,
    format_rule,
)
from gradecast.functions.sql import optimization_barrier, quoted, text_literal
from gradecast.runtime import local_table
from tests.awkward import EDGE_CASE_STRINGS
from tests.support import rows_of


@pytest.fixture
def evaluate(spark):
    def evaluate_column(column, schema, rows):
        return [
            row[0] for row in local_table(spark, rows, schema).select(column).collect()
        ]

    return evaluate_column


def test_month_bucket_is_one_based_and_clamps_negative_days(evaluate):
    days = [(-45,), (0,), (29,), (30,), (209,), (210,), (None,)]
    assert evaluate(month_bucket("day"), "day int", days) == [1, 1, 1, 2, 7, 8, None]


def test_week_bucket_does_not_clamp_negative_days(evaluate):
    days = [(-8,), (-1,), (0,), (6,), (7,)]
    assert evaluate(week_bucket("day"), "day int", days) == [-1, 0, 1, 1, 2]


def test_row_mean_ignores_nulls(evaluate):
    rows = [(1, 4.0), (None, 3.0), (None, None)]
    assert evaluate(row_mean(["a", "b.c"]), "a int, `b.c` double", rows) == [
        2.5,
        3.0,
        None,
    ]


def test_outcome_and_label_encoding_require_exact_match(evaluate):
    results = [
        ("Fail",),
        ("Withdrawn",),
        ("Pass",),
        ("Distinction",),
        ("pass",),
        (None,),
    ]
    assert evaluate(encode_outcome(), "final_result string", results) == [
        0,
        1,
        2,
        3,
        None,
        None,
    ]
    assert evaluate(encode_label(), "final_result string", results) == [
        0,
        0,
        1,
        1,
        None,
        None,
    ]


def test_rule_excludes_lower_bound_and_includes_upper_bound(evaluate):
    rows = [(1.0, 1.0, 2.0), (2.0, 1.0, 2.0), (9.0, 1.0, None), (9.0, None, 2.0)]
    is_satisfied = is_rule_satisfied(*map(col, ["value", "low", "high"]))
    schema = "value double, low double, high double"
    assert evaluate(is_satisfied, schema, rows) == [False, True, True, False]


def test_format_rule_rounds_bounds_half_even_to_one_decimal(evaluate):
    rows = [(None, 63.25), (0.75, None), (75.0, 1e7)]
    assert evaluate(
        format_rule(col("low"), col("high")), "low double, high double", rows
    ) == [
        "smaller or equal to 63.2",
        "larger than 0.8",
        "between 75.0 and 10000000.0",
    ]


def test_violated_rule_description_shows_full_precision_value(evaluate):
    description = describe_violated_rule(
        lit("sum_clicks"), lit("larger than 2.0"), col("value")
    )
    assert evaluate(description, "value double", [(1 / 3,), (-1.5e10,)]) == [
        "The sum clicks of the sample is not larger than 2.0; it's 0.3333333333333333.",
        "The sum clicks of the sample is not larger than 2.0; it's -15000000000.0.",
    ]


def test_text_literal_round_trips_edge_case_strings(spark):
    values = [*EDGE_CASE_STRINGS, "\\u0041 \\% \\n", "", None]
    assert list(spark.range(1).selectExpr(*map(text_literal, values)).first()) == values


def test_quoted_identifier_preserves_special_characters(spark):
    name = "a `b`.c d"
    assert spark.range(1).toDF(name).selectExpr(quoted(name)).columns == [name]


def test_optimization_barrier_preserves_rows_with_null_values(spark):
    df = spark.range(2).select(
        "id", optimization_barrier(expr("nullif(id, 0) AS value"))
    )
    assert rows_of(df) == [(0, None), (1, 1)]
