"""Classification metrics. For pass/fail models, Fail is the positive class."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, min_by, when

from gradecast.functions.numbers import safe_divide
from gradecast.functions.outcomes import FAIL, OUTCOMES, PASS, outcome_to_label
from gradecast.operators.profiling import melt
from gradecast.schema import TREE_KEY


def count_labels(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Count labels per group as ``n_fail`` and ``n_pass``, ignoring unlabelled rows."""
    return df.groupBy(*by).agg(
        expr(f"count_if(label = {FAIL}) AS n_fail"),
        expr(f"count_if(label = {PASS}) AS n_pass"),
    )


def pass_fail_scores(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the confusion matrix and metrics from `count_labels` rows with a ``prediction``.

    A metric with a zero denominator is 0.
    """
    confusion = counts.groupBy(*by).agg(
        expr("sum(n_fail + n_pass) AS n"),
        expr(f"sum(if(prediction = {FAIL}, n_fail, 0)) AS true_fail"),
        expr(f"sum(if(prediction = {FAIL}, n_pass, 0)) AS false_fail"),
        expr(f"sum(if(prediction = {PASS}, n_pass, 0)) AS true_pass"),
        expr(f"sum(if(prediction = {PASS}, n_fail, 0)) AS false_pass"),
    )
    return confusion.withColumns(
        {
            "accuracy": safe_divide(expr("true_fail + true_pass"), "n"),
            "error_rate": safe_divide(expr("false_fail + false_pass"), "n"),
            "precision": safe_divide("true_fail", expr("true_fail + false_fail")),
            "recall": safe_divide("true_fail", expr("true_fail + false_pass")),
        }
    )


def outcome_scores(predictions: DataFrame, by: Sequence[str]) -> DataFrame:
    """Evaluate a four-class ``prediction`` against ``outcome``.

    ``pass_fail_accuracy`` is the accuracy after mapping both columns to pass/fail labels, and
    ``majority_share`` is the baseline accuracy of always predicting the majority class.
    """
    labels_match = outcome_to_label(col("prediction")) == outcome_to_label(
        col("outcome")
    )
    class_sizes = ", ".join(
        f"count_if(outcome = {code})" for code in range(len(OUTCOMES))
    )
    return predictions.groupBy(*by).agg(
        expr("count(*) AS n"),
        expr("count_if(prediction <=> outcome) / count(*) AS accuracy"),
        expr("count_if(NOT prediction <=> outcome) / count(*) AS error_rate"),
        (count_if(labels_match) / count("*")).alias("pass_fail_accuracy"),
        expr(f"greatest({class_sizes}) / count(*) AS majority_share"),
    )


def importance_column(importance: float) -> str:
    """Return a SQL-safe column name: ``importance_2`` for 2 or 2.0, ``importance_1_5`` for 1.5."""
    return f"importance_{np.format_float_positional(importance, trim='-').replace('.', '_')}"


def score_pivot(
    scores: DataFrame,
    metrics: Sequence[str],
    importances: Sequence[float],
    horizon_col: str = "months",
) -> DataFrame:
    """Pivot importances into columns per metric and horizon, and add the top-scoring importance."""
    pivot_cols = [
        F.max(when(col("importance") == value, col("value"))).alias(
            importance_column(value)
        )
        for value in dict.fromkeys(importances)
    ]
    sort_key = when(
        col("importance").isin(*importances), expr("struct(-value, importance)")
    )
    return (
        melt(
            scores, metrics, "double", keep=["importance", horizon_col], label="metric"
        )
        .groupBy("metric", horizon_col)
        .agg(*pivot_cols, min_by("importance", sort_key).alias("best_importance"))
    )


def score_curves(scores: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """Unpivot to one row per tree and metric, adding the value at the previous month's horizon."""
    prior_month = (
        Window.partitionBy("importance", "metric")
        .orderBy("months")
        .rangeBetween(-1, -1)
    )
    return melt(scores, metrics, "double", keep=TREE_KEY, label="metric").withColumn(
        "previous_value", F.max("value").over(prior_month)
    )
