"""Feature-label relationships and feature drift across cohorts.

The operators take long-format tables, as produced by `gradecast.operators.profiling.melt`: one row
per observation, with its ``value``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, first, signum, struct, when, zeroifnull

from gradecast.functions.numbers import weighted_gini_impurity, safe_divide
from gradecast.functions.outcomes import FAIL, PASS
from gradecast.operators.metrics import count_labels
from gradecast.operators.ordering import running_totals
from gradecast.runtime import materialize_lookup


def _best_threshold(fail_left: Column, pass_left: Column) -> Column:
    """Build an aggregate that selects the lowest-impurity split, given left-side class counts."""
    left = [safe_divide(fail_left, "fail_total"), safe_divide(pass_left, "pass_total")]
    parent = [signum("fail_total"), signum("pass_total")]
    right = [total - part for total, part in zip(parent, left)]
    impurity = (weighted_gini_impurity(*left) + weighted_gini_impurity(*right)) / (
        parent[0] + parent[1]
    )
    n_left = fail_left + pass_left
    split = struct(impurity.alias("impurity"), n_left.alias("n_left"), "value")
    return F.min(when(n_left.between(1, expr("fail_total + pass_total - 1")), split))


def find_best_thresholds(observations: DataFrame, by: Sequence[str]) -> DataFrame:
    """Exhaustively search each group for the threshold with the lowest class-balanced Gini impurity.

    Each split is scored twice, from the value below it and from the value above. Both searches pick
    the same split, which yields its two adjacent values without a cross-partition lookup.
    """
    counts = count_labels(observations, [*by, "value"])
    measures = {"fail": col("n_fail"), "pass": col("n_pass")}
    totals = running_totals(counts, by, ["value"], measures)
    split_after = _best_threshold(
        expr("fail_before + n_fail"), expr("pass_before + n_pass")
    )
    split_before = _best_threshold(col("fail_before"), col("pass_before"))
    return (
        totals.groupBy(*by)
        .agg(
            split_after.alias("below"),
            split_before.alias("above"),
            expr("sum(n_fail + n_pass) AS n"),
        )
        .filter("below IS NOT NULL")
        .selectExpr(
            *by,
            # The midpoint of adjacent doubles can round to the upper one, which must split right.
            "coalesce(nullif((below.value + above.value) / 2, above.value), below.value)"
            " AS threshold",
            "below.impurity",
            "below.n_left",
            "n",
        )
    )


def label_correlations(observations: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the class means and the Pearson correlation with the label for each group."""
    has_variance = "min(value) < max(value) AND min(label) < max(label)"
    pearson = (
        "try_divide(covar_pop(value, label), stddev_pop(value) * stddev_pop(label))"
    )
    return observations.groupBy(*by).agg(
        expr("count(*) AS n"),
        expr(f"avg(if(label = {FAIL}, value, NULL)) AS fail_mean"),
        expr(f"avg(if(label = {PASS}, value, NULL)) AS pass_mean"),
        expr(f"if({has_variance}, {pearson}, NULL) AS correlation"),
    )


def compute_cohort_drift(observations: DataFrame, cohort_col: str) -> DataFrame:
    """Compare each cohort with the pooled statistics of all earlier cohorts, per ``feature``.

    Earlier cohorts are pooled from their moments, so the input is scanned twice regardless of the
    number of cohorts: once for the moments and once to count the values outside the earlier range.
    """
    keys = [cohort_col, "feature"]
    cohort_window = Window.partitionBy("feature").orderBy(cohort_col)
    preceding_cohorts = cohort_window.rowsBetween(Window.unboundedPreceding, -1)
    moments = observations.groupBy(keys).agg(
        expr("count(value) AS n"),
        expr("avg(value) AS mean"),
        expr("var_pop(value) AS variance"),
        expr("min(value) AS low"),
        expr("max(value) AS high"),
    )
    # Shift by the first cohort's mean to avoid catastrophic cancellation in the sums of squares.
    shifted = moments.withColumn(
        "shift", col("mean") - first("mean", True).over(cohort_window)
    )
    pooled = shifted.select(
        *keys,
        "n",
        "mean",
        zeroifnull(F.sum("n").over(preceding_cohorts)).alias("earlier_n"),
        expr("sum(n * mean)").over(preceding_cohorts).alias("total"),
        expr("sum(n * shift)").over(preceding_cohorts).alias("shifts"),
        expr("sum(n * (variance + shift * shift))")
        .over(preceding_cohorts)
        .alias("squares"),
        F.min("low").over(preceding_cohorts).alias("earlier_low"),
        F.max("high").over(preceding_cohorts).alias("earlier_high"),
    )
    pooled = materialize_lookup(pooled)
    out_of_range_counts = (
        observations.join(pooled, keys)
        .groupBy(keys)
        .agg(expr("count_if(value < earlier_low OR value > earlier_high) AS n_outside"))
    )
    variance = "greatest(squares - shifts * shifts / earlier_n, 0) / (earlier_n - 1)"
    return out_of_range_counts.join(pooled, keys).selectExpr(
        *keys,
        "n",
        "mean",
        "earlier_n",
        "try_divide(total, earlier_n) AS earlier_mean",
        f"if(earlier_n > 1, sqrt({variance}), NULL) AS earlier_stddev",
        "if(earlier_n > 0, n_outside, NULL) AS n_outside",
    )
