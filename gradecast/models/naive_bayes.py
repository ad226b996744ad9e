"""Categorical naive Bayes for the four outcomes, using aggregations and a join.

Spark ML has no categorical variant. Input rows have an ``outcome`` and ``features``, an array of
zero-based integer codes. An outcome's score is ``ln(prior)`` plus
``ln((m + alpha) / (n + alpha * k))`` for each feature, where ``n`` is the outcome's training row
count, ``m`` is the number of those rows with the same feature value, and ``k`` is the feature's
largest training value plus 1.

The model is a table of additive log terms: one row per observed feature and value, plus a baseline,
which is the score of a row whose values are all unseen. The table grows with feature cardinality,
so it is broadcast only when it is small.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from gradecast.functions.outcomes import OUTCOMES
from gradecast.runtime import materialize_lookup

_CLASSES = range(len(OUTCOMES))
_COUNTS = [f"n_{code}" for code in _CLASSES]

# The baseline is stored as the term of a synthetic feature whose value is 0 in every row.
_BASELINE_FEATURE = -1

# Scores within this tolerance are tied, allowing for floating-point error from summation order.
_TIE_TOLERANCE = 1e-10


def _count_feature_values(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    return (
        df.selectExpr(
            *group_cols, "outcome", "posexplode(features) AS (feature, value)"
        )
        .groupBy(*group_cols, "feature", "value")
        .agg(*[expr(f"count_if(outcome = {code}) AS n_{code}") for code in _CLASSES])
    )


def _feature_totals(counts: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    sum_exprs = [expr(f"sum({name}) AS {name}") for name in _COUNTS]
    return counts.groupBy(*group_cols, "feature").agg(
        *sum_exprs, expr("max(value) + 1 AS k")
    )


def _compute_log_terms(
    counts: DataFrame, totals: DataFrame, group_cols: Sequence[str], alpha: float
) -> DataFrame:
    likelihood_terms = counts.selectExpr(
        *group_cols,
        "feature",
        "value",
        *[f"log1p(n_{code} / {alpha}D) AS term_{code}" for code in _CLASSES],
    )
    # An outcome with no training rows scores -Infinity, so it is never predicted.
    baseline_exprs = [
        expr(
            f"coalesce(ln(max(n_{code}) / max({' + '.join(_COUNTS)}))"
            f" - sum(ln(n_{code} / {alpha}D + k)), double('-Infinity')) AS term_{code}"
        )
        for code in _CLASSES
    ]
    baseline = totals.groupBy(*group_cols, lit(_BASELINE_FEATURE).alias("feature")).agg(
        *baseline_exprs
    )
    return likelihood_terms.unionByName(baseline.withColumn("value", lit(0)))


def fit_naive_bayes(train_df: DataFrame, alpha: float = 1.0) -> DataFrame:
    """Fit the model in one pass over the training data and return its table of log terms."""
    counts = _count_feature_values(train_df, [])
    return _compute_log_terms(counts, _feature_totals(counts, []), [], alpha)


def fit_on_earlier_cohorts(
    df: DataFrame, cohort_col: str, alpha: float = 1.0
) -> DataFrame:
    """Fit a model for each cohort after the first, trained on all earlier cohorts.

    Only the terms needed to score each cohort are returned. Counts are additive, so all models are
    fitted in one pass with a cumulative sum over the cohorts.
    """

    def preceding_window(*keys: str):
        return (
            Window.partitionBy(*keys)
            .orderBy(cohort_col)
            .rowsBetween(Window.unboundedPreceding, -1)
        )

    counts = _count_feature_values(df, [cohort_col])
    earlier_counts = counts.withColumns(
        {
            name: F.sum(name).over(preceding_window("feature", "value"))
            for name in _COUNTS
        }
    )
    earlier_totals = _feature_totals(counts, [cohort_col]).withColumns(
        {
            **{name: F.sum(name).over(preceding_window("feature")) for name in _COUNTS},
            "k": F.max("k").over(preceding_window("feature")),
        }
    )
    return _compute_log_terms(
        earlier_counts.dropna(), earlier_totals.dropna(), [cohort_col], alpha
    )


def predict_naive_bayes(
    df: DataFrame, log_terms: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Replace ``features`` with ``prediction`` and ``log_score``. Ties go to the lowest outcome.

    The remaining columns must uniquely identify a row. ``group_cols`` are the join keys that select
    a model when there are several. Rows with no matching model get nulls.
    """
    key_cols = [column for column in df.columns if column != "features"]
    exploded_df = df.selectExpr(
        *key_cols, "posexplode(array_prepend(features, 0)) AS (position, value)"
    ).withColumn("feature", col("position") + _BASELINE_FEATURE)
    scores_sql = ", ".join(f"sum(term_{code})" for code in _CLASSES)
    argmax_cases = " ".join(
        f"WHEN scores[{code}] >= array_max(scores) - {_TIE_TOLERANCE} THEN {code}"
        for code in _CLASSES
    )
    return (
        exploded_df.join(
            materialize_lookup(log_terms), [*group_cols, "feature", "value"], "left"
        )
        .groupBy(key_cols)
        .agg(expr(f"array({scores_sql}) AS scores"))
        .selectExpr(
            *key_cols,
            f"CASE {argmax_cases} END AS prediction",
            "array_max(scores) AS log_score",
        )
    )
