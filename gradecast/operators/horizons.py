"""Feature encoding, truncation to a course's first months, and decision tree input preparation.

A horizon keeps the first score slots regardless of submission date, and ``course_difficulty``
averages whole-course grades. Early horizons therefore have some data leakage; see
`gradecast.operators.point_in_time` for leakage-free features.
"""

from collections.abc import Iterable, Sequence
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from gradecast.functions.numbers import row_mean
from gradecast.functions.outcomes import encode_label
from gradecast.functions.sql import optimization_barrier
from gradecast.operators.encoding import Vocabulary
from gradecast.operators.scaling import MinMaxBounds, impute_row_mean
from gradecast.runtime import run_concurrently
from gradecast.schema import (
    CLICK_MONTHS,
    CONTEXT_FEATURES,
    DAYS_PER_MONTH,
    ENCODED_CATEGORIES,
    ENROLMENT_KEY,
    ENROLMENT_DDL,
    HORIZONS,
    NUMERIC_FEATURES,
    SCORE_SLOTS,
)

# These categories are ordinal-encoded for the trees. Region is unordered, so it is one-hot encoded.
ORDINAL_CATEGORIES = [
    "gender",
    "highest_education",
    "imd_band",
    "age_band",
    "disability",
]

ROW_MEANS = ["average_score", "vle_click_average"]

IS_STILL_REGISTERED = (
    f"coalesce(date_unregistration >= {DAYS_PER_MONTH} * months, true)"
)

HORIZON_SCHEMA = (
    f"months int, {ENROLMENT_DDL}, {', '.join(f'{name} double' for name in CONTEXT_FEATURES)},"
    " scores array<double>, month_clicks array<double>, indicators array<int>"
)

TREE_INPUT_COLUMNS = [
    "months",
    *ENROLMENT_KEY,
    *ORDINAL_CATEGORIES,
    "region",
    *CONTEXT_FEATURES,
    *SCORE_SLOTS,
    *CLICK_MONTHS,
    *ROW_MEANS,
    "label",
]


def progress_features(months: int = HORIZONS[-1]) -> list[str]:
    """Return the score and click feature columns available at the given horizon."""
    return [*ROW_MEANS, *chain(*zip(SCORE_SLOTS[:months], CLICK_MONTHS))]


def tree_columns(months: int = HORIZONS[-1]) -> list[str]:
    """Return the feature columns for a horizon's tree, excluding the region indicators.

    A shorter horizon's list is a prefix of a longer one's.
    """
    return [*ORDINAL_CATEGORIES, *CONTEXT_FEATURES, *progress_features(months)]


def explode_horizons(df: DataFrame, horizons: Sequence[int] = HORIZONS) -> DataFrame:
    """Explode each row into one row per horizon, identified by a ``months`` column."""
    if not horizons or not set(horizons) <= set(HORIZONS):
        raise ValueError(
            f"Horizons run from 1 to {HORIZONS[-1]} months, but got {horizons}."
        )
    return df.selectExpr(
        f"explode(array({', '.join(map(str, horizons))})) AS months", "*"
    )


def fit_encoders(
    df: DataFrame, categorical_cols: Sequence[str]
) -> tuple[Vocabulary, MinMaxBounds]:
    """Fit a vocabulary on the categorical columns and min-max bounds on the numeric features."""
    vocabulary, bounds = run_concurrently(
        df.sparkSession,
        lambda: Vocabulary.fit(df, categorical_cols),
        lambda: MinMaxBounds.fit(df, NUMERIC_FEATURES),
    )
    return vocabulary, bounds


def encode_features(graded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Select the key, numeric features cast to double, and one-hot categories as ``indicators``."""
    numeric_exprs = [f"double({column}) AS {column}" for column in NUMERIC_FEATURES]
    encoded = vocabulary.with_codes(graded).withColumn(
        "indicators", vocabulary.one_hot()
    )
    return encoded.selectExpr(*ENROLMENT_KEY, *numeric_exprs, "indicators")


def truncate_to_horizons(encoded: DataFrame, *leading_cols: str) -> DataFrame:
    """Explode an encoded table by horizon, dropping whole-course totals and later months."""
    return explode_horizons(encoded).selectExpr(
        *leading_cols,
        "months",
        *ENROLMENT_KEY,
        *CONTEXT_FEATURES,
        f"slice(array({', '.join(SCORE_SLOTS)}), 1, months) AS scores",
        f"slice(array({', '.join(CLICK_MONTHS)}), 1, months) AS month_clicks",
        "indicators",
    )


def columns_with_prefix(names: Iterable[str], prefix: str) -> list[str]:
    """Return the column names with a prefix, such as ``vle_`` or ``region__``, preserving order."""
    return [name for name in names if name.startswith(prefix)]


def drop_incomplete(df: DataFrame) -> DataFrame:
    """Drop rows with nulls in the columns that cannot be mean-imputed."""
    return df.dropna(subset=["num_of_prev_attempts", "studied_credits"])


def _mask_future_months(df: DataFrame, *column_groups: Sequence[str]) -> DataFrame:
    return df.withColumns(
        {
            column: expr(f"if(months >= {month}, {column}, NULL)")
            for column_group in column_groups
            for month, column in enumerate(column_group, start=1)
        }
    )


def _impute_row_means(masked: DataFrame) -> DataFrame:
    """Impute missing scores with ``average_score``, the unweighted mean of the unmasked scores."""
    imputed = _mask_future_months(
        impute_row_mean(masked, SCORE_SLOTS, "average_score"), SCORE_SLOTS
    )
    return imputed.withColumn("vle_click_average", row_mean(CLICK_MONTHS))


def labelled_rows(graded: DataFrame) -> DataFrame:
    """Drop incomplete rows and add a ``label`` for those that have a final result."""
    return drop_incomplete(graded).withColumn("label", encode_label())


def encode_for_trees(
    graded: DataFrame, vocabulary: Vocabulary | None = None, unseen: int = -1
) -> DataFrame:
    """Build the horizon-independent tree input: complete rows, ordinal codes and the label.

    If no vocabulary is given, one is fitted on the input.
    """
    vocabulary = vocabulary or Vocabulary.fit(graded, ORDINAL_CATEGORIES)
    return vocabulary.only(ORDINAL_CATEGORIES).with_codes(
        labelled_rows(graded), unseen=unseen
    )


def tree_inputs(encoded: DataFrame, horizons: Sequence[int] = HORIZONS) -> DataFrame:
    """Build one row per `encode_for_trees` row and horizon, preserving non-feature columns."""
    return _impute_row_means(
        _mask_future_months(
            explode_horizons(encoded, horizons), SCORE_SLOTS, CLICK_MONTHS
        )
    )


def tree_inputs_from_horizons(unscaled: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Build the same rows as `tree_inputs` from the unscaled output of `truncate_to_horizons`."""
    columns = {
        name: vocabulary.code_from_one_hot("indicators", name)
        for name in ENCODED_CATEGORIES
    }
    for name in (
        "num_of_prev_attempts",
        "studied_credits",
        "module_presentation_length",
    ):
        columns[name] = expr(f"int({name})")
    encoded = drop_incomplete(unscaled).withColumns(columns)
    decoded = vocabulary.with_values(encoded, ["region", "final_result"])
    decoded = decoded.withColumn("label", encode_label())

    scores = [
        f"get(scores, {index}) AS {name}" for index, name in enumerate(SCORE_SLOTS)
    ]
    clicks = [
        f"bigint(get(month_clicks, {i})) AS {name}"
        for i, name in enumerate(CLICK_MONTHS)
    ]
    return _impute_row_means(
        decoded.select("*", optimization_barrier(*map(expr, scores + clicks)))
    )
