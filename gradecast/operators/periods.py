"""Decision tree inputs as of the end of each period, using only the scores submitted by then."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr, lit

from gradecast.functions.numbers import row_non_null_count, row_mean
from gradecast.functions.sql import optimization_barrier
from gradecast.operators.horizons import ORDINAL_CATEGORIES, ROW_MEANS
from gradecast.schema import CONTEXT_FEATURES, FeatureLayout

# Having no submissions is itself predictive, so use a sentinel value that a split can isolate.
NO_SCORE = -1.0


def period_columns(layout: FeatureLayout, period: int) -> list[str]:
    """Return the feature columns for a period's tree, excluding the region indicators."""
    progress_cols = [*ROW_MEANS, *layout.score_slots, *layout.click_periods[:period]]
    return [*ORDINAL_CATEGORIES, *CONTEXT_FEATURES, *progress_cols]


def period_inputs(encoded: DataFrame, layout: FeatureLayout) -> DataFrame:
    """Explode `encode_for_trees` rows with ``slot_days`` by period, numbered in ``months``.

    Scores that are undated or submitted after the period are masked. The remaining scores are
    counted as ``n_scores`` and summed as ``score_sum``, and their mean imputes the other slots.
    """
    scores = {
        name: expr(
            f"if(get(slot_days, {slot}) < {layout.days}D * months, {name}, NULL)"
        )
        for slot, name in enumerate(layout.score_slots)
    }
    clicks = {
        name: expr(f"if(months >= {period}, {name}, NULL)")
        for period, name in enumerate(layout.click_periods, start=1)
    }
    exploded = encoded.withColumn(
        "months", expr(f"explode(sequence(1, {layout.periods}))")
    )
    other_cols = [
        name for name in exploded.columns if name not in {*scores, *clicks, *ROW_MEANS}
    ]
    masked_cols = [value.alias(name) for name, value in (scores | clicks).items()]
    summary = optimization_barrier(
        row_non_null_count(layout.score_slots).cast("int").alias("n_scores"),
        expr(" + ".join(f"coalesce({name}, 0)" for name in scores)).alias("score_sum"),
        coalesce(row_mean(layout.score_slots), lit(NO_SCORE)).alias("average_score"),
        row_mean(layout.click_periods).alias("vle_click_average"),
    )
    imputed_cols = {name: coalesce(name, "average_score") for name in scores}
    return (
        exploded.select(*other_cols, *masked_cols)
        .select("*", summary)
        .withColumns(imputed_cols)
    )
