"""Single-pass, bounded-memory approximate aggregations using KLL and HyperLogLog sketches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    spark_partition_id,
)
from pyspark.sql.types import IntegralType

from gradecast.functions.sql import quoted, text_literal

# A KLL sketch of this size has a normalized rank error below 0.0004 at 99% confidence.
_KLL_SIZE = 8192
# Pre-merge partition sketches into this many groups so that no single task receives all of them.
_MERGE_GROUPS = 1024
# 2**14 HyperLogLog registers give a relative standard error of about 0.8%.
_HLL_LOG_SIZE = 14


def approx_percentiles(
    df: DataFrame,
    columns: Sequence[str],
    percents: Sequence[int],
    by: Sequence[str] = (),
) -> DataFrame:
    """Return the exact count ``n`` and approximate ``percentiles`` per group and column.

    ``percentiles`` maps each percent to an observed value near that rank. Values are doubles unless
    all columns are integral, in which case bigint is used to avoid losing precision.
    """
    quoted_cols = list(map(quoted, columns))
    all_integral = all(
        isinstance(df.schema[name].dataType, IntegralType) for name in columns
    )
    dtype = "bigint" if all_integral else "double"
    sketch_exprs = [
        f"struct(count({col}) AS n, kll_sketch_agg_{dtype}({dtype}({col}), {_KLL_SIZE}) AS sketch)"
        f" AS {col}"
        for col in quoted_cols
    ]
    merge_exprs = [
        f"struct({text_literal(name)} AS column_name, coalesce(sum({col}.n), 0) AS n,"
        f" kll_merge_agg_{dtype}({col}.sketch, {_KLL_SIZE}) AS sketch)"
        for name, col in zip(columns, quoted_cols)
    ]
    quantile_exprs = [
        f"{percent}, if(n > 0, kll_sketch_get_quantile_{dtype}(sketch, {percent / 100}D), NULL)"
        for percent in percents
    ]
    return (
        df.withColumn("merge_group", spark_partition_id() % _MERGE_GROUPS)
        .groupBy(*by, "merge_group")
        .agg(*map(expr, sketch_exprs))
        .groupBy(*by)
        .agg(expr(f"array({', '.join(merge_exprs)}) AS merged"))
        .selectExpr(*by, "inline(merged)")
        .selectExpr(
            *by, "column_name", "n", f"map({', '.join(quantile_exprs)}) AS percentiles"
        )
    )


def approx_distinct_by_period(
    df: DataFrame,
    by: Sequence[str],
    period_col: str,
    value_col: str,
    total_period: int = 0,
) -> DataFrame:
    """Return the exact ``n_rows`` and approximate ``n_distinct`` values per group and period.

    Each group also gets a rollup row across all periods, numbered ``total_period``. It is computed
    from the union of the period sketches, so each value counts once and the input is scanned once.
    """
    period_sketches = df.groupBy(*by, period_col).agg(
        count("*").alias("n_rows"),
        hll_sketch_agg(value_col, _HLL_LOG_SIZE).alias("sketch"),
    )
    return (
        period_sketches.withColumn(
            period_col, explode(array(period_col, lit(total_period)))
        )
        .groupBy(*by, period_col)
        .agg(
            F.sum("n_rows").alias("n_rows"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("n_distinct"),
        )
    )
