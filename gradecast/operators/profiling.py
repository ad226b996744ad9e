"""Column profiling: exact statistics, frequencies and histograms.

All are computed from *value counts*: one row per column and distinct ``value`` with its frequency
``n``. Counting benefits from map-side aggregation and collapses a skewed value into a single row.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, expr, lit, when
from pyspark.sql.types import NumericType

from gradecast.functions.sql import quoted, text_literal
from gradecast.operators.ordering import running_totals
from gradecast.runtime import local_table, materialize

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def union_tables(
    tables: Mapping[str, DataFrame], label: str = "table_name"
) -> DataFrame:
    """Union tables with the same schema, adding the source table name as the first column."""
    tagged_tables = [
        table.select(lit(name).alias(label), "*") for name, table in tables.items()
    ]
    return reduce(DataFrame.unionByName, tagged_tables)


def numeric_columns(df: DataFrame) -> list[str]:
    return [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]


def example_rows(df: DataFrame, n: int = 5) -> DataFrame:
    """Return ``n`` arbitrary rows. ``take`` stops early; a plain limit would open every file."""
    return local_table(df.sparkSession, df.take(n), df.schema.toDDL())


def melt(
    df: DataFrame,
    columns: Sequence[str],
    dtype: str,
    keep: Iterable[str] = (),
    label: str = "column_name",
) -> DataFrame:
    """Unpivot columns to long format, with each name in ``label`` and each value in ``value``."""
    pairs = ", ".join(
        f"{text_literal(name)}, CAST({quoted(name)} AS {dtype})" for name in columns
    )
    return df.selectExpr(
        *map(quoted, keep), f"stack({len(columns)}, {pairs}) AS ({label}, value)"
    )


def count_values(df: DataFrame, columns: Sequence[str], dtype: str) -> DataFrame:
    """Compute value counts, including nulls, for several columns in one scan."""
    values = ", ".join(f"CAST({quoted(name)} AS {dtype})" for name in columns)
    names = ", ".join(map(text_literal, columns))
    return (
        df.selectExpr(f"posexplode(array({values})) AS (position, value)")
        .groupBy("position", "value")
        .count()
        .selectExpr(f"array({names})[position] AS column_name", "value", "count AS n")
    )


def _quantile(fraction: float) -> Column:
    """Interpolate between the two values around the 0-based position ``fraction * (n - 1)``."""
    position = f"{fraction}D * (n_total - 1)"
    lower = f"max(if(n_before <= floor({position}), value, NULL))"
    upper = f"max(if(n_before <= ceil({position}), value, NULL))"
    interpolated = f"{lower} + ({upper} - {lower}) * max({position} % 1)"
    return expr(f"if({lower} = {upper}, {lower}, {interpolated})")


def describe_counts(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute n, mean, sample stddev, min, max and exact quartiles per group from value counts.

    Nulls are ignored. An all-null group has n = 0 and null statistics.
    """
    non_null_counts = counts.select(*by, "value", expr("if(value IS NULL, 0, n) AS n"))
    measures = {"n": col("n"), "value": expr("value * n")}
    deviation = "(value - try_divide(value_total, n_total))"
    variance = f"sum(n * {deviation} * {deviation}) / if(sum(n) > 1, sum(n) - 1, NULL)"
    return (
        running_totals(non_null_counts, by, ["value"], measures)
        .groupBy(*by)
        .agg(
            expr("sum(n) AS n"),
            expr("try_divide(sum(value * n), sum(n)) AS mean"),
            expr(f"sqrt({variance}) AS stddev"),
            expr("min(value) AS min_value"),
            *[_quantile(fraction).alias(name) for name, fraction in QUARTILES.items()],
            expr("max(value) AS max_value"),
        )
    )


def _pad_missing_columns(counts: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add a zero-count null row per column, so that the columns of an empty table still appear."""
    rows = [(column, 0) for column in columns]
    placeholders = local_table(
        counts.sparkSession, rows, "column_name string, n bigint"
    )
    return counts.unionByName(placeholders, allowMissingColumns=True)


def count_numeric_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute value counts of numeric columns for use with `describe_counts`."""
    return _pad_missing_columns(count_values(df, columns, "double"), columns)


def describe_numeric(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row of summary statistics per numeric column."""
    return describe_counts(count_numeric_values(df, columns), ["column_name"])


def describe_text(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the non-null count, distinct count and most frequent value of each string column."""
    mode = "min(struct(-n AS rank, value)) FILTER (WHERE value IS NOT NULL)"
    return (
        _pad_missing_columns(count_values(df, columns, "string"), columns)
        .groupBy("column_name")
        .agg(
            expr("sum(if(value IS NULL, 0, n)) AS n"),
            expr("count(value) AS n_distinct"),
            expr(f"({mode}).value AS top_value"),
            expr(f"-({mode}).rank AS top_n"),
        )
    )


def rank_values(counts: DataFrame) -> DataFrame:
    """Rank each column's non-null values as ``place``, by descending frequency and then value."""
    non_null = counts.filter("value IS NOT NULL")
    ranked = running_totals(
        non_null, ["column_name"], [desc("n"), "value"], {"rows": lit(1)}
    )
    return ranked.selectExpr(
        "column_name", "value", "n", "int(rows_before + 1) AS place"
    )


def _ceil_to_double(number: Fraction) -> float:
    nearest = float(number)
    return nearest if nearest >= number else math.nextafter(nearest, math.inf)


def _bin_edges(low: float, high: float, n_bins: int) -> list[float]:
    """Compute edges that assign every double to the same bin as exact arithmetic would."""
    margin = Fraction(1, 2) if low == high else 0
    start = Fraction(low) - margin
    end = Fraction(high) + margin
    return [
        _ceil_to_double(start + (end - start) * step / n_bins)
        for step in range(n_bins + 1)
    ]


def histograms(counts: DataFrame, bins: Mapping[str, Mapping[str, int]]) -> DataFrame:
    """Build equal-width histograms from value counts, with ``bins[table][column]`` bins each.

    Empty bins are kept, the last bin includes the maximum, and a constant column's range is padded
    by 0.5 on each side. Null and infinite values are excluded.
    """
    keys = ["table_name", "column_name"]
    counts = materialize(counts.filter("abs(value) < double('Infinity')"))
    ranges = counts.groupBy(keys).agg(F.min("value"), F.max("value")).collect()
    bin_rows = []
    for table, column, low, high in ranges:
        n_bins = bins[table][column]
        edges = _bin_edges(low, high, n_bins)
        bin_rows += [
            (table, column, bin_id, edges[bin_id - 1], edges[bin_id], bin_id == n_bins)
            for bin_id in range(1, n_bins + 1)
        ]
    all_bins = local_table(
        counts.sparkSession,
        bin_rows,
        "table_name string, column_name string, bin int, bin_low double, bin_high double,"
        " is_last boolean",
    )
    # The bin table is small enough to broadcast: one row per requested bin.
    binned = counts.join(broadcast(all_bins), keys).filter(
        "value >= bin_low AND (value < bin_high OR is_last)"
    )
    return (
        binned.unionByName(all_bins.withColumn("n", lit(0)), allowMissingColumns=True)
        .groupBy(*keys, "bin", "bin_low", "bin_high")
        .agg(expr("sum(n) AS n"))
    )


def control_totals(df: DataFrame) -> DataFrame:
    """Compute per-column control totals for reconciling a load against its source.

    Integers, decimals and strings are counted in their own types, so no cast merges distinct values.
    """
    columns_by_type = defaultdict(list)
    for name, dtype in df.dtypes:
        columns_by_type["bigint" if dtype == "int" else dtype].append(name)
    counts = [
        count_values(df, names, dtype).selectExpr(
            "column_name",
            "n",
            "value IS NULL AS is_null",
            f"{'length(value)' if dtype == 'string' else 'NULL'} AS n_chars",
            f"double({'NULL' if dtype == 'string' else 'value'}) AS number",
        )
        for dtype, names in columns_by_type.items()
    ]
    is_string = col("column_name").isin(columns_by_type["string"])
    return (
        _pad_missing_columns(reduce(DataFrame.union, counts), df.columns)
        .groupBy("column_name")
        .agg(
            expr("sum(n) AS n_rows"),
            expr("sum(if(is_null, n, 0)) AS n_null"),
            expr("count_if(NOT is_null) AS n_distinct"),
            when(is_string, expr("coalesce(sum(n * n_chars), 0)")).alias("total_chars"),
            expr("min(number) AS min_value"),
            expr("max(number) AS max_value"),
        )
    )
