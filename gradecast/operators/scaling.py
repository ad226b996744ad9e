"""Min-max scaling and imputation of missing numeric values."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, expr

from gradecast.functions.numbers import row_mean
from gradecast.functions.sql import quoted
from gradecast.runtime import local_table


@dataclass(frozen=True)
class MinMaxBounds:
    """The minimum and maximum of each column; both are None if it had no non-null values."""

    bounds: dict[str, tuple[float | None, float | None]]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> "MinMaxBounds":
        """Compute the bounds of all columns in one scan."""
        min_max_exprs = [
            f"array(double(min({name})), double(max({name})))"
            for name in map(quoted, columns)
        ]
        return cls(
            dict(zip(columns, map(tuple, df.selectExpr(*min_max_exprs).first())))
        )

    @classmethod
    def from_table(cls, table: DataFrame) -> "MinMaxBounds":
        """Load bounds from the output of `to_table`, which has one row per column."""
        return cls(
            {row.column_name: (row.min_value, row.max_value) for row in table.collect()}
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        rows = [(column, *min_max) for column, min_max in self.bounds.items()]
        return local_table(
            spark, rows, "column_name string, min_value double, max_value double"
        )

    def _scaled(self, column: str) -> Column:
        low, high = self.bounds[column]
        if low is None:
            return expr("CAST(NULL AS DOUBLE)")
        return expr(
            f"({quoted(column)} - double('{low}')) / double('{high - low or 1.0}')"
        )

    def scale(self, df: DataFrame) -> DataFrame:
        """Scale each column's fitted range to [0, 1], without clipping. Nulls are preserved.

        A column that was constant is only shifted, so that its fitted value becomes 0.
        """
        return df.withColumns({column: self._scaled(column) for column in self.bounds})


def column_mean(df: DataFrame, column: str) -> float:
    """Return the mean of a column, or 0 if it has no non-null values."""
    return df.agg(avg(column)).first()[0] or 0.0


def fill_numeric_nulls(
    df: DataFrame, columns: Sequence[str], **fill_values: float
) -> DataFrame:
    """Cast the columns to double and fill nulls from ``fill_values``, defaulting to 0."""
    imputed_cols = {
        name: expr(
            f"coalesce(double({quoted(name)}), double('{fill_values.get(name, 0.0)}'))"
        )
        for name in columns
    }
    return df.withColumns(imputed_cols)


def impute_row_mean(df: DataFrame, columns: Sequence[str], mean_col: str) -> DataFrame:
    """Add the row-wise mean of ``columns`` as ``mean_col`` and use it to impute their nulls."""
    imputed_cols = {
        name: expr(f"coalesce({quoted(name)}, {quoted(mean_col)})") for name in columns
    }
    return df.withColumn(mean_col, row_mean(columns)).withColumns(imputed_cols)
