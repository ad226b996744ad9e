"""Ordinal and one-hot encoding. Fit and transform are separate to allow reuse on later cohorts."""

import re
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence, Set
from dataclasses import dataclass, replace
from itertools import accumulate, count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    concat,
    expr,
    lit,
    octet_length,
    when,
    zeroifnull,
)

from gradecast.functions.sql import quoted, text_literal
from gradecast.operators.ordering import range_partition_rows
from gradecast.operators.profiling import count_values
from gradecast.runtime import broadcast_if_small, materialize

MISSING_CATEGORY = "nan"

# Per-category overhead in a broadcast table, excluding the string value.
_BYTES_PER_CATEGORY = 32

Orders = Mapping[str, Sequence[str | None]]


def indicator_prefix(column: str) -> str:
    return f"{column}__"


def indicator_name(column: Column, value: Column) -> Column:
    return concat(
        column, lit(indicator_prefix("")), coalesce(value, lit(MISSING_CATEGORY))
    )


def sanitize_column_names(indicator_names: Iterable[str]) -> list[str]:
    """Replace non-word characters with underscores and suffix case-insensitive duplicates."""
    names, seen = [], set()
    for indicator in indicator_names:
        name = base_name = re.sub(r"\W", "_", indicator)
        for suffix in count(2):
            if name.casefold() not in seen:
                break
            name = f"{base_name}_{suffix}"
        seen.add(name.casefold())
        names.append(name)
    return names


def _ordinal_rank(orders: Orders) -> Column:
    """Return a value's rank in its column's explicit ordering, or null if it is not listed."""
    ranks = [
        when((col("column_name") == column) & col("value").eqNullSafe(value), rank)
        for column, order in orders.items()
        for rank, value in enumerate(order)
    ]
    return coalesce(*ranks, lit(None).cast("int"))


def _estimate_broadcast_bytes() -> Column:
    return F.sum(zeroifnull(octet_length("value")) + _BYTES_PER_CATEGORY)


@dataclass(frozen=True)
class Vocabulary:
    """A materialized lookup table of category codes and frequencies for a set of columns.

    Values are compared exactly and sorted by code point; null is a separate category, sorted last.
    Codes are assigned on the cluster and applied with joins, so cardinality is unlimited. Only each
    column's cardinality (``widths``) and size in bytes (``sizes``) are collected to the driver.

    Indicators are stored in one array rather than in named columns, because categories are
    case-sensitive and column names are not.
    """

    codes: DataFrame
    widths: dict[str, int]
    sizes: dict[str, int]

    @classmethod
    def fit(
        cls, df: DataFrame, columns: Sequence[str], orders: Orders | None = None
    ) -> "Vocabulary":
        """Fit a vocabulary for all given columns in one scan.

        Values listed in ``orders`` get their column's lowest codes. Use this for ordinal
        categories, such as bands, whose natural order is not lexicographic.
        """
        return cls.from_counts(count_values(df, columns, "string"), columns, orders)

    @classmethod
    def from_counts(
        cls, counts: DataFrame, columns: Sequence[str], orders: Orders | None = None
    ) -> "Vocabulary":
        """Build a vocabulary from the value counts of the given columns."""
        sort_keys = [
            _ordinal_rank(orders or {}).asc_nulls_last(),
            asc_nulls_last("value"),
        ]
        partitioned = range_partition_rows(counts, ["column_name", *sort_keys])
        stats = partitioned.groupBy("column_name", "slice").agg(
            F.count("*"), _estimate_broadcast_bytes()
        )
        widths = dict.fromkeys(columns, 0)
        sizes = dict.fromkeys(columns, 0)
        partition_counts = Counter()
        for column, partition_id, width, n_bytes in stats.collect():
            widths[column] += width
            sizes[column] += n_bytes
            partition_counts[partition_id] += width

        # A code is the category's global position minus the offset of its column's first category.
        partition_offsets = accumulate(
            (partition_counts[i] for i in range(max(partition_counts, default=0))),
            initial=0,
        )
        names = sorted(columns)
        column_offsets = zip(
            map(text_literal, names), accumulate(map(widths.get, names), initial=0)
        )
        position_sql = f"array({', '.join(map(str, partition_offsets))})[slice] + place"
        offset_sql = f"map({', '.join(f'{name}, {offset}' for name, offset in column_offsets)})[column_name]"
        codes = partitioned.selectExpr(
            "column_name", "value", f"int({position_sql} - {offset_sql}) AS code", "n"
        )
        return cls(codes, widths, sizes)

    @classmethod
    def from_table(cls, table: DataFrame, columns: Sequence[str]) -> "Vocabulary":
        """Load the vocabulary for the given columns from saved `to_table` output."""
        codes = table.filter(col("column_name").isin(*columns))
        widths = dict.fromkeys(columns, 0)
        sizes = dict.fromkeys(columns, 0)
        stats = codes.groupBy("column_name").agg(
            F.count("*"), _estimate_broadcast_bytes()
        )
        for column, width, n_bytes in stats.collect():
            widths[column], sizes[column] = width, n_bytes
        return cls(codes.select("column_name", "value", "code", "n"), widths, sizes)

    def only(self, columns: Sequence[str]) -> "Vocabulary":
        codes = self.codes.filter(col("column_name").isin(*columns))
        return replace(
            self, codes=codes, widths={name: self.widths[name] for name in columns}
        )

    def narrowed(self, column: str, codes: Set[int]) -> "Vocabulary":
        """Return a vocabulary for a small subset of one column's codes, reindexed in order."""
        column_vocabulary = self.only([column])
        if len(codes) == self.widths[column]:
            return column_vocabulary
        codes_sql = f"CAST(array({', '.join(map(str, sorted(codes)))}) AS array<int>)"
        reindexed = column_vocabulary.codes.withColumn(
            "code", expr(f"int(array_position({codes_sql}, code)) - 1")
        )
        return Vocabulary.from_table(
            materialize(reindexed.filter("code >= 0")), [column]
        )

    def to_table(self) -> DataFrame:
        """Return each category with its code, frequency, indicator index and indicator name."""
        column = col("column_name")
        column_offsets = [
            when(column == name, self.first_indicator(name)) for name in self.widths
        ]
        return self.codes.select(
            (coalesce(*column_offsets) + col("code")).alias("indicator_index"),
            "column_name",
            "value",
            "code",
            indicator_name(column, col("value")).alias("indicator_name"),
            "n",
        )

    def indicator_counts(self, n_rows: int) -> DataFrame:
        """Return the value counts for each indicator name over the ``n_rows`` fitted rows.

        Null and a literal `MISSING_CATEGORY` value share an indicator name, which is 1 for either.
        """
        positive_counts = (
            self.to_table().groupBy("indicator_name").agg(F.sum("n").alias("ones"))
        )
        unpivot_sql = f"stack(2, 1D, ones, 0D, {n_rows}L - ones) AS (value, n)"
        return positive_counts.selectExpr(
            "indicator_name AS column_name", unpivot_sql
        ).filter("n > 0")

    def has_codes_of(self, other: "Vocabulary") -> bool:
        """Return whether both vocabularies have the same category-to-code mapping."""
        codes = self.codes.drop("n")
        other_codes = other.codes.drop("n")
        return self.widths == other.widths and codes.exceptAll(other_codes).isEmpty()

    def _categories(self, column: str) -> DataFrame:
        column_codes = self.codes.filter(col("column_name") == column)
        lookup = column_codes.selectExpr("value AS category", "code AS category_code")
        return broadcast_if_small(lookup, self.sizes[column])

    def with_codes(
        self,
        df: DataFrame,
        column_mapping: Mapping[str, str] | None = None,
        unseen: int = -1,
    ) -> DataFrame:
        """Encode categories as 0-based codes, using ``unseen`` for out-of-vocabulary values.

        ``column_mapping`` maps each output column to the string column it encodes. By default,
        every column in the vocabulary is replaced by its codes.
        """
        for output_column, column in (
            column_mapping or dict(zip(self.widths, self.widths))
        ).items():
            join_condition = expr(f"{quoted(column)} <=> category")
            joined = df.join(self._categories(column), join_condition, "left")
            code = expr(f"coalesce(category_code, {unseen})")
            df = joined.withColumn(output_column, code).drop(
                "category", "category_code"
            )
        return df

    def with_values(self, df: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Decode the given columns from codes back to category values."""
        for column in columns:
            join_condition = expr(f"{quoted(column)} = category_code")
            joined = df.join(self._categories(column), join_condition, "left")
            df = joined.withColumn(column, col("category")).drop(
                "category", "category_code"
            )
        return df

    def first_indicator(self, column: str) -> int:
        """Return a column's 0-based offset in the ``indicators`` array."""
        return sum(list(self.widths.values())[: list(self.widths).index(column)])

    def one_hot(self) -> Column:
        """One-hot encode all `with_codes` columns into one array. Unseen values are all zeros."""
        segments = []
        for column, width in self.widths.items():
            # Slicing a zero-padded array keeps the generated code size independent of cardinality.
            padded = (
                f"concat(array_repeat(0, {width}), array(1), array_repeat(0, {width}))"
            )
            segments.append(f"slice({padded}, {width + 1} - {quoted(column)}, {width})")
        return expr(f"concat({', '.join(segments)})")

    def one_hot_places(self, start: int = 0) -> Column:
        """Return each column's active index in `one_hot`, offset by ``start``, or -1 if unseen."""
        indices = [
            f"if({quoted(name)} < 0, -1, {quoted(name)} + {start + self.first_indicator(name)})"
            for name in self.widths
        ]
        return expr(f"array({', '.join(indices)})")

    def code_from_one_hot(self, indicators: str, column: str) -> Column:
        """Decode one column's segment of a `one_hot` array to its code, or -1 if unseen."""
        start = self.first_indicator(column) + 1
        width = self.widths[column]
        return expr(
            f"int(array_position(slice({quoted(indicators)}, {start}, {width}), 1) - 1)"
        )
