"""Test helpers for writing source tables, running SQL on them and comparing results."""

import io
import math
import re
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager, redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from gradecast.definitions import build_sql_query
from gradecast.schema import TABLE_SCHEMAS

# Full-precision doubles embedded in strings are compared numerically.
_LONG_DECIMAL = re.compile(r"(\d+\.\d{10,})")


def source_rows(table_name: str, rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table with a source table's schema from tuples in column order."""
    schema = to_arrow_schema(TABLE_SCHEMAS[table_name])
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def write_sources(source_dir: Path, **tables: Iterable[Sequence]) -> str:
    """Write all source tables as Parquet and return the directory. Omitted tables are empty."""
    source_dir.mkdir(exist_ok=True)
    for name in TABLE_SCHEMAS:
        pq.write_table(
            source_rows(name, tables.get(name, [])), source_dir / f"{name}.parquet"
        )
    return str(source_dir)


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    original_values = {key: spark.conf.get(key) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.set(key, value)


def plan_of(df: DataFrame, mode: str = "formatted") -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain(mode)
    return buffer.getvalue()


def rows_of(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples in ascending order."""
    selected_df = df.select(*columns) if columns else df
    return [
        tuple(row)
        for row in selected_df.orderBy(
            *range(1, len(selected_df.columns) + 1)
        ).collect()
    ]


def run_sql(sql: str, source_dir: str | Path) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in TABLE_SCHEMAS:
            path = Path(source_dir) / f"{name}.parquet"
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {name} AS FROM read_parquet('{files}')"
                )
        return connection.sql(sql).to_arrow_table()


def run_reference_query(name: str, source_dir: str | Path) -> pa.Table:
    """Run the named reference SQL query in DuckDB and return its result."""
    return run_sql(build_sql_query(name), source_dir)


def _split_text_and_decimals(text: str) -> list[str | float]:
    return [
        float(part) if i % 2 else part
        for i, part in enumerate(_LONG_DECIMAL.split(text))
    ]


def _is_close(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    if (
        isinstance(actual, str)
        and isinstance(expected, str)
        and _LONG_DECIMAL.search(actual)
    ):
        return _is_close(
            _split_text_and_decimals(actual), _split_text_and_decimals(expected)
        )
    if isinstance(actual, dict) and isinstance(expected, dict):
        return _is_close(list(actual.items()), list(expected.items()))
    if isinstance(actual, (list, tuple)) and isinstance(expected, (list, tuple)):
        return len(actual) == len(expected) and all(map(_is_close, actual, expected))
    return actual == expected


def _sorted_rows(table: pa.Table) -> list[dict]:
    """Sort by non-float columns first, so that floating-point differences cannot misalign rows."""
    scalar_fields = [
        field for field in table.schema if not pa.types.is_nested(field.type)
    ]
    scalar_fields.sort(key=lambda field: pa.types.is_floating(field.type))
    return table.sort_by(
        [(field.name, "ascending") for field in scalar_fields]
    ).to_pylist()


def assert_same_table(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns and rows match, ignoring row order, with a 1e-9 tolerance for doubles."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert actual.column_names == expected.column_names, actual.column_names
    assert actual.num_rows == expected.num_rows, (actual.num_rows, expected.num_rows)
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert actual_row == expected_row or _is_close(
            actual_row, expected_row
        ), f"\n{actual_row}\n{expected_row}"
