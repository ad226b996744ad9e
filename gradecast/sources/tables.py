"""Read input tables from a source folder using their declared schemas."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DoubleType

from gradecast.functions.numbers import nan_to_null
from gradecast.schema import CSV_NAMES, TABLE_SCHEMAS, csv_schema
from gradecast.sources import folders
from gradecast.sources.csv_files import read_csv


def table_path(spark: SparkSession, source_dir: str, name: str) -> str:
    """Where a table is kept: ``student_info.parquet`` or else ``studentInfo.csv``, and so on.

    Either may be one file or a folder of files.
    """
    candidates = [f"{source_dir}/{name}.parquet"]
    if name in CSV_NAMES:
        candidates.append(f"{source_dir}/{CSV_NAMES[name]}.csv")
    for path in candidates:
        if folders.exists(spark, path):
            return path
    raise FileNotFoundError(
        f"Table {name} is missing: looked for {' and '.join(candidates)}."
    )


def _replace_nan_with_null(df: DataFrame, name: str) -> DataFrame:
    double_cols = [
        field.name for field in TABLE_SCHEMAS[name] if field.dataType == DoubleType()
    ]
    return (
        df.withColumns({col: nan_to_null(col) for col in double_cols})
        if double_cols
        else df
    )


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read a table, normalizing NaN to null so missing values have a single representation."""
    path = table_path(spark, source_dir, name)
    if path.endswith(".parquet"):
        df = spark.read.schema(TABLE_SCHEMAS[name]).parquet(path)
    else:
        mtime_column = "loaded_at" if "loaded_at" in TABLE_SCHEMAS[name].names else None
        df = read_csv(spark, path, csv_schema(name), mtime_column)
    return _replace_nan_with_null(df, name)


def stream_table(
    spark: SparkSession, source_dir: str, name: str, files_per_batch: int
) -> DataFrame:
    """Read a Parquet table as a streaming file source."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    # The file source rejects a single-file path, but accepts a glob that matches only that file.
    pattern = f"{source_dir}/{{{name}}}.parquet"
    return _replace_nan_with_null(
        reader.option("maxFilesPerTrigger", files_per_batch).parquet(pattern), name
    )


def check_schemas(
    spark: SparkSession, source_dir: str, table_names: Iterable[str]
) -> None:
    """Raise if a table is missing, lacks a declared column or has a column type mismatch."""
    errors = []
    for name in table_names:
        path = table_path(spark, source_dir, name)
        is_parquet = path.endswith(".parquet")
        df = (
            spark.read.parquet(path)
            if is_parquet
            else read_table(spark, source_dir, name)
        )
        dtypes = dict(df.dtypes)
        for field in csv_schema(name):
            actual = dtypes.get(field.name, "missing")
            expected = field.dataType.simpleString()
            if actual != expected:
                errors.append(
                    f"{name}.{field.name} is {actual}, but should be {expected}"
                )
    if errors:
        raise ValueError("; ".join(errors))


class SourceTables(dict[str, DataFrame]):
    """Source tables keyed by name, loaded lazily on first access."""

    def __init__(self, spark: SparkSession, source_dir: str, **tables: DataFrame):
        super().__init__(tables)
        self.spark = spark
        self.source_dir = source_dir

    def __missing__(self, name: str) -> DataFrame:
        self[name] = read_table(self.spark, self.source_dir, name)
        return self[name]

    def replacing(self, **overrides: DataFrame) -> "SourceTables":
        """Return a copy with the given tables overridden, for example by filtered versions."""
        return SourceTables(self.spark, self.source_dir, **{**self, **overrides})
