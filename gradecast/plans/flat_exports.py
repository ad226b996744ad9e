"""Flat dataset exports with one column per value, for spreadsheets and single-machine tools."""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from functools import partial, reduce
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_position, col, expr, get, lit
from pyspark.sql.types import StructType

from gradecast.functions.numbers import row_mean
from gradecast.functions.sql import quoted
from gradecast.operators.encoding import (
    Vocabulary,
    indicator_prefix,
    sanitize_column_names,
)
from gradecast.operators.horizons import columns_with_prefix
from gradecast.plans import derived
from gradecast.plans.encoding import SCALED, UNSCALED, encode_variants
from gradecast.runtime import local_table, run_concurrently
from gradecast.schema import (
    CLICK_MONTHS,
    CONTEXT_FEATURES,
    ENCODED_CATEGORIES,
    ENROLMENT_KEY,
    ENROLMENT_DDL,
    HORIZONS,
    SCORE_SLOTS,
)
from gradecast.session import settings
from gradecast.sources.csv_files import DIALECT
from gradecast.sources.outputs import OutputFolder
from gradecast.sources.tables import SourceTables


def _indicator_names(vocabulary: Vocabulary) -> list[str]:
    """Collect the names to the driver in ``indicators`` order. They only form one header row."""
    return [row.indicator_name for row in sorted(vocabulary.to_table().collect())]


def _with_written_names(vocabulary: Vocabulary, names: Sequence[str]) -> DataFrame:
    schema = "indicator_index int, written_name string"
    written_names = local_table(vocabulary.codes.sparkSession, enumerate(names), schema)
    return vocabulary.to_table().join(written_names, "indicator_index")


def _flatten(
    encoded: DataFrame, indicator_names: Sequence[str], months: int
) -> DataFrame:
    """Flatten one horizon to a column per score, month and indicator name.

    Indicators that share a name are summed.
    """
    exprs_by_name = defaultdict(list)
    for index, name in enumerate(indicator_names):
        exprs_by_name[name].append(f"indicators[{index}]")
    base_cols = [
        *ENROLMENT_KEY,
        *CONTEXT_FEATURES,
        *SCORE_SLOTS[:months],
        *CLICK_MONTHS[:months],
    ]
    return encoded.selectExpr(
        *base_cols, *map(" + ".join, exprs_by_name.values())
    ).toDF(*base_cols, *exprs_by_name)


def export_flat_horizon(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    variant: str = UNSCALED,
    months: int = HORIZONS[-1],
) -> DataFrame:
    """Export one flattened horizon with sanitized column names, as a typed table and as CSV.

    The accompanying vocabulary maps each original category value to its ``written_name``.
    """
    if variant not in (UNSCALED, SCALED) or months not in HORIZONS:
        raise ValueError(f"There is no data set with {variant=} and {months=}.")
    variants, vocabulary = encode_variants(
        derived.build_graded_features(SourceTables(spark, source_dir))
    )
    indicator_names = sanitize_column_names(_indicator_names(vocabulary))
    flattened = _flatten(variants[variant], indicator_names, months)
    output = OutputFolder.for_job(spark, output_dir, "export_flat_horizon")
    result, *_ = run_concurrently(
        spark,
        partial(output.write, "flat", flattened),
        partial(output.write_csv, "flat_csv", flattened),
        partial(
            output.write, "vocabulary", _with_written_names(vocabulary, indicator_names)
        ),
    )
    return result


def _read_flat(
    spark: SparkSession, path: str, width: int
) -> tuple[DataFrame, Mapping[str, str]]:
    """Read a CSV of at most ``width`` columns, and return it with a header-to-column mapping.

    Non-key columns get positional names because header names may differ only in case.
    """
    options = {**DIALECT, "multiLine": True, "lineSep": "\n", "maxColumns": width}
    header = list(spark.read.options(**options).csv(path).first())
    columns = [
        *ENROLMENT_KEY,
        *[f"field_{index}" for index in range(len(ENROLMENT_KEY), len(header))],
    ]
    schema = StructType.fromDDL(ENROLMENT_DDL)
    for column in columns[len(ENROLMENT_KEY) :]:
        schema.add(column, "double")
    df = spark.read.options(**options, header=True, mode="FAILFAST").csv(path, schema)
    return df, dict(zip(header, columns))


def _summarize_flat(rows: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    def average_by_prefix(prefix: str):
        return row_mean(
            [columns[name] for name in columns_with_prefix(columns, prefix)]
        )

    def decode_one_hot(column: str):
        names = columns_with_prefix(columns, indicator_prefix(column))
        indicators = expr(
            f"CAST(array({', '.join(map(columns.get, names))}) AS ARRAY<DOUBLE>)"
        )
        active_index = array_position(indicators, 1.0).cast("int") - 1
        return get(lit(names).cast("array<string>"), active_index)

    return rows.select(
        *ENROLMENT_KEY,
        lit(len(columns)).alias("n_columns"),
        *[col(quoted(columns[name])).alias(name) for name in CONTEXT_FEATURES],
        average_by_prefix("assessment_").alias("average_score"),
        average_by_prefix("vle_").alias("vle_click_average"),
        array(*map(decode_one_hot, ENCODED_CATEGORIES)).alias("categories"),
    )


def export_flat_datasets(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export all fourteen datasets as flat CSV, then read them back and summarize each row.

    Each is written to ``flat/variant=.../months=...`` with unsanitized indicator names. The logs
    are scanned once for all datasets. The summary is computed only from the exported files: the
    means of the score and click columns, and the active indicator for each categorical column.
    """
    variants, vocabulary = encode_variants(
        derived.build_graded_features(SourceTables(spark, source_dir))
    )
    indicator_names = _indicator_names(vocabulary)
    width = len(
        [
            *ENROLMENT_KEY,
            *CONTEXT_FEATURES,
            *SCORE_SLOTS,
            *CLICK_MONTHS,
            *indicator_names,
        ]
    )
    output = OutputFolder.for_job(spark, output_dir, "export_flat_datasets")
    output.write("vocabulary", _with_written_names(vocabulary, indicator_names))

    def export_and_summarize(variant: str, months: int) -> DataFrame:
        subdir = f"flat/variant={variant}/months={months}"
        output.write_csv(subdir, _flatten(variants[variant], indicator_names, months))
        summary = _summarize_flat(*_read_flat(spark, output.path_of(subdir), width))
        return summary.select(
            lit(variant).alias("variant"), lit(months).alias("months"), "*"
        )

    with settings(spark, {"spark.sql.caseSensitive": "true"}):
        tasks = [
            partial(export_and_summarize, *args) for args in product(variants, HORIZONS)
        ]
        return reduce(DataFrame.union, run_concurrently(spark, *tasks))
