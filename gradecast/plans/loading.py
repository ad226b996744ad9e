"""Jobs that load the seven source tables from CSV."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from gradecast.operators.profiling import control_totals, union_tables
from gradecast.runtime import run_concurrently
from gradecast.schema import CSV_NAMES, SOURCE_TABLES
from gradecast.sources.outputs import OutputFolder
from gradecast.sources.tables import read_table


def convert_to_parquet(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Convert the source CSV files to typed Parquet tables and return per-column control totals.

    Each file's header is validated against the declared schema. The output ``tables`` folder can
    be used as the source folder for other jobs, and is much faster to read than CSV.
    """
    output = OutputFolder.for_job(spark, output_dir, "convert_to_parquet")

    def convert_table(name: str) -> DataFrame:
        loaded_df = output.write(
            f"tables/{name}.parquet", read_table(spark, source_dir, name)
        )
        return control_totals(loaded_df.drop("loaded_at"))

    totals = run_concurrently(
        spark, *[partial(convert_table, name) for name in SOURCE_TABLES]
    )
    return union_tables(dict(zip(SOURCE_TABLES, totals)))


def load_source_csv(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the source tables to ``csv`` and load those files into ``tables``.

    Control totals are computed from the loaded data. They show that a CSV round trip is lossless,
    except for the distinction between empty strings and nulls.
    """
    output = OutputFolder.for_job(spark, output_dir, "load_source_csv")

    def export_table(name: str) -> None:
        source_df = read_table(spark, source_dir, name).drop("loaded_at")
        output.write_csv(f"csv/{CSV_NAMES[name]}.csv", source_df)

    run_concurrently(spark, *[partial(export_table, name) for name in SOURCE_TABLES])
    return convert_to_parquet(spark, output.path_of("csv"), output.path)
