"""Jobs that encode, scale and impute the feature table to produce model inputs."""

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_remove, col, size

from gradecast.functions.outcomes import encode_outcome
from gradecast.operators import horizons
from gradecast.operators.encoding import Vocabulary
from gradecast.operators.enrolments import filter_graded
from gradecast.operators.profiling import union_tables
from gradecast.operators.sampling import split_latest_cohort
from gradecast.operators.scaling import MinMaxBounds, column_mean, fill_numeric_nulls
from gradecast.plans import derived
from gradecast.runtime import materialize, run_concurrently
from gradecast.schema import (
    ENCODED_CATEGORIES,
    ENROLMENT_KEY,
    HORIZONS,
    NUMERIC_FEATURES,
    STUDENT_CATEGORIES,
)
from gradecast.sources.outputs import OutputFolder
from gradecast.sources.tables import SourceTables

UNSCALED = "before-normalization"
SCALED = "after-normalization"

# Maps each ordinal-encoded output column to its source column.
ORDINAL_CODES = {
    "module_code": "code_module",
    "presentation_code": "code_presentation",
    **{column: column for column in STUDENT_CATEGORIES},
}


def category_vocabulary(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save the one-hot vocabulary: every category's code, indicator name and frequency."""
    graded = filter_graded(derived.build_base_features(SourceTables(spark, source_dir)))
    output = OutputFolder.for_job(spark, output_dir, "category_vocabulary")
    return output.write(
        "vocabulary", Vocabulary.fit(graded, ENCODED_CATEGORIES).to_table()
    )


def encode_variants(
    graded: DataFrame, persist_fn: Callable[[DataFrame], DataFrame] = materialize
) -> tuple[dict[str, DataFrame], Vocabulary]:
    """Return the unscaled and scaled feature tables, and their one-hot vocabulary.

    Rows are joined and encoded once, then persisted by ``persist_fn``. Both variants scan the
    persisted result.
    """
    vocabulary, bounds = horizons.fit_encoders(graded, ENCODED_CATEGORIES)
    unscaled = persist_fn(horizons.encode_features(graded, vocabulary))
    return {UNSCALED: unscaled, SCALED: bounds.scale(unscaled)}, vocabulary


def write_normalized(graded: DataFrame, output: OutputFolder) -> DataFrame:
    """Write both variants and their vocabulary, and return the scaled variant."""
    folder = output.subfolder("normalized")
    variants, vocabulary = encode_variants(graded, partial(folder.write, UNSCALED))
    write_csv = partial(folder.write_csv, compress=True)
    scaled, *_ = run_concurrently(
        output.spark,
        partial(folder.write, SCALED, variants[SCALED]),
        *[partial(write_csv, f"{name}_csv", df) for name, df in variants.items()],
        partial(folder.write, "vocabulary", vocabulary.to_table()),
    )
    return scaled


def read_normalized(output: OutputFolder) -> tuple[dict[str, DataFrame], Vocabulary]:
    """Read the variants and vocabulary written by `write_normalized`."""
    folder = output.subfolder("normalized")
    vocabulary = Vocabulary.from_table(folder.read("vocabulary"), ENCODED_CATEGORIES)
    return {name: folder.read(name) for name in (UNSCALED, SCALED)}, vocabulary


def normalize_features(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """One-hot encode categorical features and scale numeric ones to [0, 1] for graded enrolments.

    The unscaled and scaled variants are each written as a typed table and as gzipped CSV. The
    vocabulary written with them names the elements of ``indicators``.
    """
    output = OutputFolder.for_job(spark, output_dir, "normalize_features")
    return write_normalized(
        derived.build_graded_features(SourceTables(spark, source_dir)), output
    )


def write_horizons(
    variants: dict[str, DataFrame],
    vocabulary: Vocabulary,
    output: OutputFolder,
    csv: bool = True,
) -> DataFrame:
    """Write all horizons of the given variants as one partitioned dataset, and return it."""
    all_horizons = horizons.truncate_to_horizons(
        union_tables(variants, "variant"), "variant"
    )
    folder = output.subfolder("horizons")
    partition_cols = ["variant", "months"]
    tasks = [
        partial(folder.write, "typed", all_horizons, partition_cols),
        partial(folder.write, "vocabulary", vocabulary.to_table()),
    ]
    if csv:
        tasks.append(
            partial(
                folder.write_csv, "csv", all_horizons, partition_cols, compress=True
            )
        )
    return run_concurrently(output.spark, *tasks)[0]


def read_horizons(output: OutputFolder, variant: str, *months: int) -> DataFrame:
    """Read the given horizons of one variant. Partition pruning skips all other files."""
    df = output.read("horizons/typed", f"variant string, {horizons.HORIZON_SCHEMA}")
    return df.filter((col("variant") == variant) & col("months").isin(*months))


def cut_horizons(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write unscaled and scaled features truncated to horizons of one to seven months.

    Each of the fourteen datasets is a separate ``variant=.../months=...`` partition, written as a
    typed table and as gzipped CSV.
    """
    output = OutputFolder.for_job(spark, output_dir, "cut_horizons")
    return write_horizons(
        *encode_variants(
            derived.build_graded_features(SourceTables(spark, source_dir))
        ),
        output,
    )


def build_tree_inputs(
    spark: SparkSession, source_dir: str, horizons_dir: str | None = None
) -> DataFrame:
    """Build tree inputs from unscaled horizons: row means, filled nulls, category codes and label.

    ``horizons_dir`` is an output directory of `cut_horizons`. If omitted, the horizons are computed
    and written first.
    """
    folder = OutputFolder.for_job(spark, horizons_dir, "build_tree_inputs")
    if horizons_dir is None:
        graded = derived.build_graded_features(SourceTables(spark, source_dir))
        vocabulary = Vocabulary.fit(graded, ENCODED_CATEGORIES)
        unscaled = horizons.encode_features(graded, vocabulary)
        write_horizons({UNSCALED: unscaled}, vocabulary, folder, csv=False)
    else:
        vocabulary = Vocabulary.from_table(
            folder.read("horizons/vocabulary"), ENCODED_CATEGORIES
        )
    horizon_features = read_horizons(folder, UNSCALED, *HORIZONS)
    inputs = horizons.tree_inputs_from_horizons(horizon_features, vocabulary)
    return inputs.select(horizons.TREE_INPUT_COLUMNS)


def encode_new_cohort(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Encode and scale the latest presentation using encoders fitted on earlier presentations.

    The encoders are saved and reloaded, as they would be between cohorts. Scaled values may fall
    outside [0, 1], and ``n_unseen`` counts a row's categories that were not seen during fitting.
    """
    historical, latest = split_latest_cohort(
        derived.build_graded_features(SourceTables(spark, source_dir))
    )
    output = OutputFolder.for_job(spark, output_dir, "encode_new_cohort")

    def fit_and_save_vocabulary() -> Vocabulary:
        fitted = Vocabulary.fit(historical, STUDENT_CATEGORIES).to_table()
        return Vocabulary.from_table(
            output.write("vocabulary", fitted), STUDENT_CATEGORIES
        )

    def fit_and_save_bounds() -> MinMaxBounds:
        fitted = MinMaxBounds.fit(historical, NUMERIC_FEATURES).to_table(spark)
        return MinMaxBounds.from_table(output.write("bounds", fitted))

    vocabulary, bounds = run_concurrently(
        spark, fit_and_save_vocabulary, fit_and_save_bounds
    )
    n_seen = size(array_remove("indicators", 0))
    encoded = bounds.scale(horizons.encode_features(latest, vocabulary))
    return encoded.withColumn("n_unseen", len(STUDENT_CATEGORIES) - n_seen)


def impute_column_mean(spark: SparkSession, source_dir: str) -> DataFrame:
    """Impute missing grades with the mean grade, and other missing numeric features with 0."""
    extended = derived.extended(SourceTables(spark, source_dir))
    flagged = extended.withColumn("grade_imputed", col("average_score").isNull())
    mean_grade = column_mean(extended, "average_score")
    imputed = fill_numeric_nulls(flagged, NUMERIC_FEATURES, average_score=mean_grade)
    return imputed.select(*ENROLMENT_KEY, *NUMERIC_FEATURES, "grade_imputed")


def with_ordinal_codes(
    features: DataFrame, orders: Mapping[str, Sequence[str]] | None = None
) -> DataFrame:
    """Add the `ORDINAL_CODES` columns and ``outcome``. See `ordinal_codes` for the encoding."""
    vocabulary = Vocabulary.fit(features, list(ORDINAL_CODES.values()), orders)
    return vocabulary.with_codes(features, ORDINAL_CODES).withColumn(
        "outcome", encode_outcome()
    )


def ordinal_codes(
    spark: SparkSession,
    source_dir: str,
    orders: Mapping[str, Sequence[str]] | None = None,
) -> DataFrame:
    """Ordinal-encode the categorical columns, and encode the final result as a four-class outcome.

    Codes follow lexicographic order unless ``orders`` specifies a custom order for a column.
    """
    features = derived.build_base_features(SourceTables(spark, source_dir))
    return with_ordinal_codes(features, orders).select(
        *ENROLMENT_KEY, *ORDINAL_CODES, "outcome"
    )
