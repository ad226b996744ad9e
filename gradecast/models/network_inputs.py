"""Encode features for the outcome network, and save or load a network with its encoder."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import array

from gradecast.functions.outcomes import encode_outcome
from gradecast.models.network import Network
from gradecast.operators.encoding import Vocabulary
from gradecast.operators.scaling import MinMaxBounds, column_mean, fill_numeric_nulls
from gradecast.runtime import local_table, run_concurrently
from gradecast.schema import ENROLMENT_KEY, NUMERIC_FEATURES, STUDENT_CATEGORIES
from gradecast.sources.outputs import OutputFolder


@dataclass(frozen=True)
class NetworkEncoder:
    """Builds network examples using null imputation, min-max scaling and one-hot encoding."""

    mean_grade: float
    vocabulary: Vocabulary
    bounds: MinMaxBounds

    @classmethod
    def fit(cls, features_df: DataFrame) -> "NetworkEncoder":
        def fit_numeric_stats() -> tuple[float, MinMaxBounds]:
            mean = column_mean(features_df, "average_score")
            imputed_df = fill_numeric_nulls(
                features_df, NUMERIC_FEATURES, average_score=mean
            )
            return mean, MinMaxBounds.fit(imputed_df, NUMERIC_FEATURES)

        (mean_grade, bounds), vocabulary = run_concurrently(
            features_df.sparkSession,
            fit_numeric_stats,
            partial(Vocabulary.fit, features_df, STUDENT_CATEGORIES),
        )
        return cls(mean_grade, vocabulary, bounds)

    def encode(self, features_df: DataFrame) -> DataFrame:
        imputed_df = fill_numeric_nulls(
            features_df, NUMERIC_FEATURES, average_score=self.mean_grade
        )
        return self.bounds.scale(self.vocabulary.with_codes(imputed_df)).select(
            *ENROLMENT_KEY,
            encode_outcome().alias("outcome"),
            array(NUMERIC_FEATURES).alias("inputs"),
            self.vocabulary.one_hot_places(len(NUMERIC_FEATURES)).alias("ones"),
        )


def save_network(
    encoder: NetworkEncoder, network: Network, folder: OutputFolder
) -> None:
    """Save a network together with its encoder, which is required to use the weights."""
    spark = folder.spark
    imputation_df = local_table(spark, [(encoder.mean_grade,)], "mean_grade double")
    run_concurrently(
        spark,
        partial(folder.write, "weights", network.weights),
        partial(folder.write, "fill", imputation_df),
        partial(folder.write, "vocabulary", encoder.vocabulary.to_table()),
        partial(folder.write, "bounds", encoder.bounds.to_table(spark)),
    )


def load_network(folder: OutputFolder) -> tuple[NetworkEncoder, Network]:
    encoder = NetworkEncoder(
        folder.read("fill").first().mean_grade,
        Vocabulary.from_table(folder.read("vocabulary"), STUDENT_CATEGORIES),
        MinMaxBounds.from_table(folder.read("bounds")),
    )
    return encoder, Network(folder.read("weights"))
