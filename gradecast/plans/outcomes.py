"""Multiclass models for the four final results: naive Bayes and a neural network."""

from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from gradecast.functions.outcomes import encode_outcome, outcome_to_label
from gradecast.models.naive_bayes import (
    fit_naive_bayes,
    fit_on_earlier_cohorts,
    predict_naive_bayes,
)
from gradecast.models.network import NetworkSettings, TrainingRun, train_network
from gradecast.models.network_inputs import NetworkEncoder, load_network, save_network
from gradecast.operators.metrics import outcome_scores
from gradecast.operators.profiling import union_tables
from gradecast.operators.sampling import class_sizes, stratified_split, training_sizes
from gradecast.operators.scaling import column_mean, fill_numeric_nulls
from gradecast.plans import derived
from gradecast.plans.encoding import ORDINAL_CODES, with_ordinal_codes
from gradecast.runtime import materialize, run_concurrently
from gradecast.schema import ENROLMENT_KEY, NUMERIC_FEATURES
from gradecast.sources.outputs import OutputFolder
from gradecast.sources.tables import SourceTables

_PREDICTION_COLUMNS = [*ENROLMENT_KEY, "outcome", "split", "prediction"]


def _write_predictions(predictions_df: DataFrame, output: OutputFolder) -> DataFrame:
    """Write the predictions and their per-split metrics, such as accuracy and error rate."""
    saved_df = output.write("predictions", predictions_df)
    output.write_csv("scores", outcome_scores(saved_df, ["split"]))
    return saved_df


def _prepare_bayes_rows(extended: DataFrame) -> DataFrame:
    """Return labelled enrolments with ordinal codes and numerics floored and clipped at 0."""
    mean_score, encoded_df = run_concurrently(
        extended.sparkSession,
        partial(column_mean, extended, "average_score"),
        partial(with_ordinal_codes, extended),
    )
    columns_sql = ", ".join([*ORDINAL_CODES, *NUMERIC_FEATURES])
    features_sql = f"transform(array({columns_sql}), value -> greatest(floor(value), 0)) AS features"
    return materialize(
        fill_numeric_nulls(encoded_df, NUMERIC_FEATURES, average_score=mean_score)
        .filter("outcome IS NOT NULL")
        .selectExpr(*ENROLMENT_KEY, "outcome", features_sql)
    )


def _bayes_predictions(extended: DataFrame) -> DataFrame:
    examples_df = stratified_split(
        _prepare_bayes_rows(extended), "outcome", ENROLMENT_KEY
    )
    return predict_naive_bayes(
        examples_df, fit_naive_bayes(examples_df.filter("split = 'train'"))
    )


def naive_bayes_outcomes(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict the final result with categorical naive Bayes, holding out 10% for testing."""
    predictions_df = _bayes_predictions(
        derived.extended(SourceTables(spark, source_dir))
    )
    output = OutputFolder.for_job(spark, output_dir, "naive_bayes_outcomes")
    return _write_predictions(predictions_df, output)


def naive_bayes_backtest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Backtest naive Bayes on each presentation, training on all earlier presentations."""
    cohort_col = "code_presentation"
    examples_df = _prepare_bayes_rows(derived.extended(SourceTables(spark, source_dir)))
    predictions_df = predict_naive_bayes(
        examples_df, fit_on_earlier_cohorts(examples_df, cohort_col), [cohort_col]
    )
    # An unpartitioned window is safe here: there is only one row per presentation.
    prior_window = Window.orderBy(cohort_col).rowsBetween(Window.unboundedPreceding, -1)
    return (
        outcome_scores(predictions_df, [cohort_col])
        .withColumns({"n_train": F.sum("n").over(prior_window), "n_test": col("n")})
        .filter("n_train IS NOT NULL")
        .select(
            cohort_col,
            "n_train",
            "n_test",
            "accuracy",
            "error_rate",
            "pass_fail_accuracy",
        )
    )


@dataclass(frozen=True)
class _Experiment:
    """Train/test split and training settings for a network experiment."""

    test_share: float
    settings: NetworkSettings

    def split(
        self, extended: DataFrame, encoder: NetworkEncoder
    ) -> tuple[DataFrame, dict]:
        """Return the encoded, split examples and the training row count for each outcome."""
        outcomes_df = extended.select(encode_outcome().alias("outcome")).dropna()
        encoded_df, sizes = run_concurrently(
            extended.sparkSession,
            lambda: materialize(encoder.encode(extended)),
            partial(class_sizes, outcomes_df, "outcome"),
        )
        examples_df = stratified_split(
            encoded_df, "outcome", ENROLMENT_KEY, self.test_share, sizes=sizes
        )
        return examples_df, training_sizes(sizes, self.test_share)

    def train(
        self, extended: DataFrame, encoder: NetworkEncoder
    ) -> tuple[DataFrame, TrainingRun]:
        examples_df, train_sizes = self.split(extended, encoder)
        return examples_df, train_network(
            examples_df, ENROLMENT_KEY, self.settings, train_sizes
        )

    def predict(
        self, extended: DataFrame, output: OutputFolder, model_dir: str | None
    ) -> DataFrame:
        """Predict with the network saved in ``model_dir``, or else train and save one first."""
        if model_dir is None:
            encoder = NetworkEncoder.fit(extended)
            examples_df, training_run = self.train(extended, encoder)
            save_network(encoder, training_run.network, output.subfolder("network"))
            predictions_df = training_run.predictions()
        else:
            encoder, network = load_network(OutputFolder(output.spark, model_dir))
            predictions_df = network.predict(
                self.split(extended, encoder)[0], ENROLMENT_KEY
            )
        return predictions_df.select(*_PREDICTION_COLUMNS, "probabilities")


_PLAIN = _Experiment(0.2, NetworkSettings(epochs=50))
_BALANCED = _Experiment(0.1, NetworkSettings(epochs=100, balance_classes=True))


def network_outcomes(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Predict the final result with a network trained for 50 epochs, holding out 20% for testing.

    The network is saved in the output ``network`` folder. Pass that folder as ``model_dir`` to
    reuse the model and skip training.
    """
    extended = derived.extended(SourceTables(spark, source_dir))
    output = OutputFolder.for_job(spark, output_dir, "network_outcomes")
    return _write_predictions(_PLAIN.predict(extended, output, model_dir), output)


def weighted_network_outcomes(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Like `network_outcomes`, with balanced class weights, 100 epochs and a 10% holdout.

    ``same_side`` indicates whether the predicted and actual outcomes have the same pass/fail label.
    """
    extended = derived.extended(SourceTables(spark, source_dir))
    output = OutputFolder.for_job(spark, output_dir, "weighted_network_outcomes")
    labels_match = outcome_to_label(col("prediction")) == outcome_to_label(
        col("outcome")
    )
    predictions_df = _BALANCED.predict(extended, output, model_dir).withColumn(
        "same_side", labels_match
    )
    return _write_predictions(predictions_df, output)


def predict_pending_outcomes(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Predict the final result for every unlabelled enrolment using a saved network.

    If ``model_dir`` is given, its network is used and no labelled data is needed. Otherwise the
    `network_outcomes` model is trained and saved first, and the result is empty if there are no
    labelled rows. ``fail_risk`` is the probability of failing or withdrawing.
    """
    extended = derived.extended(SourceTables(spark, source_dir))
    pending_df = extended.filter(encode_outcome().isNull())
    output = OutputFolder.for_job(spark, output_dir, "predict_pending_outcomes")
    model_folder = (
        OutputFolder(spark, model_dir) if model_dir else output.subfolder("network")
    )
    if model_dir is None:
        encoder = NetworkEncoder.fit(extended)
        examples_df, training_run = _PLAIN.train(extended, encoder)
        save_network(encoder, training_run.network, model_folder)
        if examples_df.filter("split = 'train'").isEmpty():
            pending_df = pending_df.limit(0)

    encoder, network = load_network(model_folder)
    predictions_df = network.predict(
        materialize(encoder.encode(pending_df)), ENROLMENT_KEY
    ).selectExpr(
        *ENROLMENT_KEY,
        "prediction",
        "probabilities",
        "probabilities[0] + probabilities[1] AS fail_risk",
    )
    return output.write("predictions", predictions_df)


def network_training_loss(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return per-epoch loss and accuracy of `network_outcomes` on the training and test splits.

    Rising test loss with falling training loss indicates overfitting.
    """
    extended = derived.extended(SourceTables(spark, source_dir))
    experiment = replace(
        _PLAIN, settings=replace(_PLAIN.settings, keep_every_epoch=True)
    )
    _, training_run = experiment.train(extended, NetworkEncoder.fit(extended))
    return training_run.loss_curve()


def compare_outcome_models(spark: SparkSession, source_dir: str) -> DataFrame:
    """Train the three multiclass models concurrently and score each on its train and test sets."""
    extended = derived.extended(SourceTables(spark, source_dir))
    encoder = NetworkEncoder.fit(extended)

    def train_and_predict(experiment: _Experiment) -> DataFrame:
        _, training_run = experiment.train(extended, encoder)
        return training_run.predictions()

    model_tasks = {
        "naive_bayes_outcomes": partial(_bayes_predictions, extended),
        "network_outcomes": partial(train_and_predict, _PLAIN),
        "weighted_network_outcomes": partial(train_and_predict, _BALANCED),
    }
    predictions_by_model = {
        name: df.select(_PREDICTION_COLUMNS)
        for name, df in zip(model_tasks, run_concurrently(spark, *model_tasks.values()))
    }
    return outcome_scores(
        union_tables(predictions_by_model, "model"), ["model", "split"]
    )
