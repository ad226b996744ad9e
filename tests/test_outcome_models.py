import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import concat, expr

from gradecast.models import network, network_tasks
from gradecast.models.naive_bayes import fit_naive_bayes, predict_naive_bayes
from gradecast.models.network import NetworkSettings, train_network
from gradecast.operators.sampling import class_sizes, stratified_split, training_sizes
from gradecast.plans import outcomes
from gradecast.runtime import local_table
from gradecast.schema import ENROLMENT_KEY, NUMERIC_FEATURES, STUDENT_CATEGORIES
from tests.brute_force import balanced, logistic_probabilities, naive_bayes_scores
from tests.campus import CAMPUS_ROWS
from tests.support import assert_same_table, run_reference_query, rows_of, write_sources

FAST_SETTINGS = NetworkSettings(
    16, epochs=12, epochs_per_pass=5, batch_size=8, learning_rate=0.03
)


def read_reported_scores(output_dir):
    return pd.concat(map(pd.read_csv, output_dir.glob("scores/*.csv"))).set_index(
        "split"
    )


def test_naive_bayes_matches_reference_on_same_split(spark, awkward, tmp_path):
    result = outcomes.naive_bayes_outcomes(spark, awkward, str(tmp_path))
    result = result.toPandas().set_index(ENROLMENT_KEY)
    long_features = run_reference_query("outcome_features", awkward).to_pandas()
    inputs = long_features.pivot(index=ENROLMENT_KEY, columns="feature", values="value")
    assert len(inputs) == len(result)
    inputs = inputs.loc[result.index].to_numpy()
    is_train = (result.split == "train").to_numpy()
    assert (~is_train).sum() == -(-len(result) // 10)

    scores = naive_bayes_scores(
        inputs[is_train], result.outcome.to_numpy()[is_train], inputs
    )
    assert list(result.prediction) == list(scores.argmax(axis=1))
    assert list(result.log_score) == pytest.approx(scores.max(axis=1))
    accuracy = (result.prediction == result.outcome)[~is_train].mean()
    reported = read_reported_scores(tmp_path).loc["test"]
    assert (reported.accuracy, reported.error_rate) == pytest.approx(
        (accuracy, 1 - accuracy)
    )


def test_naive_bayes_handles_ties_and_empty_training_set(spark):
    rows = [(1, 3, [0, 1]), (2, 1, [1, 0]), (3, 0, [7, 7])]
    df = local_table(spark, rows, "id int, outcome int, features array<bigint>")
    fitted = predict_naive_bayes(df, fit_naive_bayes(df.where("id < 3")))
    assert rows_of(fitted, "id", "prediction") == [(1, 3), (2, 1), (3, 1)]
    unfitted = predict_naive_bayes(df, fit_naive_bayes(df.where("id < 0")))
    assert rows_of(unfitted, "prediction", "log_score") == [(None, None)] * 3


def test_weighted_loss_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    matrix = rng.normal(size=(9, 5))
    labels = rng.integers(4, size=20)
    weights = np.array([0.5, 1, 2, 4])[labels]
    features = np.column_stack([np.ones(20), rng.normal(size=(20, 3))])
    inputs = network_tasks.Inputs(np.arange(-6, 3), features, np.zeros((20, 0), int))

    def loss(delta):
        return -np.mean(
            weights * inputs.log_probabilities(matrix + delta)[np.arange(20), labels]
        )

    expected = [
        (loss(delta) - loss(-delta)) / 2e-6
        for delta in 1e-6 * np.eye(45).reshape(-1, 9, 5)
    ]
    gradient = network_tasks.loss_gradient(matrix, features, labels, weights)
    assert gradient.ravel() == pytest.approx(expected, abs=1e-6)


def get_weight_matrix(training) -> np.ndarray:
    return np.array(
        [weights for _, weights in rows_of(training.network.weights, "row", "weights")]
    )


@pytest.fixture(scope="module")
def corners(spark):
    """Return XOR data that is not linearly separable, with outcome 3 in two opposite quadrants."""
    points = np.random.default_rng(1).uniform(-1, 1, (1200, 2)).tolist()
    rows = [
        (n, [x, y], 3 * (x * y > 0), "test" if n % 4 == 0 else "train")
        for n, (x, y) in enumerate(points)
    ]
    return local_table(
        spark, rows, "id int, inputs array<double>, outcome int, split string"
    )


def test_network_learns_nonlinear_decision_boundary(corners):
    training = train_network(corners, ["id"], FAST_SETTINGS)
    test = training.network.predict(corners.where("split = 'test'"), ["id"]).toPandas()
    accuracy = (test.prediction == test.outcome).mean()
    assert accuracy > 0.9

    last_epoch = training.loss_curve().orderBy("epoch").collect()[-1]
    loss = -np.log(
        np.stack(test.probabilities)[np.arange(len(test)), test.outcome]
    ).mean()
    assert (last_epoch.epoch, last_epoch.n_train, last_epoch.n_test) == (12, 900, 300)
    assert (last_epoch.test_loss, last_epoch.test_accuracy) == pytest.approx(
        (loss, accuracy), rel=1e-4
    )


def test_training_is_invariant_to_test_labels_partitioning_and_aggregation(
    corners, monkeypatch
):
    expected = get_weight_matrix(train_network(corners, ["id"], FAST_SETTINGS))
    relabelled_df = corners.withColumn(
        "outcome", expr("if(split = 'test', 1, outcome)")
    )
    monkeypatch.setattr(network, "_FAN_IN", 2)
    monkeypatch.setattr(network, "_BLOCK_ROWS", 3)
    actual = get_weight_matrix(
        train_network(relabelled_df.repartition(3), ["id"], FAST_SETTINGS)
    )
    assert actual == pytest.approx(expected, abs=1e-5)


def test_sparse_and_dense_one_hot_inputs_give_same_probabilities(corners, monkeypatch):
    monkeypatch.setattr(network_tasks, "_SCORED_AT_ONCE", 40)
    sparse_df = corners.withColumn(
        "ones", expr("array(2 + id % 2, if(id % 3 = 0, -1, 3 + id % 3))")
    )
    indicators = expr(
        "transform(sequence(2, 5), place -> double(array_contains(ones, place)))"
    )
    dense_df = sparse_df.withColumn("inputs", concat("inputs", indicators)).drop("ones")

    def fit_predict_proba(examples):
        scored_df = train_network(examples, ["id"], FAST_SETTINGS).predictions()
        return np.stack(scored_df.toPandas().sort_values("id").probabilities)

    assert fit_predict_proba(sparse_df) == pytest.approx(
        fit_predict_proba(dense_df), abs=1e-5
    )


def test_rare_category_weights_are_learned_and_sent_only_to_shards_that_use_them(spark):
    examples = spark.range(8000).selectExpr(
        "id",
        "array(1D) AS inputs",
        "array(int(1 + id % 2000)) AS ones",
        "int(pmod(xxhash64(id % 2000), 4)) AS outcome",
        "if(id < 6000, 'train', 'test') AS split",
    )
    training = train_network(examples, ["id"], FAST_SETTINGS)
    # Each category has three training examples. Random guessing would get about 500 correct.
    assert (
        training.predictions().where("split = 'test' AND prediction = outcome").count()
        > 1700
    )
    assert training.shards.rows_used.where("row > 0").count() <= 8000

    unseen_df = examples.where("id < 2").withColumn(
        "ones", expr("array(if(id = 0, -1, 9999))")
    )
    missing_probs, unknown_probs = rows_of(
        training.network.predict(unseen_df, ["id"]), "probabilities"
    )
    assert missing_probs == unknown_probs


def test_network_predicts_uniform_probabilities_without_training_data(corners):
    training = train_network(corners.where("split = 'test'"), ["id"], FAST_SETTINGS)
    assert (
        rows_of(training.predictions(), "probabilities", "prediction")
        == [([0.25] * 4, 0)] * 300
    )
    assert training.loss_curve().isEmpty()


def test_training_sizes_match_stratified_split(spark):
    df = local_table(spark, enumerate([0] * 6 + [2] + [3] * 3), "id int, outcome int")
    train_df = stratified_split(df, "outcome", ["id"], 0.7).where("split = 'train'")
    assert (
        training_sizes({0: 6, 2: 1, 3: 3}, 0.7)
        == class_sizes(train_df, "outcome")
        == {0: 2, 3: 1}
    )


@pytest.fixture(scope="module")
def network_inputs(large):
    numeric = (
        run_reference_query("impute_column_mean", large)
        .to_pandas()
        .set_index(ENROLMENT_KEY)
    )
    numeric = numeric[NUMERIC_FEATURES]
    codes = (
        run_reference_query("ordinal_codes", large)
        .to_pandas()
        .set_index(ENROLMENT_KEY)[STUDENT_CATEGORIES]
    )
    scaled = (numeric - numeric.min()) / (numeric.max() - numeric.min())
    return scaled.join(pd.get_dummies(codes.astype(str))).astype(float)


def score_against_logistic_regression(result, inputs, weight_fn):
    result = result.toPandas().set_index(ENROLMENT_KEY)
    probabilities = np.stack(result.probabilities)
    assert probabilities.min() >= 0 and probabilities.sum(axis=1) == pytest.approx(
        1, abs=1e-12
    )
    assert list(result.prediction) == list(probabilities.argmax(axis=1))

    X = inputs.loc[result.index].to_numpy()
    y = result.outcome.to_numpy()
    is_test = (result.split == "test").to_numpy()
    baseline_probs = logistic_probabilities(
        X[~is_test], y[~is_test], weight_fn(y[~is_test]), X[is_test]
    )
    return [
        np.average(y_pred == y[is_test], weights=weight_fn(y[is_test]))
        for y_pred in (result.prediction[is_test], baseline_probs.argmax(axis=1))
    ]


def test_network_accuracy_is_comparable_to_logistic_regression(
    spark, large, network_inputs, tmp_path
):
    result = outcomes.network_outcomes(spark, large, str(tmp_path))
    accuracy, baseline_accuracy = score_against_logistic_regression(
        result, network_inputs, np.ones_like
    )
    assert accuracy >= baseline_accuracy - 0.08
    reported = read_reported_scores(tmp_path)
    assert reported.accuracy["test"] == pytest.approx(accuracy)
    assert reported.n["test"] == -(-reported.n.sum() // 5)


def test_pending_student_fail_risk_is_close_to_logistic_regression(
    spark, large, network_inputs
):
    pending = (
        outcomes.predict_pending_outcomes(spark, large)
        .toPandas()
        .set_index(ENROLMENT_KEY)
    )
    labelled_df = spark.createDataFrame(
        run_reference_query("ordinal_codes", large).select([*ENROLMENT_KEY, "outcome"])
    )
    train = (
        stratified_split(labelled_df, "outcome", ENROLMENT_KEY, 0.2)
        .where("split = 'train'")
        .toPandas()
    )
    train = train.set_index(ENROLMENT_KEY)
    X_train, X_pending = (
        network_inputs.loc[rows.index].to_numpy() for rows in (train, pending)
    )
    baseline_probs = logistic_probabilities(
        X_train, train.outcome.to_numpy(), np.ones(len(train)), X_pending
    )
    assert len(train) >= 10_000 and len(pending) >= 100
    assert np.abs(pending.fail_risk - baseline_probs[:, :2].sum(axis=1)).mean() <= 0.2


def test_weighted_network_is_comparable_to_logistic_regression_and_can_be_reloaded(
    spark, large, network_inputs, tmp_path, monkeypatch
):
    result = outcomes.weighted_network_outcomes(spark, large, str(tmp_path))
    mean_recall, baseline_recall = score_against_logistic_regression(
        result, network_inputs, balanced
    )
    assert mean_recall >= baseline_recall - 0.1
    assert result.where("same_side != (outcome div 2 = prediction div 2)").isEmpty()

    monkeypatch.delattr(outcomes, "train_network")
    reloaded = outcomes.weighted_network_outcomes(
        spark, large, model_dir=str(tmp_path / "network")
    )
    assert_same_table(reloaded, result)


def test_model_comparison_is_consistent_with_loss_curve(spark, awkward):
    comparison = outcomes.compare_outcome_models(spark, awkward)
    scores = comparison.toPandas().set_index(["model", "split"])
    assert len(scores) == 6
    assert (scores.accuracy <= scores.pass_fail_accuracy).all()
    curve = outcomes.network_training_loss(spark, awkward).orderBy("epoch").collect()
    assert len(curve) == 50 and curve[-1].train_loss < curve[0].train_loss
    assert curve[-1].train_accuracy == pytest.approx(
        scores.accuracy["network_outcomes", "train"]
    )


def test_saved_network_scores_pending_students_without_labelled_data(spark, tmp_path):
    source = write_sources(tmp_path / "known", **CAMPUS_ROWS)
    [original_row] = outcomes.predict_pending_outcomes(
        spark, source, str(tmp_path / "out")
    ).collect()
    assert original_row.id_student == 4 and sum(
        original_row.probabilities
    ) == pytest.approx(1)
    assert original_row.fail_risk == sum(original_row.probabilities[:2])
    assert original_row.prediction == np.argmax(original_row.probabilities)

    unlabelled_info = [(*row[:-1], None) for row in CAMPUS_ROWS["student_info"]]
    source = write_sources(
        tmp_path / "unknown", **{**CAMPUS_ROWS, "student_info": unlabelled_info}
    )
    model_dir = str(tmp_path / "out/network")
    reloaded_rows = outcomes.predict_pending_outcomes(
        spark, source, model_dir=model_dir
    ).collect()
    assert len(reloaded_rows) == 5 and original_row in reloaded_rows
    assert outcomes.predict_pending_outcomes(spark, source).isEmpty()
