"""Memory usage tests for the tasks that process one shard of the network's examples."""

import tracemalloc
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa

from gradecast.models import network_tasks as tasks

EQUAL_WEIGHTS = np.ones(tasks.N_OUTPUTS, np.float32)


def to_list_array(matrix: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )


def make_shard(n_batches: int, batch_size: int):
    """Yield random batches with 20 numeric features, 6 categorical features and a 20% test split."""
    rng = np.random.default_rng(1)
    for _ in range(n_batches):
        fields = {
            "draw": rng.integers(2**62, size=batch_size),
            "outcome": rng.integers(tasks.N_OUTPUTS, size=batch_size, dtype=np.int32),
            "split": np.where(np.arange(batch_size) % 5, "train", "test"),
            "inputs": to_list_array(rng.random((batch_size, 20))),
            "ones": to_list_array(
                np.int32(rng.integers(10, size=(batch_size, 6)) + np.arange(20, 80, 10))
            ),
        }
        examples = pa.StructArray.from_arrays(list(fields.values()), list(fields))
        zeros = np.zeros(batch_size, np.int32)
        yield pa.record_batch({"shard": zeros, "epoch": zeros, "example": examples})


def test_shard_training_and_evaluation_have_bounded_peak_memory():
    training_pass = tasks.Pass({1: 0.003}, True, EQUAL_WEIGHTS, 128, 64, 43)
    # Warm up so that lazy imports do not count towards peak memory.
    list(tasks.on_shard(training_pass.train, make_shard(1, 10)))
    tracemalloc.start()
    try:
        weights = list(tasks.on_shard(training_pass.train, make_shard(20, 2000)))
        compute_losses = partial(tasks.losses, EQUAL_WEIGHTS)
        [losses] = tasks.on_shard(compute_losses, chain(make_shard(20, 2000), weights))
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert {row["split"]: row["n"] for row in losses.to_pylist()} == {
        "train": 32000,
        "test": 8000,
    }
    assert peak_bytes < 4 * np.zeros((40_000, 20)).nbytes


def test_adam_step_matches_reference_and_copies_weights_at_most_twice():
    rng = np.random.default_rng(2)
    inputs = tasks.Inputs.of(
        rng.random((4, 200), np.float32), np.zeros((4, 0), np.int32)
    )
    matrix = rng.normal(0, 0.1, (len(inputs.rows), 128)).astype(np.float32)
    adam = tasks._Adam(inputs, matrix)
    outcomes = np.arange(4)
    first_moment = np.zeros_like(matrix)
    second_moment = np.zeros_like(matrix)
    for step in range(1, 4):
        gradient = tasks.loss_gradient(matrix, inputs.numbers, outcomes, EQUAL_WEIGHTS)
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.001 * (gradient * gradient - second_moment)
        step_size = 0.003 * (1 - 0.999**step) ** 0.5 / (1 - 0.9**step)
        matrix -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
        tracemalloc.start()
        try:
            adam.learn(np.arange(4), outcomes, EQUAL_WEIGHTS, 4, 0.003)
            _, peak_bytes = tracemalloc.get_traced_memory()
        finally:
            tracemalloc.stop()
        assert np.array_equal(adam.matrix, matrix) and peak_bytes < 2.5 * matrix.nbytes
