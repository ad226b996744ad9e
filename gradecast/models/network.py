"""A single-hidden-layer neural network for the four outcomes, with data-parallel training.

Spark ML's multilayer perceptron supports neither class weights nor held-out loss, so this module
uses local SGD (Stich, 2019). Examples are hash-partitioned into shards of bounded size. Each shard
trains its own replica for a few epochs, the replicas are averaged, and the next pass starts from
the average. Sharding depends only on the examples, so results are independent of cluster size.

Weights are stored in a table with one row per input and are never collected to the driver. A shard
receives only the rows for the categories it contains, and each row is averaged over the shards that
trained it. Neither driver nor task memory therefore grows with the number of categories.

Examples have ``inputs`` (a numeric array), an ``outcome`` and a ``split``. Any one-hot features
follow the numeric inputs and are stored sparsely: ``ones`` holds the active index of each
categorical feature, or -1 for none. Examples are read on every pass, so materialize them if they
are expensive to compute.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property, partial, reduce

import numpy as np
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_append,
    col,
    explode,
    expr,
    floor,
    lit,
    pmod,
    size,
    struct,
    try_divide,
    xxhash64,
)

from gradecast.functions.numbers import safe_divide
from gradecast.models import network_tasks as tasks
from gradecast.operators.sampling import balanced_weights, class_sizes
from gradecast.runtime import broadcast_if_small, materialize, run_concurrently

# Serialize the task module with each job, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(tasks)

# Each task averages one block of weight rows at a time, across at most _FAN_IN replicas.
_BLOCK_ROWS, _FAN_IN = 512, 64


@dataclass(frozen=True)
class NetworkSettings:
    """Training hyperparameters and sharding settings.

    Unless ``keep_every_epoch`` is set, only the last epoch of each pass is averaged and retained.
    """

    hidden_units: int = 128
    epochs: int = 50
    balance_classes: bool = False
    epochs_per_pass: int = 10
    keep_every_epoch: bool = False
    batch_size: int = 64
    learning_rate: float = 0.003
    rows_per_shard: int = 100_000
    min_shards: int = 8
    seed: int = 43

    def __post_init__(self):
        if self.epochs < 1 or self.hidden_units < tasks.N_OUTPUTS:
            raise ValueError(
                f"Need an epoch, and a hidden unit for each outcome: {self}."
            )

    def passes(self, class_weights: np.ndarray) -> list[tasks.Pass]:
        """Split the epochs into training passes with linear learning rate decay.

        The rate decays towards 0 so that the replicas stabilize before the final averaging.
        """
        schedule = [
            (n + 1, self.learning_rate * (1 - n / self.epochs))
            for n in range(self.epochs)
        ]
        shared_args = (
            self.keep_every_epoch,
            class_weights,
            self.hidden_units,
            self.batch_size,
            self.seed,
        )
        return [
            tasks.Pass(
                dict(schedule[start : start + self.epochs_per_pass]), *shared_args
            )
            for start in range(0, self.epochs, self.epochs_per_pass)
        ]


class _Shards:
    """Examples partitioned into ``n_shards`` shards by a seeded hash of their key columns."""

    def __init__(
        self, examples: DataFrame, key_cols: Sequence[str], n_shards: int, seed: int
    ):
        self.count = n_shards
        self._columns = examples.columns
        one_hot_indices = col("ones") if "ones" in examples.columns else array()
        extra_cols = {
            "ones": one_hot_indices.cast("array<int>"),
            "draw": xxhash64(lit(seed), *key_cols),
        }
        self._examples = examples.withColumns(extra_cols)
        self._shard = pmod("draw", lit(n_shards)).cast("int").alias("shard")

    @cached_property
    def rows_used(self) -> DataFrame:
        """The (``shard``, ``row``) pairs that map each shard to the weight rows it uses."""
        one_hot_index = explode(array_append("ones", -1)).alias("one")
        dense_rows_sql = f"sequence({tasks.FIRST_ROW}, n_numbers - 1)"
        return materialize(
            self._examples.select(
                self._shard, size("inputs").alias("n_numbers"), one_hot_index
            )
            .distinct()
            .selectExpr(
                "shard", f"explode(if(one < 0, {dense_rows_sql}, array(one))) AS row"
            )
        )

    def run(
        self,
        task_fn: Callable,
        weights: DataFrame | None,
        schema: str,
        columns: Sequence[str] = ("draw", "outcome", "split"),
    ) -> DataFrame:
        """Run ``task_fn`` once per shard on its examples and its materialized ``weights`` rows."""
        example = struct(*dict.fromkeys([*columns, "inputs", "ones"])).alias("example")
        input_df = self._examples.select(self._shard, lit(0).alias("epoch"), example)
        schema = schema.format(example=input_df.select("example").schema.toDDL())
        if weights is not None:
            shard_weights = self.rows_used.join(broadcast_if_small(weights), "row")
            input_df = input_df.unionByName(shard_weights, allowMissingColumns=True)
        partitioned_df = input_df.repartitionById(
            self.count, "shard"
        ).sortWithinPartitions("epoch")
        return partitioned_df.mapInArrow(partial(tasks.on_shard, task_fn), schema)

    def train(self, training_pass: tasks.Pass, weights: DataFrame | None) -> DataFrame:
        """Run one training pass and average the replicas with a blockwise tree aggregation."""
        replicas = self.run(training_pass.train, weights, tasks.WEIGHT_REPLICA_SCHEMA)
        n_parts = self.count
        block_id = floor(col("row") / _BLOCK_ROWS)
        merge_group = expr(f"part div {_FAN_IN}")
        while n_parts > 1:
            n_parts = math.ceil(n_parts / _FAN_IN)
            groups = replicas.groupBy(
                "epoch", block_id.alias("block"), merge_group.alias("merged")
            )
            replicas = groups.applyInArrow(
                tasks.average_copies, tasks.WEIGHT_REPLICA_SCHEMA
            )
        return materialize(
            replicas.select("epoch", "row", col("weights").cast("array<float>"))
        )

    def predict(self, weights: DataFrame) -> DataFrame:
        schema = "{example}, probabilities array<double>"
        prediction = expr(
            "int(array_position(probabilities, array_max(probabilities)) - 1)"
        )
        return (
            self.run(tasks.probabilities, weights, schema, self._columns)
            .select("example.*", "probabilities")
            .select(*self._columns, "probabilities", prediction.alias("prediction"))
        )


@dataclass(frozen=True)
class Network:
    """A trained network: a materialized table of ``weights`` per ``row`` after one ``epoch``."""

    weights: DataFrame

    def predict(self, examples: DataFrame, key_cols: Sequence[str]) -> DataFrame:
        """Add the class ``probabilities``, and the most probable outcome as ``prediction``.

        Categories unseen in training are ignored. ``key_cols`` are used only for partitioning.
        """
        n_shards = 1 + examples.count() // NetworkSettings.rows_per_shard
        return _Shards(examples, key_cols, n_shards, NetworkSettings.seed).predict(
            self.weights
        )


@dataclass(frozen=True)
class TrainingRun:
    """A completed training run, with the materialized weights from each pass."""

    history: list[DataFrame]
    last_epoch: int
    class_weights: np.ndarray
    shards: _Shards

    @property
    def network(self) -> Network:
        return Network(self.history[-1].filter(col("epoch") == self.last_epoch))

    def predictions(self) -> DataFrame:
        """Score all examples as `Network.predict` does, reusing the existing shards."""
        return self.shards.predict(self.network.weights)

    def loss_curve(self) -> DataFrame:
        """Return the training and held-out cross-entropy and accuracy for each retained epoch.

        The result is empty if there are no training examples.
        """
        loss_fn = partial(tasks.losses, self.class_weights)
        shard_metrics = self.shards.run(
            loss_fn, reduce(DataFrame.union, self.history), tasks.LOSS_SCHEMA
        )
        sum_exprs = [
            expr(f"sum(if(split = '{split}', {metric}, 0)) AS {metric}_{split}")
            for split in ("train", "test")
            for metric in ("n", "weight", "loss", "hits")
        ]
        epoch_metrics = shard_metrics.groupBy("epoch").agg(*sum_exprs)
        return epoch_metrics.select(
            "epoch",
            "n_train",
            "n_test",
            try_divide("loss_train", "weight_train").alias("train_loss"),
            try_divide("loss_test", "weight_test").alias("test_loss"),
            safe_divide("hits_train", "n_train").alias("train_accuracy"),
            safe_divide("hits_test", "n_test").alias("test_accuracy"),
        )


def train_network(
    examples: DataFrame,
    key_cols: Sequence[str],
    settings: NetworkSettings = NetworkSettings(),
    sizes: Mapping[int, int] | None = None,
) -> TrainingRun:
    """Train a network on the 'train' split, whose rows must be unique on ``key_cols``.

    ``sizes`` optionally supplies precomputed training row counts per outcome. With no training
    examples, the network predicts uniform probabilities.
    """
    sizes = sizes or class_sizes(examples.filter("split = 'train'"), "outcome")
    weights = balanced_weights(sizes) if settings.balance_classes else {}
    class_weights = np.array(
        [weights.get(code, 1) for code in range(tasks.N_OUTPUTS)], np.float32
    )

    n_shards = max(
        settings.min_shards, math.ceil(sum(sizes.values()) / settings.rows_per_shard)
    )
    shards = _Shards(examples, key_cols, n_shards, settings.seed)
    first_pass, *remaining_passes = settings.passes(class_weights)
    first_pass_weights, _ = run_concurrently(
        examples.sparkSession,
        partial(shards.train, first_pass, None),
        lambda: shards.rows_used,
    )
    history = [first_pass_weights]
    for training_pass in remaining_passes:
        latest_weights = history[-1].filter(
            col("epoch") == min(training_pass.rates) - 1
        )
        history.append(shards.train(training_pass, latest_weights))
    return TrainingRun(history, settings.epochs, class_weights, shards)
