"""Executor-side NumPy routines that process a single shard for `gradecast.models.network`.

A network is a weight matrix with one column per hidden unit. Row i holds the weights of input i.
Negative row IDs hold, in order, the weights of each output, a row that starts with the output
biases, and the hidden biases. A task loads only the rows that its examples use. It stores the
examples once, in compact arrays, and builds wider representations for only one block at a time.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import partial
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

N_OUTPUTS = 4
FIRST_ROW = -N_OUTPUTS - 2

WEIGHT_REPLICA_SCHEMA = "epoch int, row int, part int, n bigint, weights array<double>"
LOSS_SCHEMA = (
    "epoch int, split string, n bigint, weight double, loss double, hits bigint"
)

_OUTPUT_BIASES = N_OUTPUTS
_HIDDEN_BIASES = N_OUTPUTS + 1
_ONE_HOT = np.eye(N_OUTPUTS, dtype=np.float32)

# A shard's most frequent one-hot features are updated on every step, the rest only when they occur.
_COMMON_INDICATORS = 64
_SCORED_AT_ONCE, _BATCHES_AT_ONCE = 256, 32

Batches = Iterable[pa.RecordBatch]
Examples = Iterable[pa.StructArray]


def as_matrix(list_array: pa.Array) -> np.ndarray:
    values = list_array.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(list_array), len(values) // max(len(list_array), 1))


def _as_list_array(matrix: np.ndarray) -> pa.Array:
    list_array = pa.FixedSizeListArray.from_arrays(
        matrix.astype(np.float64).ravel(), matrix.shape[1]
    )
    return list_array.cast(pa.list_(pa.float64()))


def _fields_to_numpy(examples: Examples, **dtypes: type) -> list[np.ndarray]:
    """Convert the named fields to arrays of the given dtypes. Return [] for empty input."""

    def to_numpy(values: pa.Array, dtype: type) -> np.ndarray:
        is_list = pa.types.is_nested(values.type)
        return (as_matrix(values) if is_list else np.asarray(values)).astype(dtype)

    chunk_arrays = [
        [to_numpy(chunk.field(name), dtype) for name, dtype in dtypes.items()]
        for chunk in examples
        if len(chunk)
    ]
    return [np.concatenate(field) for field in zip(*chunk_arrays)]


def _batch_slices(length: int, size: int) -> Iterator[slice]:
    return (slice(start, start + size) for start in range(0, length, size))


def _log_softmax(
    matrix: np.ndarray, hidden: np.ndarray, matmul: Callable
) -> np.ndarray:
    # Transpose, because NumPy is much faster on a few long rows than on many short ones.
    logits = matmul(hidden, matrix[:N_OUTPUTS].T).T.copy()
    logits += matrix[_OUTPUT_BIASES, :N_OUTPUTS, None]
    logits -= np.maximum.reduce(logits)
    logits -= np.log(np.add.reduce(np.exp(logits)))
    return logits.T.copy()


@dataclass(frozen=True)
class Inputs:
    """The input features of a set of examples, and the weight rows they use.

    ``rows`` holds the weight row IDs, least frequent last. ``numbers`` holds the numeric features
    after a leading bias column of 1s. ``ones`` holds one-hot indices into ``rows``, or -1 for none.
    """

    rows: np.ndarray
    numbers: np.ndarray
    ones: np.ndarray

    @classmethod
    def of(cls, numeric_features: np.ndarray, one_hot_indices: np.ndarray) -> "Inputs":
        dense_rows = np.arange(FIRST_ROW, numeric_features.shape[1])
        sparse_rows, counts = np.unique(
            one_hot_indices[one_hot_indices >= 0], return_counts=True
        )
        order = np.argsort(-counts, kind="stable")
        local_indices = np.append(len(dense_rows) + np.argsort(order), -1).astype(
            np.int32
        )
        return cls(
            np.concatenate([dense_rows, sparse_rows[order]]).astype(np.int32),
            np.column_stack(
                [
                    np.ones(len(numeric_features), numeric_features.dtype),
                    numeric_features,
                ]
            ),
            local_indices[
                np.where(
                    one_hot_indices >= 0,
                    np.searchsorted(sparse_rows, one_hot_indices),
                    -1,
                )
            ],
        )

    def matrix(self, weights: pa.RecordBatch | None) -> np.ndarray:
        """Return the weight matrix for ``rows``, filling untrained rows with zeros."""
        if weights is None:
            return np.zeros((len(self.rows), N_OUTPUTS))
        indices = pc.index_in(self.rows, weights["row"]).fill_null(-1).to_numpy()
        return np.pad(as_matrix(weights["weights"]), [(0, 1), (0, 0)])[indices]

    def log_probabilities(
        self, matrix: np.ndarray, matmul: Callable = np.matmul
    ) -> np.ndarray:
        padded = np.pad(matrix.astype(np.float64), [(0, 1), (0, 0)])
        dense_weights = padded[_HIDDEN_BIASES:][: self.numbers.shape[1]]
        log_probs = []
        for block in _batch_slices(len(self.numbers), _SCORED_AT_ONCE):
            hidden = matmul(self.numbers[block], dense_weights)
            for indices in self.ones[block].T:
                hidden += padded[indices]
            log_probs.append(_log_softmax(padded, np.maximum(hidden, 0), matmul))
        return np.concatenate(log_probs)


def _group_by_epoch(batches: Batches) -> Iterator[Iterator[pa.RecordBatch]]:
    """Yield a shard's batches grouped by epoch: examples (epoch 0), then each epoch's weights."""
    epoch_batches = (
        (epoch, batch.filter(pc.equal(batch["epoch"], epoch)))
        for batch in batches
        for epoch in batch["epoch"].unique()
    )
    for _, group in groupby(epoch_batches, itemgetter(0)):
        yield map(itemgetter(1), group)


def on_shard(
    work: Callable[..., Batches], batches: Batches
) -> Iterator[pa.RecordBatch]:
    """Call ``work`` with a shard's ID, its examples and the weights for each epoch.

    Examples are streamed in chunks and must be consumed before the weights.
    """
    epoch_groups = _group_by_epoch(batches)
    if example_batches := next(epoch_groups, None):
        first_batch = next(example_batches)
        examples = (batch["example"] for batch in chain([first_batch], example_batches))
        weights = (pa.concat_batches(list(group)) for group in epoch_groups)
        yield from work(first_batch["shard"][0].as_py(), examples, weights)


def loss_gradient(
    matrix: np.ndarray, inputs: np.ndarray, outcomes: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Compute the gradient of the mean weighted cross-entropy.

    ``inputs`` must have a leading bias column of 1s.
    """
    hidden = inputs @ matrix[_HIDDEN_BIASES:]
    relu_mask = (hidden > 0).astype(hidden.dtype)
    hidden *= relu_mask
    error = np.exp(_log_softmax(matrix, hidden, np.dot))
    error -= _ONE_HOT.take(outcomes, axis=0)
    error *= (weights / len(outcomes))[:, None]
    gradient = np.empty(matrix.shape, matrix.dtype)
    np.dot(error.T, hidden, out=gradient[:N_OUTPUTS])
    gradient[_OUTPUT_BIASES] = 0
    np.add.reduce(error, out=gradient[_OUTPUT_BIASES, :N_OUTPUTS])
    hidden_error = np.dot(error, matrix[:N_OUTPUTS], out=hidden)
    hidden_error *= relu_mask
    np.matmul(inputs.T, hidden_error, out=gradient[_HIDDEN_BIASES:])
    return gradient


class _Adam:
    """Sparse Adam (Kingma and Ba, 2015), with a step cost independent of one-hot cardinality."""

    def __init__(self, inputs: Inputs, matrix: np.ndarray):
        self._state = np.stack([matrix, *np.zeros((2, *matrix.shape))]).astype(
            np.float32
        )
        self._steps = 0
        n_numeric = inputs.numbers.shape[1]
        n_common = min(
            _HIDDEN_BIASES + n_numeric + _COMMON_INDICATORS, len(inputs.rows)
        )
        self._common = np.arange(n_common)
        self._inputs = inputs

    @property
    def matrix(self) -> np.ndarray:
        return self._state[0]

    def _spelled_out(
        self, numeric_features: np.ndarray, ones: np.ndarray
    ) -> np.ndarray:
        """Build a dense input matrix of the numeric and most frequent one-hot features."""
        n_common = len(self._common)
        # Rare and missing one-hot indices map to an extra last column, which is then dropped.
        dense_inputs = np.zeros((len(numeric_features), n_common + 1), np.float32)
        dense_inputs[
            np.arange(len(numeric_features))[:, None], np.minimum(ones, n_common)
        ] = 1
        dense_inputs = dense_inputs[:, _HIDDEN_BIASES:-1].copy()
        dense_inputs[:, : numeric_features.shape[1]] = numeric_features
        return dense_inputs

    def _narrowed(
        self, dense_inputs: np.ndarray, ones: np.ndarray
    ) -> tuple[slice | np.ndarray, np.ndarray]:
        """Return the weight rows that a mini-batch updates, and its inputs to those rows."""
        if len(self._common) == len(self.matrix):
            return slice(None), dense_inputs
        rare_rows = np.unique(ones[ones >= len(self._common)])
        inputs = np.hstack([dense_inputs, (ones[:, :, None] == rare_rows).any(axis=1)])
        return np.concatenate([self._common, rare_rows]), inputs

    def learn(
        self,
        block: np.ndarray,
        outcomes: np.ndarray,
        weights: np.ndarray,
        size: int,
        learning_rate: float,
    ) -> None:
        """Run one optimizer step per mini-batch of ``size`` examples, indexed by ``block``."""
        one_hot_indices = self._inputs.ones[block]
        dense_inputs = self._spelled_out(self._inputs.numbers[block], one_hot_indices)
        for batch in _batch_slices(len(block), size):
            rows, inputs = self._narrowed(dense_inputs[batch], one_hot_indices[batch])
            self._step(rows, inputs, outcomes[batch], weights[batch], learning_rate)

    def _step(
        self,
        rows: slice | np.ndarray,
        inputs: np.ndarray,
        outcomes: np.ndarray,
        weights: np.ndarray,
        learning_rate: float,
    ) -> None:
        state = self._state[:, rows]
        matrix = state[0]
        first_moment = state[1]
        second_moment = state[2]
        gradient = loss_gradient(matrix, inputs, outcomes, weights)
        self._steps += 1
        step_size = (
            learning_rate * (1 - 0.999**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        )
        # In-place operations keep all of the step's arrays in the CPU cache.
        update = gradient - first_moment
        update *= 0.1
        first_moment += update
        scratch = np.square(gradient, out=gradient)
        scratch -= second_moment
        scratch *= 0.001
        second_moment += scratch
        np.sqrt(second_moment, out=scratch)
        scratch += 1e-8
        np.multiply(first_moment, step_size, out=update)
        update /= scratch
        matrix -= update
        self._state[:, rows] = state


@dataclass(frozen=True)
class Pass:
    """One round of local SGD: the epochs and learning rates each shard runs on its own replica."""

    rates: Mapping[int, float]
    keep_every_epoch: bool
    class_weights: np.ndarray
    hidden_units: int
    batch_size: int
    seed: int

    def _starting_matrix(self, rows: np.ndarray) -> np.ndarray:
        """Return zero biases and He-scaled weights (He et al., 2015), identical across shards."""
        std = (2 / self.hidden_units) ** 0.5
        pool = np.random.default_rng(self.seed).normal(
            0, std, (1024, self.hidden_units)
        )
        matrix = pool[rows % len(pool)]
        matrix[[_OUTPUT_BIASES, _HIDDEN_BIASES]] = 0
        return matrix

    def train(
        self, shard: int, examples: Examples, previous_weights: Batches
    ) -> Batches:
        """Train on the shard's 'train' split and yield its weight rows for each retained epoch."""
        train_examples = (
            chunk.filter(pc.equal(chunk.field("split"), "train")) for chunk in examples
        )
        fields = _fields_to_numpy(
            train_examples,
            draw=np.int64,
            outcome=np.int32,
            inputs=np.float32,
            ones=np.int32,
        )
        previous_weights = list(previous_weights)
        if not fields:
            return
        hashes, outcomes, numeric_features, one_hot_indices = fields
        inputs = Inputs.of(numeric_features, one_hot_indices)
        hash_order = np.argsort(hashes, kind="stable")
        initial_matrix = (
            inputs.matrix(*previous_weights)
            if previous_weights
            else self._starting_matrix(inputs.rows)
        )
        adam = _Adam(inputs, initial_matrix)
        sample_weights = self.class_weights[outcomes]
        for epoch, learning_rate in self.rates.items():
            order = np.random.default_rng([self.seed, shard, epoch]).permutation(
                hash_order
            )
            for block_slice in _batch_slices(
                len(order), self.batch_size * _BATCHES_AT_ONCE
            ):
                block = order[block_slice]
                adam.learn(
                    block,
                    outcomes[block],
                    sample_weights[block],
                    self.batch_size,
                    learning_rate,
                )
            if self.keep_every_epoch or epoch == max(self.rates):
                yield _build_replica_batch(
                    epoch, inputs.rows, shard, len(order), adam.matrix
                )


def _build_replica_batch(
    epoch: int, rows: np.ndarray, part: int, n, matrix: np.ndarray
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "epoch": np.full(len(rows), epoch, np.int32),
            "row": rows,
            "part": np.full(len(rows), part, np.int32),
            "n": np.full(len(rows), n, np.int64),
            "weights": _as_list_array(matrix),
        }
    )


def average_copies(key: tuple[pa.Scalar, ...], copies: pa.Table) -> pa.Table:
    """Average the replicas of each row in a block, weighted by training examples per shard."""
    epoch, _, part = (value.as_py() for value in key)
    order = np.lexsort([copies["part"], copies["row"]])
    copies = pa.concat_batches(copies.take(order).to_batches())
    rows, offsets = np.unique(copies["row"], return_index=True)
    counts = copies["n"].to_numpy()
    weighted_sums = np.add.reduceat(
        as_matrix(copies["weights"]) * counts[:, None], offsets
    )
    totals = np.add.reduceat(counts, offsets)
    return pa.table(
        _build_replica_batch(epoch, rows, part, totals, weighted_sums / totals[:, None])
    )


def probabilities(_: int, examples: Examples, networks: Batches) -> Batches:
    """Yield the class probabilities for each example.

    Uses einsum because BLAS rounding can depend on an example's position in the batch.
    """
    chunks, [weights] = list(examples), list(networks) or [None]
    for chunk in chunks:
        inputs = Inputs.of(*_fields_to_numpy([chunk], inputs=np.float64, ones=np.int32))
        log_probs = inputs.log_probabilities(
            inputs.matrix(weights), partial(np.einsum, "ij,jk->ik")
        )
        yield pa.record_batch(
            {"example": chunk, "probabilities": _as_list_array(np.exp(log_probs))}
        )


def losses(
    class_weights: np.ndarray, _: int, examples: Examples, networks: Batches
) -> Batches:
    """Yield example count, total weight, weighted loss and correct count per epoch and split."""
    splits, outcomes, *inputs = _fields_to_numpy(
        examples, split=np.str_, outcome=np.int32, inputs=np.float64, ones=np.int32
    )
    inputs = Inputs.of(*inputs)
    splits, split_indices = np.unique(splits, return_inverse=True)
    sum_by_split = partial(np.bincount, split_indices)
    sample_weights = class_weights[outcomes]
    for network in networks:
        log_probs = inputs.log_probabilities(inputs.matrix(network))
        yield pa.record_batch(
            {
                "epoch": pa.repeat(network["epoch"][0], len(splits)),
                "split": splits,
                "n": sum_by_split(),
                "weight": sum_by_split(sample_weights),
                "loss": sum_by_split(
                    -sample_weights * log_probs[np.arange(len(log_probs)), outcomes]
                ),
                "hits": sum_by_split(log_probs.argmax(axis=1) == outcomes).astype(
                    np.int64
                ),
            }
        )
