"""Classify text quality by which of two zstandard dictionaries compresses the text better.

One dictionary is trained on texts labelled good and one on texts labelled bad. Each text is
compressed with both, in short blocks so that the dictionaries affect its end as much as its start.
The *margin* is the number of bytes the good dictionary saves per byte of text. Platt scaling
(Platt, 1999) converts it to the probability that the text is good.

A dictionary overfits its training texts. To prevent leakage, texts are assigned to folds by hash,
and each fold has its own pair of dictionaries trained on the other folds. Every text is therefore
scored out of fold, and the calibration fitted on the labelled texts generalizes to all others.
"""

from collections.abc import Iterator
from dataclasses import astuple, dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    exp,
    explode,
    length,
    lit,
    pmod,
    xxhash64,
)

from gradecast.llm.common.tables import working
from gradecast.runtime import local_table, materialize

BAD, GOOD = 0, 1

# Per-label limits on the texts sampled for fitting and the blocks used to train dictionaries.
MAX_EXAMPLES = 20_000
MAX_BLOCKS = 32_768

FOLDS = 5
BLOCK_BYTES = 256
DICTIONARY_BYTES = 256 * 1024

_COMPRESSION_LEVEL = 3
# Short texts give noisy margins, so smooth each margin with this many bytes at the mean margin.
_PRIOR_BYTES = 32
_MODEL_SCHEMA = "dictionaries array<array<binary>>, typical_margin double, intercept double, slope double"


def _assign_fold(text: Column) -> Column:
    return pmod(xxhash64(text), lit(FOLDS)).cast("int")


def _encode_utf8(text: Column) -> Column:
    return coalesce(text, lit("")).cast("binary")


def split_blocks(text: bytes) -> list[bytes]:
    """Split a text into the fewest near-equal blocks of at most `BLOCK_BYTES`."""
    n_blocks = -(-len(text) // BLOCK_BYTES)
    return [
        text[i * len(text) // n_blocks : (i + 1) * len(text) // n_blocks]
        for i in range(n_blocks)
    ]


def _examples(docs: DataFrame, labels: DataFrame, max_examples: int) -> DataFrame:
    """Sample ``text`` and ``label`` per class, with a ``weight`` restoring class proportions."""
    consistent_labels = (
        labels.filter(col("label").isin(BAD, GOOD))
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"), F.max("label").alias("highest"))
        .filter("label = highest")
    )
    valid_labels = materialize(
        consistent_labels.join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
    )
    label_counts = dict(valid_labels.groupBy("label").count().collect())

    def sample_class(label: int) -> DataFrame:
        weight = lit(max(label_counts.get(label, 0) / max_examples, 1.0)).alias(
            "weight"
        )
        class_rows = valid_labels.filter(col("label") == label).select(
            "doc_id", "label", weight
        )
        return class_rows.orderBy(xxhash64("doc_id"), "doc_id").limit(max_examples)

    texts = docs.select("doc_id", _encode_utf8(col("text")).alias("text"))
    sampled = texts.join(
        broadcast(sample_class(BAD).union(sample_class(GOOD))), "doc_id"
    )
    return materialize(
        sampled.groupBy("doc_id", "label", "weight").agg(F.min("text").alias("text"))
    )


def _explode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        blocks = pa.array(
            map(split_blocks, batch["text"].to_pylist()), pa.list_(pa.binary())
        )
        parent_rows = batch.drop_columns("text").take(blocks.value_parent_indices())
        yield parent_rows.append_column("block", blocks.flatten())


def _build_dictionary(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
    blocks = rows.sort_by("draw")["block"].to_pylist()
    try:
        dictionary = zstandard.train_dictionary(
            DICTIONARY_BYTES, blocks, k=200, d=8, level=_COMPRESSION_LEVEL
        )
        content = dictionary.as_bytes()
    except zstandard.ZstdError:
        # Training fails with too few blocks, so fall back to using them as a raw dictionary.
        content = b"".join(blocks)[:DICTIONARY_BYTES]
    return pa.table({"fold": [key[0]], "label": [key[1]], "content": [content]})


def _build_fold_dictionaries(examples: DataFrame, max_blocks: int) -> list[list[bytes]]:
    """Train a dictionary per fold and label on the other folds' blocks; empty if there are none."""
    texts = examples.select(
        "label", _assign_fold(col("text")).alias("own_fold"), "text"
    )
    blocks = materialize(
        texts.mapInArrow(_explode_blocks, "label int, own_fold int, block binary")
        .distinct()
        .withColumn("draw", xxhash64("block", "own_fold"))
    )
    bad_blocks, good_blocks = (
        blocks.filter(col("label") == label).orderBy("draw").limit(max_blocks)
        for label in (BAD, GOOD)
    )
    dictionaries_df = (
        bad_blocks.union(good_blocks)
        .withColumn(
            "fold", explode(array_remove(lit(list(range(FOLDS))), col("own_fold")))
        )
        .groupBy("fold", "label")
        .applyInArrow(_build_dictionary, "fold int, label int, content binary")
    )
    dictionaries = {
        (fold, label): bytes(content)
        for fold, label, content in dictionaries_df.collect()
    }
    return [
        [dictionaries.get((fold, label), b"") for label in (BAD, GOOD)]
        for fold in range(FOLDS)
    ]


def _bytes_saved(dictionaries: list[list[bytes]], text: Column) -> Column:
    """Return the bytes saved on a binary text by its fold's good dictionary versus the bad one."""

    @arrow_udf("long")
    def compute_bytes_saved(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        create_compressor = partial(
            zstandard.ZstdCompressor, _COMPRESSION_LEVEL, write_dict_id=False
        )
        compressors = [
            [
                create_compressor(zstandard.ZstdCompressionDict(content))
                for content in pair
            ]
            for pair in dictionaries
        ]

        def compute_size_diff(text: bytes, fold: int) -> int:
            blocks = split_blocks(text)
            bad_size, good_size = (
                sum(map(len, map(compressor.compress, blocks)))
                for compressor in compressors[fold]
            )
            return bad_size - good_size

        for texts, folds in batches:
            yield pa.array(
                map(compute_size_diff, texts.to_pylist(), folds.to_pylist()), pa.int64()
            )

    return compute_bytes_saved(text, _assign_fold(text))


def fit_logistic_curve(
    margins: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> tuple[float, float]:
    """Fit the maximum-likelihood intercept and slope with Newton's method.

    As in Platt scaling, labels are smoothed with one pseudo-example of the opposite class, so the
    coefficients stay finite even if the margins separate the classes perfectly.
    """
    n_good = np.sum(labels == GOOD)
    n_bad = np.sum(labels == BAD)
    targets = np.where(labels == GOOD, (n_good + 1) / (n_good + 2), 1 / (n_bad + 2))
    features = np.column_stack([np.ones_like(margins), margins])

    def loss(coefs: np.ndarray) -> float:
        return weights @ (
            np.logaddexp(0, features @ coefs) - targets * (features @ coefs)
        )

    coefs = np.zeros(2)
    for _ in range(50):
        probs = np.exp(-np.logaddexp(0, -features @ coefs))
        hessian = features.T * (weights * probs * (1 - probs)) @ features
        step = np.linalg.lstsq(
            hessian, features.T @ (weights * (targets - probs)), rcond=None
        )[0]
        coefs = min((coefs + step / 2**halvings for halvings in range(12)), key=loss)
    return float(coefs[0]), float(coefs[1])


def _smoothed_margin(bytes_saved, n_bytes, typical_margin: float):
    return (bytes_saved + _PRIOR_BYTES * typical_margin) / (n_bytes + _PRIOR_BYTES)


@dataclass(frozen=True)
class CompressionClassifier:
    """Quality classifier with a (bad, good) dictionary pair per fold and a logistic calibration."""

    dictionaries: list[list[bytes]]
    typical_margin: float
    intercept: float
    slope: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        label_col: str = "quality",
        max_examples: int = MAX_EXAMPLES,
        max_blocks: int = MAX_BLOCKS,
    ) -> "CompressionClassifier":
        """Train on the documents whose ``doc_id`` has a label of 0 (bad) or 1 (good).

        For each label, up to ``max_examples`` documents are sampled by hash, and the dictionaries
        are trained on up to ``max_blocks`` of their blocks. Only the sampled texts are shuffled,
        and the model does not depend on how the inputs are partitioned.

        Null ids, other label values and ids with conflicting labels are ignored. Duplicate ids
        count once, using the lexicographically smallest text. With no training examples, every
        text scores 0.5.
        """
        doc_labels = labels.select("doc_id", col(label_col).cast("int").alias("label"))
        with working(docs.sparkSession):
            examples = _examples(docs, doc_labels, max_examples)
            dictionaries = _build_fold_dictionaries(examples, max_blocks)
            text = col("text")
            calibration_columns = [
                _bytes_saved(dictionaries, text),
                length(text),
                "label",
                "weight",
            ]
            table = examples.select(calibration_columns).toArrow()
        rows = np.column_stack([column.to_numpy() for column in table.columns]).astype(
            float
        )
        bytes_saved, n_bytes, true_labels, weights = rows[np.lexsort(rows.T)].T
        typical_margin = float(weights @ bytes_saved / max(weights @ n_bytes, 1))
        coefs = fit_logistic_curve(
            _smoothed_margin(bytes_saved, n_bytes, typical_margin), true_labels, weights
        )
        return cls(dictionaries, typical_margin, *coefs)

    @classmethod
    def from_table(cls, table: DataFrame) -> "CompressionClassifier":
        """Load a model from the single-row DataFrame produced by `to_table`."""
        return cls(**table.toArrow().to_pylist()[0])

    def to_table(self, spark: SparkSession) -> DataFrame:
        return local_table(spark, [astuple(self)], _MODEL_SCHEMA)

    def margin(self, text: Column) -> Column:
        """Return the good dictionary's smoothed savings over the bad one, per byte of full text."""
        bytes_saved = _bytes_saved(self.dictionaries, _encode_utf8(text))
        return _smoothed_margin(
            bytes_saved, length(_encode_utf8(text)), self.typical_margin
        )

    def score(self, text: Column) -> Column:
        """Return the probability that a text is good. Uses only the text and needs no shuffle.

        Null or empty texts are scored at the mean margin of the labelled texts. Runtime is linear
        in text size, and memory use is a few copies of the text.
        """
        return 1 / (1 + exp(-self.intercept - self.slope * self.margin(text)))
