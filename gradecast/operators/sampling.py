"""Train/test splitting and class balancing for labelled rows."""

import math
from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    create_map,
    isnotnull,
    lit,
    sqrt,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from gradecast.functions.outcomes import FAIL
from gradecast.operators.ordering import running_totals

SPLIT_SEED = 32

# Each of n uniform samples is within this multiple of sqrt(n) of its expected rank, except with
# probability below 1e-21 (the Dvoretzky-Kiefer-Wolfowitz inequality).
_RANK_MARGIN = 5


def class_quotas(sizes: Mapping[int, int], share: float) -> dict[int, int]:
    """Allocate ``ceil(share * n)`` rows to classes by largest remainder; lower labels win ties."""
    total = sum(sizes.values())
    n_samples = math.ceil(Fraction(str(share)) * total)
    quotas = {label: n_samples * size // total for label, size in sizes.items()}
    by_remainder = sorted(
        sizes, key=lambda label: (-(n_samples * sizes[label] % total), label)
    )
    for label in by_remainder[: n_samples - sum(quotas.values())]:
        quotas[label] += 1
    return quotas


def training_sizes(sizes: Mapping[int, int], test_share: float) -> dict[int, int]:
    """Return the class sizes of the training set produced by `stratified_split`."""
    quotas = class_quotas(sizes, test_share)
    return {
        label: size - quotas[label]
        for label, size in sizes.items()
        if size > quotas[label]
    }


def _lookup_by_class(label: str, values: Mapping[int, Column | int]) -> Column:
    pairs = [lit(part) for pair in values.items() for part in pair]
    return try_element_at(create_map(pairs), col(label))


def _find_class_cutoffs(
    sort_keys: DataFrame,
    label: str,
    sizes: Mapping[int, int],
    quotas: Mapping[int, int],
) -> dict[int, Row]:
    """Find the sort key whose rank equals the quota for each class.

    A uniform hash value closely predicts its rank, so keys well below the cutoff are only counted
    and just a band of about ``sqrt(n)`` candidates is sorted.
    """
    size = _lookup_by_class(label, sizes)
    quota = _lookup_by_class(label, quotas)
    rank_deviation = ((col("ticket.draw") / 2.0**64 + 0.5) * size - quota) / sqrt(size)
    cutoff_rows = (
        sort_keys.filter(rank_deviation <= _RANK_MARGIN)
        .groupBy(
            label, when(rank_deviation >= -_RANK_MARGIN, col("ticket")).alias("ticket")
        )
        .count()
        .withColumn(
            "rank", F.sum("count").over(Window.partitionBy(label).orderBy("ticket"))
        )
        .filter((col("rank") == quota) & isnotnull("ticket"))
        .collect()
    )
    if len(cutoff_rows) != len(quotas):
        raise ValueError(
            "The quotas cannot be met exactly, because the keys are not unique."
        )
    return {row[label]: row.ticket for row in cutoff_rows}


def stratified_split(
    df: DataFrame,
    label: str,
    keys: Sequence[str],
    test_share: float = 0.1,
    seed: int = SPLIT_SEED,
    sizes: Mapping[int, int] | None = None,
) -> DataFrame:
    """Return the rows with an integer ``label``, marked 'train' or 'test' in a ``split`` column.

    Each row gets a seeded hash of its unique ``keys``, and the lowest hashes in each class fill its
    exact test quota. The split is therefore independent of row order and cluster size.

    The table is neither sorted nor shuffled. Two column-pruned scans find each class's cutoff hash,
    and rows are assigned by comparing against it. Materialize an input that is costly to compute.
    Pass the `class_sizes` of the labelled rows as ``sizes`` to skip the first scan.
    """
    if not 0 <= test_share <= 1:
        raise ValueError(f"The test share must be between 0 and 1, not {test_share}.")
    labelled = df.filter(col(label).isNotNull())
    sizes = sizes or class_sizes(labelled, label)
    quotas = {
        value: quota
        for value, quota in class_quotas(sizes, test_share).items()
        if quota
    }
    if not quotas:
        return labelled.withColumn("split", lit("train"))

    sort_key = struct(xxhash64(lit(seed), *keys).alias("draw"), *keys)
    sort_keys = labelled.select(label, sort_key.alias("ticket"))
    cutoffs = {
        value: struct(*map(lit, cutoff)).cast(sort_keys.schema["ticket"].dataType)
        for value, cutoff in _find_class_cutoffs(
            sort_keys, label, sizes, quotas
        ).items()
    }
    is_test = sort_key <= _lookup_by_class(label, cutoffs)
    return labelled.withColumn("split", when(is_test, "test").otherwise("train"))


def stratified_folds(
    df: DataFrame, label: str, keys: Sequence[str], n_folds: int, seed: int = SPLIT_SEED
) -> DataFrame:
    """Assign labelled rows to folds round-robin within each class, ordered by a seeded hash."""
    if n_folds < 2:
        raise ValueError(f"Cross-validation needs at least two folds, not {n_folds}.")
    hash_order = [xxhash64(lit(seed), *keys), *keys]
    numbered = running_totals(df, [label], hash_order, {"rows": lit(1)})
    return numbered.select(*df.columns, (col("rows_before") % n_folds).alias("fold"))


def repartition_by_hash(
    df: DataFrame, keys: Sequence[str], n_partitions: int, seed: int
) -> DataFrame:
    """Repartition rows evenly by ``draw``, a seeded hash that replaces their unique keys.

    Partition assignment and order within partitions are deterministic, so an estimator that samples
    or batches by position produces the same model on any cluster.
    """
    hashed = df.withColumn("draw", xxhash64(lit(seed), *keys)).drop(*keys)
    return hashed.repartition(n_partitions, "draw").sortWithinPartitions("draw")


def split_latest_cohort(
    df: DataFrame, cohort_col: str = "code_presentation"
) -> tuple[DataFrame, DataFrame]:
    """Split rows into all earlier cohorts and the latest cohort, by sort order."""
    latest = lit(df.agg(F.max(cohort_col)).first()[0])
    return df.filter(col(cohort_col) < latest), df.filter(col(cohort_col) == latest)


def class_sizes(df: DataFrame, label: str) -> dict[int, int]:
    """Count the rows for each label."""
    return dict(df.groupBy(label).count().collect())


def balanced_weights(
    sizes: Mapping[int, int], fail_importance: float = 1
) -> dict[int, Fraction]:
    """Compute balanced class weights, multiplying the Fail weight by ``fail_importance``.

    Weights are fractions so that classes with equal total weight tie exactly.
    """
    total = sum(sizes.values())
    importance = Fraction(str(fail_importance))
    return {
        label: Fraction(total, len(sizes) * size) * (importance if label == FAIL else 1)
        for label, size in sizes.items()
    }
