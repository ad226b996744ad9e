"""Helpers for materializing intermediate tables and joining on skewed keys."""

import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import wraps

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    least,
    lit,
    sequence,
    spark_partition_id,
)

from gradecast.runtime import is_broadcastable, materialize
from gradecast.session import settings
from gradecast.sources import folders

ROWS_PER_SALT = 50_000
MAX_SALTS = 4096
MAX_SALTED_KEYS = 10_000

_RUNTIME_SPARK_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Keep batches small: both the JVM and Python hold several copies of each batch of texts.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}


@contextmanager
def working(spark: SparkSession) -> Iterator[None]:
    """Use small Arrow batches, and clean up the block's scratch tables and shuffles on exit."""
    with folders.scratch_scope(spark), settings(spark, _RUNTIME_SPARK_CONF):
        yield


def stored(compute: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a DataFrame transform to run eagerly and read its result back from shared storage.

    Its intermediate tables and shuffle files are cleaned up as soon as it finishes.
    """

    @wraps(compute)
    def wrapper(df: DataFrame, *args, **kwargs) -> DataFrame:
        spark = df.sparkSession
        path = folders.new_scratch_folder(spark)
        with working(spark):
            result = compute(df, *args, **kwargs)
            result.write.mode("append").parquet(path)
        return spark.read.schema(result.schema).parquet(path)

    return wrapper


def materialize_bucketed(rows: DataFrame, key: str, scratch_folder: str) -> DataFrame:
    """Materialize rows bucketed by ``key``, so joins on that key shuffle only the other side."""
    spark = rows.sparkSession
    table_name = f"gradecast_by_{key}_{uuid.uuid4().hex}"
    n_buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    writer = rows.repartition(n_buckets, key).write.bucketBy(n_buckets, key)
    writer.saveAsTable(table_name, "parquet", path=f"{scratch_folder}/rows")
    try:
        return spark.table(table_name)
    finally:
        # The catalog entry only gives the reader bucketing metadata. Dropping it keeps the files.
        spark.sql(f"DROP TABLE {table_name}")


def count_by_key(
    rows: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return one row per key, with its count as ``n_rows`` and the given aggregates."""
    return rows.groupBy(*keys).agg(count("*").alias("n_rows"), *aggregates)


def skew_aware_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Join a materialized lookup table to rows whose join keys may be heavily skewed.

    A small lookup table is broadcast. Otherwise the rows of each hot key are salted, and the lookup
    row is replicated for each salt. Keys outside the `MAX_SALTED_KEYS` most frequent hold too small
    a share of the rows to cause skew.

    Key counts are read from ``n_rows`` in ``sizes`` or ``lookup``, or else computed from ``rows``.
    """
    keys = list(keys)
    if sizes is None:
        sizes = lookup if "n_rows" in lookup.columns else count_by_key(rows, keys)
    can_broadcast = is_broadcastable(lookup)
    lookup = lookup.drop("n_rows")
    if can_broadcast:
        return rows.join(broadcast(lookup), keys, how)

    n_salts = least(ceil(col("n_rows") / ROWS_PER_SALT), lit(MAX_SALTS)).cast("int")
    hot_keys = broadcast(
        sizes.filter(col("n_rows") > ROWS_PER_SALT)
        .orderBy(desc("n_rows"), *keys)
        .limit(MAX_SALTED_KEYS)
        .select(*keys, n_salts.alias("n_salts"))
    )

    def add_salt(df: DataFrame, salt_fn: Callable[[Column], Column]) -> DataFrame:
        salt_count = coalesce("n_salts", lit(1))
        return (
            df.join(hot_keys, keys, "left")
            .withColumn("salt", salt_fn(salt_count))
            .drop("n_salts")
        )

    rows = add_salt(rows, lambda salt_count: spark_partition_id() % salt_count)
    lookup = add_salt(
        lookup, lambda salt_count: explode(sequence(lit(0), salt_count - 1))
    )
    return rows.join(lookup, [*keys, "salt"], how).drop("salt")


def filter_duplicate_keys(
    rows: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return the rows whose key occurs more than once, with that key's aggregates added.

    Unlike a window function, this does not shuffle all rows of a hot key to one partition, but it
    scans the input twice.
    """
    duplicate_keys = materialize(
        count_by_key(rows, keys, *aggregates).filter("n_rows > 1")
    )
    return skew_aware_join(rows, duplicate_keys, keys)
