"""Spark session creation and configuration tuned for the jobs."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

from gradecast.sources import folders

# Rows are about ten times larger in a shuffle than in Parquet.
_SOURCE_BYTES_PER_PARTITION = 32 * 1024 * 1024
_MAX_PARTITIONS = 100_000

_STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A study or a stream reuses more generated classes than the default cache holds.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording a Python call site for every column triples the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # A single course or web page can dominate a table, so always split skewed join partitions.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Longer methods are not JIT-compiled and run slower than without whole-stage codegen.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}


def build_session(overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Start a session. ``overrides`` and the cluster config take precedence over the defaults."""
    builder = SparkSession.builder.appName("gradecast")
    spark = builder.config(map={**_STARTUP_SETTINGS, **(overrides or {})}).getOrCreate()
    spark_conf = spark.sparkContext.getConf()
    for name, value in _DEFAULT_SETTINGS.items():
        if not spark_conf.contains(name):
            spark.conf.set(name, value)
    return spark


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def tune_shuffle_partitions(spark: SparkSession, source_dir: str) -> None:
    """Set the shuffle partition count from the source size, unless explicitly configured."""
    sc = spark.sparkContext
    if not sc.getConf().contains("spark.sql.shuffle.partitions"):
        target_partitions = (
            folders.size_in_bytes(spark, source_dir) // _SOURCE_BYTES_PER_PARTITION
        )
        n_partitions = max(
            sc.defaultParallelism, min(target_partitions, _MAX_PARTITIONS)
        )
        spark.conf.set("spark.sql.shuffle.partitions", n_partitions)
