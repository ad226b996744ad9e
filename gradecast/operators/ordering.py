"""Order-dependent operators that avoid sorting a whole group in a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    zeroifnull,
)

from gradecast.runtime import materialize


def preview(df: DataFrame, order_by: Sequence[str], n: int = 5) -> DataFrame:
    """Return the first ``n`` rows, nulls last, numbered by ``place``, using a per-task top-N."""
    sort_cols = [asc_nulls_last(column) for column in order_by]
    row_number = F.row_number().over(Window.orderBy(sort_cols))
    return df.orderBy(sort_cols).limit(n).select(row_number.alias("place"), "*")


def range_partition_rows(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Range-partition, sort and materialize rows with partition ID ``slice`` and offset ``place``.

    Partitions are ascending and similar in size. A row's global index is its offset plus the sizes
    of the preceding partitions. Rows with equal sort keys share a partition.
    """
    ordered = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    # The lower 33 bits of this ID hold the row offset within the partition.
    row_offset = monotonically_increasing_id() % 2**33
    return materialize(
        ordered.withColumns({"slice": spark_partition_id(), "place": row_offset})
    )


def row_at(df: DataFrame, order_by: Sequence[str], index: int) -> DataFrame:
    """Return the row at a 0-based index, nulls first, or no rows if the index is past the end.

    Only the ``order_by`` columns are sorted. The row is then fetched by key, with the predicate
    pushed down to the scan. If several rows have that key, an arbitrary one is returned.
    """
    if index < 0:
        raise ValueError(f"A position cannot be negative: {index}.")
    keys = range_partition_rows(df.select(struct(*order_by).alias("key")), ["key"])
    for partition_id, size in sorted(keys.groupBy("slice").count().collect()):
        if index < size:
            break
        index -= size
    else:
        return df.limit(0)

    nearby_keys = keys.filter(
        f"slice = {partition_id} AND place BETWEEN {index - 1} AND {index + 1}"
    )
    neighbours = dict(nearby_keys.select("place", "key").collect())
    key = neighbours.pop(index)
    for column, value in zip(order_by, key):
        df = df.filter(col(column).eqNullSafe(value))
    return df.limit(1) if key in neighbours.values() else df


def running_totals(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[Column | str],
    measures: Mapping[str, Column],
) -> DataFrame:
    """Add ``NAME_before`` and ``NAME_total`` for each named measure.

    These are the sums over the preceding rows in the group and over the whole group. The ``by``
    columns must not be null, and the sort key must be unique within a group.

    A plain window would sort each group in a single task. Instead, the rows are range-partitioned
    into similar-sized partitions, each partition is summed independently, and only one subtotal per
    partition is accumulated across the group.
    """
    # Range boundaries are sampled, so materialize to keep them consistent across both uses.
    partitioned = materialize(
        df.repartitionByRange(*by, *order_by).withColumn("slice", spark_partition_id())
    )

    group_window = Window.partitionBy(*by)
    preceding_partitions = group_window.orderBy("slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = (
        partitioned.groupBy(*by, "slice")
        .agg(*[F.sum(measure).alias(name) for name, measure in measures.items()])
        .select(
            *by,
            "slice",
            *[
                F.sum(name).over(preceding_partitions).alias(f"{name}_before")
                for name in measures
            ],
            *[
                F.sum(name).over(group_window).alias(f"{name}_total")
                for name in measures
            ],
        )
    )

    partition_window = Window.partitionBy(*by, "slice").orderBy(*order_by)
    preceding_rows = partition_window.rowsBetween(Window.unboundedPreceding, -1)
    prefix_sums = {
        f"{name}_before": zeroifnull(f"{name}_before")
        + zeroifnull(F.sum(measure).over(preceding_rows))
        for name, measure in measures.items()
    }
    return (
        partitioned.join(offsets, [*by, "slice"]).withColumns(prefix_sums).drop("slice")
    )
