"""Assign each entity a surrogate of the same kind and shape, derived from a secret key."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, lower, min_by, struct, xxhash64

from gradecast.llm.common.tables import count_by_key, skew_aware_join
from gradecast.llm.pii import shapes
from gradecast.operators.ordering import running_totals
from gradecast.runtime import materialize

_ENTITY = ["kind", "entity"]
_SHAPE = ["kind", "shape"]

# Multiplier applied to an unassigned entity's number of draws for the next round.
_MAX_REDRAWS = 8
_VALUES_PER_BLOCK = 4096


def _draw_random_candidates(entities: DataFrame, used_values: DataFrame) -> DataFrame:
    """Return the first unused value among each entity's random draws."""
    draws = entities.withColumn(
        "draw", expr("explode(sequence(n_draws, 2 * n_draws - 1))")
    )
    value = shapes.random_value(col("shape"), xxhash64("seed", "draw"))
    return (
        draws.select(
            *_ENTITY,
            "draw",
            shapes.append_check_digit(value, col("kind")).alias("surrogate"),
        )
        .join(used_values, "surrogate", "left_anti")
        .groupBy(_ENTITY)
        .agg(min_by("surrogate", "draw").alias("surrogate"))
    )


def _rank_within_shape(df: DataFrame, *order_by: Column | str) -> DataFrame:
    return running_totals(df, _SHAPE, order_by, {"rows": lit(1)}).drop("rows_total")


def _allocate_unused_values(
    entities: DataFrame, saturated_shapes: DataFrame, used_values: DataFrame, key: bytes
) -> DataFrame:
    """Allocate unused values of saturated shapes in keyed-hash order until they are exhausted."""
    last_index = "bigint(n_values) - 1"
    block_size = _VALUES_PER_BLOCK
    indices = expr(
        f"explode(sequence(first, least(first + {block_size - 1}, {last_index})))"
    )
    value = shapes.append_check_digit(
        shapes.nth_value(col("shape"), col("number")), col("kind")
    )
    unused_values = materialize(
        saturated_shapes.withColumn(
            "first", expr(f"explode(sequence(0L, {last_index}, {block_size}L))")
        )
        .repartition(*_SHAPE, "first")
        .withColumn("number", indices)
        .select(*_SHAPE, value.alias("surrogate"))
        .join(used_values, "surrogate", "left_anti")
    )
    ranked_values = _rank_within_shape(
        unused_values, shapes.keyed_hash(key, col("surrogate"))
    )
    matched = _rank_within_shape(entities, "seed", "entity").join(
        ranked_values, [*_SHAPE, "rows_before"]
    )
    return matched.select(*_ENTITY, "surrogate")


def _run_assignment_round(
    pending: DataFrame, used_values: DataFrame, key: bytes
) -> DataFrame:
    """Add ``surrogate`` (null if unassigned) and an ``is_exhausted`` flag for the entity's shape."""
    entities = materialize(shapes.with_shapes(pending, key))
    # A shape is saturated once its total draws reach its cardinality. At that point, enumerating
    # its values costs no more than sampling them.
    saturated_shapes = materialize(
        count_by_key(
            entities.filter("n_draws > 1"), _SHAPE, F.sum("n_draws").alias("all_draws")
        )
        .withColumn("n_values", shapes.shape_cardinality(col("shape")))
        .filter("all_draws >= n_values")
    )
    flagged = skew_aware_join(
        entities, saturated_shapes, _SHAPE, "left", count_by_key(entities, _SHAPE)
    )
    is_saturated = col("n_values").isNotNull()
    candidates = _draw_random_candidates(flagged.filter(~is_saturated), used_values)
    if not saturated_shapes.isEmpty():
        candidates = candidates.union(
            _allocate_unused_values(
                flagged.filter(is_saturated), saturated_shapes, used_values, key
            )
        )
    candidates = materialize(
        candidates.filter(~col("surrogate").contains(lower("entity")))
    )

    assignments = candidates.groupBy("surrogate").agg(
        F.min(struct(_ENTITY)).alias("first")
    )
    return materialize(
        flagged.join(
            candidates.selectExpr(*_ENTITY, "true AS has_offer"), _ENTITY, "left"
        )
        .join(assignments.select("first.*", "surrogate"), _ENTITY, "left")
        .withColumn("is_exhausted", is_saturated & col("has_offer").isNull())
        .select(*pending.columns, "surrogate", "is_exhausted")
    )


def assign_surrogates(entities: DataFrame, key: bytes) -> DataFrame:
    """Add ``surrogate`` to a materialized table of ``kind``, ``entity``, ``role`` and ``gender``.

    Surrogates are unique, never equal a real entity, and never contain the entity they replace.
    Nearly all entities get their first candidate, which depends only on the key and the entity.
    The rest retry with more draws each round, until enumerating the shape's unused values is just
    as cheap. An entity therefore falls back to another shape only when its own is exhausted.
    """
    used_values = entities.select(lower("entity").alias("surrogate"))
    pending = entities.selectExpr("*", "0 AS level", "1L AS n_draws")
    assigned = []
    while True:
        result = _run_assignment_round(pending, used_values, key)
        assigned.append(
            result.filter("surrogate IS NOT NULL").select(
                *entities.columns, "surrogate"
            )
        )
        used_values = used_values.union(assigned[-1].select("surrogate"))
        pending = result.filter("surrogate IS NULL").selectExpr(
            *entities.columns,
            "level + int(is_exhausted) AS level",
            f"if(is_exhausted, 1, n_draws) * {_MAX_REDRAWS} AS n_draws",
        )
        if pending.isEmpty():
            return reduce(DataFrame.union, assigned)
