"""Helpers for building SQL expressions.

Wide projections are written as SQL strings to keep plan construction fast: this takes one JVM call
per column instead of one per operator.
"""

from pyspark.sql import Column
from pyspark.sql.functions import array, inline, struct


def quoted(name: str) -> str:
    """Quote and escape an arbitrary column name for use in a SQL expression."""
    return "`" + name.replace("`", "``") + "`"


def text_literal(text: str | None) -> str:
    """Return ``text`` as an escaped SQL string literal, or a typed NULL for ``None``."""
    if text is None:
        return "CAST(NULL AS STRING)"
    # Escape dollar signs to prevent the parser's ${setting} variable substitution.
    escaped = text.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
    return f"'{escaped}'"


def optimization_barrier(*columns: Column) -> Column:
    """Pass named columns unchanged through a single-row generator.

    A generator blocks predicate pushdown and ends the current codegen method. The barrier therefore
    keeps a long expression chain from being inlined into downstream filters, and from producing a
    method that is too large for the JVM to compile.
    """
    return inline(array(struct(*columns)))
