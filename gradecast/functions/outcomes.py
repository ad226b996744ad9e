"""Encode final results as class labels."""

from pyspark.sql import Column
from pyspark.sql.functions import array_position, col, lit, when

FAIL, PASS = 0, 1

# Final results, indexed by four-class code. The first two count as failing.
OUTCOMES = ("Fail", "Withdrawn", "Pass", "Distinction")


def encode_outcome(result_col: str = "final_result") -> Column:
    """Encode a final result as its four-class code, or null if it is pending or unknown."""
    position = array_position(lit(list(OUTCOMES)), col(result_col))
    return when(position > 0, position - 1).cast("int")


def outcome_to_label(outcome: Column) -> Column:
    """Map a four-class code to the binary label ``FAIL`` or ``PASS``."""
    return (outcome >= OUTCOMES.index("Pass")).cast("int")


def encode_label(result_col: str = "final_result") -> Column:
    """Encode a final result as ``FAIL`` or ``PASS``, or null if it is pending or unknown."""
    return outcome_to_label(encode_outcome(result_col))
