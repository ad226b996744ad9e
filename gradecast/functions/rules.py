"""Evaluate single-feature rules and format them as human-readable text.

A rule is the interval ``low < value <= high``, where a null bound means unbounded.
"""

from pyspark.sql import Column
from pyspark.sql.functions import call_function, concat, lit, replace, when


def is_rule_satisfied(value: Column, low: Column, high: Column) -> Column:
    return (low.isNull() | (value > low)) & (high.isNull() | (value <= high))


def rule_operator(low: Column, high: Column) -> Column:
    return (
        when(low.isNull(), "at_most").when(high.isNull(), "larger").otherwise("between")
    )


def rule_violation_distance(value: Column, low: Column, high: Column) -> Column:
    """Return the distance from an out-of-range value to the bound it violates."""
    return when(value <= low, low - value).otherwise(value - high)


def _format_decimal(number: Column, pattern: str) -> Column:
    """Format a number with half-even rounding and no scientific notation."""
    return call_function("format_number", number, lit(pattern))


def format_one_decimal(number: Column) -> Column:
    return _format_decimal(number, "0.0")


def format_rule(low: Column, high: Column) -> Column:
    """Format an interval as text, e.g. ``between 40.0 and 63.2``."""
    low_text = format_one_decimal(low)
    high_text = format_one_decimal(high)
    return (
        when(low.isNull(), concat(lit("smaller or equal to "), high_text))
        .when(high.isNull(), concat(lit("larger than "), low_text))
        .otherwise(concat(lit("between "), low_text, lit(" and "), high_text))
    )


def _format_sentence(
    feature: Column, verb: str, rule_text: Column, connector: str, value: Column
) -> Column:
    name = replace(feature, lit("_"), lit(" "))
    return concat(
        lit("The "), name, lit(verb), rule_text, lit(connector), value, lit(".")
    )


def describe_satisfied_rule(
    feature: Column, rule_text: Column, value: Column
) -> Column:
    return _format_sentence(
        feature,
        " was ",
        rule_text,
        " for the sample, namely ",
        format_one_decimal(value),
    )


def describe_violated_rule(feature: Column, rule_text: Column, value: Column) -> Column:
    """Describe a violation at full precision, as a rounded value could seem to satisfy the rule."""
    value_text = _format_decimal(value, "0.0" + "#" * 29)
    return _format_sentence(
        feature, " of the sample is not ", rule_text, "; it's ", value_text
    )
