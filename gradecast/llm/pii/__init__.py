"""Replace PII and secrets in texts with surrogates, using only built-in Spark functions."""

from gradecast.llm.pii.replacement import find_replacements, replace_personal_data

__all__ = ["find_replacements", "replace_personal_data"]
