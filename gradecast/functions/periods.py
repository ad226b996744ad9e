"""Bucket course days into months and weeks, and convert load timestamps to dates."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

from gradecast.functions.sql import quoted
from gradecast.schema import DAYS_PER_MONTH


def month_bucket(day_col: str, days_per_month: int = DAYS_PER_MONTH) -> Column:
    """Return the 1-based month of a course day. Days before the course starts fall in month 1."""
    return expr(
        f"int(if({quoted(day_col)} < 0, 0, {quoted(day_col)}) div {days_per_month} + 1)"
    )


def week_bucket(day_col: str) -> Column:
    """Return the week of a course day: days 0 to 6 are week 1, earlier days are week 0 or below."""
    return expr(f"floor({quoted(day_col)} / 7) + 1")


def utc_day(timestamp_col: str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return expr(
        f"date_from_unix_date(int(floor(unix_seconds({quoted(timestamp_col)}) / 86400)))"
    )
