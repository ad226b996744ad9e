"""Job registry."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from gradecast.plans import (
    course_reports,
    encoding,
    estimates,
    explaining,
    feature_reports,
    features,
    flat_exports,
    loading,
    outcome_trees,
    outcomes,
    profiling,
    promotion,
    quality,
    scoring,
    study,
    timing,
    training,
    tree_reports,
    tuning,
    updates,
)
from gradecast.streaming import clicks, deliveries, grades, risk

_MODULES = (
    study,
    loading,
    quality,
    profiling,
    estimates,
    features,
    encoding,
    flat_exports,
    training,
    tuning,
    timing,
    promotion,
    outcomes,
    outcome_trees,
    scoring,
    tree_reports,
    explaining,
    course_reports,
    feature_reports,
    updates,
    deliveries,
    clicks,
    grades,
    risk,
)


def _is_job(member: object) -> bool:
    return (
        inspect.isfunction(member)
        and not member.__name__.startswith("_")
        and list(inspect.signature(member).parameters)[:2] == ["spark", "source_dir"]
    )


# Public functions defined in these modules that take (spark, source_dir, ...), keyed by name.
JOBS: dict[str, Callable[..., DataFrame]] = {
    name: member
    for module in _MODULES
    for name, member in vars(module).items()
    if _is_job(member) and member.__module__ == module.__name__
}
