"""Intermediate tables shared across jobs."""

from pyspark.sql import DataFrame

from gradecast.operators import clicks, enrolments, grades
from gradecast.operators.encoding import Vocabulary
from gradecast.operators.horizons import encode_for_trees
from gradecast.runtime import materialize, run_concurrently
from gradecast.schema import MONTHLY_LAYOUT, STUDENT_CATEGORIES, FeatureLayout
from gradecast.sources.tables import SourceTables


def counted_clicks(tables: SourceTables) -> DataFrame:
    return clicks.join_click_sites(tables["student_vle"], tables["vle"])


def click_totals(
    tables: SourceTables, layout: FeatureLayout = MONTHLY_LAYOUT
) -> DataFrame:
    return clicks.monthly_clicks(counted_clicks(tables), layout=layout)


def build_submissions(tables: SourceTables) -> DataFrame:
    return grades.join_assessment_meta(
        tables["student_assessment"], tables["assessments"]
    )


def students(tables: SourceTables) -> DataFrame:
    """Return enrolments that have a matching registration and course."""
    joined = enrolments.join_registration(
        tables["student_info"], tables["student_registration"]
    )
    return enrolments.join_courses(joined, tables["courses"])


def active_enrolments(tables: SourceTables) -> DataFrame:
    """Return active enrolments with only grade and click features, for single-pass jobs."""
    grade_sums = grades.grade_sums(build_submissions(tables))
    active = enrolments.join_activity(
        students(tables), click_totals(tables), grade_sums
    )
    return active.withColumn("average_score", grades.weighted_grade())


def build_base_features(
    tables: SourceTables,
    monthly_clicks: DataFrame | None = None,
    layout: FeatureLayout = MONTHLY_LAYOUT,
    with_slot_days: bool = False,
) -> DataFrame:
    """Build base features per active enrolment, materialized to avoid rescanning the logs.

    Pass ``monthly_clicks`` to reuse precomputed `click_totals`.
    """
    monthly_clicks = (
        click_totals(tables, layout) if monthly_clicks is None else monthly_clicks
    )
    grade_summaries = grades.summarize_submissions(
        build_submissions(tables), layout=layout
    )
    inputs = students(tables), monthly_clicks, grade_summaries
    return materialize(enrolments.features_from_totals(*inputs, layout, with_slot_days))


def extended(
    tables: SourceTables, monthly_clicks: DataFrame | None = None
) -> DataFrame:
    return enrolments.extend(build_base_features(tables, monthly_clicks))


def build_graded_features(
    tables: SourceTables, monthly_clicks: DataFrame | None = None
) -> DataFrame:
    return enrolments.filter_graded(extended(tables, monthly_clicks))


def build_tree_rows(
    tables: SourceTables, monthly_clicks: DataFrame | None = None
) -> tuple[DataFrame, Vocabulary]:
    """Return one encoded tree training row per graded enrolment, and the fitted vocabulary.

    Pass ``monthly_clicks`` to reuse precomputed `click_totals`.
    """
    base_features = enrolments.filter_graded(
        build_base_features(tables, monthly_clicks)
    )
    features, vocabulary = run_concurrently(
        tables.spark,
        lambda: enrolments.extend(base_features),
        lambda: Vocabulary.fit(base_features, STUDENT_CATEGORIES),
    )
    return materialize(encode_for_trees(features, vocabulary)), vocabulary
