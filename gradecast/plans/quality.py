"""Data quality checks for the source tables, and a report of students excluded from modelling."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, concat, isnull, lit, when

from gradecast.functions.outcomes import encode_outcome
from gradecast.operators import enrolments, grades
from gradecast.operators.profiling import union_tables
from gradecast.plans import derived
from gradecast.runtime import broadcast_if_small, materialize, run_concurrently
from gradecast.schema import COURSE_KEY, ENROLMENT_KEY
from gradecast.sources.outputs import OutputFolder
from gradecast.sources.tables import SourceTables

FULL_WEIGHT = 100

# A DataFrame with the flag columns its rules need, and the violation condition for each rule.
_TableChecks = tuple[DataFrame, dict[str, Column]]


def _flag_matches(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], flag_col: str
) -> DataFrame:
    """Add a flag: true if the key is in ``lookup_df``, else null. Lookup keys must be unique."""
    flags_df = broadcast_if_small(lookup_df).select(
        *join_keys, lit(True).alias(flag_col)
    )
    return df.join(flags_df, list(join_keys), "left")


def _check_students(tables: SourceTables) -> _TableChecks:
    flagged_df = _flag_matches(
        tables["student_info"], tables["courses"], COURSE_KEY, "is_listed"
    )
    flagged_df = _flag_matches(
        flagged_df, tables["student_registration"], ENROLMENT_KEY, "is_registered"
    )
    return flagged_df, {
        "unknown_course": isnull("is_listed"),
        "unregistered": isnull("is_registered"),
        "bad_result": encode_outcome().isNull(),
    }


def _check_registrations(tables: SourceTables) -> _TableChecks:
    info_df = tables["student_info"].selectExpr(
        *ENROLMENT_KEY, "final_result", "true AS has_info"
    )
    return tables["student_registration"].join(info_df, ENROLMENT_KEY, "left"), {
        "no_info": isnull("has_info"),
        "left_before_joining": F.expr("date_unregistration < date_registration"),
        "left_not_withdrawn": F.expr(
            "date_unregistration IS NOT NULL AND final_result != 'Withdrawn'"
        ),
    }


def _check_submissions(tables: SourceTables) -> _TableChecks:
    submissions_df = tables["student_assessment"]
    submission_key = ["id_assessment", "id_student"]
    duplicates_df = materialize(
        submissions_df.groupBy(submission_key).count().filter("count > 1")
    )
    flagged_df = _flag_matches(
        submissions_df, tables["assessments"], ["id_assessment"], "is_known"
    )
    return _flag_matches(flagged_df, duplicates_df, submission_key, "is_repeated"), {
        "unknown_assessment": isnull("is_known"),
        "bad_score": F.expr("score NOT BETWEEN 0 AND 100"),
        "repeated_submission": col("is_repeated"),
    }


def _check_clicks(tables: SourceTables) -> _TableChecks:
    clicks_df = tables["student_vle"]
    students_df = tables["student_info"]
    # Join back the few orphan keys instead of all students to avoid shuffling the click log.
    orphan_keys_df = (
        clicks_df.select(ENROLMENT_KEY)
        .distinct()
        .join(students_df, ENROLMENT_KEY, "left_anti")
    )
    flagged_df = _flag_matches(
        clicks_df, tables["vle"], [*COURSE_KEY, "id_site"], "is_known"
    )
    return _flag_matches(
        flagged_df, materialize(orphan_keys_df), ENROLMENT_KEY, "is_stranger"
    ), {
        "unknown_site": isnull("is_known"),
        "unknown_enrolment": col("is_stranger"),
        "incomplete_click": F.expr("date IS NULL OR sum_click IS NULL"),
    }


_CHECKS: dict[str, Callable[[SourceTables], _TableChecks]] = {
    "student_info": _check_students,
    "student_registration": _check_registrations,
    "student_assessment": _check_submissions,
    "student_vle": _check_clicks,
}


def check_source_rules(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate the student tables against twelve rules and count the violations of each.

    Each table's invalid rows are written out with the violated rule names in ``broken_rules``.
    """
    tables = SourceTables(spark, source_dir)
    output = OutputFolder.for_job(spark, output_dir, "check_source_rules")

    def validate_table(name: str) -> DataFrame:
        flagged_df, rules = _CHECKS[name](tables)
        violations = [
            when(rules[rule], lit([rule])).otherwise(array()) for rule in rules
        ]
        checked_df = flagged_df.select(
            *tables[name].columns, concat(*violations).alias("broken_rules")
        )
        invalid_df = output.write(
            f"offending/{name}", checked_df.filter("size(broken_rules) > 0")
        )
        counts = [
            f"'{rule}', count_if(array_contains(broken_rules, '{rule}'))"
            for rule in rules
        ]
        return invalid_df.selectExpr(
            f"explode(map({', '.join(counts)})) AS (rule_name, n_broken)",
            f"{tables[name].count()}L AS n_rows",
        )

    violation_counts = run_concurrently(
        spark, *[partial(validate_table, name) for name in _CHECKS]
    )
    summary_df = union_tables(dict(zip(_CHECKS, violation_counts)))
    return output.write(
        "summary", summary_df.select("rule_name", "table_name", "n_rows", "n_broken")
    )


def audit_assessment_weights(spark: SparkSession, source_dir: str) -> DataFrame:
    """Check whether coursework weights and exam weights each sum to 100 for every course."""
    tables = SourceTables(spark, source_dir)
    metric_exprs = {
        "n_exams": "count_if(assessment_type = 'Exam')",
        "n_coursework": "count_if(assessment_type != 'Exam')",
        "exam_weight": "sum(if(assessment_type = 'Exam', weight, 0))",
        "coursework_weight": "sum(if(assessment_type != 'Exam', weight, 0))",
        "n_undated": "count_if(date IS NULL)",
        "n_weightless": "count_if(weight = 0)",
    }
    aggs = [F.expr(f"{expr} AS {name}") for name, expr in metric_exprs.items()]
    weight_checks = [
        f"abs({kind}_weight - {FULL_WEIGHT}) <= 0.001"
        for kind in ("exam", "coursework")
    ]
    return (
        tables["courses"]
        .selectExpr(*COURSE_KEY, "true AS listed")
        .join(tables["assessments"].groupBy(COURSE_KEY).agg(*aggs), COURSE_KEY, "full")
        .fillna({"listed": False, **dict.fromkeys(metric_exprs, 0)})
        .withColumn("as_expected", F.expr(" AND ".join(weight_checks)))
    )


def enrolment_attrition(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each enrolment's first exclusion reason in ``fate``, or 'kept' if the trees use it."""
    tables = SourceTables(spark, source_dir)
    students_df, _ = _check_students(tables)
    enrolments_df = enrolments.join_activity(
        students_df,
        derived.click_totals(tables),
        grades.grade_sums(derived.build_submissions(tables)),
        how="left",
    )
    return enrolments_df.selectExpr(
        *ENROLMENT_KEY,
        "final_result",
        """CASE
            WHEN is_registered IS NULL THEN 'no_registration'
            WHEN is_listed IS NULL THEN 'no_course'
            WHEN sum_clicks IS NULL THEN 'no_clicks'
            WHEN assessments_amount IS NULL THEN 'no_submissions'
            WHEN n_scored < assessments_amount THEN 'ungraded'
            WHEN num_of_prev_attempts IS NULL OR studied_credits IS NULL THEN 'incomplete'
            ELSE 'kept'
        END AS fate""",
    )
