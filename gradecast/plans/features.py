"""Jobs that build per-enrolment features from the source tables."""

from pyspark.sql import DataFrame, SparkSession

from gradecast.operators import clicks, engagement, enrolments, grades
from gradecast.operators.point_in_time import features_as_of_horizons
from gradecast.operators.profiling import describe_numeric
from gradecast.plans import derived
from gradecast.runtime import materialize, run_concurrently
from gradecast.schema import ENROLMENT_KEY, MONTHLY_LAYOUT, FeatureLayout
from gradecast.sources.outputs import OutputFolder
from gradecast.sources.tables import SourceTables


def daily_clicks(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate the click log by enrolment, site and day, and add each site's activity type.

    Rows with a null date, an unknown site or a site from another course are dropped.
    """
    tables = SourceTables(spark, source_dir)
    output = OutputFolder.for_job(spark, output_dir, "daily_clicks")
    return output.write(
        "daily_clicks", clicks.daily_clicks(tables["student_vle"], tables["vle"])
    )


def monthly_clicks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sum clicks per enrolment in the log, overall and in each of the first seven 30-day months."""
    return derived.click_totals(SourceTables(spark, source_dir))


def weighted_grades(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the grade, submission count and first seven scores per enrolment with submissions."""
    submissions = derived.build_submissions(SourceTables(spark, source_dir))
    return grades.format_grade_summaries(grades.summarize_submissions(submissions))


def write_prepared(tables: SourceTables, output: OutputFolder) -> DataFrame:
    """Nest the click and submission logs, join them to the enrolments, and write the result."""
    daily = clicks.daily_clicks(tables["student_vle"], tables["vle"], by_enrolment=True)
    click_history = clicks.nest_clicks(daily)
    submission_history = grades.nest_assessments(derived.build_submissions(tables))
    joined = enrolments.join_activity(
        derived.students(tables), click_history, submission_history
    )
    prepared = output.write("prepared", joined)
    output.write_csv("prepared_csv", prepared, compress=True)
    return prepared


def prepare_enrolments(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join the seven source tables into one row per enrolment, with click and submission histories.

    Enrolments missing a registration, a matching course, clicks or submissions are dropped. The
    result is written as a typed table and as gzipped CSV with JSON-encoded histories.
    """
    output = OutputFolder.for_job(spark, output_dir, "prepare_enrolments")
    return write_prepared(SourceTables(spark, source_dir), output)


def write_extended(
    base_features: DataFrame,
    output: OutputFolder,
    layout: FeatureLayout = MONTHLY_LAYOUT,
) -> DataFrame:
    """Write the extended feature table and its reports from materialized base features."""
    extended, *_ = run_concurrently(
        output.spark,
        lambda: output.write("extended", enrolments.extend(base_features, layout)),
        lambda: output.write_csv(
            "reports/assessments_amount",
            describe_numeric(base_features, ["assessments_amount"]),
        ),
        lambda: output.write_csv(
            "reports/max_course_weight",
            enrolments.max_total_weight_by_course(base_features),
        ),
    )
    return extended


def extend_features(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    prepared_dir: str | None = None,
    days: int = MONTHLY_LAYOUT.days,
    periods: int = MONTHLY_LAYOUT.periods,
    slots: int = MONTHLY_LAYOUT.slots,
) -> DataFrame:
    """Compute each active enrolment's grade, course mean, first seven scores and monthly clicks.

    The logs are aggregated directly unless ``prepared_dir`` points to `prepare_enrolments` output,
    in which case its histories are used. Reports on submission counts and submitted weight are also
    written. ``days``, ``periods`` and ``slots`` override the default `FeatureLayout`.
    """
    layout = FeatureLayout(days, periods, slots)
    output = OutputFolder.for_job(spark, output_dir, "extend_features")
    if prepared_dir is None:
        base_features = derived.build_base_features(
            SourceTables(spark, source_dir), layout=layout
        )
    else:
        prepared = OutputFolder(spark, prepared_dir).read("prepared")
        base_features = materialize(
            enrolments.features_from_histories(prepared, layout)
        )
    return write_extended(base_features, output, layout)


def max_course_weight(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the maximum total assessment weight submitted by any active student, per course."""
    return enrolments.max_total_weight_by_course(
        derived.active_enrolments(SourceTables(spark, source_dir))
    )


def features_keep_inactive(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build features for all enrolments, since students who never click or submit are most at risk.

    Unscored submissions are skipped here instead of making the grade null.
    """
    tables = SourceTables(spark, source_dir)
    count_cols = ["assessments_amount", *clicks.CLICK_TOTALS]
    all_enrolments = (
        enrolments.join_activity(
            tables["student_info"],
            derived.click_totals(tables),
            grades.grade_sums(derived.build_submissions(tables)),
            how="left",
        )
        .withColumn("average_score", grades.weighted_grade(skip_unscored=True))
        .select(*ENROLMENT_KEY, *count_cols, "average_score", "final_result")
        .fillna(0, count_cols)
    )
    return enrolments.with_course_difficulty(materialize(all_enrolments)).select(
        *ENROLMENT_KEY,
        "assessments_amount",
        "average_score",
        "course_difficulty",
        *clicks.CLICK_TOTALS,
        "final_result",
    )


def point_in_time_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build features per enrolment and horizon, using only data available as of that horizon."""
    tables = SourceTables(spark, source_dir)
    return features_as_of_horizons(
        tables["student_info"].select(ENROLMENT_KEY),
        derived.click_totals(tables),
        derived.build_submissions(tables),
        tables["assessments"],
    )


def engagement_by_period(
    spark: SparkSession, source_dir: str, days: int = 7, periods: int = 30
) -> DataFrame:
    """Return each student's clicks, submissions and in-course click percentile rank per period.

    Activity before the course starts counts towards the first period. ``share_below`` is the
    fraction of the course's students with fewer cumulative clicks.
    """
    tables = SourceTables(spark, source_dir)
    logs = derived.counted_clicks(tables), derived.build_submissions(tables)
    activity = engagement.activity_by_period(
        tables["student_info"], *logs, days, periods
    )
    return engagement.with_click_percentile_rank(activity)
