"""Apply incremental deliveries to stored tables.

Reuse the same ``output_dir`` across runs of a job so that it processes only new data and resumes
after an interruption.
"""

from collections.abc import Sequence
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    current_timestamp,
    isnull,
    lit,
    max_by,
    struct,
    when,
)

from gradecast.functions.outcomes import FAIL
from gradecast.models.tree_scoring import predict
from gradecast.operators import clicks, enrolments, grades
from gradecast.operators.encoding import Vocabulary
from gradecast.operators.horizons import tree_inputs
from gradecast.plans import derived
from gradecast.plans.stored_trees import StoredTrees, save_trees
from gradecast.runtime import (
    KeyFilter,
    materialize_lookup,
    materialize,
    run_concurrently,
)
from gradecast.schema import (
    COURSE_KEY,
    CSV_NAMES,
    ENROLMENT_KEY,
    EXTENDED_SCHEMA,
    STUDENT_CATEGORIES,
)
from gradecast.sources import folders
from gradecast.sources.deliveries import DeliveryStore, common_field
from gradecast.sources.incremental import AppendTable, KeyedTable
from gradecast.sources.outputs import OutputFolder
from gradecast.sources.tables import SourceTables, read_table

DEFAULT_CUTOFF = datetime(2024, 12, 1, tzinfo=UTC)

_SUBMISSION_KEY = ["id_assessment", "id_student"]
_NULL_LINE_ID = "CAST(NULL AS BIGINT) AS line_id"


def ingest_csv_deliveries(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest valid CSV lines into a typed table per feed, and quarantine rejected lines.

    Returns the status of every line. Each line is loaded at most once.
    """
    store = DeliveryStore(
        OutputFolder.for_job(spark, output_dir, "ingest_csv_deliveries")
    )
    store.load_unseen(read_table(spark, source_dir, "csv_lines"), "line_id")
    return store.ledger.read().select(
        "line_id", "feed", "status", common_field("id_student")
    )


def _init_target_and_ingest(
    tables: SourceTables,
    output: OutputFolder,
    start: DataFrame,
    keys: Sequence[str],
    feed: str,
    dedup_key: str = "line_id",
) -> tuple[KeyedTable, AppendTable]:
    """Initialize the target with ``start`` as batch 0 if needed, and ingest a feed's new lines."""
    target = KeyedTable(tables.spark, output.path_of("target"), start.schema, keys)
    store = DeliveryStore(output, [feed])
    lines = tables["csv_lines"].filter(col("feed") == feed)
    run_concurrently(
        tables.spark,
        lambda: target.upsert(0, start),
        lambda: store.load_unseen(lines, dedup_key),
    )
    return target, store.feeds[feed]


def _upsert_latest_lines(target: KeyedTable, feed_table: AppendTable) -> None:
    """Upsert the latest line per key, unless the target already has the same or a later line."""
    for batch in target.pending(feed_table.batches()):
        latest = (
            feed_table.read([batch])
            .groupBy(target.keys)
            .agg(max_by(struct(feed_table.schema.names), "line_id").alias("line"))
            .select("line.*", current_timestamp().alias("loaded_at"))
        )
        applied = target.read().filter("line_id IS NOT NULL")
        updates = latest.join(
            applied.selectExpr(*target.keys, "line_id AS applied_line"),
            target.keys,
            "left",
        ).filter("applied_line IS NULL OR line_id > applied_line")
        target.upsert(batch, updates)


def upsert_student_records(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert delivered corrections and new enrolments into a stored copy of ``student_info``.

    An enrolment's latest valid line replaces its entire row. Returns the stored table, with an
    ``action`` that compares each row with the source: 'inserted', 'updated' or 'unchanged'.
    """
    tables = SourceTables(spark, source_dir)
    output = OutputFolder.for_job(spark, output_dir, "upsert_student_records")
    info = tables["student_info"]
    initial = info.selectExpr("*", _NULL_LINE_ID)
    target, feed_table = _init_target_and_ingest(
        tables, output, initial, ENROLMENT_KEY, "studentInfo"
    )
    _upsert_latest_lines(target, feed_table)

    row = struct(info.columns)
    action = (
        when(isnull("original"), "inserted")
        .when(col("original") == row, "unchanged")
        .otherwise("updated")
    )
    return (
        target.read()
        .join(info.select(*ENROLMENT_KEY, row.alias("original")), ENROLMENT_KEY, "left")
        .select(*initial.columns, action.alias("action"))
    )


def upsert_remarked_scores(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert re-marked and new submissions into a stored copy, and recompute the affected grades.

    The latest valid line per student and assessment replaces all earlier rows for that key.
    Returns the old and new grade for each affected enrolment.
    """
    tables = SourceTables(spark, source_dir)
    output = OutputFolder.for_job(spark, output_dir, "upsert_remarked_scores")
    original = tables["student_assessment"]
    initial = original.selectExpr("*", _NULL_LINE_ID)
    target, feed_table = _init_target_and_ingest(
        tables, output, initial, _SUBMISSION_KEY, "studentAssessment"
    )
    _upsert_latest_lines(target, feed_table)

    def with_course(submissions: DataFrame) -> DataFrame:
        return grades.join_assessment_meta(submissions, tables["assessments"])

    upserted_keys = materialize_lookup(
        feed_table.read().select(_SUBMISSION_KEY).distinct()
    )
    affected = (
        with_course(upserted_keys)
        .groupBy(ENROLMENT_KEY)
        .agg(count("*").alias("n_lines"))
    )
    replaced = (
        with_course(original.join(upserted_keys, _SUBMISSION_KEY, "left_semi"))
        .groupBy(ENROLMENT_KEY)
        .agg(count_distinct("id_assessment").alias("n_replaced"))
    )

    def compute_grades(submissions: DataFrame, output_col: str) -> DataFrame:
        sums = grades.grade_sums(
            with_course(submissions.join(upserted_keys, "id_student", "left_semi"))
        )
        return sums.select(*ENROLMENT_KEY, grades.weighted_grade().alias(output_col))

    regraded = (
        affected.join(replaced, ENROLMENT_KEY, "left")
        .join(compute_grades(original, "old_grade"), ENROLMENT_KEY, "left")
        .join(compute_grades(target.read(), "new_grade"), ENROLMENT_KEY, "left")
        .fillna(0, ["n_replaced"])
        .selectExpr(
            *ENROLMENT_KEY,
            "n_replaced",
            "n_lines - n_replaced AS n_added",
            "old_grade",
            "new_grade",
        )
    )
    return output.write("grades", regraded)


def merge_click_deliveries(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge late-arriving click files into the stored monthly totals, deduplicating by file name.

    ``added_clicks`` is the part of an enrolment's total that came from these files.
    """
    tables = SourceTables(spark, source_dir)
    output = OutputFolder.for_job(spark, output_dir, "merge_click_deliveries")
    initial = derived.click_totals(tables).selectExpr("*", "0L AS added_clicks")
    target, feed_table = _init_target_and_ingest(
        tables, output, initial, ENROLMENT_KEY, "studentVle", "file_name"
    )
    for batch in target.pending(feed_table.batches()):
        batch_totals = derived.click_totals(
            tables.replacing(student_vle=feed_table.read([batch]))
        )
        increments = batch_totals.withColumn("added_clicks", col("sum_clicks"))
        target.accumulate(batch, increments, clicks.add_up_totals)
    return target.read()


def _apply_all_feeds(
    tables: SourceTables, output: OutputFolder
) -> tuple[SourceTables, DataFrame, DataFrame | None]:
    """Apply all four feeds to stored copies of their tables, deduplicating by file name.

    Returns the source tables with those copies substituted, the current monthly click totals, and
    the totals from before any delivery. Totals are stored alongside the click log copy, so only
    the first run needs a full scan. Only the run that creates the copy returns the pre-delivery
    totals. Later runs return None instead, since the source may have changed.
    """
    spark, store = tables.spark, DeliveryStore(output)
    store.load_unseen(tables["csv_lines"], "file_name")

    def upsert_table(name: str, keys: Sequence[str]) -> DataFrame:
        initial = tables[name].selectExpr("*", _NULL_LINE_ID)
        target = KeyedTable(
            spark, output.path_of(f"tables/{name}"), initial.schema, keys
        )
        target.upsert(0, initial)
        _upsert_latest_lines(target, store.feeds[CSV_NAMES[name]])
        return target.read().drop("line_id")

    click_log = AppendTable(
        spark, output.path_of("tables/student_vle"), tables["student_vle"].schema
    )

    def update_click_totals() -> tuple[DataFrame, DataFrame | None]:
        feed_table = store.feeds["studentVle"]
        was_initialized = click_log.has(0)
        click_log.append(0, tables["student_vle"])
        for batch in feed_table.batches():
            late_clicks = feed_table.read([batch])
            click_log.append(
                batch, late_clicks.withColumn("loaded_at", current_timestamp())
            )
        schema = derived.click_totals(tables).schema
        totals = KeyedTable(
            spark, output.path_of("monthly_clicks"), schema, ENROLMENT_KEY
        )
        for batch in totals.pending(click_log.batches()):
            increments = derived.click_totals(
                tables.replacing(student_vle=click_log.read([batch]))
            )
            totals.accumulate(batch, increments, clicks.add_up_totals)
        return totals.read(), None if was_initialized else totals.written_rows(0)

    table_keys = {
        "student_info": ENROLMENT_KEY,
        "student_registration": ENROLMENT_KEY,
        "student_assessment": _SUBMISSION_KEY,
    }
    (monthly_clicks, source_monthly_clicks), *copies = run_concurrently(
        spark,
        update_click_totals,
        *[partial(upsert_table, *spec) for spec in table_keys.items()],
    )
    updated = tables.replacing(
        **dict(zip(table_keys, copies)), student_vle=click_log.read()
    )
    return updated, monthly_clicks, source_monthly_clicks


def rescore_after_deliveries(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    importance: float = 1,
) -> DataFrame:
    """Run the nightly job: apply all feeds, rescore students and report changed warnings.

    The first run saves the trees with the category codes and scores from before any delivery. Later
    scoring reuses those codes, so an unseen category maps to 0 and cannot shift existing codes.
    ``change`` is 'added', 'removed', 'flagged', 'cleared' or 'same'. Rows other than 'same' are
    also written to ``changed_warnings``.
    """
    tables = SourceTables(spark, source_dir)
    output = OutputFolder.for_job(spark, output_dir, "rescore_after_deliveries")
    trees = StoredTrees(spark, source_dir, output.path_of("trees"))
    join_key = ["months", *ENROLMENT_KEY]
    updated, monthly_clicks, source_monthly_clicks = _apply_all_feeds(tables, output)

    def score_enrolments(graded: DataFrame) -> DataFrame:
        inputs = tree_inputs(trees.encode(graded, unseen=0))
        scored = predict(inputs, trees.nodes(importance), ENROLMENT_KEY)
        return scored.select(*join_key, "prediction", "fail_share")

    def get_or_create_old_scores() -> DataFrame:
        name = f"old_scores/{importance}"
        marker = output.path_of(f"_started/{importance}")
        if not folders.exists(spark, marker):
            graded = derived.build_graded_features(tables, source_monthly_clicks)
            save_trees(
                tables["stored_trees"],
                Vocabulary.fit(graded, STUDENT_CATEGORIES),
                output,
            )
            output.write(name, score_enrolments(graded))
            folders.write_marker(spark, marker)
        return output.read(name).toDF(*join_key, "old_prediction", "old_fail_share")

    old_scores = get_or_create_old_scores()
    new_scores = output.write(
        "predictions",
        score_enrolments(derived.build_graded_features(updated, monthly_clicks)),
    )
    change = (
        when(isnull("old_prediction"), "added")
        .when(isnull("prediction"), "removed")
        .when(col("prediction") == col("old_prediction"), "same")
        .when(col("prediction") == FAIL, "flagged")
        .otherwise("cleared")
    )
    comparison = materialize(
        old_scores.join(new_scores, join_key, "full").withColumn("change", change)
    )
    output.write("changed_warnings", comparison.filter("change != 'same'"))
    return comparison


def _filter_logs(tables: SourceTables, condition: Column) -> SourceTables:
    log_tables = ("student_vle", "student_assessment")
    return tables.replacing(
        **{name: tables[name].filter(condition) for name in log_tables}
    )


def refresh_changed_courses(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    cutoff: datetime = DEFAULT_CUTOFF,
) -> DataFrame:
    """Refresh the stored feature table, rewriting only courses with rows loaded since ``cutoff``.

    Entire courses are recomputed because one new grade changes ``course_difficulty`` for all their
    students. If the table does not exist, it is first built from rows loaded before the cutoff.
    Returns the refreshed values alongside those from before the first refresh with this cutoff.
    """
    cutoff = cutoff.astimezone(UTC) if cutoff.tzinfo else cutoff.replace(tzinfo=UTC)
    is_new = col("loaded_at") >= cutoff
    tables = SourceTables(spark, source_dir)
    output = OutputFolder.for_job(spark, output_dir, "refresh_changed_courses")
    features = KeyedTable(
        spark, output.path_of("features"), EXTENDED_SCHEMA, COURSE_KEY
    )

    def init_feature_table() -> None:
        if features.is_new():
            features.upsert(0, derived.extended(_filter_logs(tables, ~is_new)))

    def recompute_changed_courses() -> tuple[DataFrame, DataFrame]:
        new_logs = _filter_logs(tables, is_new)
        course_keys = (
            new_logs["student_vle"]
            .select(COURSE_KEY)
            .union(derived.build_submissions(new_logs).select(COURSE_KEY))
        )
        course_filter = KeyFilter(course_keys, COURSE_KEY)
        table_names = (
            "student_info",
            "student_registration",
            "student_vle",
            "assessments",
        )
        filtered_tables = {
            name: course_filter.apply(tables[name]) for name in table_names
        }
        return course_filter.table, derived.extended(
            tables.replacing(**filtered_tables)
        )

    _, (changed_courses, recomputed) = run_concurrently(
        spark, init_feature_table, recompute_changed_courses
    )

    # Record the first batch for each cutoff so that reruns report the same old values.
    marker = output.path_of(f"refreshes/{cutoff:%Y%m%dT%H%M%S.%f}")
    batch = features.last_batch() + 1
    first_batch = int(folders.read_marker(spark, marker) or batch)
    if first_batch == batch:
        folders.write_marker(spark, marker, str(batch))
    features.upsert(batch, recomputed, replacing=changed_courses)

    feature_cols = ["average_score", "sum_clicks", "course_difficulty"]
    old_features = features.read(before=first_batch).selectExpr(
        *ENROLMENT_KEY, *[f"{name} AS old_{name}" for name in feature_cols]
    )
    return (
        features.read()
        .select(*ENROLMENT_KEY, "assessments_amount", *feature_cols)
        .join(old_features, ENROLMENT_KEY, "left")
        .join(changed_courses.withColumn("touched", lit(True)), COURSE_KEY, "left")
        .fillna(False, ["touched"])
    )
