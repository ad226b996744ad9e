"""Incremental risk scoring from the click and submission streams."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from gradecast.models.tree_scoring import predict
from gradecast.operators import clicks, enrolments
from gradecast.operators.encoding import Vocabulary
from gradecast.operators.horizons import (
    ORDINAL_CATEGORIES,
    encode_for_trees,
    tree_inputs,
)
from gradecast.operators.profiling import melt
from gradecast.plans import derived
from gradecast.plans.stored_trees import StoredTrees
from gradecast.runtime import KeyFilter, materialize, run_concurrently
from gradecast.schema import (
    COURSE_KEY,
    COURSE_DDL,
    ENROLMENT_KEY,
    ENROLMENT_DDL,
    PRESENTATION_FIRST_KEY,
)
from gradecast.sources.incremental import KeyedTable
from gradecast.sources.outputs import OutputFolder
from gradecast.streaming.grades import SUBMISSION_COLUMNS, RunningGrades
from gradecast.streaming.runner import TriggerSettings, run_stream, streaming_tables

_CLICKS_SCHEMA = ", ".join(
    [ENROLMENT_DDL, *[f"{name} bigint" for name in clicks.CLICK_TOTALS]]
)
_CATEGORIES_SCHEMA = f"{COURSE_DDL}, column_name string, value string, n bigint"
_PREDICTIONS_SCHEMA = (
    f"months int, {ENROLMENT_DDL}, leaf_no bigint, prediction int, fail_share double"
)


class _RiskScoreState:
    """Persistent state of the risk score stream. Every step is committed under the batch ID.

    Each batch is merged into per-enrolment totals, so the logs are never rescanned. A new grade
    changes its course's mean, so affected courses are rescored in full. All courses are rescored
    only when adding or removing a category shifts the ordinal codes, which never applies to trees
    with saved codes.
    """

    def __init__(self, trees: StoredTrees, output: OutputFolder, importance: float):
        def open_table(
            name: str, schema: str, keys: list[str], **options
        ) -> KeyedTable:
            return KeyedTable(
                output.spark, output.path_of(name), schema, keys, **options
            )

        self.spark = output.spark
        self.students = derived.students(trees.tables)
        self.nodes = trees.nodes(importance)
        self.saved_codes = trees.saved_codes()
        self.grades = RunningGrades(output)
        self.clicks = open_table(
            "monthly_clicks",
            _CLICKS_SCHEMA,
            ENROLMENT_KEY,
            cluster_by=PRESENTATION_FIRST_KEY,
        )
        self.categories = open_table("categories", _CATEGORIES_SCHEMA, COURSE_KEY)
        self.predictions = open_table("predictions", _PREDICTIONS_SCHEMA, COURSE_KEY)

    def _graded_features(self, courses: KeyFilter | None) -> DataFrame:
        input_dfs = [self.students, self.clicks.read(), self.grades.table.read()]
        if courses is not None:
            input_dfs = map(courses.apply, input_dfs)
        return materialize(
            enrolments.filter_graded(enrolments.features_from_totals(*input_dfs))
        )

    def _vocabulary(self, before: int) -> Vocabulary:
        grouped_counts = self.categories.read(before).groupBy("column_name", "value")
        return Vocabulary.from_counts(
            grouped_counts.agg(F.sum("n").alias("n")), ORDINAL_CATEGORIES
        )

    def _touched_courses(self, batch_id: int) -> KeyFilter:
        changed_keys_df = self.clicks.changed_keys(batch_id).union(
            self.grades.table.changed_keys(batch_id)
        )
        return KeyFilter(changed_keys_df, COURSE_KEY)

    def apply(self, events_df: DataFrame, batch_id: int) -> None:
        if self.predictions.has(batch_id):
            return
        monthly_clicks_df = clicks.monthly_clicks(
            events_df.filter("id_assessment IS NULL")
        )
        run_concurrently(
            self.spark,
            lambda: self.clicks.accumulate(
                batch_id, monthly_clicks_df, clicks.add_up_totals
            ),
            lambda: self.grades.add(
                materialize(events_df.filter("id_assessment IS NOT NULL")), batch_id
            ),
        )

        affected_courses = (
            None if self.predictions.is_new() else self._touched_courses(batch_id)
        )
        keys_to_replace = affected_courses.table if affected_courses else None
        features_df = self._graded_features(affected_courses)
        vocabulary = self.saved_codes
        if vocabulary is None:
            values_df = melt(features_df, ORDINAL_CATEGORIES, "string", keep=COURSE_KEY)
            counts_df = values_df.groupBy(values_df.columns).agg(count("*").alias("n"))
            self.categories.upsert(batch_id, counts_df, keys_to_replace)
            vocabulary = self._vocabulary(before=batch_id + 1)
            if affected_courses and not vocabulary.has_codes_of(
                self._vocabulary(before=batch_id)
            ):
                features_df = self._graded_features(None)
        inputs = tree_inputs(
            encode_for_trees(enrolments.extend(features_df), vocabulary)
        )
        self.predictions.upsert(
            batch_id, predict(inputs, self.nodes, ENROLMENT_KEY), keys_to_replace
        )


def stream_risk_scores(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    pace: TriggerSettings = TriggerSettings(),
    importance: float = 1,
    trees_dir: str | None = None,
) -> DataFrame:
    """Update each student's predictions at all horizons as clicks and submissions arrive.

    An enrolment is added once it has both, and removed when an unscored submission leaves its grade
    incomplete. The trees and student tables are assumed static: use a new output folder after
    changing them. See `gradecast.plans.stored_trees` for ``trees_dir``.
    """
    tables = streaming_tables(
        spark, source_dir, pace, "student_vle", "student_assessment"
    )
    clicks_df = derived.counted_clicks(tables).select(
        *ENROLMENT_KEY, "date", "sum_click"
    )
    submissions_df = derived.build_submissions(tables).select(SUBMISSION_COLUMNS)
    output = OutputFolder.for_job(spark, output_dir, "stream_risk_scores")
    state = _RiskScoreState(
        StoredTrees(spark, source_dir, trees_dir), output, importance
    )
    run_stream(
        clicks_df.unionByName(submissions_df, allowMissingColumns=True),
        state.apply,
        output,
        pace,
    )
    return state.predictions.read()
