"""Test per-period activity metrics on synthetic data."""

import re

import pytest

from gradecast.operators import engagement
from gradecast.runtime import local_table, materialize
from gradecast.schema import ENROLMENT_DDL
from tests.campus import NEW
from tests.support import plan_of, rows_of, settings

METRIC_COLUMNS = ["clicks", "active_days", "n_submitted", "mean_score", "clicks_so_far"]
INACTIVE_METRICS = (0, 0, 0, None)


@pytest.fixture
def activity(spark):
    def create_df(rows, extra_ddl=""):
        return local_table(
            spark, [(*NEW, *row) for row in rows], ENROLMENT_DDL + extra_ddl
        )

    def build_activity(student_ids, clicks=(), submissions=(), periods=2):
        enrolments_df = create_df([(student_id,) for student_id in student_ids])
        clicks_df = create_df(clicks, ", date int, sum_click bigint")
        submissions_df = create_df(submissions, ", date_submitted int, score double")
        materialized_dfs = map(materialize, (enrolments_df, clicks_df, submissions_df))
        return engagement.activity_by_period(*materialized_dfs, 7, periods)

    return build_activity


def test_fills_inactive_periods_before_between_and_after_activity(activity):
    clicks = [(1, 7, 2), (1, 7, 2), (1, 8, 0), (1, 28, 5), (1, 42, 99), (1, None, 99)]
    submissions = [
        (1, 21, 10.0),
        (1, 22, 30.0),
        (1, 22, None),
        (1, 28, None),
        (1, None, 99.0),
    ]
    assert rows_of(
        activity([1], clicks, submissions, periods=6), "period", *METRIC_COLUMNS
    ) == [
        (1, *INACTIVE_METRICS, 0),
        (2, 4, 2, 0, None, 4),
        (3, *INACTIVE_METRICS, 4),
        (4, 0, 0, 3, 20.0, 4),
        (5, 5, 1, 1, None, 9),
        (6, *INACTIVE_METRICS, 9),
    ]


def test_null_join_keys_do_not_match_and_duplicates_are_preserved(activity):
    clicks = [(None, 0, 9), (1, -3, 4), (2, 0, 9)]
    submissions = [(None, 0, 50.0)]
    ranked_df = engagement.with_click_percentile_rank(
        activity([None, 1, 1], clicks, submissions)
    )
    assert rows_of(
        ranked_df, "id_student", "period", *METRIC_COLUMNS, "share_below"
    ) == [
        (None, 1, *INACTIVE_METRICS, 0, 0.0),
        (None, 2, *INACTIVE_METRICS, 0, 0.0),
        *[(1, 1, 4, 1, 0, None, 8, 1 / 3)] * 2,
        *[(1, 2, *INACTIVE_METRICS, 8, 1 / 3)] * 2,
    ]


def test_empty_logs_yield_inactive_periods_and_empty_enrolments_yield_no_rows(activity):
    assert rows_of(activity([1]), "period", *METRIC_COLUMNS) == [
        (1, *INACTIVE_METRICS, 0),
        (2, *INACTIVE_METRICS, 0),
    ]
    assert engagement.with_click_percentile_rank(activity([], [(1, 0, 1)])).isEmpty()


def test_periods_are_exploded_after_shuffles_sized_for_output(
    spark, activity, monkeypatch
):
    monkeypatch.setattr(engagement, "_PERIODS_PER_TASK", 2, raising=False)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        downstream_plan, upstream_plan = plan_of(activity(range(9)), "simple").split(
            "Generate"
        )
    assert "Exchange" not in downstream_plan and "Sort" not in downstream_plan
    partition_counts = re.findall(
        r"Exchange hashpartitioning\(.*, (\d+)\)", upstream_plan
    )
    assert len(partition_counts) == 4 and partition_counts[:2] == ["9", "9"]
