"""Test that every job with a reference SQL query returns the same result as that query."""

import pytest

from gradecast import runtime
from gradecast.definitions import list_defined_results
from gradecast.jobs import JOBS
from tests.support import assert_same_table, run_reference_query, settings


@pytest.mark.parametrize("name", sorted(list_defined_results() & set(JOBS)))
def test_job_matches_reference_query(spark, awkward, name):
    assert_same_table(JOBS[name](spark, awkward), run_reference_query(name, awkward))


@pytest.mark.parametrize(
    "name", ["check_source_rules", "explain_predictions", "naive_bayes_backtest"]
)
def test_results_are_unchanged_with_broadcast_joins_disabled(
    spark, awkward, monkeypatch, name
):
    monkeypatch.setattr(runtime, "MAX_BROADCAST_BYTES", 0)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert_same_table(
            JOBS[name](spark, awkward), run_reference_query(name, awkward)
        )


@pytest.mark.parametrize("name", ["stream_load_monitor", "refresh_changed_courses"])
def test_results_do_not_depend_on_session_time_zone(spark, awkward, name):
    with settings(spark, {"spark.sql.session.timeZone": "America/Los_Angeles"}):
        assert_same_table(
            JOBS[name](spark, awkward), run_reference_query(name, awkward)
        )
