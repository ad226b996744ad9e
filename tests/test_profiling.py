import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, desc

from gradecast.operators import ordering, profiling
from gradecast.operators.feature_analysis import find_best_thresholds
from gradecast.operators.ordering import row_at, running_totals
from gradecast.plans import estimates
from gradecast.plans.feature_reports import best_single_cutoffs
from gradecast.plans.profiling import profile_source_tables
from gradecast.runtime import local_table, materialize
from gradecast.schema import COURSE_KEY, SOURCE_TABLES
from tests.support import run_reference_query, plan_of, rows_of, settings

MANY_PARTITIONS_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "13",
}


def numbers(spark, *values):
    return local_table(spark, [(value,) for value in values], "x double")


def histogram(spark, values, bins):
    counts = profiling.count_values(numbers(spark, *values), ["x"], "double")
    histogram_df = profiling.histograms(
        profiling.union_tables({"t": counts}), {"t": {"x": bins}}
    )
    return [n for _, n in rows_of(histogram_df, "bin", "n")]


def test_running_totals_accumulate_across_partitions(spark):
    df = spark.range(500).selectExpr("if(id % 10 = 0, id % 3, 7) AS lot", "id")
    with settings(spark, MANY_PARTITIONS_CONF):
        totals = running_totals(
            df, ["lot"], [desc("id")], {"ids": col("id")}
        ).toPandas()
    grouped_ids = totals.sort_values("id", ascending=False).groupby("lot").id
    assert (totals.ids_before + totals.id).equals(grouped_ids.cumsum().sort_index())
    assert totals.ids_total.equals(grouped_ids.transform("sum").sort_index())


@pytest.mark.parametrize("size", [2, 4, 1001])
def test_summary_statistics_match_numpy(spark, size):
    rng = np.random.default_rng(size)
    values = 1e9 + np.where(rng.random(size) < 1 / 3, 0.5, rng.normal(size=size))
    with settings(spark, MANY_PARTITIONS_CONF):
        stats = profiling.describe_numeric(numbers(spark, *values, None), ["x"]).first()
    assert stats.n == size
    assert stats.stddev == pytest.approx(values.std(ddof=1), rel=1e-6)
    actual = [
        stats.mean,
        stats.min_value,
        stats.p25,
        stats.p50,
        stats.p75,
        stats.max_value,
    ]
    expected = [values.mean(), *np.percentile(values, [0, 25, 50, 75, 100])]
    assert actual == pytest.approx(expected, abs=1e-5, rel=0)


@pytest.mark.parametrize("values", [(), (None,)])
def test_describe_numeric_handles_empty_and_all_null_columns(spark, values):
    stats_df = profiling.describe_numeric(numbers(spark, *values), ["x"])
    assert rows_of(stats_df) == [("x", 0, *[None] * 7)]


def test_histogram_bins(spark):
    assert histogram(spark, [0, 1, 2, 10, None], 5) == [2, 1, 0, 0, 1]
    assert histogram(spark, [7, 7], 4) == [0, 0, 2, 0]
    assert histogram(spark, [None], 4) == []
    # As doubles, 0.1 is slightly above 1/10 and 0.3 is slightly below 3/10.
    assert histogram(spark, [0, 0.1, 0.3, 1], 10) == [1, 1, 1, 0, 0, 0, 0, 0, 0, 1]


def test_row_at_returns_row_at_sorted_index(spark):
    df = numbers(spark, 3, 1, 2)
    assert rows_of(row_at(df, ["x"], 1)) == [(2,)]
    assert rows_of(row_at(df, ["x"], 3)) == []


def test_row_at_handles_multiple_partitions_nulls_and_ties(spark):
    keys = [
        (None, None),
        (None, 5),
        ("A", 1),
        ("a", None),
        *[("a", 2)] * 3,
        ("b", 0),
        ("é", -1),
    ]
    df = local_table(spark, keys[::-1], "name string, slice int").repartition(3)
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        actual = [
            rows_of(row_at(df, df.columns, index)) for index in range(len(keys) + 1)
        ]
    assert actual == [*[[key] for key in keys], []]
    assert row_at(df.limit(0), ["name"], 0).isEmpty()


def test_row_at_does_not_shuffle_or_materialize_non_key_columns(spark, monkeypatch):
    source_df = materialize(
        spark.range(1000).selectExpr("-id AS id", "string(id) AS feature")
    )
    plans = []

    def materialize_spy(df):
        plans.append(plan_of(df))
        return materialize(df)

    monkeypatch.setattr(ordering, "materialize", materialize_spy)
    result = row_at(source_df, ["id"], 990)
    assert rows_of(result) == [(-9, "9")]
    assert len(plans) == 1 and "feature" not in plans[0]
    assert "Exchange" not in plan_of(result) and "EqualNullSafe(id,-9)" in plan_of(
        result
    )


def test_profile_report_is_complete(spark, medium, tmp_path):
    profile_source_tables(spark, medium, str(tmp_path))
    for name in SOURCE_TABLES:
        assert len(pd.read_csv(next(tmp_path.glob(f"examples/{name}/*.csv")))) == 5
    for name in ("statistics", "histograms", "value_counts"):
        assert len(pd.read_parquet(tmp_path / name))


def split_impurity(values, labels, threshold):
    weights = 1 / np.bincount(labels)[labels]
    weighted_gini = 0
    for mask in (values <= threshold, values > threshold):
        fail_share = np.average(labels[mask] == 0, weights=weights[mask])
        weighted_gini += weights[mask].sum() * 2 * fail_share * (1 - fail_share)
    return weighted_gini / weights.sum()


def assert_best_split(actual, values, labels):
    distinct = np.unique(values)
    candidates = (distinct[1:] + distinct[:-1]) / 2
    min_impurity = min(
        split_impurity(values, labels, threshold) for threshold in candidates
    )
    assert actual.threshold in candidates
    assert actual.impurity == pytest.approx(min_impurity)
    assert split_impurity(values, labels, actual.threshold) == pytest.approx(
        min_impurity
    )
    assert (actual.n_left, actual.n) == (
        (values <= actual.threshold).sum(),
        len(values),
    )


def test_best_cutoffs_match_exhaustive_threshold_search(spark, awkward):
    observations = (
        run_reference_query("tree_input_values", awkward).to_pandas().dropna()
    )
    groups = observations.groupby(["months", "feature"])
    cutoffs = best_single_cutoffs(spark, awkward).collect()
    assert len(cutoffs) == 70
    for cutoff in cutoffs:
        group = groups.get_group((cutoff.months, cutoff.feature))
        assert_best_split(cutoff, group.value.to_numpy(), group.label.to_numpy(int))


def test_best_cutoffs_handle_multiple_partitions_single_class_and_constant_values(
    spark,
):
    rows = [("mixed", float(n), int(n > 4)) for n in range(9)]
    rows += [("one class", 1.0, 0), ("one class", 2.0, 0)]
    rows += [("constant", 1.0, 0), ("constant", 1.0, 1)]
    with settings(spark, MANY_PARTITIONS_CONF):
        df = local_table(spark, rows, "kind string, value double, label int")
        actual = rows_of(find_best_thresholds(df, ["kind"]))
    assert actual == [("mixed", 4.5, 0, 5, 9), ("one class", 1.5, 0, 1, 2)]


def assert_near_rank(values, estimate, quantile, rank_error):
    assert estimate in values
    assert (values < estimate).sum() <= (quantile + rank_error) * len(values) + 1
    assert (values <= estimate).sum() >= (quantile - rank_error) * len(values) - 1


def test_approximate_quartiles_are_within_rank_error(spark, medium):
    columns = (
        run_reference_query("source_numbers", medium)
        .to_pandas()
        .groupby(["table_name", "column_name"])
    )
    quartiles = estimates.approx_source_quartiles(spark, medium).collect()
    assert len(quartiles) == 3 * columns.ngroups
    for row in quartiles:
        values = (
            columns.value.get_group((row.table_name, row.column_name))
            .dropna()
            .to_numpy()
        )
        assert row.n == len(values)
        assert_near_rank(values, row.value, row.percent / 100, 0.001)


def test_click_benchmarks_are_within_rank_error(spark, large):
    courses = (
        run_reference_query("monthly_clicks", large).to_pandas().groupby(COURSE_KEY)
    )
    benchmarks = estimates.approx_click_benchmarks(spark, large).collect()
    assert len(benchmarks) == 7 * courses.ngroups
    for row in benchmarks:
        values = courses.get_group(row[:2])[f"vle_click_month_{row.month}"].to_numpy()
        assert row.n == len(values)
        for quantile, value in ((0.1, row.p10), (0.5, row.p50), (0.9, row.p90)):
            assert_near_rank(values, value, quantile, 0.001)


def test_active_student_estimates_are_within_five_percent(spark, large):
    clicks = (
        run_reference_query("counted_clicks", large)
        .select([*COURSE_KEY, "month", "id_student"])
        .to_pandas()
    )
    groups = (
        pd.concat([clicks, clicks.assign(month=0)])
        .groupby([*COURSE_KEY, "month"])
        .id_student
    )
    exact_counts = groups.agg(["size", "nunique"])
    approx_counts = estimates.approx_active_students(spark, large).collect()
    assert len(approx_counts) == len(exact_counts)
    for row in approx_counts:
        n_rows, n_students = exact_counts.loc[row[:3]]
        assert row.n_rows == n_rows
        assert abs(row.n_students - n_students) <= max(2, 0.05 * n_students)
