from statistics import fmean

import pytest

from gradecast import runtime
from gradecast.jobs import JOBS
from gradecast.operators.encoding import Vocabulary, sanitize_column_names
from gradecast.operators.scaling import MinMaxBounds
from gradecast.plans.encoding import (
    SCALED,
    build_tree_inputs,
    cut_horizons,
    read_horizons,
)
from gradecast.plans.flat_exports import export_flat_datasets, export_flat_horizon
from gradecast.runtime import local_table
from gradecast.schema import CLICK_MONTHS, CONTEXT_FEATURES, ENROLMENT_KEY, SCORE_SLOTS
from gradecast.sources.outputs import OutputFolder
from gradecast.sources.tables import read_table
from tests.support import (
    assert_same_table,
    run_reference_query,
    plan_of,
    rows_of,
    settings,
)


@pytest.fixture(scope="module")
def letters(spark):
    df = local_table(
        spark, [(1, "b"), (2, "a"), (3, None), (4, "B")], "n int, x string"
    )
    return df, Vocabulary.fit(df.filter("n < 4"), ["x"])


def test_one_hot_sorts_nulls_last_and_encodes_unseen_categories_as_zeros(letters):
    df, vocabulary = letters
    names = rows_of(vocabulary.to_table(), "indicator_index", "indicator_name")
    assert names == list(enumerate(["x__a", "x__b", "x__nan"]))
    encoded_df = vocabulary.with_codes(df).select("n", "x", vocabulary.one_hot())
    expected = [
        (1, 1, [0, 1, 0]),
        (2, 0, [1, 0, 0]),
        (3, 2, [0, 0, 1]),
        (4, -1, [0, 0, 0]),
    ]
    assert rows_of(encoded_df) == expected


def test_one_hot_vectors_decode_to_codes_and_values(letters):
    df, vocabulary = letters
    code = vocabulary.code_from_one_hot("flags", "x")
    encoded_df = vocabulary.with_codes(df).withColumn("flags", vocabulary.one_hot())
    decoded_df = vocabulary.with_values(
        encoded_df.select("n", code.alias("code"), code.alias("x")), ["x"]
    )
    assert rows_of(decoded_df) == [
        (1, 1, "b"),
        (2, 0, "a"),
        (3, 2, None),
        (4, -1, None),
    ]


def test_custom_category_order_sets_codes_after_round_trip(letters):
    df, _ = letters
    vocabulary_df = Vocabulary.fit(
        df.filter("n < 4"), ["x"], {"x": ["absent", None, "b"]}
    ).to_table()
    encoded_df = Vocabulary.from_table(vocabulary_df, ["x"]).with_codes(df)
    assert rows_of(encoded_df) == [(1, 1), (2, 2), (3, 0), (4, -1)]


def test_high_cardinality_column_does_not_prevent_broadcast_of_small_lookup(
    spark, monkeypatch
):
    df = spark.range(100).selectExpr(
        "id", "string(id % 2) AS narrow", "lpad(id, 3) AS wide"
    )
    vocabulary = Vocabulary.fit(df, ["narrow", "wide"])
    monkeypatch.setattr(runtime, "MAX_BROADCAST_BYTES", 1000)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        encoded_df = vocabulary.with_codes(df)
        plan = plan_of(encoded_df, "simple")
        assert (plan.count("BroadcastHashJoin"), plan.count("SortMergeJoin")) == (1, 1)
        assert rows_of(encoded_df) == [(n, n % 2, n) for n in range(100)]


def test_ordinal_codes_follow_custom_age_band_order(spark, medium):
    bands = ["under 25", "25-39", "40-59"]
    encoded_df = JOBS["ordinal_codes"](spark, medium, {"age_band": bands})
    student_info_df = read_table(spark, medium, "student_info").withColumnRenamed(
        "age_band", "band"
    )
    pairs = rows_of(
        encoded_df.join(student_info_df, ENROLMENT_KEY)
        .select("age_band", "band")
        .distinct()
    )
    assert pairs[:3] == list(enumerate(bands))


def test_sanitized_column_names_are_valid_and_unique():
    names = ["x__A b", "x__a b", "x__a.b", "x__a_b_2"]
    assert sanitize_column_names(names) == [
        "x__A_b",
        "x__a_b_2",
        "x__a_b_3",
        "x__a_b_2_2",
    ]


def test_scaling_preserves_nulls_and_does_not_clip(spark):
    rows = [
        (1, 10, 7, None),
        (2, 20, 7, None),
        (3, None, 7, None),
        (4, 30, 7, None),
        (5, 50, 9, 1),
    ]
    df = local_table(spark, rows, "n int, varied int, constant int, empty int")
    bounds = MinMaxBounds.fit(df.filter("n < 5"), df.columns[1:])
    assert rows_of(MinMaxBounds.from_table(bounds.to_table(spark)).scale(df)) == [
        (1, 0.0, 0.0, None),
        (2, 0.5, 0.0, None),
        (3, None, 0.0, None),
        (4, 1.0, 0.0, None),
        (5, 2.0, 2.0, None),
    ]


@pytest.fixture(scope="module")
def stored_horizons(spark, medium, awkward, tmp_path_factory):
    """Return a directory where the edge-case dataset's horizons overwrite the medium dataset's."""
    output_dir = tmp_path_factory.mktemp("horizons")
    for source_dir in (medium, awkward):
        cut_horizons(spark, source_dir, str(output_dir))
    return output_dir


def test_horizons_are_partitioned_and_read_with_partition_filters(
    spark, stored_horizons
):
    for output_format in ("typed", "csv"):
        assert (
            len(
                list(
                    stored_horizons.glob(f"horizons/{output_format}/variant=*/months=*")
                )
            )
            == 14
        )
    horizon_df = read_horizons(OutputFolder(spark, str(stored_horizons)), SCALED, 3)
    assert set(rows_of(horizon_df.selectExpr("variant", "months", "size(scores)"))) == {
        (SCALED, 3, 3)
    }
    assert "PartitionFilters" in plan_of(horizon_df)


def test_tree_inputs_use_latest_stored_horizons(spark, awkward, stored_horizons):
    inputs_df = build_tree_inputs(spark, "not read", str(stored_horizons))
    assert_same_table(inputs_df, run_reference_query("build_tree_inputs", awkward))


def test_flat_horizon_expands_arrays_into_columns(spark, awkward, stored_horizons):
    flat_df = export_flat_horizon(spark, awkward, variant=SCALED, months=2)
    shared_columns = [*ENROLMENT_KEY, *CONTEXT_FEATURES]
    assert flat_df.columns[:11] == [
        *shared_columns,
        *SCORE_SLOTS[:2],
        *CLICK_MONTHS[:2],
    ]
    nested_df = read_horizons(OutputFolder(spark, str(stored_horizons)), SCALED, 2)
    concatenated_df = nested_df.selectExpr(
        *shared_columns, "concat(scores, month_clicks, indicators)"
    )
    assert rows_of(flat_df) == [
        (*row[:-1], *row[-1]) for row in rows_of(concatenated_df)
    ]


def test_flat_datasets_match_stored_horizons_after_round_trip(
    spark, awkward, stored_horizons, tmp_path
):
    vocabulary = run_reference_query("category_vocabulary", awkward).sort_by(
        "indicator_index"
    )
    names = vocabulary["indicator_name"].to_pylist()
    assert len({name.casefold() for name in names}) < len(set(names))
    expected = {}
    for row in spark.read.parquet(str(stored_horizons / "horizons/typed")).collect():
        scores = [score for score in row.scores if score is not None]
        expected[row.variant, row.months, *row[:3]] = (
            7 + 2 * row.months + len(set(names)),
            *[pytest.approx(row[name], rel=1e-14) for name in CONTEXT_FEATURES],
            pytest.approx(fmean(scores)) if scores else None,
            pytest.approx(fmean(row.month_clicks)),
            [name for name, flag in zip(names, row.indicators) if flag],
        )
    actual = export_flat_datasets(spark, awkward, str(tmp_path)).collect()
    assert (
        len(actual) == len(expected)
        and {row[:5]: row[5:] for row in actual} == expected
    )
    assert len(list(tmp_path.glob("flat/variant=*/months=*"))) == 14
