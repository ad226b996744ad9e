import pandas as pd
import pytest

from gradecast.plans import promotion
from gradecast.plans.promotion import promote_refitted_trees
from gradecast.plans.scoring import predict_stored_trees
from gradecast.plans.stored_trees import StoredTrees
from gradecast.plans.training import export_fitted_trees, stratified_split
from gradecast.schema import ENROLMENT_KEY, TREE_KEY
from gradecast.sources.versions import VersionStore
from tests.awkward import EARLY
from tests.campus import CAMPUS_ROWS, OLD
from tests.support import run_reference_query, rows_of, write_sources


@pytest.fixture(scope="module")
def clear_cut(tmp_path_factory):
    """Write a synthetic course of 100 students with no clicks, who fail if and only if they score 30."""
    student_info = [
        (*OLD, n, "F", "N", "e", "i", "a", 0, 60, "N", "Pass" if n % 2 else "Fail")
        for n in range(100)
    ]
    tables = {
        "student_info": student_info,
        "student_registration": [(*OLD, n, 0, None) for n in range(100)],
        "student_assessment": [
            (1, n, 5, 0, 30.0 + 40 * (n % 2), EARLY) for n in range(100)
        ],
        "student_vle": [(*OLD, n, 1, 0, 0, EARLY) for n in range(100)],
    }
    return write_sources(tmp_path_factory.mktemp("clear"), **{**CAMPUS_ROWS, **tables})


def test_comparison_and_published_version_match_old_and_new_predictions(
    spark, medium, tmp_path
):
    registry = str(tmp_path / "registry")
    key_cols = [*TREE_KEY, *ENROLMENT_KEY]
    comparison = promote_refitted_trees(spark, medium, registry, importances=[1, 3])
    comparison = comparison.toPandas().set_index(TREE_KEY).sort_index()
    export_fitted_trees(spark, medium, str(tmp_path), [1, 3])
    new, published = (
        predict_stored_trees(spark, medium, trees_dir=trees_dir)
        .toPandas()
        .set_index(key_cols)
        .prediction
        for trees_dir in (str(tmp_path / "trees"), registry)
    )
    old = (
        run_reference_query("predict_stored_trees", medium)
        .to_pandas()
        .set_index(key_cols)
        .prediction
    )
    rows = pd.DataFrame({"old": old, "new": new, "published": published}).reset_index()

    test_rows = rows.dropna().merge(
        stratified_split(spark, medium).where("split = 'test'").toPandas()
    )
    for (importance, months), group in test_rows.groupby(TREE_KEY):
        row = comparison.loc[importance, months]
        is_fail = group.label == 0
        assert (row.n_test, row.test_fail) == (len(group), is_fail.sum())
        assert row.n_changed == (group.old != group.new).sum()
        for name in ("old", "new"):
            predicted_fail = group[name] == 0
            recall = predicted_fail[is_fail].mean()
            specificity = 1 - predicted_fail[~is_fail].mean()
            score = (importance * recall + specificity) / (importance + 1)
            assert row[f"{name}_true_fail"] == predicted_fail[is_fail].sum()
            assert row[f"{name}_false_fail"] == predicted_fail[~is_fail].sum()
            assert row[f"{name}_score"] == pytest.approx(score)
        assert row.promoted == (row.new_score - row.old_score > 0.01)

    assert len(comparison) == 14 and 0 < comparison.promoted.sum() < 14
    is_promoted = rows.set_index(TREE_KEY).index.isin(
        comparison.index[comparison.promoted]
    )
    assert (rows.published == rows.new.where(is_promoted, rows.old)).all()


def test_promotion_handles_margins_missing_trees_reruns_and_rollback(
    spark, clear_cut, tmp_path
):
    registry = str(tmp_path)

    def run_promotion(margin: float) -> list[tuple]:
        trees_dir = registry if VersionStore(spark, registry).current() else None
        comparison = promote_refitted_trees(
            spark, clear_cut, registry, margin, [1], trees_dir
        )
        return rows_of(
            comparison.where("months <= 3").drop("importance", "n_test", "test_fail")
        )

    # The stored trees are perfect at month 1, always predict fail at month 2, and are missing after that.
    assert run_promotion(margin=0.5) == [
        (1, 5, 0, 5, 0, 1, 1, 0, False),
        (2, 5, 5, 5, 0, 0.5, 1, 5, False),
        (3, None, None, 5, 0, None, 1, None, True),
    ]
    assert [row[-1] for row in run_promotion(margin=0.49)] == [False, True, False]
    assert (
        StoredTrees(spark, clear_cut, registry).nodes().where("node_no = 0").count()
        == 8
    )

    VersionStore(spark, registry).make_current(1)
    assert VersionStore(spark, registry).history() == [1, 2, 3, 1]
    assert (
        rows_of(StoredTrees(spark, clear_cut, registry).nodes())
        == CAMPUS_ROWS["stored_trees"]
    )


def test_promotion_requires_both_classes_in_test_set(spark, tmp_path):
    comparison = promote_refitted_trees(
        spark, write_sources(tmp_path, **CAMPUS_ROWS), importances=[1.5]
    )
    assert (
        rows_of(comparison, "importance", "n_test", "promoted") == [(1.5, 1, False)] * 7
    )


def test_version_failing_reload_validation_never_becomes_current(
    spark, clear_cut, tmp_path, monkeypatch
):
    original_save = promotion.save_trees

    def save_incomplete_trees(nodes, *args):
        return original_save(nodes.where("months < 7"), *args)

    monkeypatch.setattr(promotion, "save_trees", save_incomplete_trees)
    with pytest.raises(RuntimeError, match="predict differently"):
        promote_refitted_trees(spark, clear_cut, str(tmp_path), importances=[1])
    versions = VersionStore(spark, str(tmp_path))
    assert versions.history() == [1]
    with pytest.raises(ValueError, match="no complete version"):
        versions.make_current(2)


def test_publishing_is_atomic_when_interrupted(spark, tmp_path, monkeypatch):
    versions = VersionStore(spark, str(tmp_path))

    def publish(n_rows: int, interrupt_after: str = "") -> None:
        with versions.publishing() as version:
            for name in ("first", "second"):
                version.write(name, spark.range(n_rows))
                if name == interrupt_after:
                    raise InterruptedError

    def get_current_row_counts() -> list[int]:
        return [versions.current().read(name).count() for name in ("first", "second")]

    def interrupt(*_):
        raise InterruptedError

    publish(1)
    monkeypatch.setattr(VersionStore, "make_current", interrupt)
    for interrupt_after in ("first", "second", "the commit"):
        with pytest.raises(InterruptedError):
            publish(2, interrupt_after)
        assert get_current_row_counts() == [1, 1]
    monkeypatch.undo()
    publish(3)
    assert get_current_row_counts() == [3, 3] and versions.history() == [1, 5]
