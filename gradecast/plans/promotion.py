"""Champion/challenger promotion: replace stored trees only with clearly better refitted ones."""

from collections.abc import Sequence
from fractions import Fraction
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import broadcast, expr

from gradecast.functions.outcomes import FAIL, PASS
from gradecast.models.tree_fitting import IMPORTANCES, fit_tree_grid, importance_type
from gradecast.models.tree_scoring import predict, prediction_checksum
from gradecast.operators.encoding import Vocabulary
from gradecast.operators.horizons import (
    ORDINAL_CATEGORIES,
    encode_for_trees,
    tree_inputs,
)
from gradecast.operators.sampling import stratified_split
from gradecast.plans import derived
from gradecast.plans.stored_trees import StoredTrees, save_trees
from gradecast.plans.training import IS_TRAINING_ROW
from gradecast.runtime import local_table, materialize, run_concurrently
from gradecast.schema import ENROLMENT_KEY, STUDENT_CATEGORIES, TREE_KEY
from gradecast.sources.outputs import OutputFolder
from gradecast.sources.versions import VersionStore

_COMPARISON_SCHEMA = """months int, n_test bigint, test_fail bigint, old_true_fail bigint,
    old_false_fail bigint, new_true_fail bigint, new_false_fail bigint, old_score double,
    new_score double, n_changed bigint, promoted boolean"""


def weighted_balanced_accuracy(
    counts: Row, true_fail: int, false_fail: int
) -> Fraction:
    """Return the mean per-class recall, with Fail recall weighted by ``importance``."""
    importance = Fraction(str(counts.importance))
    n_pass = counts.n_test - counts.test_fail
    fail_recall = Fraction(true_fail, counts.test_fail or 1)
    pass_recall = Fraction(n_pass - false_fail, n_pass or 1)
    return (importance * fail_recall + pass_recall) / (importance + 1)


def _build_comparison_row(counts: Row, margin: Fraction) -> tuple:
    """Build a comparison row. Exact fractions ensure a gain equal to the margin is rejected."""
    new_counts = counts.new_true_fail, counts.new_false_fail
    new_score = weighted_balanced_accuracy(counts, *new_counts)
    has_both_classes = counts.saw_both_labels and 0 < counts.test_fail < counts.n_test
    base_fields = counts.importance, counts.months, counts.n_test, counts.test_fail
    if not counts.has_old:
        return (
            *base_fields,
            None,
            None,
            *new_counts,
            None,
            float(new_score),
            None,
            has_both_classes,
        )
    old_counts = counts.old_true_fail, counts.old_false_fail
    old_score = weighted_balanced_accuracy(counts, *old_counts)
    promoted = has_both_classes and new_score - old_score > margin
    return (
        *base_fields,
        *old_counts,
        *new_counts,
        float(old_score),
        float(new_score),
        counts.n_changed,
        promoted,
    )


def compare_trees(
    test: DataFrame, old: DataFrame, new: DataFrame, margin: float
) -> DataFrame:
    """Evaluate each new tree and its matching old tree on the same rows and decide on promotion."""
    old_predictions_df, new_predictions_df = (
        predict(test, nodes_df, [*ENROLMENT_KEY, "label"]).withColumnRenamed(
            "prediction", name
        )
        for name, nodes_df in (("old", old), ("new", new))
    )
    confusion_aggs = [
        expr(
            f"count_if({name} = {FAIL} AND label = {label}) AS {name}_{correctness}_fail"
        )
        for name in ("old", "new")
        for correctness, label in (("true", FAIL), ("false", PASS))
    ]
    counts_df = (
        new_predictions_df.join(
            old_predictions_df, [*TREE_KEY, *ENROLMENT_KEY, "label"], "left"
        )
        .groupBy(TREE_KEY)
        .agg(
            expr("count(*) AS n_test"),
            expr(f"count_if(label = {FAIL}) AS test_fail"),
            expr("count_if(old != new) AS n_changed"),
            *confusion_aggs,
        )
    )
    tree_stats = (
        new.filter("node_no = 0")
        .selectExpr(*TREE_KEY, "fail_mass > 0 AND pass_mass > 0 AS saw_both_labels")
        .join(
            old.filter("node_no = 0").selectExpr(*TREE_KEY, "true AS has_old"),
            TREE_KEY,
            "left",
        )
        .join(counts_df, TREE_KEY, "left")
        .fillna(0)
        .collect()
    )
    rows = sorted(
        _build_comparison_row(row, Fraction(str(margin))) for row in tree_stats
    )
    dtype = importance_type(row[0] for row in rows)
    return local_table(
        test.sparkSession, rows, f"importance {dtype}, {_COMPARISON_SCHEMA}"
    )


def _build_shared_vocabulary(trees: StoredTrees, graded_df: DataFrame) -> Vocabulary:
    """Fit a vocabulary on the current data, preserving ordinal codes the saved trees split on."""
    saved_vocab = trees.saved_codes()
    if saved_vocab is None:
        return Vocabulary.fit(graded_df, STUDENT_CATEGORIES)
    codes_df = saved_vocab.only(ORDINAL_CATEGORIES).codes.union(
        Vocabulary.fit(graded_df, ["region"]).codes
    )
    return Vocabulary.from_table(codes_df, STUDENT_CATEGORIES)


def promote_refitted_trees(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    margin: float = 0.01,
    importances: Sequence[float] = IMPORTANCES,
    trees_dir: str | None = None,
) -> DataFrame:
    """Refit the trees and publish a version in which they replace those they clearly outperform.

    Each new tree and the stored tree with the same key are evaluated on the same holdout set. The
    new tree is promoted if its weighted accuracy is higher by more than ``margin``, or if there is
    no matching stored tree. Either way, both classes must be present in the training and test
    sets. All other stored trees are kept.

    The output is a `VersionStore` folder. Each version contains its ``trees`` with their category
    codes, and the ``comparison``. It becomes current only after the reloaded trees reproduce the
    same predictions. The first run publishes the stored trees first to allow a rollback.

    Jobs given this folder as ``trees_dir`` use its current version. Pass it to this job as both
    ``output_dir`` and ``trees_dir`` to compare against the trees promoted by an earlier run.
    """
    stored_trees = StoredTrees(spark, source_dir, trees_dir)
    graded_df = derived.build_graded_features(stored_trees.tables)
    old_nodes_df = stored_trees.nodes()
    vocabulary = _build_shared_vocabulary(stored_trees, graded_df)
    encoded_df = materialize(encode_for_trees(graded_df, vocabulary))
    inputs_df = tree_inputs(stratified_split(encoded_df, "label", ENROLMENT_KEY))
    new_nodes_df = fit_tree_grid(
        inputs_df.filter(IS_TRAINING_ROW), vocabulary, importances
    )
    comparison_df = compare_trees(
        inputs_df.filter(f"NOT {IS_TRAINING_ROW}"), old_nodes_df, new_nodes_df, margin
    )

    promoted_keys_df = broadcast(comparison_df.filter("promoted").select(TREE_KEY))
    promoted_nodes_df = new_nodes_df.select(old_nodes_df.columns).join(
        promoted_keys_df, TREE_KEY, "left_semi"
    )
    nodes_df = materialize(
        old_nodes_df.join(promoted_keys_df, TREE_KEY, "left_anti").union(
            promoted_nodes_df
        )
    )

    output = OutputFolder.for_job(spark, output_dir, "promote_refitted_trees")
    version_store = VersionStore(spark, output.path)
    if version_store.current() is None:
        with version_store.publishing() as baseline_version:
            save_trees(old_nodes_df, vocabulary, baseline_version)
    with version_store.publishing() as version:
        save_trees(nodes_df, vocabulary, version)
        reloaded = StoredTrees(spark, source_dir, version.path_of("trees"))
        expected_checksum, actual_checksum, result_df = run_concurrently(
            spark,
            partial(prediction_checksum, tree_inputs(encoded_df), nodes_df),
            partial(
                prediction_checksum,
                tree_inputs(reloaded.encode(graded_df)),
                reloaded.nodes(),
            ),
            partial(version.write, "comparison", comparison_df),
        )
        if expected_checksum != actual_checksum:
            raise RuntimeError(
                f"The trees in {version.path} predict differently once reloaded."
            )
    return result_df
