"""A multiclass decision tree for the four final results, with contrastive explanations."""

from pyspark.sql import DataFrame, SparkSession

from gradecast.functions.outcomes import encode_outcome
from gradecast.models.explanations import (
    explain_against_all_foils,
    build_multiclass_rule_table,
)
from gradecast.models.tree_design import OUTCOME_TREES
from gradecast.models.tree_fitting import fit_trees
from gradecast.models.tree_scoring import route_to_leaves
from gradecast.operators.horizons import tree_inputs
from gradecast.operators.sampling import stratified_split
from gradecast.plans import derived
from gradecast.plans.stored_trees import save_trees
from gradecast.plans.training import IS_TRAINING_ROW
from gradecast.schema import ENROLMENT_KEY
from gradecast.sources.outputs import OutputFolder
from gradecast.sources.tables import SourceTables


def explain_four_outcomes(
    spark: SparkSession, source_dir: str, output_dir: str | None = None, months: int = 6
) -> DataFrame:
    """Predict Fail, Withdrawn, Pass or Distinction with a tree and add contrastive explanations.

    Students at risk of withdrawing need different support from those at risk of failing. The tree
    is fitted on the same training split as the pass/fail trees, with balanced class weights, and
    is saved in ``trees``. Each student's row has the leaf's ``path`` (as L and R steps) and its
    ``rules``. For every other outcome the tree can predict, ``foils`` holds the nearest such leaf
    and the rules of that leaf the student violates. The result is empty without training rows.
    """
    encoded_df, vocabulary = derived.build_tree_rows(SourceTables(spark, source_dir))
    enrolments_df = stratified_split(encoded_df, "label", ENROLMENT_KEY).unionByName(
        encoded_df.filter("label IS NULL"), allowMissingColumns=True
    )
    inputs_df = tree_inputs(enrolments_df, [months]).withColumn(
        "label", encode_outcome()
    )
    tree_df = fit_trees(
        inputs_df.filter(IS_TRAINING_ROW), vocabulary, [(1, months)], OUTCOME_TREES
    )

    output = OutputFolder.for_job(spark, output_dir, "explain_four_outcomes")
    nodes_df = save_trees(tree_df.filter("n_rows > 0"), vocabulary, output)
    keep_cols = [*ENROLMENT_KEY, "label", "split"]
    routed_df = route_to_leaves(inputs_df, nodes_df, keep_cols, OUTCOME_TREES)
    explanations_df = explain_against_all_foils(
        routed_df, build_multiclass_rule_table(nodes_df, OUTCOME_TREES), keep_cols
    )
    return output.write(
        "explanations", explanations_df.withColumnRenamed("label", "outcome")
    )
