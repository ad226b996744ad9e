"""Save and load the fitted trees used by the scoring and explanation jobs.

By default, trees are read from the source folder's ``stored_trees``. That table has no category
codes, so the vocabulary is fitted on the current data. If ``trees_dir`` points to a ``trees``
folder written by a training job, both the trees and the codes are read from it. It can also point
to the output of `promote_refitted_trees`, in which case the current version is used.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from gradecast.models.tree_design import STANDARD_TREES
from gradecast.operators.encoding import Vocabulary
from gradecast.operators.horizons import explode_horizons, encode_for_trees
from gradecast.plans import derived
from gradecast.runtime import local_table, run_concurrently
from gradecast.schema import HORIZONS, STUDENT_CATEGORIES, TABLE_SCHEMAS
from gradecast.sources.outputs import OutputFolder
from gradecast.sources.tables import SourceTables
from gradecast.sources.versions import VersionStore


def save_trees(
    nodes: DataFrame, vocabulary: Vocabulary, output: OutputFolder
) -> DataFrame:
    """Save a node table with its feature lists and vocabulary, and return the reloaded nodes."""
    spark = output.spark
    folder = output.subfolder("trees")
    numeric_features = [
        (months, name)
        for months in HORIZONS
        for name in STANDARD_TREES.columns_at(months)
    ]
    indicators_df = explode_horizons(
        STANDARD_TREES.indicators(vocabulary).select("indicator_name")
    )
    features_df = local_table(
        spark, numeric_features, "months int, feature string"
    ).union(indicators_df)
    reloaded_df, *_ = run_concurrently(
        spark,
        partial(folder.write, "nodes", nodes),
        partial(folder.write, "features", features_df),
        partial(folder.write, "vocabulary", vocabulary.to_table()),
    )
    return reloaded_df


def _resolve_trees_folder(spark: SparkSession, trees_dir: str) -> OutputFolder:
    version = VersionStore(spark, trees_dir).current()
    return version.subfolder("trees") if version else OutputFolder(spark, trees_dir)


class StoredTrees:
    """Loads fitted trees and encodes a source folder's students for scoring."""

    def __init__(
        self, spark: SparkSession, source_dir: str, trees_dir: str | None = None
    ):
        self.tables = SourceTables(spark, source_dir)
        self._saved = _resolve_trees_folder(spark, trees_dir) if trees_dir else None

    def nodes(self, importance: float | None = None) -> DataFrame:
        """Return the node table for all trees, optionally filtered by ``importance``."""
        if self._saved:
            nodes = self._saved.read("nodes").select(
                TABLE_SCHEMAS["stored_trees"].names
            )
        else:
            nodes = self.tables["stored_trees"]
        return (
            nodes
            if importance is None
            else nodes.filter(col("importance") == importance)
        )

    def saved_codes(self) -> Vocabulary | None:
        """Return the vocabulary the trees were fitted with, or None if it was not saved."""
        if self._saved is None:
            return None
        return Vocabulary.from_table(self._saved.read("vocabulary"), STUDENT_CATEGORIES)

    def encode(self, graded_df: DataFrame, unseen: int = -1) -> DataFrame:
        """Encode all graded rows of the feature table with the category codes the trees expect."""
        return encode_for_trees(graded_df, self.saved_codes(), unseen)

    def students(self) -> DataFrame:
        """Return one encoded row per enrolment that the trees can score."""
        return self.encode(derived.build_graded_features(self.tables))
