"""Resumable end-to-end study pipeline, from source tables to trees, scores and explanations."""

import json
import logging
import uuid
from collections.abc import Callable, Sequence
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from gradecast.models import explanations
from gradecast.models.tree_fitting import IMPORTANCES, fit_tree_grid
from gradecast.models.tree_scoring import route_to_leaves
from gradecast.operators.encoding import Vocabulary
from gradecast.operators.enrolments import filter_graded
from gradecast.operators.horizons import encode_for_trees, tree_inputs
from gradecast.operators.ordering import row_at
from gradecast.operators.sampling import stratified_split
from gradecast.plans import derived, encoding, explaining, features, training
from gradecast.plans.stored_trees import save_trees
from gradecast.runtime import materialize, run_concurrently
from gradecast.schema import (
    ENROLMENT_KEY,
    EXTENDED_SCHEMA,
    HORIZONS,
    SOURCE_TABLES,
    STUDENT_CATEGORIES,
    TABLE_SCHEMAS,
)
from gradecast.sources import folders
from gradecast.sources.outputs import OutputFolder
from gradecast.sources.tables import SourceTables, check_schemas, table_path

logger = logging.getLogger(__name__)


class _StudyPipeline:
    """Study pipeline stages. Each reads only source tables or the outputs of upstream stages."""

    def __init__(self, tables: SourceTables, output: OutputFolder):
        self.tables = tables
        self.output = output

    def run(
        self, stage: Callable[..., None], upstream: object, *settings: object
    ) -> str:
        """Run a stage unless it has already completed with the same input and settings.

        Returns the output ID, which downstream stages take as ``upstream``. Rerunning a stage
        generates a new ID, which invalidates all downstream stages.
        """
        spark, name = self.output.spark, stage.__name__
        marker = self.output.path_of(f"_stages/{name}")
        cache_key = json.dumps([upstream, settings])
        output_id, _, stored_key = (folders.read_marker(spark, marker) or "").partition(
            " "
        )
        if stored_key == cache_key:
            logger.info("Reusing stage %s", name)
            return output_id
        logger.info("Running stage %s", name)
        folders.write_marker(spark, marker, "unfinished")
        stage(*settings)
        output_id = uuid.uuid4().hex
        folders.write_marker(spark, marker, f"{output_id} {cache_key}")
        return output_id

    def _graded(self) -> DataFrame:
        return filter_graded(self.output.read("extended", EXTENDED_SCHEMA))

    def _trees(self) -> DataFrame:
        return self.output.read("trees/nodes").select(
            TABLE_SCHEMAS["stored_trees"].names
        )

    @cached_property
    def _vocabulary(self) -> Vocabulary:
        return Vocabulary.fit(self._graded(), STUDENT_CATEGORIES)

    @cached_property
    def _split(self) -> DataFrame:
        encoded = materialize(encode_for_trees(self._graded(), self._vocabulary))
        return stratified_split(encoded, "label", ENROLMENT_KEY)

    def prepare(self) -> None:
        features.write_prepared(self.tables, self.output)

    def extend(self) -> None:
        features.write_extended(derived.build_base_features(self.tables), self.output)

    def normalize(self) -> None:
        encoding.write_normalized(self._graded(), self.output)

    def cut(self) -> None:
        encoding.write_horizons(*encoding.read_normalized(self.output), self.output)

    def fit(self, importances: Sequence[float]) -> None:
        train = tree_inputs(self._split.filter(training.IS_TRAINING_ROW))
        nodes = fit_tree_grid(train, self._vocabulary, importances)
        save_trees(nodes, self._vocabulary, self.output)

    def score(self, importances: Sequence[float]) -> None:
        scores = training.score_grid(tree_inputs(self._split), self._trees())
        training.write_scores(scores, importances, self.output)

    def explain(self, importance: float, months: int, index: int) -> None:
        nodes = self._trees().filter(f"importance = {importance} AND months = {months}")
        keep_cols = [*ENROLMENT_KEY, "label", "split"]
        routed = route_to_leaves(tree_inputs(self._split, [months]), nodes, keep_cols)
        explained = explanations.explain(
            routed, explanations.build_rule_table(nodes), keep_cols
        )
        test_rows = self.output.write("explanations", explained).filter(
            "split = 'test'"
        )
        explaining.write_report(row_at(test_rows, ENROLMENT_KEY, index), self.output)


def run_risk_study(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    importances: Sequence[float] = IMPORTANCES,
    importance: float | None = None,
    months: int = 6,
    index: int = 5,
) -> DataFrame:
    """Build the feature tables and per-horizon datasets, then fit, score and explain the trees.

    Returns each labelled student's leaf, prediction, rules and contrastive rules from the tree for
    the given ``importance`` (the lowest by default) and horizon. Also writes a text report for the
    test student at position ``index``. A rerun with the same ``output_dir`` executes only stages
    that did not complete, or whose inputs or settings have changed.
    """
    importances = sorted(set(importances))
    importance = min(importances) if importance is None else importance
    if importance not in importances or months not in HORIZONS:
        raise ValueError(
            f"The tree of {importance=} and {months=} is not among those fitted."
        )
    check_schemas(spark, source_dir, SOURCE_TABLES)
    output = OutputFolder.for_job(spark, output_dir, "run_risk_study")
    study = _StudyPipeline(SourceTables(spark, source_dir), output)

    paths = [table_path(spark, source_dir, name) for name in SOURCE_TABLES]
    fingerprints = [folders.fingerprint(spark, path) for path in paths]
    extended_id = study.run(study.extend, fingerprints)

    def build_datasets() -> None:
        study.run(study.cut, study.run(study.normalize, extended_id))

    def build_models() -> None:
        trees_id = study.run(study.fit, extended_id, importances)
        run_concurrently(
            spark,
            partial(study.run, study.score, trees_id, importances),
            partial(study.run, study.explain, trees_id, importance, months, index),
        )

    run_concurrently(
        spark,
        partial(study.run, study.prepare, fingerprints),
        build_datasets,
        build_models,
    )
    return output.read("explanations").select(
        *ENROLMENT_KEY,
        "label",
        "split",
        "leaf_no",
        "prediction",
        "rules",
        "contrastive",
    )
