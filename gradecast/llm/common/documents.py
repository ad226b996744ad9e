"""Document keys and helpers for joining operator results (annotations) back to documents.

Operators work on narrow tables keyed by a ``doc`` struct. Texts are joined to the annotations only
at the end, and are not shuffled at all if the annotations are small enough to broadcast.
"""

from collections.abc import Callable, Mapping
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_set,
    lit,
    struct,
    xxhash64,
)

from gradecast.llm.common import spans
from gradecast.llm.common.tables import materialize_bucketed, filter_duplicate_keys
from gradecast.runtime import is_broadcastable
from gradecast.sources import folders


def document_key() -> Column:
    """Return a sortable, non-null document key that distinguishes texts sharing the same id."""
    return struct("doc_id", xxhash64("text").alias("text_hash"))


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc`` and ``text``, replacing null text with an empty string."""
    return docs.select(
        document_key().alias("doc"), coalesce("text", lit("")).alias("text")
    )


def _unique_column_name(docs: DataFrame, name: str) -> str:
    return "_" * max(map(len, docs.columns)) + name


def _join_annotations(
    docs: DataFrame, annotations: DataFrame, how: str
) -> tuple[DataFrame, str]:
    """Join materialized annotations to ``docs`` as a struct column with a collision-free name."""
    key_col = _unique_column_name(docs, "key")
    struct_col = _unique_column_name(docs, "found")
    lookup = annotations.select(
        col("doc").alias(key_col), struct("*").alias(struct_col)
    )
    if is_broadcastable(annotations):
        lookup = broadcast(lookup)
    return (
        docs.withColumn(key_col, document_key())
        .join(lookup, key_col, how)
        .drop(key_col),
        struct_col,
    )


def with_findings(
    docs: DataFrame,
    annotations: DataFrame,
    build_columns: Callable[[Column], Mapping[str, Column]],
    how: str = "left",
) -> DataFrame:
    """Add or replace columns using materialized annotations with at most one row per ``doc``.

    ``build_columns`` receives the annotation row as a struct, or null for unmatched documents.
    """
    joined, struct_col = _join_annotations(docs, annotations, how)
    return joined.withColumns(dict(build_columns(col(struct_col)))).drop(struct_col)


def semi_join_documents(docs: DataFrame, doc_keys: DataFrame) -> DataFrame:
    """Return rows whose ``doc`` key is in the materialized ``doc_keys`` table."""
    return _join_annotations(docs, doc_keys, "left_semi")[0]


def anti_join_documents(docs: DataFrame, doc_keys: DataFrame) -> DataFrame:
    """Return rows whose ``doc`` key is not in the materialized ``doc_keys`` table."""
    return _join_annotations(docs, doc_keys, "left_anti")[0]


class Corpus:
    """Documents that can be joined to multiple annotation tables while being shuffled at most once.

    Small tables are broadcast. The first table too large to broadcast triggers a copy of the
    documents bucketed by ``doc``, which later joins reuse. The copy lives as long as the results.
    """

    def __init__(self, docs: DataFrame):
        self.sparkSession = docs.sparkSession
        self.texts = select_keyed_texts(docs)
        self._docs = docs
        self._folder = folders.new_scratch_folder(self.sparkSession)

    @cached_property
    def _bucketed(self) -> DataFrame:
        keyed_docs = self._docs.select(
            document_key().alias("doc"), struct("*").alias("row")
        )
        return materialize_bucketed(keyed_docs, "doc", self._folder)

    def texts_with(self, *joins: tuple[DataFrame, str]) -> DataFrame:
        """Join ``doc`` and ``text`` to materialized tables given as (table, join type) pairs."""
        texts = self.texts
        if not all(is_broadcastable(table) for table, _ in joins):
            texts = self._bucketed.select(
                "doc", coalesce("row.text", lit("")).alias("text")
            )
        for table, how in joins:
            hinted = table.hint(
                "broadcast" if is_broadcastable(table) else "shuffle_hash"
            )
            texts = texts.join(hinted, "doc", how)
        return texts

    def with_findings(
        self,
        annotations: DataFrame,
        build_columns: Callable[[Column], Mapping[str, Column]],
    ) -> DataFrame:
        """Return the same result as the module-level `with_findings` for these documents."""
        if is_broadcastable(annotations):
            return with_findings(self._docs, annotations, build_columns)
        struct_col = _unique_column_name(self._docs, "found")
        lookup = annotations.select("doc", struct("*").alias(struct_col)).hint(
            "shuffle_hash"
        )
        joined = self._bucketed.join(lookup, "doc", "left").select("row.*", struct_col)
        return joined.withColumns(dict(build_columns(col(struct_col)))).drop(struct_col)


def hash128(*columns: Column) -> list[Column]:
    """Return a 128-bit hash as ``high`` and ``low``; 64 bits would collide in a large corpus."""
    return [xxhash64(*columns).alias("high"), xxhash64(lit(1), *columns).alias("low")]


def find_duplicate_spans(windows: DataFrame) -> DataFrame:
    """Return the merged ``spans`` of duplicate windows per ``doc``, excluding first occurrences.

    Each input row has ``doc``, ``start``, ``end`` and the `hash128` of the window's content.
    """
    location = struct("doc", "start")
    occurrences = filter_duplicate_keys(
        windows, ["high", "low"], F.min(location).alias("first")
    )
    duplicate_spans = collect_set(struct("start", "end"))
    duplicates = occurrences.filter(location != col("first"))
    return duplicates.groupBy("doc").agg(spans.merge(duplicate_spans).alias("spans"))
