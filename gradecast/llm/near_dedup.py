"""Find near-duplicate documents using MinHash LSH with tensored banding."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    posexplode,
    sort_array,
    xxhash64,
)

from gradecast.llm.common.documents import (
    select_keyed_texts,
    semi_join_documents,
    with_findings,
    anti_join_documents,
)
from gradecast.llm.common.similarity import (
    Banding,
    SimilarityConfig,
    cluster_similar_texts,
)
from gradecast.llm.common.tables import (
    count_by_key,
    skew_aware_join,
    filter_duplicate_keys,
    stored,
)
from gradecast.runtime import materialize


@dataclass(frozen=True)
class TensoredBanding(Banding):
    """LSH banding that keys one hash table on each pair of bands (Andoni and Indyk, 2006).

    The number of minhashes thus grows with the square root of the number of tables. The defaults
    give 435 tables, each keyed on 6 of 90 minhashes, where independent tables would need 2,610.
    The false negative rate is 2 in a million at similarity 0.75, and 1 in 100 million at 0.8.
    """

    bands: int = 30
    rows: int = 3

    def recall(self, similarity: float) -> float:
        p_match = similarity**self.rows
        p_exactly_one = self.bands * p_match * (1 - p_match) ** (self.bands - 1)
        return super().recall(similarity) - p_exactly_one

    def buckets(self, band_keys: DataFrame) -> DataFrame:
        # A pair can only collide if both of its band keys do, so drop unique keys before pairing.
        colliding_keys = filter_duplicate_keys(band_keys, ["key"])
        keys_by_node = colliding_keys.groupBy("node").agg(
            sort_array(collect_list("key")).alias("halves")
        )
        exploded = keys_by_node.select(
            "*", posexplode("halves").alias("index", "first")
        )
        second_key = explode(F.slice("halves", 1, col("index"))).alias("second")
        key_pairs = exploded.select("node", "first", second_key)
        return key_pairs.select("node", xxhash64("first", "second").alias("bucket"))


def _cluster_documents(
    docs: DataFrame, likeness: SimilarityConfig, banding: Banding
) -> DataFrame:
    texts = select_keyed_texts(docs).withColumnRenamed("doc", "place")
    return cluster_similar_texts(texts, banding, likeness).withColumnRenamed(
        "place", "doc"
    )


@stored
def near_duplicate_components(
    docs: DataFrame,
    likeness: SimilarityConfig = SimilarityConfig(),
    banding: Banding = TensoredBanding(),
) -> DataFrame:
    """Return ``doc``, ``n_shingles`` and ``component_id`` (its component's smallest id) per row.

    Texts that are null or have no words match nothing. Rows with a null id are matched as usual,
    and ``component_id`` is null only if every id in the connected component is null. Comparing a
    long text with another takes about 30 times its size in memory.
    """
    clusters = _cluster_documents(docs, likeness, banding)
    min_ids = count_by_key(clusters, ["group"], F.min("doc.doc_id").alias("smallest"))
    labelled = skew_aware_join(
        clusters, materialize(min_ids.filter("n_rows > 1")), ["group"], "left"
    )
    component_id = coalesce("smallest", "doc.doc_id").alias("component_id")
    return labelled.select("doc", "n_shingles", component_id)


def with_duplicate_clusters(
    docs: DataFrame,
    likeness: SimilarityConfig = SimilarityConfig(),
    banding: Banding = TensoredBanding(),
) -> DataFrame:
    """Add the component id as ``cluster``, to separate near duplicates rather than drop them."""
    components = near_duplicate_components(docs, likeness, banding).select(
        "doc", "component_id"
    )
    findings = materialize(components.distinct())
    return with_findings(
        docs, findings, lambda finding: {"cluster": finding["component_id"]}
    )


@stored
def _find_duplicate_documents(
    docs: DataFrame, likeness: SimilarityConfig, banding: Banding
) -> DataFrame:
    """Return documents that are not first in their cluster, or are first but have duplicate rows."""
    clusters = _cluster_documents(docs, likeness, banding).select("doc", "group")
    members = filter_duplicate_keys(clusters, ["group"], F.min("doc").alias("first"))
    doc_counts = count_by_key(
        members, ["doc"], bool_or(expr("doc = first")).alias("is_first")
    )
    return doc_counts.filter("NOT is_first OR n_rows > 1").drop("n_rows")


def drop_near_duplicates(
    docs: DataFrame,
    likeness: SimilarityConfig = SimilarityConfig(),
    banding: Banding = TensoredBanding(),
) -> DataFrame:
    """Keep only the first document of each near-duplicate component, with its columns unchanged.

    Duplicate rows are reduced to one. Rows whose text is null or has no words are all kept.
    """
    duplicates = _find_duplicate_documents(docs, likeness, banding)
    canonical_copies = semi_join_documents(docs, duplicates.filter("is_first"))
    return anti_join_documents(docs, duplicates).union(
        canonical_copies.dropDuplicates(["doc_id", "text"])
    )
