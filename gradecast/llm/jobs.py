"""Jobs that run each corpus operator on a source directory and return a per-row report.

It must hold ``documents``, ``labels``, ``benchmark`` and ``pages`` as Parquet files or directories.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    coalesce,
    col,
    crc32,
    get,
    lit,
    octet_length,
    regexp_count,
    reverse,
    sha2,
    size,
    sort_array,
    substring_index,
    when,
    xxhash64,
    zeroifnull,
)

from gradecast.llm import decontamination, pii, warc
from gradecast.llm.collocations import mine_collocations
from gradecast.llm.common import spans
from gradecast.llm.common.documents import with_findings
from gradecast.llm.common.tables import stored
from gradecast.llm.common.tokens import load_tokenizer, token_count
from gradecast.llm.compression_classifier import CompressionClassifier
from gradecast.llm.line_dedup import remove_repeated_lines
from gradecast.llm.near_dedup import near_duplicate_components, with_duplicate_clusters
from gradecast.llm.packing import BY_SHARE, SEQUENCE_TOKENS, SourceLimit, pack_sequences
from gradecast.llm.passage_dedup import remove_repeated_passages
from gradecast.llm.quality import assess_quality
from gradecast.llm.suffix_dedup import remove_repeated_bytes
from gradecast.llm.token_counts import apply_edits, build_token_trees
from gradecast.llm.warc.reader import field_value
from gradecast.llm.warc.writer import PAGE_ID_FIELD
from gradecast.runtime import materialize
from gradecast.sources import folders

PII_KEY_SETTING = "spark.gradecast.pii.secret"


def read_corpus_table(
    spark: SparkSession, source_dir: str, table_name: str
) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{table_name}.parquet")


def _read_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_corpus_table(spark, source_dir, "documents")


def _get_pii_key(spark: SparkSession) -> bytes | None:
    return spark.conf.get(PII_KEY_SETTING, "").encode() or None


def _count_words(text_col: str, char_pattern: str = spans.NON_WHITESPACE) -> Column:
    return zeroifnull(regexp_count(text_col, lit(f"{char_pattern}+"))).cast("long")


def quality_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's base counts, rule votes, probability of being good, and verdict."""
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    assessed = assess_quality(_read_documents(spark, source_dir))
    return assessed.select(
        "doc.doc_id", *count_cols, "base_failed", "kept", "p_good", "votes"
    )


def token_counts(
    spark: SparkSession, source_dir: str, vocabulary: str | None = None
) -> DataFrame:
    """Return each document's token count before and after PII replacement.

    The second count is computed incrementally from the document's segment tree and the edits.
    ``n_chars_encoded`` is the number of characters that had to be re-encoded.
    """
    docs = _read_documents(spark, source_dir)
    tokenizer = load_tokenizer(spark, vocabulary)
    trees = build_token_trees(docs, tokenizer)
    replacements = pii.find_replacements(docs, _get_pii_key(spark))
    # Apply edits in reverse order so that the offsets of the remaining edits stay valid.
    reversed_edits = replacements.withColumn("edits", reverse("edits"))
    edited = with_findings(
        docs, reversed_edits, lambda finding: {"edits": finding["edits"]}, "inner"
    )
    recounted = apply_edits(edited, trees, tokenizer).select(
        col("previous").alias("doc"),
        col("n_tokens").alias("recount"),
        "n_chars_encoded",
    )
    return trees.join(recounted.distinct(), "doc", "left").select(
        "doc.doc_id",
        "n_tokens",
        coalesce("recount", "n_tokens").alias("n_tokens_edited"),
        zeroifnull("n_chars_encoded").alias("n_chars_encoded"),
    )


def benchmark_overlap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's benchmark overlap in words, and a digest of the matched item ids."""
    docs = _read_documents(spark, source_dir)
    with_counts = docs.withColumn(
        "n_words", _count_words("text", decontamination.LETTER)
    )
    benchmark = read_corpus_table(spark, source_dir, "benchmark")
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return decontamination.mark_contamination(with_counts, benchmark).select(
        "doc_id",
        "n_words",
        spans.total_span_length(col("hit_spans")).alias("n_hit"),
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        (size("hit_spans") > 0).alias("contaminated"),
    )


def repeated_bytes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count each document's bytes in duplicate substrings, and hash the remaining bytes."""
    return remove_repeated_bytes(_read_documents(spark, source_dir)).select(
        "doc_id",
        zeroifnull(octet_length("text")).cast("long").alias("n_bytes"),
        spans.total_span_length(col("removed_spans")).alias("n_removed"),
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def pseudonymised_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replace each document's PII with surrogates, using the key in `PII_KEY_SETTING` if set."""
    pseudonymised = pii.replace_personal_data(
        _read_documents(spark, source_dir), _get_pii_key(spark)
    )
    return pseudonymised.select(
        "doc_id",
        "text",
        size("edits").cast("long").alias("n_replaced"),
        sort_array(array_distinct("edits.kind")).alias("kinds"),
    )


def pack_documents(
    docs: DataFrame,
    vocabulary: str | None = None,
    capacity: int = SEQUENCE_TOKENS,
    max_per_source: SourceLimit = BY_SHARE,
    cluster: str | None = "cluster",
) -> DataFrame:
    """Apply `pack_sequences` to documents, each followed by one end-of-text token.

    ``cluster`` names the column of duplicate cluster ids, such as the one added by
    `with_duplicate_clusters`. If it is absent, documents are clustered by exact text, and null and
    empty texts are left unclustered. A long text takes about 10 times its size in memory.
    """
    text = col("text")
    n_tokens = token_count(text, load_tokenizer(docs.sparkSession, vocabulary)) + 1
    cluster_id = (
        col(cluster) if cluster in docs.columns else when(text != "", xxhash64(text))
    )
    annotated = docs.withColumns({"cluster": cluster_id, "n_tokens": n_tokens})
    return pack_sequences(annotated, capacity, max_per_source)


def packed_sequences(
    spark: SparkSession,
    source_dir: str,
    vocabulary: str | None = None,
    max_per_source: SourceLimit = BY_SHARE,
    part_near_copies: bool = False,
) -> DataFrame:
    """Assign each document chunk to a training sequence and a position within it.

    Exact duplicates never share a sequence. ``part_near_copies`` also separates near duplicates, at
    the cost of running near-duplicate detection.
    """
    docs = _read_documents(spark, source_dir).select("doc_id", "source", "text")
    clustered = with_duplicate_clusters(docs) if part_near_copies else docs
    return pack_documents(clustered, vocabulary, max_per_source=max_per_source)


def near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's near-duplicate component, and whether deduplication keeps it."""
    components = near_duplicate_components(_read_documents(spark, source_dir))
    is_canonical = col("doc.doc_id").eqNullSafe(col("component_id"))
    return components.select(
        "doc.doc_id", "n_shingles", "component_id", is_canonical.alias("kept")
    )


def archived_pages(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the pages to WARC archives, then read them back to build a per-page report.

    ``output_dir`` must not exist yet. If omitted, the archives are deleted on application exit.
    """
    archive_dir = output_dir or f"{folders.new_scratch_folder(spark)}/archives"
    warc.write_archives(read_corpus_table(spark, source_dir, "pages"), archive_dir)
    captures = warc.assemble_captures(
        warc.read_records(spark, archive_dir), with_payloads=False
    )

    page_id = field_value(get("metadata", 0)["payload"].cast("string"), PAGE_ID_FIELD)
    response_fields = [
        "record_type",
        "refers_to",
        "payload_bytes",
        "payload_sha1",
        "target_uri",
    ]
    pages = materialize(
        captures.select(
            "capture_id",
            page_id.cast("long").alias("page_id"),
            *[f"response.{name}" for name in response_fields],
            substring_index(get("requests", 0)["http_header"], "\r\n", 1).alias(
                "request_line"
            ),
        )
    )
    return warc.resolve_revisits(
        pages, ["page_id", "payload_bytes", "payload_sha1"]
    ).select(
        "page_id",
        coalesce("original.payload_bytes", "payload_bytes").alias("payload_bytes"),
        coalesce("original.payload_sha1", "payload_sha1").alias("payload_digest"),
        "record_type",
        col("original.page_id").alias("refers_to"),
        "target_uri",
        "request_line",
    )


def repeated_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document with duplicate runs of lines removed."""
    cleaned = remove_repeated_lines(_read_documents(spark, source_dir))
    return cleaned.select("doc_id", "n_lines", "n_lines_removed", "text")


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document with exact and near duplicates of earlier passages removed.

    ``n_words_in_paragraphs`` counts words removed as whole paragraphs of a MinHash cluster, and
    ``n_words_embedded`` counts words removed as exact duplicates inside other paragraphs.
    """
    with_counts = _read_documents(spark, source_dir).withColumn(
        "n_words", _count_words("text")
    )
    is_changed = size("paragraph_spans") + size("word_spans") > 0
    n_removed = when(is_changed, col("n_words") - _count_words("text")).otherwise(0)
    n_embedded = spans.total_span_length(col("word_spans"))
    cleaned = remove_repeated_passages(with_counts).withColumn(
        "n_words_removed", n_removed
    )
    return cleaned.select(
        "doc_id",
        "n_words",
        "n_words_removed",
        is_changed.alias("changed"),
        "text",
        (col("n_words_removed") - n_embedded).alias("n_words_in_paragraphs"),
        n_embedded.alias("n_words_embedded"),
    )


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predict each document's probability of being good with a classifier trained on ``labels``.

    A third of the ids are ``held_out`` from training, so their labels can be used for evaluation.
    """
    docs = _read_documents(spark, source_dir)
    labels = read_corpus_table(spark, source_dir, "labels")
    is_held_out = (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)
    score = CompressionClassifier.fit(docs, labels.filter(~is_held_out)).score(
        col("text")
    )
    columns = ["doc_id", is_held_out.alias("held_out"), score.alias("score")]
    scored = stored(lambda df: df.select(columns))(docs)
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def collocations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the top 2,000 collocations per language, ranked by association score."""
    return mine_collocations(_read_documents(spark, source_dir))
