"""Remove duplicate and near-duplicate passages using paragraph-level MinHash."""

from functools import partial
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    col,
    collect_list,
    collect_set,
    explode,
    get,
    inline,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from gradecast.llm.common import spans
from gradecast.llm.common.anchors import suspect_windows
from gradecast.llm.common.documents import Corpus, find_duplicate_spans, hash128
from gradecast.llm.common.shingles import word_hashes
from gradecast.llm.common.similarity import (
    Banding,
    SimilarityConfig,
    cluster_similar_texts,
)
from gradecast.llm.common.tables import filter_duplicate_keys, stored
from gradecast.runtime import materialize

MIN_WORDS = 50
RECALL = 0.999
MAX_MINHASHES = 64


def tune_banding(
    threshold: float, recall: float = RECALL, max_minhashes: int = MAX_MINHASHES
) -> Banding:
    """The longest bands, and the fewest of them, that find pairs at the threshold with this recall.

    Longer bands let fewer dissimilar pairs collide. At 0.75 the defaults give 13 bands of 3.
    """
    for rows, bands in product(
        range(max_minhashes, 0, -1), range(1, max_minhashes + 1)
    ):
        if (
            rows * bands <= max_minhashes
            and Banding(bands, rows).recall(threshold) >= recall
        ):
            return Banding(bands, rows)
    raise ValueError(
        f"{max_minhashes} minhashes cannot give a recall of {recall} at {threshold}."
    )


def _find_long_runs(paragraphs: Column, min_words: int) -> Column:
    """Return the line spans of runs of consecutive paragraphs with at least ``min_words`` words."""

    def find_runs(sorted_paragraphs: Column) -> Column:
        def find_boundaries(step: int) -> Column:
            def is_boundary(i: Column) -> Column:
                return ~get(sorted_paragraphs, i + step)["index"].eqNullSafe(
                    sorted_paragraphs[i]["index"] + step
                )

            return F.filter(
                spans.position_range(lit(0), size(sorted_paragraphs)), is_boundary
            )

        def to_line_span(first: Column, last: Column) -> Column:
            indices = sequence(first, last)
            zero = lit(0).cast("long")
            n_words = aggregate(
                indices, zero, lambda acc, i: acc + sorted_paragraphs[i]["n_words"]
            )
            line_span = spans.span(
                sorted_paragraphs[first]["line"], sorted_paragraphs[last]["line"] + 1
            )
            return when(n_words >= min_words, line_span)

        return array_compact(
            zip_with(find_boundaries(-1), find_boundaries(1), to_line_span)
        )

    return spans.let(sort_array(paragraphs), find_runs)


def _fetch_paragraphs(corpus: Corpus, wanted: DataFrame) -> DataFrame:
    """Look up the ``text`` of each ``node`` in ``wanted``, splitting only the documents needed."""
    node_lines = collect_list(struct("node", "place.line")).alias("wanted")
    texts = corpus.texts_with(
        (materialize(wanted.groupBy("place.doc").agg(node_lines)), "inner")
    )

    def select_lines(lines: Column) -> Column:
        return transform(
            "wanted", lambda entry: struct(entry["node"], lines[entry["line"]])
        )

    return texts.select(inline(spans.let(split("text", "\n"), select_lines))).toDF(
        "node", "text"
    )


@stored
def _find_duplicate_paragraphs(
    corpus: Corpus, min_words: int, likeness: SimilarityConfig, banding: Banding
) -> DataFrame:
    """Return, per affected ``doc``, the ``lines`` of long runs of previously seen paragraphs."""
    lines = transform(
        split("text", "\n"),
        lambda text, line: struct(line.alias("line"), text.alias("text")),
    )
    paragraphs = F.filter(lines, lambda line: line["text"].rlike(spans.NON_WHITESPACE))
    indexed = corpus.texts.select(
        "doc", posexplode(paragraphs).alias("index", "paragraph")
    )
    position = struct("doc", "index", "paragraph.line").alias("place")
    paragraph_texts = indexed.select(position, "paragraph.text")
    clusters = cluster_similar_texts(
        paragraph_texts, banding, likeness, partial(_fetch_paragraphs, corpus)
    )
    duplicates = filter_duplicate_keys(
        clusters, ["group"], F.min("place").alias("first")
    ).filter("place != first")
    doc_duplicates = collect_set(struct("place.index", "place.line", "n_words"))
    runs = duplicates.groupBy("place.doc").agg(
        _find_long_runs(doc_duplicates, min_words).alias("lines")
    )
    return runs.filter(size("lines") > 0)


def _find_embedded_duplicates(
    corpus: Corpus, paragraph_spans: DataFrame, min_words: int
) -> DataFrame:
    """Return, per affected ``doc``, spans of exactly repeated ``words`` in the remaining lines."""
    remaining_text = spans.remove_lines_in_spans(col("text"), col("lines"))
    texts = corpus.texts_with((paragraph_spans, "left")).select(
        "doc", remaining_text.alias("text")
    )
    candidates = suspect_windows(texts, word_hashes, min_words, max(min_words // 3, 1))
    words = spans.split_words(remaining_text)
    hashed = corpus.texts_with((candidates, "inner"), (paragraph_spans, "left")).select(
        "doc", "starts", transform(words, lambda word: xxhash64(word)).alias("hashes")
    )
    start = col("first")
    windows = (
        hashed.select("doc", "hashes", inline("starts"))
        .withColumn("first", explode(spans.position_range(col("start"), col("end"))))
        .select(
            "doc",
            start.alias("start"),
            (start + min_words).alias("end"),
            *hash128(F.slice("hashes", start + 1, min_words)),
        )
    )
    return find_duplicate_spans(materialize(windows)).withColumnRenamed(
        "spans", "words"
    )


@stored
def _find_duplicate_passages(
    corpus: Corpus, min_words: int, likeness: SimilarityConfig, banding: Banding
) -> DataFrame:
    """Return, per affected ``doc``, spans to remove: ``lines``, then ``words`` of the remainder."""
    paragraph_spans = _find_duplicate_paragraphs(corpus, min_words, likeness, banding)
    return paragraph_spans.join(
        _find_embedded_duplicates(corpus, paragraph_spans, min_words), "doc", "full"
    )


def remove_repeated_passages(
    docs: DataFrame,
    min_words: int = MIN_WORDS,
    likeness: SimilarityConfig = SimilarityConfig(),
    banding: Banding | None = None,
) -> DataFrame:
    """Deduplicate passages of at least ``min_words`` words in ``text``, keeping the first of each.

    A paragraph is a non-blank line. Paragraphs that collide in a MinHash band are compared exactly,
    and matching pairs are clustered. The first paragraph of each cluster is kept. The others are
    removed if, alone or consecutively, they reach ``min_words``, so a shared heading or footer is
    kept.

    A passage embedded in a longer paragraph leaves that paragraph below the similarity threshold,
    so a second pass removes exact repeats of ``min_words`` words from the remaining text.
    Earlier occurrences may be in the same document. A null text stays null.

    Adds ``paragraph_spans``, the removed line numbers, and ``word_spans``, the word positions then
    removed from the remaining text. A long text takes about 30 times its size in memory.
    """
    if min_words < 1:
        raise ValueError(f"A passage needs at least one word: {min_words}.")

    def build_output_columns(duplicates: Column) -> dict[str, Column]:
        line_spans = spans.coalesce_spans(duplicates["lines"])
        word_spans = spans.coalesce_spans(duplicates["words"])
        remaining_text = spans.remove_lines_in_spans(col("text"), line_spans)
        return {
            "text": spans.let(
                remaining_text,
                lambda text: spans.remove_words_in_spans(text, word_spans),
            ),
            "paragraph_spans": line_spans,
            "word_spans": word_spans,
        }

    corpus = Corpus(docs)
    banding = banding or tune_banding(likeness.threshold)
    return corpus.with_findings(
        _find_duplicate_passages(corpus, min_words, likeness, banding),
        build_output_columns,
    )
