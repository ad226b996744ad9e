"""Deduplicate runs of lines across the corpus, keeping the first occurrence."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    btrim,
    col,
    expr,
    inline,
    length,
    lit,
    split,
    struct,
    transform,
    when,
    zeroifnull,
)

from gradecast.functions.sql import optimization_barrier, quoted
from gradecast.llm.common import spans
from gradecast.llm.common.documents import (
    select_keyed_texts,
    find_duplicate_spans,
    hash128,
    with_findings,
)
from gradecast.llm.common.tables import stored
from gradecast.runtime import materialize

WINDOW_LINES = 3


def _line_windows(text: Column, size: int) -> Column:
    """Return the span and hash of each sliding window of ``size`` non-blank lines."""

    def build_line(line: Column, number: Column) -> Column:
        return struct(
            number.alias("number"), btrim(line, lit(" \t\r\f\v")).alias("content")
        )

    def build_windows(lines: Column) -> Column:
        def build_window(start: Column) -> Column:
            return struct(
                lines[start]["number"].alias("start"),
                (lines[start + size - 1]["number"] + 1).alias("end"),
                *hash128(*[lines[start + offset]["content"] for offset in range(size)]),
            )

        return transform(
            spans.position_range(lit(0), F.size(lines) - size + 1), build_window
        )

    lines = transform(split(text, "\n"), build_line)
    return spans.let(F.filter(lines, lambda line: line["content"] != ""), build_windows)


@stored
def find_repeated_lines(docs: DataFrame, window_lines: int = WINDOW_LINES) -> DataFrame:
    """Return the line ``spans`` that duplicate an earlier window, for each affected ``doc``."""
    if window_lines < 1:
        raise ValueError(f"A window needs at least one line: {window_lines}.")
    windows = select_keyed_texts(docs).select(
        "doc", inline(_line_windows(col("text"), window_lines))
    )
    return find_duplicate_spans(materialize(windows))


def remove_repeated_lines(
    docs: DataFrame, window_lines: int = WINDOW_LINES
) -> DataFrame:
    """Remove from ``text`` every window of lines that duplicates an earlier window.

    Windows overlap and are matched against the original input, so a longer duplicate run is removed
    in full. The earlier occurrence may be in the same document. Lines are trimmed for comparison.
    Blank lines are ignored when matching, but are removed with an enclosing window. Null texts and
    texts with too few lines are unchanged. A long text must fit in memory as a list of lines.

    Adds ``n_lines`` (0 for null), ``n_lines_removed`` and the line numbers as ``removed_spans``.
    """
    text = col("text")

    def build_columns(finding: Column) -> dict[str, Column]:
        removed_spans = spans.coalesce_spans(finding["spans"])
        return {
            "text": spans.remove_lines_in_spans(text, removed_spans),
            "n_lines": zeroifnull(array_size(split(text, "\n"))).cast("long"),
            "n_lines_removed": spans.total_span_length(removed_spans),
            "removed_spans": removed_spans,
        }

    return with_findings(docs, find_repeated_lines(docs, window_lines), build_columns)


def drop_repeated_lines(docs: DataFrame, window_lines: int = WINDOW_LINES) -> DataFrame:
    """Apply `remove_repeated_lines` and return only the input columns.

    For documents with lines removed, ``n_chars`` is recomputed if present, and the row is dropped
    if no words remain. All other rows are unchanged.
    """
    other_cols = [name for name in docs.columns if name != "text"]
    packed = docs.select(
        "doc_id", "text", struct(*map(quoted, other_cols)).alias("others")
    )
    cleaned = remove_repeated_lines(packed, window_lines).select(
        optimization_barrier(
            col("text"), col("others"), expr("n_lines_removed = 0 AS intact")
        )
    )
    columns = {
        "text": col("text"),
        **{name: col("others")[name] for name in other_cols},
    }
    if "n_chars" in columns:
        n_chars = length("text").cast(docs.schema["n_chars"].dataType)
        columns["n_chars"] = when(col("intact"), columns["n_chars"]).otherwise(n_chars)
    filtered = cleaned.filter(col("intact") | col("text").rlike(spans.NON_WHITESPACE))
    return filtered.select([columns[name].alias(name) for name in docs.columns])
