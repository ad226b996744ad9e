import random

from gradecast.llm.line_dedup import drop_repeated_lines, remove_repeated_lines
from tests.llm import brute_force
from tests.llm.support import (
    sorted_rows,
    conflicting_columns_preserved,
    create_documents_df,
    with_conflicting_columns,
)

LONG_TEXT = "\n".join(f"line {number}" for number in range(50_000))

# (doc_id, input text, expected text, expected number of lines removed)
CASES = [
    (1, "a\nb\nc\nd", "a\nb\nc\nd", 0),
    (2, "x\na\nb\nc\nd\ny", "x\ny", 4),
    (3, "a\nb\nz\nc\nd", "a\nb\nz\nc\nd", 0),
    (4, " b\r\n\nc\t\n \nd\n\nend", "\nend", 5),
    (5, "p\nq\nr\np\nq\nr", "p\nq\nr", 3),
    (6, "a\nb\nc", "", 3),
    (7, "A\nB\nC", "A\nB\nC", 0),
    (8, "ab\nc\nd", "ab\nc\nd", 0),
    (9, "s\ns\ns\ns\ns", "s", 4),
    (10, None, None, 0),
    (11, "", "", 0),
    (12, "\n\n\n\n\n", "\n\n\n\n\n", 0),
    (13, "k\nl\nm", "k\nl\nm", 0),
    (13, "k\nl\nm", "k\nl\nm", 0),
    (None, "t\nu\nv", "t\nu\nv", 0),
    (1, "same id\nt\nu\nv", "same id", 3),
    (14, LONG_TEXT, LONG_TEXT, 0),
    (15, f"top\n{LONG_TEXT}", "top", 50_000),
]


def test_removes_repeated_line_windows_after_first_occurrence(spark):
    actual = remove_repeated_lines(
        create_documents_df(spark, [case[:2] for case in CASES])
    )
    assert sorted_rows(
        actual.select("doc_id", "text", "n_lines_removed", "n_lines").collect()
    ) == sorted_rows(
        (doc_id, expected, n_removed, 0 if text is None else text.count("\n") + 1)
        for doc_id, text, expected, n_removed in CASES
    )


def test_drops_emptied_documents_and_updates_n_chars(spark, as_if_large):
    cases = [
        *CASES[:-2],
        *[(n, f"a\nb\nc\nown {n}", f"own {n}", 3) for n in range(100, 130)],
    ]
    docs = with_conflicting_columns(
        create_documents_df(spark, [case[:2] for case in cases])
    )
    deduplicated = drop_repeated_lines(docs)
    assert deduplicated.dtypes == docs.dtypes
    deduplicated = deduplicated.collect()
    assert conflicting_columns_preserved(deduplicated)
    assert sorted_rows(
        (row.doc_id, row.text, row.n_chars) for row in deduplicated
    ) == sorted_rows(
        (doc_id, expected, len(expected) if expected else None)
        for doc_id, _, expected, _ in cases
        if doc_id != 6
    )


def test_random_texts_match_brute_force(spark):
    rng = random.Random(9)
    lines = [*"abcdefghijk", "A", " a", "b\r", "", "\t"]
    texts = {
        n: "\n".join(rng.choices(lines, k=rng.randrange(25))) for n in range(200, 0, -1)
    }
    actual = remove_repeated_lines(create_documents_df(spark, texts.items())).select(
        "doc_id", "text"
    )
    assert dict(actual.collect()) == brute_force.without_repeated_lines(texts) != texts
