import hashlib
import random
import re

from gradecast.llm import decontamination, jobs
from gradecast.llm.decontamination import drop_contaminated, mark_contamination
from gradecast.runtime import local_table
from tests.llm import brute_force
from tests.llm.support import (
    sorted_rows,
    conflicting_columns_preserved,
    create_documents_df,
    random_text,
    write_source_tables,
    with_conflicting_columns,
)

QUESTION = "one two three four five six seven eight nine ten eleven twelve"
BENCHMARK_ITEMS = [(9, QUESTION)] * 2 + [
    (10, "Émile said: OK"),
    (11, "?!"),
    (12, None),
    (None, "zzz"),
]
TEXTS = [
    (1, "Start. ONE, two-three four\nfive six seven eight nine ten; eleven! End"),
    (2, "one two three four five six seven eight nine"),
    (3, "émile said ok"),
    (4, f"Émile SAID ok {QUESTION} Émile said ok"),
    (4, f"Émile SAID ok {QUESTION} Émile said ok"),
    (5, None),
    (6, ""),
    (None, "a zzz b"),
    (7, f"{random_text(100_000, 'long').replace('zzz', 'z')} {QUESTION}"),
]


def create_benchmark_df(spark, items=BENCHMARK_ITEMS):
    return local_table(spark, items, "item_id long, text string")


def test_overlap_report_matches_expected_values(spark, tmp_path, without_python):
    folder = write_source_tables(
        tmp_path,
        documents=create_documents_df(spark, TEXTS),
        benchmark=create_benchmark_df(spark),
    )
    expected = [
        (1, 13, 11, 1, "9"),
        (2, 9, 0, 0, ""),
        (3, 3, 0, 0, ""),
        (4, 18, 18, 2, "10,9"),
        (4, 18, 18, 2, "10,9"),
        (5, 0, 0, 0, ""),
        (6, 0, 0, 0, ""),
        (None, 3, 1, 0, ""),
        (7, 100_012, 12, 1, "9"),
    ]
    assert sorted_rows(jobs.benchmark_overlap(spark, folder).collect()) == sorted_rows(
        (*row[:4], hashlib.sha256(row[4].encode()).hexdigest(), row[2] > 0)
        for row in expected
    )


def test_removes_contaminated_spans_when_benchmark_needs_multiple_scans(
    spark, monkeypatch, as_if_large
):
    monkeypatch.setattr(decontamination, "MAX_BROADCAST_HASHES", 2)
    docs = with_conflicting_columns(create_documents_df(spark, TEXTS[:-1]))
    actual = mark_contamination(docs, create_benchmark_df(spark)).collect()
    assert conflicting_columns_preserved(actual)
    assert sorted_rows((row.doc_id, row.clean_text) for row in actual) == sorted_rows(
        [
            (1, "Start. End"),
            *TEXTS[1:3],
            (4, ""),
            (4, ""),
            (5, None),
            (6, ""),
            (None, "a b"),
        ]
    )


def test_only_contaminated_documents_are_dropped(spark):
    docs = create_documents_df(spark, TEXTS[:-1])
    clean_docs = drop_contaminated(docs, create_benchmark_df(spark))
    assert clean_docs.columns == docs.columns
    assert sorted(row.doc_id for row in clean_docs.collect()) == [2, 3, 5, 6]
    assert (
        drop_contaminated(docs, create_benchmark_df(spark, [])).count()
        == len(TEXTS) - 1
    )


def test_windows_are_not_shuffled_before_broadcast_semi_join(
    spark, medium, without_python
):
    jobs.benchmark_overlap(spark, medium)
    [semi_join_plan] = [plan for plan in without_python if "LeftSemi" in plan]
    probe_side = re.search(r"BroadcastHashJoin.*?FileScan", semi_join_plan, re.DOTALL)[
        0
    ]
    assert "Generate" in probe_side and "Exchange" not in probe_side


def test_random_texts_match_brute_force(spark, tmp_path):
    rng = random.Random(10)

    def generate_text(n_words: int) -> str:
        separators = rng.choices([" ", ", ", "_", "\n"], k=n_words)
        return "".join(rng.choice("aAé") + separator for separator in separators)

    items = [(n, generate_text(n)) for n in (0, 6, 8, 9, 10, 11, 14)]
    texts = [(n, generate_text(rng.randrange(60))) for n in range(200)]
    tables = {
        "documents": create_documents_df(spark, texts),
        "benchmark": create_benchmark_df(spark, items),
    }
    actual = jobs.benchmark_overlap(
        spark, write_source_tables(tmp_path, **tables)
    ).collect()
    assert sorted_rows(actual) == sorted_rows(
        brute_force.benchmark_overlaps(texts, items)
    )
    assert 20 < sum(row.contaminated for row in actual) < 180
