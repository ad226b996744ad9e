import pytest

import corpus_pipeline
from gradecast.runtime import local_table, materialize
from tests.llm.support import (
    replace_words,
    conflicting_columns_preserved,
    create_documents_df,
    random_text,
    write_source_tables,
    with_conflicting_columns,
)

QUESTION = random_text(15, "question")


def benchmark(spark):
    return local_table(spark, [(1, QUESTION)], "item_id long, text string")


def test_each_stage_processes_output_of_previous_stage(spark, tmp_path):
    banner = "\n".join(random_text(8, f"banner {n}") for n in range(3))
    clean_texts = {n: random_text(200, n) for n in range(10, 30)} | {
        30: random_text(150_000, "long")
    }
    # Synthetic documents, each with a defect that one of the stages removes.
    dirty_texts = {
        1: " ".join(f"{word}$$$" for word in random_text(100, "junk").split()),
        2: None,
        3: f"{banner}\n{random_text(100, 3)}",
        4: f"{banner}\n{random_text(100, 4)}",
        5: banner,
        40: replace_words(clean_texts[10], [50]),
        41: f"{random_text(100, 41)} {QUESTION}",
    }
    source_dir = write_source_tables(tmp_path, benchmark=benchmark(spark))
    docs = with_conflicting_columns(
        create_documents_df(
            spark, [*clean_texts.items(), *dirty_texts.items(), (11, clean_texts[11])]
        )
    )
    remaining_ids = sorted([*clean_texts, *dirty_texts, 11])
    input_dtypes = docs.dtypes

    for (_, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [[1, 2], [5], [11, 40], [41]]
    ):
        docs = materialize(stage(spark, docs, source_dir))
        rows = docs.collect()
        for doc_id in dropped_ids:
            remaining_ids.remove(doc_id)
        assert sorted(row.doc_id for row in rows) == remaining_ids
        assert docs.dtypes == input_dtypes and conflicting_columns_preserved(rows)

    assert {row.doc_id: row.text for row in rows} == {
        **clean_texts,
        3: dirty_texts[3],
        4: random_text(100, 4),
    }
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, source_dir).collect()
    assert sorted(row.doc_id for row in packed if row.token_start == 0) == remaining_ids
    assert sum(row.n_tokens for row in packed if row.doc_id == 30) > 150_000


@pytest.mark.parametrize("rows", [[(1, "too short"), (None, None)], []])
def test_run_handles_empty_stage_input(spark, tmp_path, rows):
    docs = create_documents_df(spark, rows)
    source_dir = write_source_tables(
        tmp_path, documents=docs, benchmark=benchmark(spark)
    )
    packed = corpus_pipeline.run(spark, source_dir, packing={"max_per_source": 2})
    assert "sequence_id" in packed.columns and packed.isEmpty()
