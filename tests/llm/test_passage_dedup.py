import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from gradecast.llm import jobs
from gradecast.llm.common.shingles import minhash_bands, shingle_hashes, word_hashes
from gradecast.llm.common.similarity import Banding
from gradecast.llm.passage_dedup import remove_repeated_passages, tune_banding
from tests.llm import brute_force
from tests.llm.support import (
    replace_words,
    sorted_rows,
    conflicting_columns_preserved,
    count_bucketed_joins,
    create_documents_df,
    executed_plan,
    random_text,
    with_conflicting_columns,
)


def test_tuning_selects_longest_bands_that_meet_target_recall():
    assert tune_banding(0.75) == Banding(bands=13, rows=3)
    assert Banding(12, 3).recall(0.75) < 0.999 and Banding(16, 4).recall(0.75) < 0.999
    assert tune_banding(0.9).rows > 3
    with pytest.raises(ValueError):
        tune_banding(0.01)


def test_similar_sample_paragraphs_share_a_band(large):
    texts = pq.read_table(f"{large}/documents.parquet")["text"].drop_null().to_pylist()
    paragraph_by_shingles = {
        brute_force.shingles(line): line for text in texts for line in text.split("\n")
    }
    paragraph_by_shingles.pop(frozenset(), None)
    paragraphs = pa.array(paragraph_by_shingles.values()).cast(pa.binary())
    banding = tune_banding(0.75)
    shingles = shingle_hashes(*word_hashes(paragraphs), 5)
    keys = minhash_bands(*shingles, banding.bands, banding.rows).to_pylist()
    pairs = brute_force.similar_pairs(list(paragraph_by_shingles))
    n_found = sum(not set(keys[a]).isdisjoint(keys[b]) for a, b in pairs)
    assert len(pairs) > 100 and n_found >= 0.995 * len(pairs)


def test_removes_repeated_passages(spark, as_if_large, plans):
    passage = random_text(100, "passage")
    footer = random_text(12, "footer")
    long_text = random_text(30_000, "long")
    short_paragraphs = "\n\n".join(random_text(20, f"verse {n}") for n in range(3))
    edited_once = replace_words(passage, [20, 40])
    edited_twice = replace_words(passage, [20, 40, 60, 80])
    passage_words = passage.split()
    unique = [random_text(70, n) for n in range(9)]
    # (doc_id, input text, expected text if it differs from the input)
    cases = [
        (1, f"{passage}\n{unique[0]}\n{short_paragraphs}\n{unique[1]}\n{footer}"),
        (
            2,
            f"{unique[2]}\n{edited_once}\n\n{unique[3]}",
            f"{unique[2]}\n\n{unique[3]}",
        ),
        (3, edited_twice, ""),
        (4, f"{short_paragraphs}\n{unique[4]}\n{footer}", f"{unique[4]}\n{footer}"),
        (
            5,
            f" {unique[5]} {' '.join(passage_words[10:60])} {unique[6]}",
            f" {unique[5]} {unique[6]}",
        ),
        (6, f"{unique[7]} {' '.join(passage_words[10:59])}"),
        (7, replace_words(passage, range(0, 100, 12))),
        (8, None),
        (9, ""),
        (None, unique[8]),
        (None, unique[8]),
        (1, f"{unique[8]}\nsame id", "same id"),
        (10, f"{long_text}\n{replace_words(long_text, [5])}", long_text),
    ]
    docs = with_conflicting_columns(
        create_documents_df(spark, [case[:2] for case in cases])
    )
    deduplicated = remove_repeated_passages(docs)
    plans.append(executed_plan(deduplicated))
    actual = deduplicated.collect()
    assert conflicting_columns_preserved(actual)
    assert sorted_rows(row[:2] for row in actual) == sorted_rows(
        (case[0], case[-1]) for case in cases
    )
    assert [row.doc_id for row in actual if row.word_spans] == [5]
    assert count_bucketed_joins(plans) == 4
    assert spark.catalog.listTables() == []


def test_job_matches_brute_force(spark, medium, sample_texts):
    expected = brute_force.without_repeated_passages(dict(sample_texts), 50)
    actual = jobs.repeated_passages(spark, medium).collect()
    assert {row.doc_id: row.text for row in actual} == expected
    assert sorted_rows(row[:4] for row in actual) == sorted_rows(
        (
            doc_id,
            len(text.split()),
            len(text.split()) - len(expected[doc_id].split()),
            text != expected[doc_id],
        )
        for doc_id, text in sample_texts
    )
    assert all(0 <= row.n_words_embedded <= row.n_words_removed for row in actual)
    assert sum(row.n_words_in_paragraphs - row.n_words_embedded for row in actual) > 0
