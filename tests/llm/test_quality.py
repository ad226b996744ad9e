import random

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from gradecast.llm import jobs, label_model
from gradecast.llm.label_model import ABSTAIN, BAD, GOOD, LabelModel
from gradecast.llm.quality import assess_quality, drop_low_quality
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

# Synthetic texts covering the boundary conditions of the quality rules.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\f\v",
    random_text(9, "nine"),
    random_text(10, "ten"),
    "a b 😀é\x1cx #1 <b>& $%|*",
    "one\n\n \none\n \none \ntwo\none\r\none",
    "x x x x x",
    "x x x x x x",
    f"a b c d e {random_text(40, 'exactly a fifth')} a b c d e",
    f"a b c d e {random_text(39, 'over a fifth')} a b c d e",
    f"ab c d e f {random_text(20, 'other splits')} a bc d e f A B C D E",
    f"{random_text(60_000, 'long')} {random_text(3000, 'long')}",
    " ".join([random_text(30_000, "doubled")] * 2),
]


def test_base_counts_match_brute_force(spark, tmp_path, sample_texts, without_python):
    rows = [
        *sample_texts,
        *enumerate(EDGE_CASE_TEXTS, 5000),
        (None, random_text(20, 0)),
        sample_texts[0],
    ]
    result = jobs.quality_verdicts(
        spark, write_source_tables(tmp_path, documents=create_documents_df(spark, rows))
    )
    result = result.collect()
    assert sorted_rows(row[:7] for row in result) == sorted_rows(
        (doc_id, *brute_force.base_quality_counts(text)) for doc_id, text in rows
    )
    assert all(
        row.kept == (not row.base_failed and row.p_good >= 0.5) for row in result
    )
    posteriors = brute_force.posteriors([row.votes for row in result])
    assert [row.p_good for row in result] == pytest.approx(posteriors, abs=1e-4)


def test_label_model_fits_twenty_rules_without_collecting_vote_patterns(
    spark, monkeypatch
):
    monkeypatch.setattr(label_model, "MAX_COLLECTED_PATTERNS", 100)
    rng = random.Random(8)
    true_labels = rng.choices([GOOD, BAD], [7, 3], k=3000)
    votes = [
        rng.choices([label, ABSTAIN, -label], [7, 2, 1], k=20) for label in true_labels
    ]
    votes_df = local_table(
        spark, [(doc_votes,) for doc_votes in votes], "votes array<int>"
    )
    result = votes_df.select(
        LabelModel.fit(votes_df, "votes", 20).probability(col("votes"))
    ).collect()
    assert [row[0] for row in result] == pytest.approx(
        brute_force.posteriors(votes), abs=1e-4
    )


def test_verdicts_agree_with_held_out_labels(spark, large):
    verdicts = {
        row.doc_id: row for row in jobs.quality_verdicts(spark, large).collect()
    }
    kept_by_label = {0: [], 1: []}
    for label in pq.read_table(f"{large}/labels.parquet").to_pylist():
        if not verdicts[label["doc_id"]].base_failed:
            kept_by_label[label["quality"]].append(verdicts[label["doc_id"]].kept)
    assert sum(kept_by_label[1]) / len(kept_by_label[1]) > 0.99
    assert sum(kept_by_label[0]) / len(kept_by_label[0]) < 0.05


def test_document_is_kept_with_one_bad_vote_but_dropped_with_several(
    spark, sample_texts
):
    words = random_text(60, "vote").split()
    # Synthetic texts: one with a repeated line, and one in uppercase with exclamation marks.
    repetitive_text = "\n".join(
        f"{' '.join(words[start : start + 10])}\noh yes" for start in range(0, 60, 10)
    )
    uppercase_text = " ".join(f"{word.upper()}!!" for word in words)
    docs = create_documents_df(
        spark, [*sample_texts, (-1, repetitive_text), (-2, uppercase_text)]
    )
    verdicts = {row.doc.doc_id: row for row in assess_quality(docs).collect()}
    assert verdicts[-1].votes.count(BAD) == 1 and verdicts[-1].kept
    assert not verdicts[-2].base_failed and not verdicts[-2].kept


def test_label_model_recovers_accuracies_from_votes_alone(spark):
    rng = random.Random(3)
    accuracy_on_good = [0.98, 0.9, 0.8, 0.95, 0.6]
    accuracy_on_bad = [0.7, 0.9, 0.6, 0.5, 0.4]

    def simulate_votes(is_good: bool) -> list[int]:
        true_label, accuracies = (
            (GOOD, accuracy_on_good) if is_good else (BAD, accuracy_on_bad)
        )
        votes = [
            true_label if rng.random() < accuracy else -true_label
            for accuracy in accuracies
        ]
        return [ABSTAIN if rng.random() < 0.2 else vote for vote in votes]

    rows = [(simulate_votes(rng.random() < 0.7),) for _ in range(30_000)]
    model = LabelModel.fit(local_table(spark, rows, "votes array<int>"), "votes", 5)
    assert model.share_good == pytest.approx(0.7, abs=0.02)
    assert model.accuracy_on_good == pytest.approx(accuracy_on_good, abs=0.02)
    assert model.accuracy_on_bad == pytest.approx(accuracy_on_bad, abs=0.03)
    all_abstain_posterior = (
        spark.range(1).select(model.probability(lit([ABSTAIN] * 5))).first()[0]
    )
    assert all_abstain_posterior == pytest.approx(model.share_good)


def test_quality_filter_preserves_clean_documents_and_all_columns(spark):
    rows = [(n, random_text(80, n)) for n in range(20)]
    docs = with_conflicting_columns(
        create_documents_df(
            spark, [*rows, rows[0], (None, random_text(80, "x")), (99, None)]
        )
    )
    result = drop_low_quality(docs)
    assert result.columns == docs.columns
    result = result.collect()
    assert len(result) == 22 and conflicting_columns_preserved(result)
