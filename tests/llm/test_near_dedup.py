import random
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from gradecast.llm import jobs
from gradecast.llm.common import similarity
from gradecast.llm.common.shingles import minhash_bands, shingle_hashes, word_hashes
from gradecast.llm.common.similarity import Banding
from gradecast.llm.near_dedup import (
    TensoredBanding,
    drop_near_duplicates,
    near_duplicate_components,
)
from tests.llm import brute_force
from tests.llm.support import (
    replace_words,
    sorted_rows,
    conflicting_columns_preserved,
    create_documents_df,
    random_text,
    write_source_tables,
    with_conflicting_columns,
    random_words,
)


@dataclass(frozen=True)
class SingleBucketHasher(Banding):
    """Worst-case banding that assigns every text to the same LSH bucket."""

    def buckets(self, band_keys):
        return band_keys.select("node", lit(0).alias("bucket"))


def make_excerpt(seed: object, start: int, n_shingles: int) -> str:
    return " ".join(random_words(500, seed)[start : start + n_shingles + 4])


def test_report_matches_brute_force(spark, tmp_path, sample_texts):
    long_text = random_text(40_000, "long")
    texts = [
        *[None, None, "", " \n", " \n"],
        *["Few words", "few\tWORDS ", "few words more", "É a", "é a"],
        *[
            make_excerpt("at the threshold", 0, 75),
            make_excerpt("at the threshold", 0, 100),
        ],
        *[make_excerpt("below it", 0, 74), make_excerpt("below it", 0, 100)],
        *[make_excerpt("a chain", start, 100) for start in (40, 0, 30, 10, 20)],
        *[
            "x " * 5,
            "x " * 500,
            long_text,
            replace_words(long_text, range(0, 40_000, 100)),
        ],
    ]
    rows = [*sample_texts, *enumerate(texts, 5000)]
    folder = write_source_tables(tmp_path, documents=create_documents_df(spark, rows))
    component_ids = brute_force.near_duplicate_groups(dict(rows))
    assert (component_ids[5011], component_ids[5013]) == (5010, 5013)
    assert sorted_rows(jobs.near_duplicates(spark, folder).collect()) == sorted_rows(
        (n, len(brute_force.shingles(text)), component_ids[n], component_ids[n] == n)
        for n, text in rows
    )


@pytest.fixture
def n_compared(monkeypatch) -> list[int]:
    """Record the number of candidate pairs compared in each step."""
    original_compare, counts = similarity._compare, []

    def count_and_compare(pairs, *args):
        counts.append(pairs.count())
        return original_compare(pairs, *args)

    monkeypatch.setattr(similarity, "_compare", count_and_compare)
    return counts


def make_templated_documents(
    n_docs: int, n_slots: int, n_choices: int
) -> tuple[list[tuple], dict]:
    """Return documents built from a 400-word template with random slot values, and their expected components."""
    choices = np.random.default_rng(1).integers(0, n_choices, (n_docs, n_slots))
    template, rows = random_words(400, "form"), []
    for doc_id, doc_choices in enumerate(choices):
        template[8 : 8 + 8 * n_slots : 8] = [
            f"slot{slot}is{choice}" for slot, choice in enumerate(doc_choices)
        ]
        rows.append((doc_id, " ".join(template)))
    # Each slot in which two texts differ removes five of their 396 shingles from the intersection.
    n_differing = 5 * sum(column[:, None] != column for column in choices.T)
    edges = np.argwhere(
        np.triu(4 * (396 - n_differing) >= 3 * (396 + n_differing))
    ).tolist()
    return rows, brute_force.components(range(n_docs), edges)


def test_comparisons_scale_linearly_on_templated_text(spark, n_compared):
    totals = []
    for n_docs in (2000, 4000):
        rows, expected = make_templated_documents(n_docs, 33, 2)
        actual = near_duplicate_components(create_documents_df(spark, rows)).collect()
        assert {row.doc.doc_id: row.component_id for row in actual} == expected
        totals.append(sum(n_compared) - sum(totals))
    assert totals[1] <= 2.5 * totals[0] and totals[1] < 100 * 4000


def test_finds_all_rare_matches_among_documents_just_below_threshold(
    spark, monkeypatch, as_if_large
):
    monkeypatch.setattr(similarity, "_BLOCK_BYTES", 100_000)
    monkeypatch.setattr(similarity, "_PAIRS_PER_TASK", 50_000)
    rows, expected = make_templated_documents(300, 30, 3)
    assert 200 < len(set(expected.values())) < 290
    actual = near_duplicate_components(create_documents_df(spark, rows)).collect()
    assert {row.doc.doc_id: row.component_id for row in actual} == expected


def test_finds_all_matches_in_large_bucket_without_comparing_all_pairs(
    spark, n_compared
):
    rng = random.Random(7)
    passage = random_text(100, "passage")
    base = random_text(120, "base")
    shared_prefix_texts = [
        f"{passage} {random_text(rng.randint(18, 60), n)}" for n in range(300)
    ]
    near_duplicates = [
        replace_words(base, rng.sample(range(120), rng.randint(1, 6)), n)
        for n in range(300)
    ]
    excerpts = [
        make_excerpt("drift", rng.randrange(300), rng.randint(60, 120))
        for _ in range(60)
    ]
    rows = list(
        enumerate(
            [
                random_text(50, "unrelated"),
                *shared_prefix_texts,
                *near_duplicates,
                base,
                *excerpts,
            ]
        )
    )

    actual = near_duplicate_components(
        create_documents_df(spark, rows), banding=SingleBucketHasher(1, 1)
    ).collect()
    expected = brute_force.near_duplicate_groups(dict(rows))
    assert {row.doc.doc_id: row.component_id for row in actual} == expected
    assert len(n_compared) >= 3 and sum(n_compared) < 5 * len(rows)


def test_keeps_one_row_per_near_duplicate_group(spark, as_if_large):
    text = random_text(200, 1)
    other_text = random_text(200, 2)
    rows = [(n, replace_words(text, [n])) for n in range(3, 20)] + [
        (n, text) for n in range(20, 40)
    ]
    rows += [
        rows[0],
        rows[1],
        (4, random_text(30, "same id")),
        (None, other_text),
        (50, other_text),
    ]
    docs = with_conflicting_columns(
        create_documents_df(spark, [*rows, (60, None), (60, None), (61, "")])
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    deduplicated = deduplicated.collect()
    assert conflicting_columns_preserved(deduplicated)
    assert sorted_rows(row[:2] for row in deduplicated) == sorted_rows(
        [
            rows[0],
            (4, random_text(30, "same id")),
            (None, other_text),
            (60, None),
            (60, None),
            (61, ""),
        ]
    )


def test_band_collision_rate_matches_recall_model():
    banding = TensoredBanding()
    texts = pa.array(
        [make_excerpt(seed, 0, size) for seed in range(1500) for size in (75, 100)]
    )
    keys = minhash_bands(
        *shingle_hashes(*word_hashes(texts), 5), banding.bands, banding.rows
    )
    keys = keys.flatten().to_numpy().reshape(-1, 2, banding.bands)
    n_collisions = np.sum(keys[:, 0] == keys[:, 1], axis=1)
    collision_prob = 0.75**banding.rows
    assert n_collisions.mean() == pytest.approx(
        banding.bands * collision_prob, rel=0.02
    )
    assert n_collisions.var() == pytest.approx(
        banding.bands * collision_prob * (1 - collision_prob), rel=0.15
    )
    assert n_collisions.min() >= 2 and banding.recall(0.75) > 1 - 2e-6
