import hashlib
import random

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from gradecast.llm import jobs, suffix_dedup
from gradecast.llm.suffix_dedup import remove_repeated_bytes
from gradecast.llm.suffix_sort import adjacent_common_prefixes, sort_suffixes
from tests.llm import brute_force
from tests.llm.support import (
    sorted_rows,
    conflicting_columns_preserved,
    count_bucketed_joins,
    create_documents_df,
    executed_plan,
    random_text,
    write_source_tables,
    with_conflicting_columns,
)


@given(st.lists(st.sampled_from([0, 1, 97, 255]), min_size=8, max_size=80), st.data())
def test_two_stage_sort_matches_builtin_sort(values, choices):
    text = bytes(values)
    depth = choices.draw(st.integers(1, 8))
    starts = sorted(
        choices.draw(st.sets(st.integers(0, len(text) - depth), min_size=1))
    )
    data = np.frombuffer(text, np.uint8)
    suffix_array = sort_suffixes(data, np.array(starts), depth)
    prefixes = [text[start : start + depth] for start in suffix_array]
    assert sorted(suffix_array) == starts and prefixes == sorted(prefixes)
    assert adjacent_common_prefixes(data, suffix_array, depth).tolist() == [
        max(n for n in range(depth + 1) if a[:n] == b[:n])
        for a, b in zip(prefixes, prefixes[1:])
    ]


def test_report_matches_brute_force(spark, tmp_path, sample_texts):
    passage = random_text(100, "passage")
    split_passage = random_text(100, "halves")
    # Synthetic edge cases, such as repeats at or just below the minimum length and mid-character cuts.
    texts = [
        None,
        "",
        f"A{passage[:200]}B",
        f"C{passage[:200]}D",
        f"E{passage[300:499]}F",
        f"G{passage[300:499]}H",
        split_passage[:150],
        split_passage[150:300],
        split_passage[:300],
        "x" * 200,
        "y" * 201,
        "ab" * 5000,
        f"é{random_text(60, 'accent')}ä",
        f"©{random_text(60, 'accent')}ö",
        f"{random_text(50, 'own')} {random_text(30_000, 'long')} {random_text(50, 'own')}",
    ]
    rows = [*sample_texts[:300], *enumerate(texts, 5000)]
    source_dir = write_source_tables(
        tmp_path, documents=create_documents_df(spark, rows).coalesce(1).sort("doc_id")
    )
    expected = []
    reference_results = brute_force.without_repeated_bytes(
        [text for _, text in rows], 200
    )
    for (doc_id, text), (kept_bytes, n_spans) in zip(rows, reference_results):
        n_bytes = len((text or "").encode())
        expected.append(
            (
                doc_id,
                n_bytes,
                n_bytes - len(kept_bytes),
                n_spans,
                hashlib.sha256(kept_bytes).hexdigest(),
            )
        )
    assert sorted_rows(jobs.repeated_bytes(spark, source_dir).collect()) == sorted_rows(
        expected
    )


def test_skewed_anchors_are_split_without_losing_matches(
    spark, monkeypatch, as_if_large, plans
):
    monkeypatch.setattr(suffix_dedup, "BUCKET_BYTES", 300)
    rng = random.Random(4)

    def random_padding() -> str:
        return "".join(rng.choices("abcdefgh", k=rng.randrange(30)))

    rows = [
        (n, f"{random_padding()}a very common phrase!!{random_padding()}")
        for n in range(150)
    ]
    rows += [(None, random_text(20, "no id")), (0, random_text(20, "same id"))]
    rows += [(900, random_text(20, "twice"))] * 2
    deduplicated_df = remove_repeated_bytes(
        with_conflicting_columns(create_documents_df(spark, rows)), 24
    )
    assert count_bucketed_joins([*plans, executed_plan(deduplicated_df)]) == 2
    actual = deduplicated_df.collect()
    expected = brute_force.without_repeated_bytes([text for _, text in rows], 24)
    assert conflicting_columns_preserved(actual)
    assert sorted_rows(
        (row.doc_id, row.kept_bytes, len(row.removed_spans)) for row in actual
    ) == sorted_rows((doc_id, *result) for (doc_id, _), result in zip(rows, expected))
