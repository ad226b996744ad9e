import random
from collections import Counter, defaultdict

from gradecast.llm import jobs
from gradecast.llm.packing import MAX_PER_SOURCE, SEQUENCE_TOKENS, pack_sequences
from gradecast.runtime import local_table
from tests.llm.support import (
    replace_words,
    sorted_rows,
    create_documents_df,
    random_text,
    write_source_tables,
    with_conflicting_columns,
)

ITEMS_SCHEMA = "doc_id long, n_tokens long, source string, cluster long"


def group_by_sequence(rows) -> list[list]:
    by_id = defaultdict(list)
    for row in sorted(rows, key=lambda row: (row.offset, row.n_tokens)):
        by_id[row.sequence_id].append(row)
    return list(by_id.values())


def assert_valid_packing(rows, capacity: int, max_per_source: int) -> None:
    for chunks in group_by_sequence(rows):
        ends = [chunk.offset + chunk.n_tokens for chunk in chunks]
        assert [chunk.offset for chunk in chunks] == [0, *ends[:-1]] and ends[
            -1
        ] <= capacity
        for column, limit in [("source", max_per_source), ("cluster", 1)]:
            counts = Counter(
                chunk[column] for chunk in chunks if chunk[column] is not None
            )
            assert max(counts.values(), default=0) <= limit


def test_best_fit_bin_is_skipped_only_on_conflict(spark):
    items = [
        (1, 8, "a", 1),
        (2, 7, "b", 2),
        (3, 6, "c", 3),
        (4, 2, "a", 2),
        (5, 2, "d", None),
    ]
    actual = pack_sequences(local_table(spark, items, ITEMS_SCHEMA), 10, 1).collect()
    assert sorted_rows(
        [chunk.doc_id for chunk in chunks] for chunks in group_by_sequence(actual)
    ) == sorted_rows([[1, 5], [2], [3, 4]])


def test_assigns_each_chunk_to_best_fit_compatible_bin(spark):
    rng = random.Random(5)
    items = [
        (n, rng.randint(1, 70), rng.choice("aaabcd"), rng.randrange(40))
        for n in range(400)
    ]
    actual = pack_sequences(local_table(spark, items, ITEMS_SCHEMA), 100, 2).collect()
    bins = defaultdict(list)
    for chunk in sorted(actual, key=lambda row: (-row.n_tokens, row.doc_id)):
        bin_loads = [
            sum(other.n_tokens for other in bin_chunks)
            for bin_chunks in bins.values()
            if all(other.cluster != chunk.cluster for other in bin_chunks)
            and sum(other.source == chunk.source for other in bin_chunks) < 2
        ]
        assert chunk.offset == max(
            (n for n in bin_loads if n + chunk.n_tokens <= 100), default=0
        )
        bins[chunk.sequence_id].append(chunk)
    assert_valid_packing(actual, 100, 2)


def test_packs_each_token_once_regardless_of_partitioning(spark):
    rng = random.Random(6)
    items = [
        (n, rng.randint(1, 250), "hot" if n % 3 else None, n % 2 * n)
        for n in range(300)
    ]
    items += [(900, 0, "a", None), (901, None, "a", 5), (None, 100, None, None)]
    items += [(903, 50_001, "a", 7)]
    items += [(904, 10, "b", None)] * 150
    docs = with_conflicting_columns(local_table(spark, items, ITEMS_SCHEMA))
    actual, repartitioned = (
        pack_sequences(df, 100, 2, 64).collect() for df in (docs, docs.repartition(5))
    )
    assert sorted_rows(actual) == sorted_rows(repartitioned)
    assert_valid_packing(actual, 100, 2)
    assert sorted_rows(
        (row.doc_id, row.token_start, row.n_tokens) for row in actual
    ) == sorted_rows(
        (doc_id, start, min(100, (size or 0) - start))
        for doc_id, size, *_ in items
        for start in range(0, size or 1, 100)
    )
    shard_counts = Counter(row.sequence_id >> 32 for row in actual if row.doc_id == 904)
    assert max(shard_counts.values()) <= 19


def test_single_source_fills_sequences_when_source_limit_is_disabled(spark):
    docs = local_table(spark, [(n, 10, "only", None) for n in range(30)], ITEMS_SCHEMA)
    assert len(group_by_sequence(pack_sequences(docs, 100, None).collect())) == 3


def test_job_achieves_high_packing_efficiency(spark, medium, sample_texts, tokenizer):
    actual = jobs.packed_sequences(
        spark, medium, max_per_source=MAX_PER_SOURCE
    ).collect()
    assert_valid_packing(actual, SEQUENCE_TOKENS, MAX_PER_SOURCE)
    total_tokens = sum(
        len(tokenizer.value.encode_ordinary(text)) + 1 for _, text in sample_texts
    )
    assert sum(row.n_tokens for row in actual) == total_tokens
    assert total_tokens / (len(group_by_sequence(actual)) * SEQUENCE_TOKENS) > 0.98


def test_default_source_limit_scales_with_source_share(spark):
    def pack_sources(sources: str) -> list[list]:
        items = [(n, 100, sources[n % len(sources)], None) for n in range(2000)]
        return group_by_sequence(
            pack_sequences(local_table(spark, items, ITEMS_SCHEMA)).collect()
        )

    assert len(pack_sources("a")) == 100
    # When ordered by doc_id, documents from the same source form long contiguous runs.
    mixed_sequences = pack_sources(
        "a" * 600 + "".join(letter * 100 for letter in "bcdefghijklmno")
    )
    max_counts = Counter()
    for chunks in mixed_sequences:
        max_counts |= Counter(chunk.source for chunk in chunks)
    # Sources with 30% and 5% shares reach twice their share of a sequence at 13 and 3 chunks.
    assert 6 <= max_counts.pop("a") <= 13 and set(max_counts.values()) == {3}
    assert 2000 * 100 / (len(mixed_sequences) * SEQUENCE_TOKENS) > 0.95


def test_near_duplicates_never_share_a_sequence_when_separation_is_enabled(
    spark, tmp_path
):
    rows = [
        (10 * n + copy, replace_words(random_text(100, n), [copy]))
        for n in range(5)
        for copy in range(4)
    ]
    folder = write_source_tables(tmp_path, documents=create_documents_df(spark, rows))

    def get_cluster_ids_per_sequence(**options) -> list[list[int]]:
        packed_rows = jobs.packed_sequences(
            spark, folder, max_per_source=None, **options
        ).collect()
        return [
            [chunk.doc_id // 10 for chunk in chunks]
            for chunks in group_by_sequence(packed_rows)
        ]

    assert any(len(set(ids)) < len(ids) for ids in get_cluster_ids_per_sequence())
    separated = get_cluster_ids_per_sequence(part_near_copies=True)
    assert (
        all(len(set(ids)) == len(ids) for ids in separated)
        and sum(map(len, separated)) == 20
    )
