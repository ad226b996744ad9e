import random

import pytest
from pyspark.sql import functions as F

from gradecast.llm import manifest
from gradecast.llm.manifest import (
    MerkleParent,
    build_manifest,
    find_missing_leaves,
    verify_rows,
)
from gradecast.runtime import local_table
from tests.llm import brute_force
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    sorted_rows,
    random_text,
    with_conflicting_columns,
)


def row(doc_id, lang, text="t", source="s") -> dict:
    n_chars = len(text) if text else None
    return {
        "doc_id": doc_id,
        "text": text,
        "lang": lang,
        "source": source,
        "n_chars": n_chars,
    }


def table(spark, rows: list[dict]):
    return with_conflicting_columns(
        local_table(spark, map(dict.values, rows), DOCUMENTS_SCHEMA).repartition(3)
    )


def expected_results(rows: list[dict], rows_to_verify: list[dict]) -> list[tuple]:
    proofs = brute_force.merkle_proofs(rows)
    results = []
    for doc in rows_to_verify:
        digest = brute_force.leaf_hash(doc)
        matching_proofs = [
            proof for proof in proofs if proof[0]["doc_id"] == doc["doc_id"]
        ]
        if not matching_proofs:
            results.append((doc["doc_id"], digest, *[None] * 6, False))
            continue
        _, leaf, subroot, root, path = min(
            matching_proofs, key=lambda proof: proof[1] != digest
        )
        slots = [len(left) // 64 for left, _ in path]
        siblings = list(map("".join, path))
        computed_root = brute_force.compute_root_from_proof(digest, path)
        proof = (
            leaf,
            subroot,
            root,
            slots,
            siblings,
            computed_root,
            computed_root == root,
        )
        results.append((doc["doc_id"], digest, *proof))
    return results


def test_resumed_hash_state_matches_hashing_all_children():
    children = [brute_force.sha256(str(number)) for number in range(8)]
    parent = MerkleParent("".join(children))
    other_hash = brute_force.sha256("other")
    for slot in [*range(8), *range(8)]:
        assert (
            parent.fold(slot, children[slot])
            == parent.digest
            == brute_force.sha256(*children)
        )
        replaced = [*children[:slot], other_hash, *children[slot + 1 :]]
        assert parent.fold(slot, other_hash) == brute_force.sha256(*replaced)


def test_proofs_match_brute_force_across_multiple_tiers(
    spark, monkeypatch, as_if_large
):
    monkeypatch.setattr(manifest, "PAGE_LEVELS", 1)
    monkeypatch.setattr(manifest, "ROWS_PER_FOLD", 5)
    ids = iter(random.Random(1).sample(range(-500, 500), 400))
    sizes = {
        None: 9,
        "": 1,
        "-": 2,
        "Z": 8,
        "en": 130,
        "é": 64,
        "￮": 65,
        "😀": 7,
        "a": 1,
    }
    rows = [row(next(ids), lang) for lang, size in sizes.items() for _ in range(size)]
    rows += [row(600, "de", None, None), row(601, "de", ""), row(602, "de", "-")]
    rows += [
        row(None, "de", "one"),
        row(None, "de", "two"),
        row(603, "de"),
        row(603, "en", "É"),
    ]
    rows += [row(604, "de", random_text(300_000, "long")), *[row(605, "de")] * 40]
    # Simulate tampering: a changed text, a changed language, a changed row with a duplicate ID and a new row.
    rows_to_verify = [
        *rows,
        row(601, "de", None),
        row(602, "en", "-"),
        row(None, "de"),
        row(999, "de"),
    ]
    actual = verify_rows(
        table(spark, rows_to_verify), build_manifest(table(spark, rows))
    ).collect()
    assert sorted_rows(actual) == sorted_rows(expected_results(rows, rows_to_verify))
    assert sum(result.verified for result in actual) == len(rows)


def test_persisted_manifest_verifies_subset_of_rows(spark, tmp_path):
    rows = [row(doc_id, "en", f"text {doc_id}") for doc_id in range(513)]
    build_manifest(table(spark, rows)).write.parquet(f"{tmp_path}/manifest")
    pages = spark.read.parquet(f"{tmp_path}/manifest")
    assert sorted_rows(pages.select("page", F.size("nodes")).collect()) == [
        (0, 512),
        (1, 1),
    ]
    rows_to_verify = [rows[0], rows[512], row(77, "en", "changed")]
    actual = verify_rows(table(spark, rows_to_verify), pages).collect()
    assert sorted_rows(actual) == sorted_rows(expected_results(rows, rows_to_verify))


def test_reports_rows_missing_from_copy(spark):
    unchanged = row(1, "en")
    removed = row(None, None, None)
    changed = row(2, "de", "")
    duplicated = row(3, "de", random_text(100_000, "long"))
    pages = build_manifest(
        table(spark, [unchanged, removed, changed, *[duplicated] * 3])
    )

    def build_expected_rows(*missing_counts: tuple[dict, int]) -> list[tuple]:
        return sorted_rows(
            (doc["doc_id"], brute_force.leaf_hash(doc), n) for doc, n in missing_counts
        )

    copy_df = table(
        spark, [unchanged, unchanged, row(2, "de", None), duplicated, row(4, "en")]
    )
    actual = find_missing_leaves(copy_df, pages).collect()
    assert sorted_rows(actual) == build_expected_rows(
        (removed, 1), (changed, 1), (duplicated, 2)
    )
    actual = find_missing_leaves(table(spark, []), pages).collect()
    assert sorted_rows(actual) == build_expected_rows(
        (unchanged, 1), (removed, 1), (changed, 1), (duplicated, 3)
    )
    assert find_missing_leaves(copy_df, pages.limit(0)).isEmpty()


@pytest.mark.parametrize("n_rows", [0, 1])
def test_empty_and_single_row_manifests(spark, n_rows):
    doc = row(1, None)
    pages = build_manifest(table(spark, [doc] * n_rows))
    [actual] = verify_rows(table(spark, [doc]), pages).collect()
    root = brute_force.leaf_hash(doc) if n_rows else None
    assert (actual.leaf, actual.root, actual.folded_root, actual.verified) == (
        root,
        root,
        root,
        n_rows,
    )
