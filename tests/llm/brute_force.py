"""Simple single-machine reference implementations of the corpus operators."""

import hashlib
import re
from collections import Counter, defaultdict
from itertools import combinations, groupby

import numpy as np

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def lower_ascii(text: str) -> str:
    return text.encode().lower().decode()


def sliding_windows(items, size: int) -> list:
    return [items[start : start + size] for start in range(len(items) - size + 1)]


def base_quality_counts(text: str | None) -> tuple:
    """Return (n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed)."""
    text = text or ""
    words = tuple(WORD.findall(text))
    lines = [line for line in text.split("\n") if WORD.search(line)]
    ngrams = sliding_windows(words, 5)
    counts = Counter(ngrams)
    repeated = {
        start + k
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for k in range(5)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(char in "#*$%&|<>" for char in text),
        len(lines) - len(set(lines)),
        len(repeated),
        len(words) < 10 or 100 * len(repeated) > 20 * len(words),
    )


def without_repeated_bytes(
    texts: list[str | None], window_size: int
) -> list[tuple[bytes, int]]:
    """Remove repeated byte windows and return each text's remaining bytes and removed span count."""
    encoded = [(text or "").encode() for text in texts]
    counts = Counter(
        window for data in encoded for window in sliding_windows(data, window_size)
    )
    results = []
    for data in encoded:
        removal_mask = bytearray(len(data))
        for start, window in enumerate(sliding_windows(data, window_size)):
            if counts[window] > 1:
                removal_mask[start : start + window_size] = b"\1" * window_size
        remaining = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        results.append(
            (remaining, sum(is_removed for is_removed, _ in groupby(removal_mask)))
        )
    return results


def shingles(text: str | None) -> frozenset:
    words = tuple(WORD.findall(lower_ascii(text or "")))
    return (
        frozenset(sliding_windows(words, min(len(words), 5))) if words else frozenset()
    )


def components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component."""
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return {node: find_root(node) for node in parent}


def near_duplicate_groups(texts: dict) -> dict:
    """Map each key to its cluster's smallest key, comparing all pairs that share a shingle."""
    sets = {key: shingles(text) for key, text in texts.items()}
    inverted_index = defaultdict(list)
    for key, shingle_set in sets.items():
        for shingle in shingle_set:
            inverted_index[shingle].append(key)
    pairs = {
        pair
        for keys in set(map(tuple, inverted_index.values()))
        for pair in combinations(keys, 2)
    }
    edges = [
        (a, b)
        for a, b in pairs
        if 4 * len(sets[a] & sets[b]) >= 3 * len(sets[a] | sets[b])
    ]
    return components(sets, edges)


def similar_pairs(sets: list[frozenset]) -> list[tuple[int, int]]:
    """Return the index pairs of all sets with a Jaccard similarity of at least 0.75.

    Uses prefix filtering: such sets must share a shingle among the rarest quarter of each.
    """
    counts = Counter(shingle for shingle_set in sets for shingle in shingle_set)
    inverted_index = defaultdict(list)
    for set_id, shingle_set in enumerate(sets):
        shared = sorted(
            (counts[shingle], shingle) for shingle in shingle_set if counts[shingle] > 1
        )
        for _, shingle in shared[
            : max(len(shared) - (3 * len(shingle_set) + 3) // 4 + 1, 0)
        ]:
            inverted_index[shingle].append(set_id)
    pairs = {
        pair
        for ids in set(map(tuple, inverted_index.values()))
        for pair in combinations(ids, 2)
    }
    return [
        (a, b)
        for a, b in pairs
        if 4 * len(sets[a] & sets[b]) >= 3 * len(sets[a] | sets[b])
    ]


def without_repeated_passages(texts: dict[int, str | None], min_words: int) -> dict:
    lines_by_doc = {
        doc_id: (text or "").split("\n") for doc_id, text in sorted(texts.items())
    }
    paragraphs = {
        (doc_id, line_no): line
        for doc_id, lines in lines_by_doc.items()
        for line_no, line in enumerate(lines)
        if WORD.search(line)
    }
    canonical_keys = near_duplicate_groups(paragraphs)
    removed_lines = set()
    for (doc_id, is_duplicate), run in groupby(
        paragraphs, lambda key: (key[0], canonical_keys[key] != key)
    ):
        run = list(run)
        if (
            is_duplicate
            and sum(len(WORD.findall(paragraphs[key])) for key in run) >= min_words
        ):
            removed_lines |= {
                (doc_id, line_no) for line_no in range(run[0][1], run[-1][1] + 1)
            }

    seen, results = set(), {}
    for doc_id, lines in lines_by_doc.items():
        remaining_text = "\n".join(
            line
            for line_no, line in enumerate(lines)
            if (doc_id, line_no) not in removed_lines
        )
        leading_whitespace, *separators = WORD.split(remaining_text)
        words, removed_positions = tuple(WORD.findall(remaining_text)), set()
        for start, window in enumerate(sliding_windows(words, min_words)):
            if window in seen:
                removed_positions.update(range(start, start + min_words))
            seen.add(window)
        remaining_words = [
            word + sep
            for i, (word, sep) in enumerate(zip(words, separators))
            if i not in removed_positions
        ]
        results[doc_id] = (
            None
            if texts[doc_id] is None
            else leading_whitespace + "".join(remaining_words)
        )
    return results


def phrase_counts(rows: list[tuple], max_words: int = 4) -> Counter:
    """Count n-grams per language from (lang, text) rows. The empty n-gram holds the word total."""
    counts = Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for segment in re.split(r"[.,;:!?\x0A-\x0D]", lower_ascii(text or "")):
            words = tuple(re.findall(r"[^\x20\x09]+", segment))
            counts[lang, ()] += len(words)
            for size in range(1, max_words + 1):
                counts.update((lang, ngram) for ngram in sliding_windows(words, size))
    return +counts


def collocations(
    rows: list[tuple], min_count: int, max_per_language: int
) -> list[tuple]:
    counts = phrase_counts(rows)
    candidates = {
        key: count
        for key, count in counts.items()
        if len(key[1]) > 1 and count >= min_count
    }
    subsumed = {
        (lang, subphrase)
        for (lang, words), count in candidates.items()
        for size in range(2, len(words))
        for subphrase in sliding_windows(words, size)
        if 100 * count >= 80 * counts[lang, subphrase]
    }
    scored = defaultdict(list)
    for (lang, words), count in candidates.items():
        split_counts = [
            (counts[lang, words[:k]], counts[lang, words[k:]])
            for k in range(1, len(words))
        ]
        weakest_split = min(
            split_counts, key=lambda split: 2_000_000 * count // sum(split)
        )
        if (lang, words) not in subsumed:
            score = 2_000_000 * count // sum(weakest_split)
            scored[lang].append(
                (" ".join(words), count, *weakest_split, counts[lang, ()], score)
            )
    return [
        (lang, rank, *row)
        for lang, lang_rows in scored.items()
        for rank, row in enumerate(
            sorted(lang_rows, key=lambda r: (-r[-1], -r[1], r[0].encode())), 1
        )
        if rank <= max_per_language
    ]


def sha256(*texts: str) -> str:
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def leaf_hash(row: dict) -> str:
    values = [row[name] for name in ("doc_id", "source", "lang", "n_chars", "text")]
    return sha256(
        *[
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in values
        ]
    )


def _build_merkle_tree(nodes: list[str]) -> tuple[str, list[list[tuple]]]:
    """Return the Merkle root and each leaf's proof path of left and right siblings per level."""
    paths, positions = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, position in zip(paths, positions):
            start = position - position % 8
            path.append(
                (
                    "".join(nodes[start:position]),
                    "".join(nodes[position + 1 : start + 8]),
                )
            )
        nodes = [sha256(*nodes[start : start + 8]) for start in range(0, len(nodes), 8)]
        positions = [position // 8 for position in positions]
    return nodes[0], paths


def merkle_proofs(rows: list[dict]) -> list[tuple]:
    """Return (row, leaf hash, subroot, root, proof path) for each row, in manifest order."""

    def sort_key(row: dict) -> tuple:
        lang, doc_id = row["lang"], row["doc_id"]
        return (
            lang is not None,
            (lang or "").encode(),
            doc_id is not None,
            doc_id,
            leaf_hash(row),
        )

    groups = [
        list(group)
        for _, group in groupby(sorted(rows, key=sort_key), lambda row: row["lang"])
    ]
    trees = [_build_merkle_tree([leaf_hash(row) for row in group]) for group in groups]
    root, upper_paths = _build_merkle_tree([subroot for subroot, _ in trees])
    return [
        (row, leaf_hash(row), subroot, root, path + upper_path)
        for group, (subroot, paths), upper_path in zip(groups, trees, upper_paths)
        for row, path in zip(group, paths)
    ]


def compute_root_from_proof(digest: str, path: list[tuple]) -> str:
    for left, right in path:
        digest = sha256(left, digest, right)
    return digest


def posteriors(votes: list[list[int]]) -> list[float]:
    """Estimate each text's probability of being good by expectation-maximisation over all rows."""
    good_votes = np.equal(votes, 1)
    bad_votes = np.equal(votes, -1)
    prior, sensitivity, specificity = 0.8, 0.99, 0.3
    for _ in range(500):
        positive_ratios = np.maximum(sensitivity / (1 - specificity), 1) ** good_votes
        negative_ratios = np.minimum((1 - sensitivity) / specificity, 1) ** bad_votes
        odds = prior / (1 - prior) * (positive_ratios * negative_ratios).prod(axis=1)
        p_good, p_bad = odds / (1 + odds), 1 / (1 + odds)
        prior = (p_good.sum() + 20 * 0.8) / (len(votes) + 20)
        sensitivity = (p_good @ good_votes + 20 * 0.99) / (
            p_good @ (good_votes | bad_votes) + 20
        )
        specificity = (p_bad @ bad_votes + 20 * 0.3) / (
            p_bad @ (good_votes | bad_votes) + 20
        )
    return p_good.tolist()


def benchmark_overlaps(texts: list[tuple], benchmark_items: list[tuple]) -> list[tuple]:
    def tokenize(text: str | None) -> tuple:
        return tuple(
            re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text or ""))
        )

    inverted_index, rows = defaultdict(set), []
    for item_id, text in benchmark_items:
        for window in filter(
            None, sliding_windows(tokenize(text), min(len(tokenize(text)), 10))
        ):
            inverted_index[window].add(str(item_id))
    sizes = set(map(len, inverted_index))
    for doc_id, text in texts:
        words = tokenize(text)
        matched_positions = set()
        matched_ids = set()
        for size in sizes:
            for start, window in enumerate(sliding_windows(words, size)):
                if window in inverted_index:
                    matched_positions.update(range(start, start + size))
                    matched_ids |= inverted_index[window]
        digest = sha256(",".join(sorted(matched_ids)))
        rows.append(
            (
                doc_id,
                len(words),
                len(matched_positions),
                len(matched_ids),
                digest,
                bool(matched_positions),
            )
        )
    return rows


def without_repeated_lines(texts: dict[int, str]) -> dict:
    seen, results = set(), {}
    for doc_id, text in sorted(texts.items()):
        lines, removed_lines = text.split("\n"), set()
        trimmed = [line.strip(" \t\v\f\r") for line in lines]
        for line_nos in sliding_windows(
            [line_no for line_no, line in enumerate(trimmed) if line], 3
        ):
            window = tuple(trimmed[line_no] for line_no in line_nos)
            if window in seen:
                removed_lines.update(range(line_nos[0], line_nos[-1] + 1))
            seen.add(window)
        results[doc_id] = "\n".join(
            line for line_no, line in enumerate(lines) if line_no not in removed_lines
        )
    return results


def archived_pages(pages: list[tuple[int, str | None]]) -> list[tuple]:
    """Return (page ID, payload size, payload digest, record type, revisit target) for each page."""
    payloads = [(page_id, (html or "").encode()) for page_id, html in pages]
    report = []
    for page_id, payload in payloads:
        canonical_id = max(
            other_id for other_id, other_payload in payloads if other_payload == payload
        )
        is_revisit = len(payload) >= 1000 and page_id != canonical_id
        record = ("revisit", canonical_id) if is_revisit else ("response", None)
        report.append(
            (page_id, len(payload), hashlib.sha1(payload).hexdigest(), *record)
        )
    return report
