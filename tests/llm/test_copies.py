"""Tests for exact and near-duplicate detection against brute-force reference implementations."""

import hashlib
import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

import pytest

from shardmill.llm import near_copies
from shardmill.llm.exact_copies import find_exact_duplicates
from shardmill.llm.near_copies import find_near_duplicates
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    documents,
    sorted_rows,
    generate_text,
    split_words,
)


def apply_random_edits(text, num_edits, rng):
    words = text.split()
    for _ in range(num_edits):
        pos = rng.randrange(len(words) + 1)
        words[pos : pos + rng.randint(0, 1)] = [f"new{rng.random()}"] * rng.randint(
            0, 1
        )
    return rng.choice([" ", " \n"]).join(words)


def make_near_duplicates():
    rng = random.Random(1)
    texts = [
        apply_random_edits(generate_text(n, 1 + n * n), rng.randrange(2 + n), rng)
        for n in range(24)
        for _ in range(7)
    ]
    texts += [
        apply_random_edits(generate_text(99, 120), rng.randrange(6), rng)
        for _ in range(150)
    ]
    texts += [
        f"{generate_text(98, 60)} {generate_text(n, n % 12)}" for n in range(200, 260)
    ]
    texts += [
        " ".join(generate_text(97, 400).split()[start : start + 100])
        for start in range(0, 300, 7)
    ]
    texts += [" ".join(f"w{n}" for n in range(length)) for length in (20, 23)] + [
        "Ab É",
        "aB É",
        "ab é",
    ]
    return [
        *EDGE_CASE_DOCUMENTS,
        *((doc_id, text, "a") for doc_id, text in enumerate(texts)),
    ]


def reference_components(rows, width, threshold):
    doc_words = [
        split_words((text or "").encode().lower().decode()) for _, text, _ in rows
    ]
    shingle_sets = [
        {
            tuple(words[i : i + width])
            for i in range(max(len(words) - width + 1, bool(words)))
        }
        for words in doc_words
    ]
    labels = list(range(len(rows)))
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if (
            overlap
            and labels[a] != labels[b]
            and overlap
            >= threshold * (len(shingle_sets[a]) + len(shingle_sets[b]) - overlap)
        ):
            labels = [labels[a] if label == labels[b] else label for label in labels]
    ids_by_label = defaultdict(set)
    for row, label in zip(rows, labels, strict=True):
        ids_by_label[label] |= {row[0]} - {None}
    min_ids = [min(ids_by_label[label], default=None) for label in labels]
    return [
        (row[0], len(shingles), min_id)
        for row, shingles, min_id in zip(rows, shingle_sets, min_ids, strict=True)
    ], len(ids_by_label)


@pytest.mark.parametrize(
    ("width", "threshold", "boundary", "ranked"),
    [(4, "0.85", None, 500_000), (5, "0.8", 9, 0), (1, "0.5", 10**6, 500_000)],
)
def test_near_duplicates_match_brute_force_for_any_boundary(
    spark, width, threshold, boundary, ranked
):
    rows = make_near_duplicates()
    actual = find_near_duplicates(
        documents(spark, rows), width, float(threshold), boundary, ranked
    ).collect()
    expected, num_components = reference_components(rows, width, Fraction(threshold))
    assert sorted_rows(
        (row.doc_id, row.n_shingles, row.component_id) for row in actual
    ) == sorted_rows(expected)
    assert [row.doc_id == row.component_id for row in actual if row.kept] == [
        True
    ] * num_components


def test_large_duplicate_cluster_needs_few_comparisons_per_document(spark, monkeypatch):
    pair_counts = []
    original_links = near_copies._JaccardVerifier.links

    def counting_links(verifier, pairs):
        pair_counts.append(pairs.count())
        return original_links(verifier, pairs)

    monkeypatch.setattr(near_copies._JaccardVerifier, "links", counting_links)
    monkeypatch.setattr(near_copies, "_MAX_BROADCAST_KEYS", 0)
    rng = random.Random(1)
    base_text = generate_text(1, 150)
    rows = [
        (doc_id, apply_random_edits(base_text, doc_id % 3, rng), "a")
        for doc_id in range(3_000)
    ]
    assert {
        row.component_id
        for row in find_near_duplicates(documents(spark, rows)).collect()
    } == {0}
    assert sum(pair_counts) < 3 * len(rows)


@pytest.mark.parametrize("key_bits", [2, 63])
def test_finds_exact_duplicates_despite_key_collisions(spark, tmp_path, key_bits):
    texts = (
        [generate_text(n % 150, 20).replace(" ", " " * (n % 3)) for n in range(500)]
        + ["hot"] * 300
        + ["hot\xa0", "Hot"]
    )
    rows = [
        *EDGE_CASE_DOCUMENTS,
        (None, "hot", "a"),
        *((doc_id, text, "a") for doc_id, text in enumerate(texts)),
    ]
    groups = defaultdict(list)
    for doc_id, text, _ in sorted(
        rows, key=lambda row: (-len(row[1] or ""), row[0] is None, row[0])
    ):
        groups["".join(split_words(text))].append(doc_id)
    expected = [
        (
            doc_id,
            doc_ids[0],
            len(doc_ids),
            rank == 0,
            hashlib.sha256(body.encode()).hexdigest(),
        )
        for body, doc_ids in groups.items()
        for rank, doc_id in enumerate(doc_ids)
    ]
    actual = find_exact_duplicates(
        documents(spark, rows), str(tmp_path), bucket_bytes=3_000, key_bits=key_bits
    )
    assert sorted_rows(actual.drop("text_hash").collect()) == sorted_rows(expected)

    slots = spark.read.parquet(str(tmp_path / "directory")).collect()
    global_depth = max(slot.local_depth for slot in slots)
    assert (
        sorted(slot.slot for slot in slots) == list(range(2**global_depth))
        and global_depth >= 2
    )
    slots_per_bucket = Counter(slot.bucket for slot in slots)
    assert all(
        slots_per_bucket[slot.bucket] == 2 ** (global_depth - slot.local_depth)
        for slot in slots
    )
    assert (
        spark.read.parquet(str(tmp_path / "heap"))
        .filter("body = CAST('hot' AS binary)")
        .count()
        == 3
    )
