"""Tests for SuperMinHash signatures and near-duplicate groups against brute-force references."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest

from landfall.llm.near_duplicates import Likeness, near_duplicates
from landfall.llm.superminhash import compute_signatures
from landfall.llm.words import mix64, lengths_to_offsets
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_corpus,
    lower_ascii,
    random_text,
    random_words,
    word_ngrams,
    words_of,
)
from tests.support import assert_rows_equal, clusters_of


def brute_force_duplicate_groups(rows: list[tuple], config: Likeness) -> list[tuple]:
    shingle_sets = []
    for doc_id, text in rows:
        words = words_of(lower_ascii(text))
        shingle_sets.append(
            (
                doc_id,
                set(word_ngrams(words, min(len(words), config.shingle_words) or 1)),
            )
        )
    pairs = combinations(
        [entry for entry in shingle_sets if entry[0] is not None and entry[1]], 2
    )
    pair_sizes = (
        (a, b, len(left & right), len(left) + len(right))
        for (a, left), (b, right) in pairs
    )
    edges = [
        (a, b)
        for a, b, overlap, total_size in pair_sizes
        if 100 * overlap >= config.percent * (total_size - overlap)
    ]
    group_ids = {doc_id: min(group) for group in clusters_of(edges) for doc_id in group}
    return [
        (
            doc_id,
            len(shingles),
            group_ids.get(doc_id, doc_id),
            group_ids.get(doc_id, doc_id) == doc_id,
        )
        for doc_id, shingles in shingle_sets
    ]


def signature_without_early_stop(elements: np.ndarray, num_slots: int) -> list[int]:
    signature = [2**64 - 1] * num_slots
    for state in elements.reshape(-1, 1):
        permutation = list(range(num_slots))
        for rank in range(num_slots):
            fraction, random_bits = divmod(int((state := mix64(state))[0]), 1 << 24)
            swap_index = rank + (random_bits * (num_slots - rank) >> 24)
            permutation[rank], permutation[swap_index] = (
                permutation[swap_index],
                permutation[rank],
            )
            signature[permutation[rank]] = min(
                signature[permutation[rank]], rank << 40 | fraction
            )
    return signature


def test_early_stopping_does_not_change_signatures():
    offsets = lengths_to_offsets(np.array([1, 0, 2, 7, 40, 300]))
    elements = mix64(np.arange(offsets[-1], dtype=np.uint64))
    expected = [
        signature_without_early_stop(set_elements, 24)
        for set_elements in np.split(elements, offsets[1:-1])
    ]
    assert compute_signatures(elements, offsets, 24).tolist() == expected


def test_jaccard_estimates_are_unbiased_with_lower_variance_than_minhash():
    unions = mix64(np.arange(60_000, dtype=np.uint64)).reshape(-1, 40)
    num_slots = 64
    left, right = (
        compute_signatures(subsets.ravel(), 30 * np.arange(1_501), num_slots)
        for subsets in (unions[:, :30], unions[:, 10:])
    )
    estimates = (left == right).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.5, abs=0.01)
    assert estimates.var() < 0.7 * 0.25 / num_slots


def test_handles_transitive_matches_threshold_boundaries_and_edge_cases(spark):
    rng = random.Random(1)
    config = Likeness(shingle_words=3, percent=85)
    chain_words = random_words(rng, 140)
    boundary_words = random_words(rng, 22)
    long_text = random_text(rng, 100_000)
    rows = [
        (50 - offset, " ".join(chain_words[offset:][:100]))
        for offset in range(0, 41, 5)
    ]
    rows += [
        (60, " ".join(boundary_words)),
        (61, " ".join(boundary_words[:19])),
        (62, " ".join(boundary_words[4:])),
    ]
    rows += [
        (70, "Two  Words"),
        (71, "two\nwords"),
        (72, "two"),
        (73, "É"),
        (74, "é"),
        (75, "two two two two"),
    ]
    rows += [
        (80, long_text),
        (81, f"{long_text} more"),
        (82, long_text[: len(long_text) * 3 // 4]),
        (83, None),
    ]
    rows += [
        (-1, "one text"),
        (-1, "another"),
        (90, "another"),
        (90, "another"),
        (91, "no id"),
        *EDGE_CASE_ROWS,
    ]
    assert_rows_equal(
        near_duplicates(make_corpus(spark, rows), config),
        brute_force_duplicate_groups(rows, config),
    )


def test_buckets_exceeding_cell_size_lose_no_matches(shuffling_spark):
    rng = random.Random(2)
    config = Likeness(cell_shingles=2_000)
    boilerplate, texts = random_words(rng, 80), []
    for _ in range(120):
        words = list(rng.choice([boilerplate, *texts[-3:]]))
        for _ in range(rng.randint(1, 2)):
            words[rng.randrange(80)] = random_text(rng, 1)
        texts.append(words)
    texts += [boilerplate] * 60 + [
        boilerplate + random_words(rng, 25) for _ in range(30)
    ]
    rows = list(zip(rng.sample(range(1_000), len(texts)), map(" ".join, texts)))
    expected = brute_force_duplicate_groups(rows, config)
    assert 35 < sum(is_kept for *_, is_kept in expected) < 120
    assert_rows_equal(
        near_duplicates(make_corpus(shuffling_spark, rows), config), expected
    )


def test_empty_input_returns_no_groups(spark):
    assert near_duplicates(make_corpus(spark, [])).isEmpty()
