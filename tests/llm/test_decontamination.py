"""Test greedy string tiling and benchmark contamination detection against brute-force implementations."""

from __future__ import annotations

import random
import re
from itertools import product

import pytest

from landfall.llm.decontamination import benchmark_overlaps, flag_contamination
from landfall.llm.tiling import greedy_string_tiling
from landfall.sources.tables import local_table
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_corpus,
    random_text,
    random_words,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal


def brute_force_tiles(pattern: list, text: list, min_match: int) -> list[tuple]:
    pattern, text, tiles = [*pattern, None], [*text, None], []

    def match_at(pattern_start: int, text_start: int) -> tuple:
        length = 0
        while (
            pattern[pattern_start + length] is not None
            and pattern[pattern_start + length] == text[text_start + length]
        ):
            length += 1
        return pattern_start, text_start, length

    while True:
        matches = (
            match_at(*starts)
            for starts in product(range(len(pattern)), range(len(text)))
        )
        pattern_start, text_start, length = max(matches, key=lambda match: match[2])
        if length < min_match:
            return sorted(tiles)
        pattern[pattern_start : pattern_start + length] = text[
            text_start : text_start + length
        ] = [None] * length
        tiles.append((pattern_start, text_start, length))


def make_benchmark(spark, rows):
    return with_conflicting_columns(
        local_table(spark, rows, "item_id long, text string")
    )


def test_greedy_string_tiling_matches_brute_force():
    rng = random.Random(1)
    for _ in range(200):
        pattern, min_match = rng.choices(
            range(rng.randint(1, 4)), k=rng.randint(0, 50)
        ), rng.randint(1, 5)
        segments = (
            pattern[(start := rng.randint(0, 40)) : start + rng.randint(1, 30)]
            for _ in range(3)
        )
        text = [token for segment in segments for token in (*segment, rng.randrange(5))]
        assert sorted(
            greedy_string_tiling(pattern, text, min_match)
        ) == brute_force_tiles(pattern, text, min_match)


def test_seed_join_finds_all_pairs_when_items_share_prefix(shuffling_spark):
    rng = random.Random(2)
    prefix = random_words(rng, 7)
    vocabulary = random_words(rng, 3)
    items = [
        prefix * (index % 2) + rng.choices(vocabulary, k=rng.randint(2, 16))
        for index in range(16)
    ]
    texts = [
        prefix * (index % 2) + rng.choices(vocabulary, k=rng.randint(0, 30))
        for index in range(40)
    ]
    expected = {}
    for (doc_id, text), (item_id, item) in product(enumerate(texts), enumerate(items)):
        tiles = brute_force_tiles(item, text, 4)
        if 2 * sum(length for *_, length in tiles) >= len(item):
            expected[doc_id, item_id] = tiles
    document_rows, item_rows = (
        enumerate(map(" ".join, token_lists)) for token_lists in (texts, items)
    )
    actual = benchmark_overlaps(
        make_corpus(shuffling_spark, document_rows),
        make_benchmark(shuffling_spark, item_rows),
    ).collect()
    assert {
        (row.doc_id, row.item_id): list(map(tuple, row.tiles)) for row in actual
    } == expected
    assert 50 < len(expected) < 500


def test_flags_reordered_items_and_handles_edge_case_rows(spark):
    rng = random.Random(3)
    item = random_text(rng, 20)
    segments = re.findall(r"(?:\w+ ?){5}", item)
    reordered = f" {random_text(rng, 3)}. ".join(reversed(segments)).upper()
    rows = [
        (1, reordered),
        (1, reordered),
        (2, f"{random_text(rng, 200_000)} {item}"),
        (3, segments[0]),
        (4, segments[1] + segments[3]),
    ]
    documents = make_corpus(spark, rows + EDGE_CASE_ROWS)
    items = make_benchmark(
        spark, [(8, item), (7, item), (7, item), (5, None), (6, "no id"), (None, "")]
    )
    expected = [*((doc_id, True, 1.0, 7) for doc_id in (1, 1, 2)), (4, True, 0.5, 7)]
    expected += [(doc_id, False, 0.0, None) for doc_id, _ in [rows[3], *EDGE_CASE_ROWS]]
    assert_rows_equal(
        flag_contamination(documents, benchmark_overlaps(documents, items)), expected
    )


@pytest.mark.parametrize(
    "rows, items", [([], [(1, "a b c d")]), ([(1, "a b c d")], [])]
)
def test_empty_input_returns_no_overlaps(spark, rows, items):
    assert benchmark_overlaps(
        make_corpus(spark, rows), make_benchmark(spark, items)
    ).isEmpty()
