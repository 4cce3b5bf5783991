"""Tests for repeated span removal against a brute-force n-gram lookup."""

from __future__ import annotations

import random

import pytest

from landfall.llm.repeated_spans import remove_repeated_spans
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_corpus,
    random_text,
    random_words,
    word_ngrams,
    words_of,
)
from tests.support import assert_rows_equal


def brute_force_span_removal(rows: list[tuple], window_size: int) -> list[tuple]:
    first_doc_by_ngram, expected = {}, []
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda row: -row[0]
    ):
        first_doc_by_ngram |= dict.fromkeys(
            word_ngrams(words_of(text), window_size), doc_id
        )
    for doc_id, text in rows:
        words = words_of(text)
        ngrams = enumerate(
            word_ngrams(words, window_size) if doc_id is not None else ()
        )
        source_doc_ids = {
            start: first_doc_by_ngram[ngram]
            for start, ngram in ngrams
            if first_doc_by_ngram[ngram] < doc_id
        }
        removed_positions = {
            start + offset for start in source_doc_ids for offset in range(window_size)
        }
        remaining_words = [
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        ]
        expected.append(
            (
                doc_id,
                remaining_words,
                len(words),
                len(removed_positions),
                min(source_doc_ids.values(), default=None),
            )
        )
    return expected


def check(spark, rows: list[tuple], window_size: int) -> dict:
    actual = remove_repeated_spans(make_corpus(spark, rows), window_size).collect()
    assert_rows_equal(
        [(doc_id, words_of(text), *rest) for doc_id, text, *rest in actual],
        brute_force_span_removal(rows, window_size),
    )
    return {row.doc_id: row.text for row in actual}


@pytest.mark.parametrize("size, vocabulary", [(2, 40), (9, 2)])
def test_handles_ngram_graph_with_branches_and_cycles(
    shuffling_spark, size, vocabulary
):
    rng = random.Random(size)
    words = random_words(rng, vocabulary)
    texts = [rng.choices(words, k=rng.randint(0, 40)) for _ in range(60)]
    texts += [["x"] * 30, ["x"] * 12, ["y", "z"] * 20, ["z", "y"] * 9, *texts[:10]]
    check(
        shuffling_spark,
        [(rng.randrange(-5, 60), " ".join(text)) for text in texts],
        size,
    )


def test_handles_long_spans_frequent_spans_and_edge_cases(spark):
    rng = random.Random(1)
    shared_span = random_text(rng, 50)
    short_span = random_text(rng, 49)
    single_doc_span = random_text(rng, 60)
    long_text = random_text(rng, 20_000)
    rows = [
        (1, f"{shared_span} {short_span}"),
        (2, f"É\t{shared_span.replace(' ', chr(10))}  left\n"),
        (3, f"{short_span} x"),
    ]
    rows += [
        (4, f"{single_doc_span} {single_doc_span}"),
        (5, shared_span.upper()),
        (6, long_text),
        (7, f"new {long_text[900:]}"),
        (None, shared_span),
        rows[1],
    ]
    rows += [
        (doc_id, f"{random_text(rng, 5)} {shared_span} {random_text(rng, 5)}")
        for doc_id in range(100, 300)
    ]
    cleaned = check(spark, rows + EDGE_CASE_ROWS, 50)
    assert (cleaned[2], cleaned[4], cleaned[9_001], cleaned[9_003]) == (
        "É\tleft\n",
        rows[3][1],
        "",
        EDGE_CASE_ROWS[2][1],
    )


def test_empty_input_returns_no_rows(spark):
    assert check(spark, [], 50) == {}


def test_rejects_single_word_window(spark):
    with pytest.raises(ValueError, match="two words"):
        remove_repeated_spans(make_corpus(spark, []), 1)
