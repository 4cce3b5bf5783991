"""Tests for winnowing, banded alignment and license span detection."""

from __future__ import annotations

import random

import numpy as np

from landfall.llm.license_templates import TEMPLATES, LicenseTemplate
from landfall.llm.licenses import align, find_licenses, winnow
from tests.llm.support import EDGE_CASE_ROWS, make_corpus, random_text, random_words
from tests.support import assert_rows_equal


def full_alignment_score(template: list[int], text: list[int]) -> int:
    best_score, row = 0, [0] * (len(text) + 1)
    for template_word in template:
        prev_row, row = row, [0]
        for i, text_word in enumerate(text):
            row.append(
                max(
                    0,
                    prev_row[i] + (2 if template_word == text_word else -1),
                    prev_row[i + 1] - 1,
                    row[-1] - 1,
                )
            )
        best_score = max(best_score, *row)
    return best_score


def test_winnow_selects_rightmost_minimum_hash_per_window():
    hashes = np.random.default_rng(1).integers(9, size=300)
    expected = {
        min(range(start, start + 4), key=lambda i: (hashes[i], -i))
        for start in range(297)
    }
    assert winnow(hashes, 4).tolist() == sorted(expected)


def test_wide_band_matches_full_alignment_score():
    rng = random.Random(2)
    for _ in range(200):
        template, text = (rng.choices(range(4), k=rng.randint(1, 20)) for _ in range(2))
        assert align(
            np.array(template), np.array(text), 0, band=20
        ).score == full_alignment_score(template, text)


def test_each_template_matches_itself_with_correct_span(spark):
    prefix = "Déjà 😀 vu: "
    documents = make_corpus(
        spark,
        [
            (n, f"{prefix}{template.text}\nThe end")
            for n, template in enumerate(TEMPLATES)
        ],
    )
    expected = [
        (
            doc_id,
            template.license,
            template.form,
            1.0,
            len(prefix),
            len(prefix) + len(template.text.rstrip("./")),
        )
        for doc_id, template in enumerate(TEMPLATES)
    ]
    assert_rows_equal(find_licenses(documents), expected)


def test_find_licenses_handles_edits_repeats_and_edge_cases(spark):
    rng = random.Random(3)
    words = random_words(rng, 40)
    filler = random_text(rng, 200_000)
    license_text = " ".join(words)
    edited = " *\n".join(
        [*words[:9], "changed", *words[10:20], "put", "in", *words[20:30], *words[31:]]
    ).upper()
    rows = [
        (1, edited),
        (1, edited),
        (2, " ".join(words[:30])),
        (3, " ".join(words[::-1])),
        (None, license_text),
    ]
    rows += [
        (4, repeated := f"{license_text} {filler} {license_text}"),
        *EDGE_CASE_ROWS,
    ]
    templates = [
        LicenseTemplate(name, "terms", text)
        for name, text in dict(
            first=license_text, tied=license_text, short="no id"
        ).items()
    ]
    actual = find_licenses(make_corpus(spark, rows), templates)
    expected_spans = [(1, 0.95, 0, len(edited))] * 2 + [
        (None, 1.0, 0, len(license_text)),
        (4, 1.0, 0, len(license_text)),
    ]
    expected_spans.append((4, 1.0, len(repeated) - len(license_text), len(repeated)))
    assert_rows_equal(
        actual, [(doc_id, "first", "terms", *rest) for doc_id, *rest in expected_spans]
    )


def test_empty_input_returns_no_licenses(spark):
    assert find_licenses(make_corpus(spark, [])).isEmpty()
