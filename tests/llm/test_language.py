"""Tests for language identification from text, markup and URL signals. All text and URLs are synthetic."""

from __future__ import annotations

import random

import pytest

from corpus_pipeline import keep_known_languages
from landfall.llm.language import (
    UNDETERMINED,
    extract_document_features,
    fit_text_model,
    identify_languages,
    extract_page_features,
)
from landfall.sources.tables import local_table
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_corpus,
    random_text,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal

ALPHABETS = {"de": "abcdefgä", "fr": "hijklmné"}
SHARED_LETTERS = "xyz"


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    rows = [
        (n, f"{random_text(rng, 60, ALPHABETS[lang])} {SHARED_LETTERS}", lang)
        for n, lang in enumerate([*ALPHABETS] * 50)
    ]
    return fit_text_model(
        make_corpus(spark, [*rows, *EDGE_CASE_ROWS, (500, None, "de")])
    )


def predict_languages(spark, model, pages: list[tuple]) -> list:
    pages_df = with_conflicting_columns(
        local_table(spark, pages, "page_id string, url string, html string")
    )
    return identify_languages(extract_page_features(pages_df), model).collect()


def test_markup_and_url_signals_resolve_ambiguous_text(shuffling_spark, model):
    rng = random.Random(2)

    def make_html(lang: str, declared_lang: str = "") -> str:
        return f'<html lang="{declared_lang}"><p>{random_text(rng, 40, ALPHABETS[lang])}</p></html>'

    host_languages = {
        "a.one.example": "de",
        "b.one.example": "fr",
        "c.one.example": "fr",
        "a.two.example": "de",
    }
    pages = [
        ("neighbour", f"http://{host}/", make_html(lang, lang))
        for host, lang in [*host_languages.items()] * 20
    ]
    cases = {
        "host": ("http://user@A.ONE.example:80/x", SHARED_LETTERS, "de"),
        "other host": ("http://b.one.example/x", SHARED_LETTERS, "fr"),
        "domain": ("http://new.two.example/", SHARED_LETTERS, "de"),
        "other domain": ("http://new.one.example/", SHARED_LETTERS, "fr"),
        "suffix": ("http://made-up.de/", SHARED_LETTERS, "de"),
        "other suffix": ("http://made-up.fr/", SHARED_LETTERS, "fr"),
        "attribute": (None, f"<HTML class=x LANG='DE-at'>{SHARED_LETTERS}", "de"),
        "meta": (
            None,
            f'<meta http-equiv="Content-Language" content="fr">{SHARED_LETTERS}',
            "fr",
        ),
        "text against all else": (
            "http://a.one.example/",
            make_html("fr", declared_lang="de"),
            "fr",
        ),
        "hidden text": (
            None,
            f"<script>{make_html('de') * 9}</script><!-- abc -->{make_html('fr', 'xx')}",
            "fr",
        ),
    }
    predictions = predict_languages(
        shuffling_spark,
        model,
        pages + [(name, *case[:2]) for name, case in cases.items()],
    )
    assert {
        row.page_id: row.language for row in predictions if row.page_id in cases
    } == {name: case[2] for name, case in cases.items()}
    assert all(row.kept and 0.5 <= row.confidence <= 1 for row in predictions)


def test_scores_full_text_and_marks_unrecognized_text_undetermined(spark, model):
    rng = random.Random(3)
    mostly_french = f"{random_text(rng, 30_000, ALPHABETS['de'])} {random_text(rng, 150_000, ALPHABETS['fr'])}"
    unknown_rows = [(2, random_text(rng, 50, "абвгдеж")), *EDGE_CASE_ROWS]
    predictions = identify_languages(
        extract_document_features(
            make_corpus(spark, [(1, mostly_french)] * 2 + unknown_rows)
        ),
        model,
    )
    expected = [(1, "fr", True)] * 2 + [
        (doc_id, UNDETERMINED, False) for doc_id, _ in unknown_rows
    ]
    assert_rows_equal(predictions.select("doc_id", "language", "kept"), expected)


def test_rare_languages_are_identified_and_kept(spark):
    rng = random.Random(4)
    alphabets = {**ALPHABETS, "ru": "абвгдеж", "it": "opqrstu"}
    labels = [*ALPHABETS] * 14_985 + ["ru", "it"] * 15
    docs = make_corpus(
        spark,
        [
            (n, random_text(rng, 30, alphabets[lang]), lang, "web")
            for n, lang in enumerate(labels)
        ],
    )
    predictions = identify_languages(
        extract_document_features(docs), fit_text_model(docs)
    )
    assert_rows_equal(
        predictions.filter("kept").select("doc_id", "language"), enumerate(labels)
    )
    assert keep_known_languages(spark, docs, "").count() == len(labels)
    assert fit_text_model(docs, max_rows=40).languages == tuple(sorted(alphabets))


def test_label_with_too_few_examples_is_not_learned_but_its_document_is_kept(spark):
    rng = random.Random(5)
    rows = [
        *((n, random_text(rng, 30, ALPHABETS["de"]), "de") for n in range(3_000)),
        (3_000, random_text(rng, 30, "абвгдеж"), "ru"),
    ]
    docs = make_corpus(spark, [*rows, (3_001, "12 !", "ru"), (3_002, None, "ru")])
    assert fit_text_model(docs).languages == ("de",)
    assert_rows_equal(
        keep_known_languages(spark, docs, "").select("doc_id"), zip(range(3_001))
    )


def test_all_null_page_is_undetermined(spark, model):
    assert_rows_equal(
        predict_languages(spark, model, [(None, None, None)]),
        [(None, UNDETERMINED, 0.0, False, UNDETERMINED, None)],
    )


def test_empty_input_returns_empty_model_and_no_rows(spark):
    empty_model = fit_text_model(make_corpus(spark, []))
    assert (
        empty_model.languages == (UNDETERMINED,)
        and predict_languages(spark, empty_model, []) == []
    )
