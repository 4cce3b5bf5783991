"""Tests for the toxicity classifier's gradients, held-out accuracy and thresholds. The toxic phrases are made up."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from landfall.llm.convnet import ConvNet, ConvNetConfig, train, hash_word_buckets
from landfall.llm.toxicity import flag_by_language, judge_toxicity
from landfall.sources.tables import local_table
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_corpus,
    random_words,
    with_conflicting_columns,
)

SMALL_DESIGN = ConvNetConfig(buckets=1 << 14)


def labels(spark, rows):
    return with_conflicting_columns(local_table(spark, rows, "doc_id long, toxic int"))


def make_text_with_phrases(rng: random.Random, *phrases: str, length: int = 30) -> str:
    words = rng.choices(random_words(random.Random(0), 50), k=length)
    for phrase in phrases:
        words.insert(rng.randrange(len(words)), phrase)
    return " ".join(words)


def test_gradients_match_finite_differences():
    model = ConvNet(ConvNetConfig(buckets=16))
    rng = np.random.default_rng(1)
    model.embeddings[:] = rng.normal(size=model.embeddings.shape)
    features = list(rng.integers(16, size=(4, 9, model.design.rows_per_word)))
    targets = np.array([0, 1, 1, 0])
    dense_grads, embedding_indices, sparse_grads = model.gradients(features, targets)
    np.add.at(
        embedding_grads := np.zeros_like(model.embeddings),
        embedding_indices,
        sparse_grads,
    )

    def perturb_and_compute_loss(params: np.ndarray, index: int, delta: float) -> float:
        params.flat[index] += delta
        return -np.log(np.abs(1 - targets - model.scores(features))).sum()

    for params, gradient in zip(
        [*model.dense_parameters(), model.embeddings], [*dense_grads, embedding_grads]
    ):
        index = np.abs(gradient).argmax()
        loss_plus, loss_minus, _ = (
            perturb_and_compute_loss(params, index, delta)
            for delta in (1e-3, -2e-3, 1e-3)
        )
        assert (loss_plus - loss_minus) / 2e-3 == pytest.approx(
            np.ravel(gradient)[index], rel=0.02
        )


def test_wide_filters_learn_toxic_phrase_from_word_order():
    rng = random.Random(2)
    targets = np.arange(1_000) % 2
    features = hash_word_buckets(
        pa.array(
            [
                make_text_with_phrases(
                    rng, "soggy turnip" if is_toxic else "turnip soggy"
                )
                for is_toxic in targets
            ]
        ),
        SMALL_DESIGN,
    )
    model = train(features[:800], targets[:800], SMALL_DESIGN)
    assert np.mean((model.scores(features[800:]) >= 0.5) == targets[800:]) >= 0.95


def test_generalizes_to_unseen_inflections_of_known_stems():
    rng = random.Random(4)
    targets = np.arange(400) % 2
    phrases = [
        f"{'grumble' if is_toxic else 'meadow'}{rng.choice(['s', 'ish', 'ed', 'wort'])}"
        for is_toxic in targets
    ]
    features = hash_word_buckets(
        pa.array(
            [
                make_text_with_phrases(rng, word)
                for word in [*phrases, "grumblement", "meadowment"]
            ]
        ),
        SMALL_DESIGN,
    )
    toxic_score, benign_score = train(features[:-2], targets, SMALL_DESIGN).scores(
        features[-2:]
    )
    assert benign_score < 0.5 <= toxic_score


def test_scores_unlabelled_long_and_edge_case_documents(shuffling_spark):
    rng = random.Random(3)
    rows = [
        (
            n,
            make_text_with_phrases(rng, *["Grumblewort!"] * (n % 5 == 0)),
            rng.choice(["en", "de", None]),
        )
        for n in range(600)
    ]
    long_text = make_text_with_phrases(rng, length=100_000)
    rows += [
        (1_000, f"{long_text} grumblewort", "xx"),
        (1_001, long_text, "en"),
        rows[0],
        *EDGE_CASE_ROWS,
    ]
    label_rows = [
        *((n, int(n % 5 == 0)) for n in range(400)),
        (0, 0),
        (1, None),
        (None, 1),
        (77_777, 1),
    ]
    documents = make_corpus(shuffling_spark, rows)
    predictions = judge_toxicity(
        documents, labels(shuffling_spark, label_rows), SMALL_DESIGN, max_rows=300
    ).collect()
    assert len(predictions) == len(rows) and all(
        0 <= row.score <= 1 for row in predictions
    )
    assert sorted(row.doc_id for row in predictions if row.flagged) == [
        0,
        *range(0, 600, 5),
        1_000,
    ]
    assert len({row.score for row in predictions if row.doc_id in (9_001, 9_002)}) == 1


def test_thresholds_are_calibrated_per_language(spark):
    scores_by_language = {"shy": (0.02, 0.4), "bold": (0.6, 0.98)}
    rows = [
        (n, lang, scores_by_language[lang][n % 2])
        for n, lang in enumerate(["shy"] * 800 + ["bold"] * 800)
    ]
    scores = local_table(
        spark,
        [*rows, (-1, None, 0.5), (-2, "new", 0.5)],
        "doc_id long, lang string, score double",
    )
    predictions = flag_by_language(
        scores, spark.range(1_600).selectExpr("id AS doc_id", "id % 2 AS toxic")
    ).collect()
    assert all(row.flagged == row.doc_id % 2 for row in predictions if row.doc_id >= 0)
    assert len({row.threshold for row in predictions if row.doc_id < 0}) == 1


@pytest.mark.parametrize("rows", [[], EDGE_CASE_ROWS])
def test_nothing_is_flagged_without_labels(spark, rows):
    predictions = judge_toxicity(
        make_corpus(spark, rows), labels(spark, []), SMALL_DESIGN
    ).collect()
    assert [(row.threshold, row.flagged) for row in predictions] == [
        (0.5, False)
    ] * len(rows)
