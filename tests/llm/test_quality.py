"""Tests for quality metrics against a Python reference, and for rule cascade ordering and short-circuiting."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np

from landfall.llm import quality
from landfall.llm.quality import (
    DEFAULT_RULES,
    QualityRule,
    RuleProfile,
    apply_rule_cascade,
    evaluate_quality,
    order_rules,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_corpus,
    random_text,
    random_words,
    word_ngrams,
    words_of,
)
from tests.support import assert_rows_equal

QUALITY_METRICS = (
    quality.n_words,
    quality.word_chars,
    quality.n_symbols,
    quality.n_dup_lines,
    quality.n_repeat_words,
)


def reference_quality_metrics(text: str) -> tuple:
    words = words_of(text)
    lines = [line for line in text.split("\n") if words_of(line)]
    ngram_counts = Counter(ngrams := word_ngrams(words, 8))
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    symbol_count = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        len("".join(words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_reference_on_edge_case_long_and_duplicate_rows(spark):
    rng = random.Random(1)
    fragments = ["a ", "a ", "a\n", "é#\t", "😀", "\xa0", "\r\n", "\n", "<b> "]
    rows = [
        (n, "".join(rng.choices(fragments[: 3 + n % 7], k=rng.randint(0, 60))))
        for n in range(300)
    ]
    rows += [*EDGE_CASE_ROWS, rows[0], (500, random_text(rng, 100_000) * 2)]
    actual = evaluate_quality(
        make_corpus(spark, rows), report=QUALITY_METRICS, sample_rows=50
    ).drop("rejected_by")
    assert_rows_equal(
        actual,
        [
            (doc_id, *reference_quality_metrics(text or ""), False)
            for doc_id, text in rows
        ],
    )


def test_each_rule_rejects_its_target_text_regardless_of_rule_order(spark):
    rng = random.Random(2)
    texts_by_reason = {
        None: f"home\n{random_text(rng, 18)}\nhome",
        "too_short": random_text(rng, 19),
        "repetitive": f"{random_text(rng, 10)} " * 2 + random_text(rng, 46),
        "repeated_lines": "\nback to top\n".join(random_words(rng, 8)),
        "stuttering": " ".join(f"{word} {word}" for word in random_words(rng, 15)),
        "symbols": "#".join(random_words(rng, 5)) + random_text(rng, 30),
        "shouting": random_text(rng, 30).upper(),
        "few_letters": random_text(rng, 30, "0123456789x"),
        "word_length": " ".join(word * 3 for word in random_words(rng, 30)),
    }
    for rules in (DEFAULT_RULES, DEFAULT_RULES[::-1]):
        actual = apply_rule_cascade(
            make_corpus(spark, enumerate(texts_by_reason.values())), rules
        )
        assert_rows_equal(
            actual,
            [
                (doc_id, reason is None, reason)
                for doc_id, reason in enumerate(texts_by_reason)
            ],
        )


def test_cascade_skips_later_rules_for_rejected_rows(spark):
    def require_non_empty(texts):
        assert all(texts.to_pylist())
        return np.zeros(len(texts), bool)

    documents = make_corpus(
        spark, [*EDGE_CASE_ROWS, (1, random_text(random.Random(3), 20))]
    )
    rules = [quality.TOO_SHORT, QualityRule("fussy", (require_non_empty,), np.copy)]
    assert apply_rule_cascade(documents, rules).filter("kept").count() == 1


def test_profile_records_metric_costs_and_rejection_combinations(spark):
    documents = make_corpus(
        spark, [(1, "x"), (2, "x " * 19), (3, "x " * 30), (4, "x " * 40)]
    ).select("text")
    too_short, repetitive = rules = [quality.TOO_SHORT, quality.REPETITIVE]
    profile = quality.profile_rules(documents, rules)
    assert profile.outcomes == {
        frozenset([too_short]): 1,
        frozenset(rules): 1,
        frozenset([repetitive]): 2,
    }
    assert (
        set(profile.seconds) == {quality.n_words, quality.n_repeat_words}
        and min(profile.seconds.values()) > 0
    )


def test_rules_are_ordered_by_marginal_rejections_per_marginal_cost():
    expensive, redundant, low_yield, cheap = rules = [
        QualityRule("", (metric,), np.copy) for metric in QUALITY_METRICS[:4]
    ]
    outcomes = {
        frozenset([cheap, redundant]): 40,
        frozenset([expensive]): 90,
        frozenset([low_yield]): 5,
    }
    profile = RuleProfile(dict(zip(QUALITY_METRICS, (100, 2, 1, 1))), outcomes)
    assert order_rules(rules, profile) == [cheap, low_yield, expensive, redundant]
    assert order_rules(rules, profile, paid=expensive.measures)[0] == expensive


def test_empty_input_returns_no_rows(spark):
    assert evaluate_quality(make_corpus(spark, [])).isEmpty()
