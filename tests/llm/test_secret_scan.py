"""Tests for the trigram-indexed secret scan against a brute-force regex scan. All credentials are fake."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from landfall.llm.secret_scan import DEFAULT_RULES, redact_spans, with_secrets
from landfall.llm.trigram_index import (
    MATCH_ALL,
    TrigramQuery,
    build_trigram_index,
    build_trigram_query,
    with_candidates,
)
from landfall.sources.scratch import materialize
from tests.llm.support import EDGE_CASE_ROWS, make_corpus, uses_python
from tests.support import assert_rows_equal, recorded_plans

# One fake secret per rule, in the same order as DEFAULT_RULES.
EXAMPLE_SECRETS = [
    'API_Key" = "notreal"',
    "AKIA" + "X" * 16,
    "0f" * 12,
    "ghp_" + "x" * 36,
    "xoxb-" + "x" * 10,
    "AIza" + "x" * 35,
    "sk_live_" + "x" * 16,
    ".".join(["eyJ" + "x" * 8] * 3),
    "\n".join(
        [
            "-----BEGIN MADE UP PRIVATE KEY-----",
            "x" * 32,
            "-----END MADE UP PRIVATE KEY-----",
        ]
    ),
    "db://nobody:notreal@host.example",
]


def brute_force_secret_spans(text: str | None) -> list[tuple]:
    matches = [
        (match.start(), rule_index, match.end(), rule.kind)
        for rule_index, rule in enumerate(DEFAULT_RULES)
        for match in re.finditer(rule.pattern, text or "", re.ASCII)
        if len(match[rule.group]) >= rule.min_length
    ]
    return [(kind, start, end) for start, _, end, kind in sorted(matches)]


def matches_query(query: TrigramQuery | str, normalized_text: str) -> bool:
    if isinstance(query, str):
        return query in normalized_text
    return (all if query.needs_all else any)(
        matches_query(term, normalized_text) for term in query.terms
    )


def test_trigram_query_has_no_false_negatives():
    rng, num_selective_queries = random.Random(1), 0
    atoms = "a b A é ab aba [ab] [^a] . a? b* (ab)+ (?:aab|b) (ba|ab){2} (?!bb)".split()
    texts = ["".join(rng.choices("aabbAé", k=rng.randint(0, 12))) for _ in range(300)]
    for _ in range(400):
        pattern = rng.choice(["", "(?i)"]) + "".join(
            rng.choices(atoms, k=rng.randint(1, 4))
        )
        query, matching_texts = build_trigram_query(pattern), filter(
            re.compile(pattern, re.ASCII).search, texts
        )
        num_selective_queries += query != MATCH_ALL
        assert all(
            matches_query(query, text.lower().replace("é", "\x7f"))
            for text in matching_texts
        ), pattern
    assert num_selective_queries > 100


@pytest.mark.parametrize(
    "pattern", ["[0-9a-f]{24,}", "abc|d", "(abc)?", r"\p{L}abc", "[a[b]]cde"]
)
def test_pattern_without_required_trigrams_falls_back_to_full_scan(pattern):
    assert build_trigram_query(pattern) == MATCH_ALL


def test_index_selects_only_documents_with_all_required_trigrams(spark):
    rows = [
        (1, "secret"),
        (2, "sec ret"),
        (65, "TOKEN"),
        (-3, "é" * 4_094 + "token"),
        (4, None),
    ]
    documents = make_corpus(spark, rows).select("doc_id", "text")
    queries = [build_trigram_query("secret|token"), MATCH_ALL]
    actual = with_candidates(
        documents, materialize(build_trigram_index(documents)), queries, max_words=100
    )
    assert_rows_equal(
        actual.drop("text"),
        [(doc_id, [doc_id in (1, 65, -3), True]) for doc_id, _ in rows],
    )


@pytest.mark.parametrize("candidate_words", [1, 1 << 20])
def test_indexed_scan_matches_full_scan_and_uses_no_python_udfs(spark, candidate_words):
    rng = random.Random(2)
    fragments = [
        *EXAMPLE_SECRETS,
        *(example[:-2] for example in EXAMPLE_SECRETS),
        "token=",
        "paſſwd=",
        "toKen:",
        " ",
        "\n",
        "😀",
        "é",
    ]
    rows = [
        (7 * n, "".join(rng.choices(fragments, k=rng.randint(0, 8))))
        for n in range(300)
    ]
    rows += [
        *EDGE_CASE_ROWS,
        (None, EXAMPLE_SECRETS[0]),
        (7, EXAMPLE_SECRETS[1]),
        rows[2],
        (-1, f"é {'word ' * 50}{EXAMPLE_SECRETS[0]}" * 4_000),
    ]
    documents = materialize(make_corpus(spark, rows))
    with recorded_plans() as plans:
        actual = with_secrets(documents, candidate_words=candidate_words).collect()
    assert len(actual) == len(rows) and not uses_python(plans)
    assert all(
        list(map(tuple, row.secrets)) == brute_force_secret_spans(row.text)
        and row.row == "clash"
        for row in actual
    )
    assert {span.kind for row in actual for span in row.secrets} == {
        rule.kind for rule in DEFAULT_RULES
    }


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark):
    expected_by_text = {
        f"\ufeff😀 token={EXAMPLE_SECRETS[2]}{EXAMPLE_SECRETS[1]} é\n{EXAMPLE_SECRETS[3]}\ufeff.": "\ufeff😀 # é\n#\ufeff.",
        EXAMPLE_SECRETS[2] + EXAMPLE_SECRETS[1]: "##",
        "token=short": "token=short",
        None: None,
    }
    scanned = with_secrets(make_corpus(spark, enumerate(expected_by_text)))
    assert_rows_equal(
        scanned.select("doc_id", redact_spans(F.col("text"), F.col("secrets"), "#")),
        enumerate(expected_by_text.values()),
    )


def test_empty_input_returns_no_rows(spark):
    assert with_secrets(make_corpus(spark, [])).isEmpty()
