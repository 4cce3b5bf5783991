"""Tests for the corpus queries on the sample tables, checked against DuckDB, Python references or held-out labels."""

from __future__ import annotations

import hashlib
import re
import zlib
from collections import Counter
from pathlib import Path
from statistics import mean

import numpy as np
import pytest
from tokenizers import Tokenizer

from landfall.llm import queries
from tests.llm.support import word_ngrams
from tests.support import (
    assert_rows_equal,
    assert_table_equal,
    recorded_plans,
    find_scalability_issues,
)

# Generic secret type -> (regex, capture group to length-check, minimum length).
GENERIC_SECRETS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}


@pytest.fixture(scope="module")
def texts(larger_sample) -> dict[int, str]:
    return {row["doc_id"]: row["text"] or "" for row in larger_sample.rows("documents")}


@pytest.fixture(autouse=True)
def scalable_plans():
    with recorded_plans() as plans:
        yield
    assert not find_scalability_issues(plans)


@pytest.mark.parametrize(
    "query",
    [
        queries.quality_verdicts,
        queries.near_duplicate_groups,
        queries.repeated_span_removal,
        queries.url_verdicts,
    ],
)
def test_query_matches_reference_sql(larger_sample, query):
    assert_table_equal(larger_sample.run(query), larger_sample.expected(query.__name__))


def test_documents_are_flagged_iff_they_contain_a_benchmark_ngram(larger_sample, texts):
    def extract_ngrams(text: str) -> set:
        return set(word_ngrams(re.findall(r"\w+", text.lower()), 10))

    benchmark_ngrams = set().union(
        *(extract_ngrams(row["text"]) for row in larger_sample.rows("benchmark"))
    )
    expected = [
        (doc_id, bool(benchmark_ngrams & extract_ngrams(text)))
        for doc_id, text in texts.items()
    ]
    assert any(is_contaminated for _, is_contaminated in expected)
    assert_rows_equal(
        larger_sample.run(queries.benchmark_contamination).select(
            "doc_id", "contaminated"
        ),
        expected,
    )


def test_packed_chunks_cover_every_document_and_fill_sequences(larger_sample, texts):
    tokenizer = Tokenizer.from_file(queries.resolve_tokenizer_path())
    chunks = larger_sample.run(queries.packed_pieces).collect()
    token_ids_by_doc = {
        doc_id: [*tokenizer.encode(text, add_special_tokens=False).ids, 2]
        for doc_id, text in texts.items()
    }
    doc_offsets = Counter()
    sequence_lengths = Counter()
    for chunk in sorted(chunks, key=lambda chunk: chunk.start):
        token_ids = token_ids_by_doc[chunk.doc_id]
        checksum = zlib.crc32(np.array(token_ids[chunk.start :][: chunk.length], "<u4"))
        assert (chunk.start, chunk.ids_crc32, chunk.doc_tokens) == (
            doc_offsets[chunk.doc_id],
            checksum,
            len(token_ids),
        )
        doc_offsets[chunk.doc_id] += chunk.length
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == sequence_lengths[chunk.sequence_id]
        sequence_lengths[chunk.sequence_id] += chunk.length
    assert doc_offsets == {
        doc_id: len(token_ids) for doc_id, token_ids in token_ids_by_doc.items()
    }
    assert (
        0.99 * 4096
        < mean(sequence_lengths.values())
        <= max(sequence_lengths.values())
        <= 4096
    )


def test_toxicity_meets_f1_threshold_on_held_out_documents(sample):
    # The smaller samples have too few held-out toxic documents for a meaningful F1 score.
    largest_sample = sample._replace(folder=str(Path(sample.folder).with_name("sf0.1")))
    predictions = {
        row.doc_id: row for row in largest_sample.run(queries.toxicity_scores).collect()
    }
    assert all(
        row.held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, row in predictions.items()
    )
    held_out = [
        label
        for label in largest_sample.rows("labels")
        if predictions[label["doc_id"]].held_out
    ]
    confusion = Counter(
        (label["toxic"], predictions[label["doc_id"]].predicted) for label in held_out
    )
    assert (
        2 * confusion[1, 1] / (2 * confusion[1, 1] + confusion[1, 0] + confusion[0, 1])
        >= 0.85
    )


def test_predicted_languages_match_labels_and_url_paths(larger_sample):
    expected = {
        (row["doc_id"], None): row["lang"] for row in larger_sample.rows("documents")
    }
    expected |= {
        (None, row["page_id"]): row["url"].split("/")[3]
        for row in larger_sample.rows("pages")
    }
    actual = {
        row[:2]: row.language
        for row in larger_sample.run(queries.corpus_languages).collect()
    }
    assert actual.keys() == expected.keys()
    for id_index in (0, 1):
        assert (
            mean(
                actual[key] == language
                for key, language in expected.items()
                if key[id_index] is not None
            )
            >= 0.95
        )


def test_license_statements_are_found_at_correct_offsets(larger_sample, texts):
    start_pattern = re.compile(
        "licensed under|released under|all rights reserved|SPDX-License|permission is hereby",
        re.I,
    )
    expected = [
        (doc_id, match.start())
        for doc_id, text in texts.items()
        for match in start_pattern.finditer(text)
    ]
    assert expected
    assert_rows_equal(
        larger_sample.run(queries.license_statements).select("doc_id", "start"),
        expected,
    )


def test_generic_secrets_match_python_reference(larger_sample, texts):
    expected = []
    for doc_id, text in texts.items():
        spans = [
            (kind, *match.span())
            for kind, (pattern, group, min_length) in GENERIC_SECRETS.items()
            for match in re.finditer(pattern, text)
            if len(match[group]) >= min_length
        ]
        serialized = ",".join(
            "%s:%d:%d" % span for span in sorted(spans, key=lambda span: span[1])
        )
        kind_counts = Counter(kind for kind, *_ in spans)
        expected.append(
            (
                doc_id,
                *(kind_counts[kind] for kind in GENERIC_SECRETS),
                hashlib.sha256(serialized.encode()).hexdigest(),
            )
        )
    assert_rows_equal(larger_sample.run(queries.secret_spans).drop("spans"), expected)
