"""Tests for the output of each corpus pipeline stage. The documents and the embedded password are synthetic."""

from __future__ import annotations

import random

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from landfall.llm.queries import resolve_tokenizer_path
from landfall.sources.scratch import materialize
from landfall.sources.tables import local_table
from tests.llm.support import EDGE_CASE_ROWS, make_corpus, random_text
from tests.support import assert_rows_equal


def test_each_stage_removes_only_targeted_content(spark, tmp_path):
    rng = random.Random(1)
    clean_texts = {
        doc_id: random_text(rng, 100, "abcdefgh") for doc_id in (*range(20), None)
    }
    benchmark_text = random_text(rng, 20, "abcdefgh")
    local_table(
        spark, [(1, benchmark_text)], "item_id long, text string"
    ).write.parquet(f"{tmp_path}/benchmark.parquet")
    dirty_texts = {
        30: clean_texts[0],
        31: f"{clean_texts[1]} abc",
        32: f"{random_text(rng, 50, 'abcdefgh')} {benchmark_text}",
    }
    rows = [
        *clean_texts.items(),
        *dirty_texts.items(),
        (2, clean_texts[2]),
        (40, f"{clean_texts[3][:99]} password=notreal abc"),
    ]
    docs = make_corpus(
        spark,
        [
            *((*row, "en", "web") for row in rows),
            *EDGE_CASE_ROWS[:4],
            (50, random_text(rng, 50, "абвгдеж")),
        ],
    )

    extra_ids_by_stage = [[2, 30, 31, 32], [32], [], []]
    for (_, stage), extra_ids in zip(corpus_pipeline.STAGES, extra_ids_by_stage):
        docs = materialize(stage(spark, docs, str(tmp_path)))
        assert docs.columns == list(corpus_pipeline.COLUMNS)
        assert_rows_equal(docs.select("doc_id"), zip([*clean_texts, 40, *extra_ids]))
    clean_texts[40] = f"{clean_texts[3][:99]} [REDACTED] abc"
    assert_rows_equal(
        docs,
        [
            (doc_id, text, "en", "web", len(text))
            for doc_id, text in clean_texts.items()
        ],
    )

    tokenizer = Tokenizer.from_file(resolve_tokenizer_path())
    chunks = corpus_pipeline.STAGES[-1][1](spark, docs, str(tmp_path))
    token_ids_by_doc = {
        row.doc_id: np.frombuffer(row.ids, "<u4").tolist() for row in chunks.collect()
    }
    assert token_ids_by_doc == {
        doc_id: [*tokenizer.encode(text, add_special_tokens=False).ids, 2]
        for doc_id, text in clean_texts.items()
    }


def test_each_stage_handles_edge_cases_and_conflicting_columns(spark, sample):
    for _, stage in corpus_pipeline.STAGES:
        result = stage(spark, make_corpus(spark, EDGE_CASE_ROWS), sample.folder)
        assert_rows_equal(result.select("doc_id"), [row[:1] for row in EDGE_CASE_ROWS])


def test_empty_input_returns_no_chunks(empty):
    assert empty.run(corpus_pipeline.run).isEmpty()
