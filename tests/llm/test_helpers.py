"""Tests for word splitting and hashing, text batching, and document joins and sampling."""

from __future__ import annotations

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from landfall.llm.batches import split_batch
from landfall.llm.documents import join_to_documents, bounded_sample, stratified_sample
from landfall.llm.words import WordBatch, split_terms, split_words
from landfall.operators.joins import BITMAP_WORDS
from landfall.sources.tables import local_table
from tests.llm.support import word_ngrams, words_of
from tests.support import assert_rows_equal

TEXT_FRAGMENTS = [
    "a",
    "b",
    "abcdefgh",
    "\x00",
    "é",
    "😀",
    "\xa0",
    " ",
    " ",
    "\n",
    "\x0b",
    "\x1c",
]
TEXTS_STRATEGY = st.lists(
    st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join),
    min_size=1,
    max_size=6,
)


def decode_words(words: WordBatch) -> list[str]:
    return [
        words.data[start:end].tobytes().decode()
        for start, end in zip(words.starts, words.ends)
    ]


@settings(deadline=None, database=None)
@given(TEXTS_STRATEGY, st.integers(1, 6))
def test_ngram_hashes_are_equal_iff_ngrams_are_equal(texts, ngram_size):
    words = split_words(pa.array(["skipped", *texts], pa.string())[1:])
    assert decode_words(words) == [word for text in texts for word in words_of(text)]
    ngrams = [
        ngram for text in texts for ngram in word_ngrams(words_of(text), ngram_size)
    ]
    hashes = words.grams(ngram_size)[1].tolist()
    assert (
        len(set(ngrams))
        == len(set(hashes))
        == len(set(zip(ngrams, hashes, strict=True)))
    )


def test_split_terms_lowercases_drops_punctuation_and_splits_ideographs():
    terms = split_terms(pa.array(["«Déjà—VU», e-mail 3.0", None, "a日本😀b"]))
    assert decode_words(terms) == [
        "déjà",
        "vu",
        "e",
        "mail",
        "3",
        "0",
        "a",
        "日",
        "本",
        "😀",
        "b",
    ]
    assert terms.counts.tolist() == [6, 0, 5]


def test_split_batch_keeps_texts_intact():
    batch = pa.record_batch({"text": ["ab", None, "c" * 50, "", "defg", "hijklm", "n"]})
    slices = list(split_batch(batch, max_bytes=8))
    assert len(slices) > 2 and pa.concat_batches(slices) == batch


def test_join_to_documents_handles_bitmap_collisions(shuffling_spark):
    doc_ids = [1, 2, 1 + 64 * BITMAP_WORDS, -5, None]
    documents = local_table(shuffling_spark, zip(doc_ids), "doc_id long")
    findings = local_table(
        shuffling_spark, [(1, "x"), (-5, "y")], "doc_id long, finding string"
    )
    assert_rows_equal(
        join_to_documents(documents, findings),
        zip(doc_ids, ["x", None, None, "y", None]),
    )


def test_bounded_sample_respects_row_and_byte_limits_and_is_independent_of_partitioning(
    spark,
):
    documents = spark.range(500).selectExpr("id AS doc_id", "repeat('x', 10) AS text")
    row_limited_ids = {
        row.doc_id for row in bounded_sample(documents, 50, 10_000).collect()
    }
    byte_limited_ids = {
        row.doc_id
        for row in bounded_sample(documents.repartition(3), 50, 205).collect()
    }
    assert (len(row_limited_ids), len(byte_limited_ids)) == (
        50,
        20,
    ) and byte_limited_ids < row_limited_ids


def test_stratified_sample_respects_limits_and_includes_every_stratum(spark):
    kind_expr = (
        "CASE WHEN id < 4 THEN 'rare' WHEN id < 500 THEN 'some' ELSE 'most' END AS kind"
    )
    documents = spark.range(5_000).selectExpr(
        "id AS doc_id", "'ten bytes.' AS text", kind_expr
    )
    for limits, expected_counts in {
        (50, 10_000): [4, 23, 23],
        (50, 205): [4, 8, 8],
        (2, 10_000): [1, 1, 1],
    }.items():
        sample = stratified_sample(documents, "kind", *limits, min_rows=3)
        assert_rows_equal(
            sample.groupBy("kind").count(),
            zip(["rare", "some", "most"], expected_counts),
        )
