"""Tests that sequence packing preserves token IDs and fills sequences efficiently."""

from __future__ import annotations

import os
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from landfall.llm.packing import (
    assemble_sequences,
    tokenize_and_chunk,
    first_fit,
    assign_to_sequences,
)
from landfall.llm.queries import TOKENIZER_FILE, resolve_tokenizer_path
from landfall.llm.tokens import ID_TYPE, Encoder
from tests.llm.support import EDGE_CASE_ROWS, make_corpus, random_text
from tests.support import assert_rows_equal

EOS_TOKEN_ID = 2


def unpack_token_ids(packed: bytes) -> list[int]:
    return np.frombuffer(packed, ID_TYPE).tolist()


def test_first_fit_matches_linear_scan():
    lengths = random.Random(1).choices(range(1, 101), k=300)
    bin_usage = [0] * 300
    expected = []
    for length in lengths:
        bin_index = next(i for i, used in enumerate(bin_usage) if used + length <= 100)
        expected.append((bin_index, bin_usage[bin_index]))
        bin_usage[bin_index] += length
    assert list(first_fit(lengths, len(lengths), 100)) == expected


def test_first_fit_rejects_chunk_exceeding_capacity():
    with pytest.raises(ValueError, match="room"):
        list(first_fit([11], 1, 10))


@pytest.mark.parametrize(
    "name, by_word", [(TOKENIZER_FILE, True), ("byte_bpe_50k.json", False)]
)
def test_encoder_matches_tokenizer_on_edge_cases(name, by_word):
    rng = random.Random(2)
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")
    fragments = [
        *"aAIJsStT'.,!=<-1  \n\t\x00\x0b\x1c\x85\xa0ÉßΣİ語😀\u0301\u030c\u0338",
        "'re",
        "the",
        "<|endoftext|>",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(0, 12))) for _ in range(5_000)
    ]
    encoder = Encoder(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    assert encoder.by_word == by_word
    for batch in (texts, [""], [" "]):
        for text, packed in zip(
            batch, encoder.encode(pa.array(batch)).to_pylist(), strict=True
        ):
            assert (
                unpack_token_ids(packed)
                == tokenizer.encode(text, add_special_tokens=False).ids
            ), repr(text)


def test_documents_round_trip_through_packed_sequences(shuffling_spark):
    rng = random.Random(3)
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path())
    capacity = 96
    rows = [(doc_id, random_text(rng, rng.randint(1, 40))) for doc_id in range(300)]
    rows += [*EDGE_CASE_ROWS, *[rows[0]] * 50, (500, random_text(rng, 20_000))]
    chunks = tokenize_and_chunk(
        make_corpus(shuffling_spark, rows),
        resolve_tokenizer_path(),
        capacity,
        EOS_TOKEN_ID,
    )
    assignments = assign_to_sequences(chunks, capacity, pieces_per_group=400)
    sequences = {
        row.sequence_id: row
        for row in assemble_sequences(assignments, capacity).collect()
    }
    actual = [
        (
            row.doc_id,
            row.start,
            row.doc_tokens,
            sequences[row.sequence_id].ids[4 * row.offset :][: 4 * row.length],
        )
        for row in assignments.collect()
    ]
    expected = []
    for doc_id, text in rows:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, EOS_TOKEN_ID],
            ID_TYPE,
        )
        expected += [
            (
                doc_id,
                start,
                len(token_ids),
                token_ids[start : start + capacity].tobytes(),
            )
            for start in range(0, len(token_ids), capacity)
        ]
    assert_rows_equal(actual, expected)
    total_tokens = sum(len(chunk[-1]) for chunk in expected) // 4
    assert (
        0.98 * capacity * len(sequences)
        < total_tokens
        == sum(row.length for row in sequences.values())
    )


@pytest.mark.parametrize("text, padded", [("a b c", 4), ("a b c d", 16)])
def test_sequence_is_padded_unless_length_is_power_of_two(spark, text, padded):
    assignments = assign_to_sequences(
        tokenize_and_chunk(
            make_corpus(spark, [(1, text)]), resolve_tokenizer_path(), 16, EOS_TOKEN_ID
        ),
        16,
    )
    (sequence,) = assemble_sequences(assignments, 16, pad_id=7).collect()
    assert unpack_token_ids(sequence.ids)[sequence.length - 1 :] == [EOS_TOKEN_ID] + [
        7
    ] * (padded - sequence.length)


def test_duplicate_rows_are_distributed_across_groups(spark):
    duplicates = spark.range(1_000).selectExpr("1L doc_id", "0L start", "1L length")
    assignments = assign_to_sequences(duplicates, 1_000, pieces_per_group=100)
    assert (
        assignments.groupBy("sequence_id").count().agg(F.max("count")).first()[0] < 150
    )


def test_empty_input_returns_no_chunks(spark):
    assert assign_to_sequences(
        tokenize_and_chunk(
            make_corpus(spark, []), resolve_tokenizer_path(), 16, EOS_TOKEN_ID
        ),
        16,
    ).isEmpty()
