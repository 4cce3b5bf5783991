"""Queries that run the corpus operators with production settings.

They read the ``documents``, ``pages``, ``benchmark`` and ``labels`` tables. Where an operator returns text or token
ids, its query returns a checksum instead so that runs can be compared.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.llm import quality
from landfall.llm.decontamination import benchmark_overlaps, flag_contamination
from landfall.llm.documents import select_texts
from landfall.llm.language import (
    extract_document_features,
    fit_text_model,
    identify_languages,
    extract_page_features,
)
from landfall.llm.licenses import find_licenses
from landfall.llm.near_duplicates import Likeness, near_duplicates
from landfall.llm.packing import tokenize_and_chunk, assign_to_sequences
from landfall.llm.repeated_spans import remove_repeated_spans
from landfall.llm.secret_scan import GENERIC_RULES, with_secrets
from landfall.llm.toxicity import judge_toxicity
from landfall.llm.url_filter import ALLOW, BLOCK, apply_url_rules
from landfall.operators.frames import union_all
from landfall.sources.tables import read_table

SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT_ID = 2
TOKENIZER_FILE = "word_bpe_49k.json"
# Each rule is (host, path prefix, verdict).
URL_RULES = (
    ("org", "/", ALLOW),
    ("example.org", "/es/", BLOCK),
    ("example.org", "/en/1", BLOCK),
    ("com", "/fr/", ALLOW),
    ("com", "/de/", BLOCK),
)


def resolve_tokenizer_path(directory: str | None = None) -> str:
    """Return the production tokenizer's path. ``directory`` defaults to the ``TOKENIZER_DIR`` environment variable."""
    return str(Path(directory or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain at least half of a benchmark item, in any order, and identify the item."""
    documents = read_table(spark, data_dir, "documents")
    return flag_contamination(
        documents,
        benchmark_overlaps(documents, read_table(spark, data_dir, "benchmark")),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack tokenized documents into 4096-token sequences and return each chunk's position and token id CRC-32."""
    chunks = tokenize_and_chunk(
        read_table(spark, data_dir, "documents"),
        resolve_tokenizer_path(),
        SEQUENCE_TOKENS,
        END_OF_DOCUMENT_ID,
    )
    checksummed = chunks.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"
    )
    return assign_to_sequences(checksummed, SEQUENCE_TOKENS)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity. A fifth of the ids are ``held_out`` from training to measure accuracy."""
    documents = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    scored = judge_toxicity(
        documents, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted, "threshold", "flagged"
    )


def corpus_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of each page (from text, markup and URL) and each document (from text and source)."""
    documents = read_table(spark, data_dir, "documents")
    pages = read_table(spark, data_dir, "pages")
    model = fit_text_model(documents)
    predictions = union_all(
        identify_languages(features, model)
        for features in (
            extract_page_features(pages),
            extract_document_features(documents),
        )
    )
    return predictions.select("doc_id", *predictions.drop("doc_id").columns)


def license_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every license statement in the documents, with its span and template coverage."""
    return find_licenses(read_table(spark, data_dir, "documents"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic metrics, whether it is too short or repetitive, and whether it passes all rules."""
    measures = (
        quality.n_words,
        quality.word_chars,
        quality.n_symbols,
        quality.n_dup_lines,
        quality.n_repeat_words,
    )
    results = quality.evaluate_quality(
        read_table(spark, data_dir, "documents"), report=measures
    )
    word_count = F.col("n_words")
    repeat_count = F.col("n_repeat_words")
    base_failed = quality.TOO_SHORT.rejects(word_count) | quality.REPETITIVE.rejects(
        repeat_count, word_count
    )
    return results.select(
        "doc_id",
        *(measure.__name__ for measure in measures),
        base_failed.alias("base_failed"),
        "kept",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicates at 85% similarity of three-word shingles and flag each group's representative."""
    return near_duplicates(
        read_table(spark, data_dir, "documents"), Likeness(shingle_words=3, percent=85)
    )


def repeated_span_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word spans seen in earlier documents and return word counts and the SHA-256 of the remaining words."""
    cleaned = remove_repeated_spans(read_table(spark, data_dir, "documents"))
    normalized_text = F.trim(F.regexp_replace("text", r"\s(?:\s+|(?<! ))", " "))
    return cleaned.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def _format_spans(spans: Column) -> Column:
    formatted = F.transform(
        spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])
    )
    return F.array_join(formatted, ",")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secrets as ``kind:start:end``, plus counts and a SHA-256 of the generic-rule spans."""
    scanned = with_secrets(select_texts(read_table(spark, data_dir, "documents")))
    generic_kinds = [rule.kind for rule in GENERIC_RULES]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    return scanned.select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in generic_kinds
        ),
        F.sha2(_format_spans(filter_by_kind(*generic_kinds)), 256).alias("base_sha256"),
        _format_spans(F.col("secrets")).alias("spans"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL based on the longest match in ``URL_RULES`` or a keyword in its host."""
    rules = F.inline(F.array(*(F.struct(*map(F.lit, rule)) for rule in URL_RULES)))
    pages = read_table(spark, data_dir, "pages")
    return apply_url_rules(
        pages, spark.range(1).select(rules).toDF("host", "path", "verdict")
    )
