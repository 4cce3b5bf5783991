"""Corpus pipeline: language filtering, near-deduplication, decontamination, secret redaction and sequence packing.

Each stage takes the session, the previous stage's output and the input table directory. All but the last return only
``COLUMNS``. Stages operate on full texts and return empty output for empty input. A document with a null id is
processed like any other, using a synthetic id hashed from its text. Rows that share an id are treated as one
document: if a stage rejects any of them, all are dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.llm.decontamination import benchmark_overlaps
from landfall.llm.documents import join_to_documents
from landfall.llm.language import (
    UNDETERMINED,
    extract_document_features,
    fit_text_model,
    identify_languages,
)
from landfall.llm.near_duplicates import near_duplicates
from landfall.llm.packing import tokenize_and_chunk, assign_to_sequences
from landfall.llm.queries import (
    END_OF_DOCUMENT_ID,
    SEQUENCE_TOKENS,
    resolve_tokenizer_path,
)
from landfall.llm.secret_scan import redact_spans, with_secrets
from landfall.sources.scratch import materialize, create_scratch_folder, scratch_scope
from landfall.sources.tables import read_table

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
# A full sentence meets this threshold; a few words common to several languages do not.
LANGUAGE_CONFIDENCE = 0.8


def _fill_missing_ids(docs: DataFrame) -> DataFrame:
    """Replace null ids with synthetic ones. These start at 2 ** 62, so deduplication prefers ordinary ids."""
    synthetic_id = F.shiftrightunsigned(F.xxhash64("text"), 2) + (1 << 62)
    return docs.select(*COLUMNS, F.col("doc_id").alias("given_id")).withColumn(
        "doc_id", F.coalesce("doc_id", synthetic_id)
    )


def _restore_original_ids(docs: DataFrame) -> DataFrame:
    return docs.withColumn("doc_id", F.col("given_id")).select(*COLUMNS)


def _flag_listed_docs(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Add a ``listed`` column: true if the document's id is in ``ids``, otherwise null."""
    return join_to_documents(
        docs, materialize(ids.select("doc_id", F.lit(True).alias("listed")).distinct())
    )


def _drop_rejected_docs(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    return _restore_original_ids(
        _flag_listed_docs(docs, rejected).filter(F.col("listed").isNull())
    )


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose language cannot be identified, including texts that are null, empty or have no letters.

    The model is trained on the ``lang`` labels; a null label alone does not reject a document. Texts whose label is
    too rare to learn cannot be classified and are kept. If no label is learned, all documents are kept.
    """
    docs = _fill_missing_ids(docs)
    model = fit_text_model(docs)
    if model.languages == (UNDETERMINED,):
        return _restore_original_ids(docs)
    is_unsupported_lang = ~F.col("lang").cast("string").isin(*model.languages) & F.col(
        "text"
    ).rlike(r"\p{L}")
    features = extract_document_features(
        docs.filter(~is_unsupported_lang.eqNullSafe(True))
    )
    return _drop_rejected_docs(
        docs,
        identify_languages(features, model, LANGUAGE_CONFIDENCE).filter(~F.col("kept")),
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Cluster texts that share 80% of their five-word shingles and keep the smallest id in each cluster.

    Null and empty texts never count as duplicates. If several rows have the kept id, keep the greatest by ``COLUMNS``.
    """
    docs = _fill_missing_ids(docs)
    id_counts = near_duplicates(docs).groupBy("doc_id", "kept").count()
    duplicate_ids = materialize(id_counts.filter(~F.col("kept") | (F.col("count") > 1)))
    unique_docs = _drop_rejected_docs(docs, duplicate_ids)
    repeated_ids = duplicate_ids.filter("kept")
    if not repeated_ids.count():
        return unique_docs
    deduplicated = (
        _flag_listed_docs(docs, repeated_ids)
        .filter("listed")
        .groupBy("doc_id")
        .agg(F.max(F.struct(*docs.columns)).alias("row"))
    )
    return unique_docs.union(_restore_original_ids(deduplicated.select("row.*")))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain at least half of a ``benchmark`` item. Null and empty texts are kept."""
    docs = _fill_missing_ids(docs)
    return _drop_rejected_docs(
        docs, benchmark_overlaps(docs, read_table(spark, sf_dir, "benchmark"))
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with placeholders and update ``n_chars`` in those rows. Keeps all rows; null texts stay null."""
    redacted = with_secrets(docs.select(*COLUMNS)).withColumn(
        "text", redact_spans(F.col("text"), F.col("secrets"))
    )
    n_chars = F.when(F.size("secrets") > 0, F.length("text")).otherwise(
        F.col("n_chars")
    )
    return redacted.withColumn("n_chars", n_chars).select(*COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ``ids`` and sequence position. Null text counts as empty."""
    return assign_to_sequences(
        tokenize_and_chunk(
            docs, resolve_tokenizer_path(), SEQUENCE_TOKENS, END_OF_DOCUMENT_ID
        ),
        SEQUENCE_TOKENS,
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secret_scan", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the ``STAGES`` to ``documents``. Each result is written as Parquet to shared storage and read back."""
    docs = read_table(spark, sf_dir, "documents")
    scratch_dir = create_scratch_folder(spark, "corpus")
    for name, stage in STAGES:
        with scratch_scope():
            stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
    return docs
