"""Language identification by Bayesian fusion of a page's text, declared language and host.

    P(language | page)  ~  P(text | language) * P(declared | language) * P(language | host)

The text likelihood comes from naive Bayes over byte trigrams. The other two factors are estimated from the whole
corpus by summing the normalized per-text likelihoods (*votes*) by group. Smoothing is hierarchical: a host's votes are
smoothed towards the other hosts of its domain, those towards the other domains of its suffix, and those towards the
corpus and the suffix's country. Long texts are thus classified mostly by content, and short ones rely on the prior.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.functions.arrays import evaluate_once
from landfall.llm.batches import list_column, map_text_batches
from landfall.llm.documents import stratified_sample
from landfall.llm.urls import extract_host
from landfall.llm.words import text_bytes, in_ascii_range
from landfall.operators.joins import join_with_key_counts, with_group_totals
from landfall.sources.scratch import materialize, scratch_scope, stored_step

UNDETERMINED = "und"
SAMPLE_ROWS = 20_000
SAMPLE_BYTES = 256 << 20
# Labels that appear on fewer texts in the whole corpus are treated as label noise.
MIN_TEXTS = 3
MIN_CONFIDENCE = 0.5
# Smoothing strength: the weight, in votes, of the prior from the parent level of the hierarchy.
PRIOR_VOTES = 5.0
# Prior probability that a declared language, or the main language of a suffix's country, is correct.
PRIOR_TRUST = 0.8
# Maps each language to the country code suffixes of the countries where it is the main language.
COUNTRY_SUFFIXES = {
    "de": ("at", "de"),
    "en": ("au", "ie", "nz", "uk", "us"),
    "es": ("ar", "cl", "es", "mx", "pe"),
    "fr": ("fr",),
    "it": ("it",),
    "ja": ("jp",),
    "ko": ("kr",),
    "nl": ("nl",),
    "pl": ("pl",),
    "pt": ("br", "pt"),
    "ru": ("ru",),
    "zh": ("cn", "tw"),
}

_BUCKET_BITS = 17
_PSEUDO_COUNT = 0.05
# Score scaling: each byte appears in three trigrams, and a text's effective number of independent trigrams is capped.
_OVERLAP, _MOST_EVIDENCE = 3, 200
_LANGUAGE_DECLARATION_PATTERNS = (
    r"""(?i)<html\b[^<>]*?\s(?:xml:)?lang\s*=\s*["']?([a-z]{2,3})(?![a-z])""",
    r"""(?i)<meta\b(?=[^<>]*content-language)[^<>]*?\scontent\s*=\s*["']?([a-z]{2,3})(?![a-z])""",
)
_MARKUP_PATTERN = (
    r"(?is)<(script|style|nav)\b.*?(?:</\1\s*>|\z)|<!--.*?(?:-->|\z)|<[^<>]*>|&#?\w+;"
)
_DOMAIN_PATTERN = r"(?:^|\.)([^.]+\.(?:(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|[^.]+))$"


def _hash_trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bucket of the trigram around each letter byte, and per-text offsets. Non-letters count as spaces."""
    data, offsets = text_bytes(pc.utf8_lower(texts))
    is_letter = in_ascii_range(data, "a", "z") | (data >= 0x80)
    letters = np.pad(data * is_letter, 1).astype(np.uint32)
    centers = np.flatnonzero(is_letter)
    packed = (letters[:-2] << 16 | letters[1:-1] << 8 | letters[2:])[centers]
    return (packed * np.uint32(0x9E3779B1) >> 32 - _BUCKET_BITS).astype(
        np.int64
    ), np.searchsorted(centers, offsets)


@dataclass(frozen=True)
class TrigramLanguageModel:
    """Naive Bayes model with the log probability ratio to a uniform baseline per language and trigram bucket."""

    languages: tuple[str, ...]
    log_odds: np.ndarray

    def likelihoods(self, texts: pa.Array) -> np.ndarray:
        """Return one row of likelihoods per text, summing to 1, or all zeros if no language beats the baseline."""
        buckets, offsets = _hash_trigrams(texts)
        lengths = np.diff(offsets)
        scores = np.zeros((len(texts), len(self.languages)))
        for lang_idx, log_odds in enumerate(self.log_odds):
            scores[lengths > 0, lang_idx] = np.add.reduceat(
                log_odds.take(buckets), offsets[:-1][lengths > 0]
            )
        scores /= (_OVERLAP + lengths / _MOST_EVIDENCE)[:, None]
        max_scores = scores.max(axis=1, keepdims=True)
        weights = np.exp(scores - max_scores)
        return (max_scores > 0) * weights / weights.sum(axis=1, keepdims=True)


@scratch_scope()
def fit_text_model(
    documents: DataFrame, max_rows: int = SAMPLE_ROWS, min_texts: int = MIN_TEXTS
) -> TrigramLanguageModel:
    """Fit the trigram model on a sample of at most ``max_rows`` labelled documents and ``SAMPLE_BYTES`` of text.

    The sample is stratified by ``lang``, so every label with at least ``min_texts`` texts is learned, however small
    its share of the corpus. If no label qualifies, the model contains only ``UNDETERMINED``.
    """
    labelled_df = documents.select(
        "doc_id", *(F.col(name).cast("string") for name in ("text", "lang"))
    )
    sample_df = stratified_sample(
        labelled_df, "lang", max_rows, SAMPLE_BYTES, min_texts
    )
    languages = sorted(
        row.lang for row in sample_df.select("lang").distinct().collect()
    )
    if not languages:
        return TrigramLanguageModel(
            (UNDETERMINED,), np.zeros((1, 1 << _BUCKET_BITS), np.float32)
        )

    def count_trigrams(batch: pa.RecordBatch) -> tuple:
        buckets, offsets = _hash_trigrams(batch["text"])
        lang_indices = (
            pc.index_in(batch["lang"], pa.array(languages)).to_numpy().astype(np.int64)
        )
        return np.unique(
            np.repeat(lang_indices << _BUCKET_BITS, np.diff(offsets)) + buckets,
            return_counts=True,
        )

    batch_counts_df = map_text_batches(
        sample_df, count_trigrams, "cell long, trigrams long"
    )
    flat_indices, trigram_counts = (
        batch_counts_df.groupBy("cell").sum("trigrams").toArrow().columns
    )
    counts = np.full((len(languages), 1 << _BUCKET_BITS), _PSEUDO_COUNT, np.float32)
    counts.reshape(-1)[flat_indices.to_numpy()] += trigram_counts.to_numpy()
    return TrigramLanguageModel(
        tuple(languages), np.log(counts / counts.mean(axis=1, keepdims=True))
    )


def extract_page_features(pages: DataFrame) -> DataFrame:
    """Return ``page_id`` with the visible ``text``, ``declared`` language and ``host`` from ``html`` and ``url``."""
    html = F.col("html").cast("string")
    declared = F.coalesce(
        *(
            F.nullif(F.regexp_extract(html, pattern, 1), F.lit(""))
            for pattern in _LANGUAGE_DECLARATION_PATTERNS
        )
    )
    host = F.regexp_replace(
        extract_host(F.col("url").cast("string")), r"^.*@|\.?(:\d*)?$", ""
    )
    text = F.regexp_replace(html, _MARKUP_PATTERN, " ")
    return pages.select(
        "page_id",
        text.alias("text"),
        F.lower(declared).alias("declared"),
        host.alias("host"),
    )


def extract_document_features(documents: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``text`` of plain documents, with a null ``declared`` and ``source`` as the ``host``."""
    text = F.col("text").cast("string")
    host = F.col("source").cast("string").alias("host")
    return documents.select(
        "doc_id", text, F.lit(None).cast("string").alias("declared"), host
    )


def _json_literal(values: np.ndarray | dict, data_type: str) -> Column:
    return F.from_json(F.lit(json.dumps(values, default=np.ndarray.tolist)), data_type)


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def _elementwise_sum(col_name: str, model: TrigramLanguageModel) -> Column:
    """Return an aggregate expression for the element-wise sum of an array column with one value per language."""
    return F.array(*(F.sum(F.col(col_name)[i]) for i in range(len(model.languages))))


def _smoothed_shares(group_col: str, own_col: str) -> Column:
    """Return leave-one-out language shares (group minus own votes), smoothed towards ``prior`` by ``PRIOR_VOTES``."""
    other_votes = F.zip_with(
        group_col, own_col, lambda total, own: F.greatest(total - own, F.lit(0.0))
    )
    weights = F.zip_with(
        other_votes, "prior", lambda votes, prior: votes + PRIOR_VOTES * prior
    )
    return evaluate_once(
        _array_sum(other_votes) + PRIOR_VOTES,
        lambda total: F.transform(weights, lambda w: w / total),
    )


def _estimate_prior_and_likelihood(
    opinions: DataFrame, model: TrigramLanguageModel
) -> tuple[Column, Column]:
    """Estimate the language prior per ``suffix`` and the likelihood of ``declared`` from corpus-wide votes."""
    languages = model.languages
    num_langs = len(model.languages)
    known_declared = F.when(F.col("declared").isin(*languages), F.col("declared"))
    votes = np.zeros((num_langs + 1, num_langs))
    for declared, sums in (
        opinions.groupBy(known_declared).agg(_elementwise_sum("votes", model)).collect()
    ):
        votes[num_langs if declared is None else languages.index(declared)] = sums
    corpus_prior = (votes.sum(axis=0) + 1) / (votes.sum() + num_langs)
    prior_matrix = PRIOR_TRUST * np.eye(num_langs) + (1 - PRIOR_TRUST) * corpus_prior
    by_suffix = {
        suffix: row
        for lang, row in zip(languages, prior_matrix)
        for suffix in COUNTRY_SUFFIXES.get(lang, ())
    }
    confusion = votes[:num_langs] + PRIOR_VOTES * prior_matrix.T
    by_declared = dict(zip(languages, confusion / confusion.sum(axis=0)))

    def lookup(mapping: dict, key_col: str, default: np.ndarray) -> Column:
        return F.coalesce(
            _json_literal(mapping, "map<string, array<double>>")[F.col(key_col)],
            _json_literal(default, "array<double>"),
        )

    return lookup(by_suffix, "suffix", corpus_prior), lookup(
        by_declared, "declared", np.ones(num_langs)
    )


@stored_step
def _aggregate_host_votes(
    opinions: DataFrame, model: TrigramLanguageModel, expected: Column
) -> DataFrame:
    """Return each ``host`` with its ``pages`` count, summed ``host_votes`` and ``prior`` estimated from other hosts."""
    host = F.col("host")
    hosts_df = opinions.groupBy(host).agg(
        F.count("*").alias("pages"),
        _elementwise_sum("votes", model).alias("host_votes"),
    )
    domain = F.coalesce(
        F.nullif(F.regexp_extract(host, _DOMAIN_PATTERN, 1), F.lit("")), host
    )
    hosts_df = hosts_df.withColumns(
        {"domain": domain, "suffix": F.substring_index(host, ".", -1)}
    )
    for level in ("domain", "suffix"):
        votes = _elementwise_sum("host_votes", model).alias(f"{level}_votes")
        hosts_df = with_group_totals(
            materialize(hosts_df), level, f"{level}_hosts", votes
        )
    hosts_df = hosts_df.withColumn("prior", expected)
    for group_col, own_col in (
        ("suffix_votes", "domain_votes"),
        ("domain_votes", "host_votes"),
    ):
        hosts_df = hosts_df.withColumn("prior", _smoothed_shares(group_col, own_col))
    return hosts_df.select(host, "pages", "host_votes", "prior")


@stored_step
def identify_languages(
    evidence: DataFrame,
    model: TrigramLanguageModel,
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Predict the language of each row from ``extract_page_features`` or ``extract_document_features``.

    Returns the row's id, the most likely ``language`` (ties are broken alphabetically), its posterior probability as
    ``confidence``, and ``kept``, which is true if that reaches ``min_confidence``. ``text_language`` is the prediction
    from the text alone and ``declared`` is the language in the markup. Texts are not truncated. A row's own vote is
    excluded from its prior.

    Texts that are null, empty, have no letters or match no known language are ``UNDETERMINED``, with confidence 0, and
    are not kept. A null or unknown declared language is ignored. Rows without a host are grouped under one empty host.
    Every row is classified, including duplicates and rows with a null id. Empty input returns an empty result.
    """
    id_field = evidence.schema[0]
    broadcast_model = evidence.sparkSession.sparkContext.broadcast(model)

    def score_batch(batch: pa.RecordBatch) -> list:
        votes = broadcast_model.value.likelihoods(batch["text"])
        votes = list_column(
            votes.reshape(-1), np.arange(len(batch) + 1) * votes.shape[1]
        )
        return [
            batch[id_field.name],
            batch["declared"],
            batch["host"].fill_null(""),
            votes,
        ]

    schema = f"id {id_field.dataType.simpleString()}, declared string, host string, votes array<double>"
    votes_df = materialize(
        map_text_batches(
            evidence.select(id_field.name, "text", "declared", "host"),
            score_batch,
            schema,
        )
    )
    suffix_prior, declared_likelihood = _estimate_prior_and_likelihood(votes_df, model)
    joined_df = join_with_key_counts(
        votes_df, _aggregate_host_votes(votes_df, model, suffix_prior), "host", "pages"
    )
    joint = F.col("votes")
    for factor in (declared_likelihood, _smoothed_shares("host_votes", "votes")):
        joint = F.zip_with(joint, factor, lambda left, right: left * right)

    def argmax_language(scores_col: str) -> Column:
        language = F.element_at(
            F.lit(list(model.languages)),
            F.array_position(scores_col, F.array_max(scores_col)).cast("int"),
        )
        return F.when(F.array_max(scores_col) > 0, language).otherwise(UNDETERMINED)

    # Round away floating-point differences caused by the order in which votes were summed.
    confidence = F.round(
        F.coalesce(
            F.try_divide(F.array_max("joint"), _array_sum(F.col("joint"))), F.lit(0.0)
        ),
        9,
    )
    return (
        joined_df.withColumn("joint", joint)
        .withColumn("confidence", confidence)
        .select(
            F.col("id").alias(id_field.name),
            argmax_language("joint").alias("language"),
            "confidence",
            ((F.col("confidence") > 0) & (F.col("confidence") >= min_confidence)).alias(
                "kept"
            ),
            argmax_language("votes").alias("text_language"),
            "declared",
        )
    )
