"""Remove long spans that also occur in an earlier document, using De Bruijn graph compaction.

Every ``k``-gram is an edge from its first ``k - 1`` words to its last ``k - 1``, so a text is a walk through the
graph and a repeated span is a path shared by several texts.

1. Split walks into *segments* whose edges share a minimizer, as in BCALM (Chikhi et al., 2016). Equal edges have equal
   minimizers, so a segment whose minimizer is unique to one document is dropped before edges are exploded into rows.
2. Deduplicate the remaining segments and expand each into edges once.
3. Join the repeated edges with their successors to compact nonbranching paths into *unitigs*. A unitig is contiguous
   in its first document, so its source coordinates order its edges without pointer chasing.
4. Locate each unitig by its first edge: wherever that edge occurs, the whole unitig does. Verify each occurrence
   against the words at the source coordinates before removing it.

The ``place`` column is a word's index plus its text's ``origin``, a checksum in the upper 32 bits that distinguishes
positions in different texts with the same id.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landfall.llm.batches import (
    binary_column,
    list_column,
    unpack_list_column,
    map_text_batches,
)
from landfall.llm.documents import join_to_documents, split_by_ids, select_texts
from landfall.llm.words import (
    WordBatch,
    combine,
    coverage_mask,
    lengths_to_offsets,
    concat_ranges,
    sliding_reduce,
    split_words,
)
from landfall.operators.joins import join_with_key_counts, with_group_totals
from landfall.sources.scratch import materialize, stored_step

WINDOW_WORDS = 50
_POSITION_BITS = 32
_END_OF_TEXT = np.uint64(0)


def _base_position() -> Column:
    return F.shiftleft(F.hash("text").cast("long"), _POSITION_BITS)


def _hash_edges(words: WordBatch, k: int) -> np.ndarray:
    """Return the hash of the edge starting at each word (``_END_OF_TEXT`` if none), plus a trailing sentinel."""
    starts, hashes = words.grams(k)
    edges = np.full(len(words.starts) + 1, _END_OF_TEXT)
    edges[starts] = hashes
    return edges


def _compute_span_digests(
    words: WordBatch, firsts: np.ndarray, lengths: np.ndarray
) -> list[bytes]:
    """Return a 128-bit digest of each span's whitespace-normalized text."""
    spans = zip(
        words.starts[firsts].tolist(), words.ends[firsts + lengths - 1].tolist()
    )
    data = words.data.tobytes()
    return [
        hashlib.blake2b(b" ".join(data[start:end].split()), digest_size=16).digest()
        for start, end in spans
    ]


def _resolve_requests(
    batch: pa.RecordBatch, words: WordBatch
) -> tuple[pa.StructArray, np.ndarray]:
    """Return the ``requests`` that fall within their row's text, and the batch-level index of each one's first word."""
    requests, offsets = unpack_list_column(batch["requests"])
    text_indices = np.repeat(np.arange(len(batch)), np.diff(offsets))
    word_indices = (
        requests.field("place").to_numpy() - batch["origin"].to_numpy()[text_indices]
    )
    in_bounds = (word_indices >= 0) & (
        word_indices + requests.field("n_words").to_numpy()
        <= words.counts[text_indices]
    )
    return (
        requests.filter(in_bounds),
        (words.offsets[text_indices] + word_indices)[in_bounds],
    )


def _read_spans(
    requests: DataFrame,
    texts: DataFrame,
    span_fn: Callable[[WordBatch, np.ndarray, np.ndarray], Sequence],
    column_ddl: str,
) -> DataFrame:
    """Add a column by applying ``span_fn`` to the ``n_words`` words at each requested ``doc_id`` and ``place``.

    ``column_ddl`` gives the name and type of the new column.
    """

    def read_batch(batch: pa.RecordBatch) -> list:
        words = split_words(batch["text"])
        resolved, starts = _resolve_requests(batch, words)
        return [
            *resolved.flatten(),
            span_fn(words, starts, resolved.field("n_words").to_numpy()),
        ]

    requests_by_doc = requests.groupBy("doc_id").agg(
        F.collect_list(F.struct("*")).alias("requests")
    )
    sources = (
        split_by_ids(texts, requests)[0]
        .groupBy("doc_id")
        .agg(F.collect_set("text").alias("texts"))
    )
    joined = sources.join(requests_by_doc, "doc_id").select(
        "requests", F.explode("texts").alias("text")
    )
    return map_text_batches(
        joined.withColumn("origin", _base_position()),
        read_batch,
        f"{requests.schema.toNullable().toDDL()}, {column_ddl}",
    )


@stored_step
def _find_shared_segments(texts: DataFrame, k: int) -> DataFrame:
    """Return all occurrences of segments whose minimizer appears in multiple documents.

    A segment's hash also covers the edge that follows it.
    """
    minimizer_words = max(2 * k // 5, 1)

    def segment_batch(batch: pa.RecordBatch) -> list:
        words = split_words(batch["text"])
        starts = words.windows(k)
        edges = _hash_edges(words, k)
        minimizers = sliding_reduce(
            sliding_reduce(words.hashes, minimizer_words),
            k - minimizer_words + 1,
            np.minimum,
        )[starts]
        boundaries = np.flatnonzero(
            (np.diff(starts, prepend=-2) != 1) | (minimizers != np.roll(minimizers, 1))
        )
        lengths = np.diff(boundaries, append=len(starts))
        step_hashes = combine(
            edges[starts] + concat_ranges(0, lengths).view(np.uint64), edges[starts + 1]
        )
        text_indices = words.owners[starts[boundaries]]
        positions = (
            batch["origin"].to_numpy()[text_indices]
            + starts[boundaries]
            - words.offsets[text_indices]
        )
        hashes = (
            values.view(np.int64)
            for values in (
                minimizers[boundaries],
                np.add.reduceat(step_hashes, boundaries),
            )
        )
        return [*hashes, batch["doc_id"].take(text_indices), positions, lengths + k - 1]

    schema = "minimizer long, segment long, doc_id long, place long, n_words long"
    segments = materialize(
        map_text_batches(
            texts.dropna().withColumn("origin", _base_position()), segment_batch, schema
        )
    )
    in_multiple_docs = (F.min("doc_id") < F.max("doc_id")).alias("several")
    shared = with_group_totals(
        segments, "minimizer", "uses", in_multiple_docs, having=F.col("several")
    )
    return shared.select("segment", "doc_id", "place", "n_words")


@stored_step
def _expand_segments(occurrences: DataFrame, texts: DataFrame, k: int) -> DataFrame:
    """Deduplicate segments to their first occurrence and add ``walk``: the segment's edges plus the next edge."""

    def build_walks(
        words: WordBatch, firsts: np.ndarray, lengths: np.ndarray
    ) -> pa.Array:
        return list_column(
            _hash_edges(words, k)[concat_ranges(firsts, lengths - k + 2)],
            lengths_to_offsets(lengths - k + 2),
        )

    distinct_segments = occurrences.groupBy("segment", "n_words").agg(
        F.count("*").alias("copies"),
        F.min("doc_id").alias("doc_id"),
        F.min_by("place", "doc_id").alias("place"),
        F.max("doc_id").alias("last_doc"),
    )
    return _read_spans(
        materialize(distinct_segments), texts, build_walks, "walk array<bigint>"
    )


def _explode_edges(segments: DataFrame) -> DataFrame:
    """Explode expanded segments into one row per ``edge``, with its ``offset`` in the segment and its ``successor``."""
    walk, offset = F.col("walk"), F.col("offset")
    exploded = segments.withColumn(
        "offset", F.explode(F.sequence(F.lit(0), F.size(walk) - 2))
    )
    return exploded.withColumns(
        {
            "edge": walk[offset],
            "successor": walk[offset + 1],
            "place": F.col("place") + offset,
        }
    )


@stored_step
def _find_repeated_edges(steps: DataFrame) -> DataFrame:
    """Return the first occurrence of each edge found in multiple documents. ``successor`` is null at branches."""
    edges = steps.groupBy("edge").agg(
        F.sum("copies").alias("uses"),
        F.min("doc_id").alias("doc_id"),
        F.min_by("place", "doc_id").alias("place"),
        F.max("last_doc").alias("last_doc"),
        F.when(F.min("successor") == F.max("successor"), F.min("successor")).alias(
            "successor"
        ),
    )
    return edges.filter(F.col("doc_id") < F.col("last_doc")).drop("last_doc")


@stored_step
def _build_unitigs(steps: DataFrame, texts: DataFrame, k: int) -> DataFrame:
    """Return maximal nonbranching paths of repeated edges: first ``edge``, source coordinates, length and ``digest``.

    A path continues through a node if all its walks leave by the same edge and no other walk uses that edge. The join
    matches these adjacent edges. An edge with no matched predecessor starts a path; one with no successor ends it.
    """
    edges = _find_repeated_edges(steps)
    position = F.col("place")
    outgoing = edges.select(
        "edge", "uses", "doc_id", position, F.lit(True).alias("starts")
    )
    incoming = edges.select(
        "successor", "uses", "doc_id", position + 1, F.lit(True)
    ).toDF(*outgoing.columns[:-1], "ends")
    endpoints = outgoing.join(incoming, outgoing.columns[:-1], "full").filter(
        "starts IS NULL OR ends IS NULL"
    )
    source_window = Window.partitionBy("doc_id").orderBy(
        position, F.asc_nulls_first("starts")
    )
    with_lengths = endpoints.withColumn(
        "n_words", F.lead(position).over(source_window) - position + k - 1
    )
    return _read_spans(
        materialize(with_lengths.filter("starts").drop("starts", "ends")),
        texts,
        _compute_span_digests,
        "digest binary",
    )


@stored_step
def _find_repeated_spans(texts: DataFrame, k: int) -> DataFrame:
    """Collect ``requests`` per ``doc_id``: the location and digest of each unitig from an earlier ``source``."""
    occurrences = _find_shared_segments(texts, k)
    steps = _explode_edges(_expand_segments(occurrences, texts, k))
    unitigs = _build_unitigs(steps, texts, k).select(
        "edge", "uses", "n_words", "digest", F.col("doc_id").alias("source")
    )
    unitig_starts = join_with_key_counts(
        steps.select("edge", "segment", "offset", "copies"), unitigs, "edge", "uses"
    )
    unitig_starts = materialize(unitig_starts.drop("edge", "uses"))
    spans = join_with_key_counts(
        occurrences.drop("n_words"), unitig_starts, "segment", "copies"
    ).filter("doc_id > source")
    span = F.struct(
        (F.col("place") + F.col("offset")).alias("place"), "n_words", "digest", "source"
    )
    return spans.groupBy("doc_id").agg(F.collect_set(span).alias("requests"))


def _remove_spans(batch: pa.RecordBatch) -> list:
    words = split_words(batch["text"])
    spans, starts = _resolve_requests(batch, words)
    lengths = spans.field("n_words").to_numpy()
    digests = spans.field("digest").to_pylist()
    verified = np.array(
        [
            actual == expected
            for actual, expected in zip(
                _compute_span_digests(words, starts, lengths), digests
            )
        ],
        bool,
    )
    removal_mask = coverage_mask(
        len(words.starts), starts[verified], (starts + lengths)[verified]
    )
    # Remove each word with its trailing whitespace. Also drop each text's final line feed, which was not in the input.
    removed_words = np.flatnonzero(removal_mask)
    terminators = words.text_offsets[1:] - 1
    byte_ends = np.minimum(
        np.append(words.starts, len(words.data))[removed_words + 1],
        terminators[words.owners[removed_words]],
    )
    removed_bytes = np.sort(
        np.concatenate(
            [
                concat_ranges(
                    words.starts[removed_words], byte_ends - words.starts[removed_words]
                ),
                terminators,
            ]
        )
    )
    offsets = words.text_offsets - np.searchsorted(removed_bytes, words.text_offsets)
    cleaned_texts = binary_column(np.delete(words.data, removed_bytes), offsets).view(
        pa.string()
    )
    n_removed = words.count_words(removal_mask)
    first_source = np.full(len(batch), np.iinfo(np.int64).max)
    np.minimum.at(
        first_source,
        words.owners[starts[verified]],
        spans.field("source").to_numpy()[verified],
    )
    return [
        batch["doc_id"],
        cleaned_texts,
        words.counts,
        n_removed,
        pa.array(first_source, mask=n_removed == 0),
    ]


def remove_repeated_spans(
    documents: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Return each row's ``doc_id``, deduplicated ``text``, ``n_words``, ``n_removed`` and ``first_source``.

    A word and its trailing whitespace are removed if the word is in a span of ``window_words`` words (at least two)
    that also occurs in a document with a smaller id. All spans are matched against the original input. Words are
    delimited by ASCII whitespace and must match exactly. ``first_source`` is the smallest id containing a removed
    span, or null.

    Null text is treated as empty. Texts shorter than the window and spans repeated only within one document are kept.
    Rows with the same id are not deduplicated against each other, and each produces an output row. Rows with a null id
    neither lose words nor cause removals. Other columns are ignored. Empty input produces empty output.
    """
    if window_words < 2:
        raise ValueError("An edge needs at least two words")
    texts = select_texts(documents)
    with_spans = join_to_documents(
        texts, _find_repeated_spans(texts, window_words)
    ).withColumn("origin", _base_position())
    return map_text_batches(
        with_spans,
        _remove_spans,
        "doc_id long, text string, n_words long, n_removed long, first_source long",
    )
