"""Near-duplicate detection using SuperMinHash, LSH banding, exact verification and union-find.

1. Documents with identical shingle sets are deduplicated first, so exact duplicates add no further work.
2. Sets that agree in a band share a bucket. Buckets with the same minimum id (the *hub*) are merged into a
   *candidate group*, so each set is shuffled to a few groups rather than once per bucket or candidate pair.
3. A group that fits in one *cell*, the size-bounded input of a single UDF call, is verified there on full shingle
   sets. Union-find skips pairs that are already connected and emits one edge per document.
4. Documents in oversized groups are regrouped by their rarest shingles (prefix filtering). This loses no edges and
   prunes documents that only share boilerplate. Groups that are still too large are split into cells with the hub
   replicated to each, and only members not connected to the hub are compared across cells.
5. The edges from all cells are merged into connected components.

Candidate pairs are never materialized as rows. Cost is superlinear only for large groups of texts whose pairwise
similarities all fall just below the threshold, where no bound can prune them.
"""

from __future__ import annotations

import hashlib
import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landfall.llm.batches import list_column, unpack_list_column, map_text_batches
from landfall.llm.documents import split_by_ids, select_texts
from landfall.llm.superminhash import (
    UnionFind,
    band_keys,
    union_similar_sets,
    shingle_sets,
    compute_signatures,
)
from landfall.operators.components import connected_components
from landfall.operators.frames import union_all
from landfall.operators.joins import join_with_key_counts, with_group_totals
from landfall.sources.scratch import materialize, stored_step

# Each set counts as at least this many shingles towards a cell's size, which also bounds the number of sets per cell.
_MIN_LOAD = 256


@dataclass(frozen=True)
class Likeness:
    """Two texts match if their sets of ``shingle_words``-word shingles reach a Jaccard similarity of ``percent``.

    Each LSH band has ``band_slots`` slots. The number of bands is chosen so that a pair exactly at the threshold is
    missed with probability at most ``miss_rate``. ``cell_shingles`` bounds the cell size and does not affect which
    texts match.
    """

    shingle_words: int = 5
    percent: int = 80
    band_slots: int = 6
    miss_rate: float = 1e-6
    cell_shingles: int = 1 << 18

    @property
    def bands(self) -> int:
        band_miss_rate = 1 - (self.percent / 100) ** self.band_slots
        return (
            math.ceil(math.log(self.miss_rate, band_miss_rate)) if band_miss_rate else 1
        )

    def cells_for(self, members: Column) -> Column:
        """Return an aggregate expression for the number of cells needed by the rows where ``members`` is true."""
        load = F.sum(F.when(members, F.greatest("n_shingles", F.lit(_MIN_LOAD))))
        return F.least(F.ceil(load / self.cell_shingles), F.count_if(members))


def _compute_sketches(texts: DataFrame, likeness: Likeness) -> DataFrame:
    def sketch_batch(batch: pa.RecordBatch) -> list:
        shingles, offsets = shingle_sets(batch["text"], likeness.shingle_words)
        keys = band_keys(
            compute_signatures(shingles, offsets, likeness.bands * likeness.band_slots),
            likeness.bands,
        )
        digests = [
            hashlib.blake2b(shingles[start:end], digest_size=16).digest()
            for start, end in pairwise(offsets)
        ]
        buckets = list_column(
            keys.reshape(-1), np.arange(len(offsets)) * likeness.bands
        )
        return [batch["doc_id"], np.diff(offsets), digests, buckets]

    return map_text_batches(
        texts,
        sketch_batch,
        "doc_id long, n_shingles long, digest binary, buckets array<bigint>",
    )


@stored_step
def _compute_shingle_sets(
    texts: DataFrame, wanted: DataFrame, likeness: Likeness
) -> DataFrame:
    """Compute ``shingles`` for the documents whose ids are in ``wanted``."""

    def shingle_batch(batch: pa.RecordBatch) -> list:
        return [
            batch["doc_id"],
            list_column(*shingle_sets(batch["text"], likeness.shingle_words)),
        ]

    selected_df = (
        split_by_ids(texts, wanted)[0].join(wanted, "doc_id", "left_semi").distinct()
    )
    return map_text_batches(
        selected_df, shingle_batch, "doc_id long, shingles array<bigint>"
    )


def _build_candidate_groups(members: DataFrame, likeness: Likeness) -> DataFrame:
    """Deduplicate by ``hub`` and ``doc_id``, drop singleton groups and add the number of ``cells`` each group needs."""
    members = materialize(members.select("hub", "doc_id", "n_shingles").distinct())
    num_cells = likeness.cells_for(F.lit(True)).alias("cells")
    return with_group_totals(
        members, "hub", "members", num_cells, having=F.col("members") > 1
    )


@stored_step
def _candidates_by_lsh(sets: DataFrame, likeness: Likeness) -> DataFrame:
    buckets_df = sets.select(
        "doc_id", "n_shingles", F.explode("buckets").alias("bucket")
    )
    collisions_df = with_group_totals(
        buckets_df,
        "bucket",
        "holders",
        F.min("doc_id").alias("hub"),
        having=F.col("holders") > 1,
    )
    return _build_candidate_groups(collisions_df, likeness)


@stored_step
def _candidates_by_prefix_filter(sets: DataFrame, likeness: Likeness) -> DataFrame:
    """Build candidate groups covering every similar pair, using prefix and positional filters (Xiao et al., WWW 2008).

    Given the rarest shingle two sets share, their overlap is at most the ``max_overlap`` shingles from that one onward.
    This gives an upper bound on the size of a matching set, stored as ``reach``. A shingle's hub is the document whose
    bound exceeds its own size by the most.
    """
    size = F.col("n_shingles")
    max_match_size = F.col("reach")
    percent = likeness.percent
    exploded_df = sets.withColumn(
        "n_shingles", F.size("shingles").cast("long")
    ).withColumn("shingles", F.explode("shingles"))
    shared_df = with_group_totals(
        exploded_df, "shingles", "holders", having=F.col("holders") > 1
    )
    doc_window = Window.partitionBy("doc_id").orderBy(F.desc("holders"), "shingles")
    max_overlap = F.row_number().over(doc_window).cast("long")
    avg_doc_freq = (
        F.sum("holders").over(
            doc_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        )
        / size
    )
    ranked_df = shared_df.withColumns(
        {
            "reach": F.floor((100 + percent) * max_overlap / percent) - size,
            "typical": avg_doc_freq,
        }
    )
    prefix_df = materialize(
        ranked_df.filter(100 * max_match_size >= percent * size).drop("holders")
    )
    # For the smaller set of a similar pair, the bound must be at least its own size.
    min_size = F.min(F.when(max_match_size >= size, size)).alias("smallest")
    hub = F.max_by(
        "doc_id", F.struct(max_match_size - size, "typical", "doc_id")
    ).alias("hub")
    has_candidates = (F.col("holders") > 1) & F.col("smallest").isNotNull()
    grouped_df = with_group_totals(
        prefix_df, "shingles", "holders", min_size, hub, having=has_candidates
    )
    return _build_candidate_groups(
        grouped_df.filter(max_match_size >= F.col("smallest")), likeness
    )


@stored_step
def _verify_candidates(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Cluster each ``hub`` and ``cell`` by exact Jaccard similarity, setting ``root`` to each cluster's minimum id.

    In both the input and the output, ``joined`` flags the members known to be connected to the hub.
    """

    def verify_cell(cell: pa.Table) -> pa.Table:
        cell = cell.sort_by("doc_id")
        shingles, offsets = unpack_list_column(cell["shingles"].combine_chunks())
        connected_indices = np.flatnonzero(cell["joined"].to_numpy())
        union_find = UnionFind(len(cell))
        union_find.union(connected_indices)
        union_similar_sets(shingles.to_numpy(), offsets, percent, union_find)
        result_cols = {
            "n_shingles": np.diff(offsets),
            "root": cell["doc_id"].to_numpy()[union_find.roots],
            "joined": union_find.roots
            == union_find.roots[connected_indices].max(initial=-1),
        }
        return pa.table({"hub": cell["hub"], "doc_id": cell["doc_id"], **result_cols})

    grouped = (
        members.select("hub", "cell", "doc_id", "joined")
        .join(sets, "doc_id")
        .groupBy("hub", "cell")
    )
    return grouped.applyInArrow(
        verify_cell, "hub long, doc_id long, n_shingles long, root long, joined boolean"
    )


def _build_block_pair_cells(verified_df: DataFrame, likeness: Likeness) -> DataFrame:
    """Build cells that pair each block of members not connected to the hub with every block in the same group."""
    is_connected = F.col("joined")
    unconnected_blocks = F.col("loose")
    num_blocks = F.col("loose") + F.col("settled")
    conditions = {"loose": ~is_connected, "settled": is_connected, "cells": F.lit(True)}
    agg_exprs = (
        likeness.cells_for(condition).alias(name)
        for name, condition in conditions.items()
    )
    members_df = with_group_totals(
        verified_df,
        "hub",
        "members",
        *agg_exprs,
        having=(unconnected_blocks > 0) & (F.col("cells") > 1),
    )
    row_hash = F.xxhash64("hub", "doc_id")
    block_id = F.when(
        is_connected, unconnected_blocks + F.pmod(row_hash, "settled")
    ).otherwise(F.pmod(row_hash, unconnected_blocks))
    replicated_df = members_df.withColumn(
        "other",
        F.explode(
            F.sequence(
                F.lit(0),
                F.when(is_connected, unconnected_blocks).otherwise(num_blocks) - 1,
            )
        ),
    )
    return replicated_df.withColumn(
        "cell", F.least(block_id, "other") * num_blocks + F.greatest(block_id, "other")
    )


def _link_large_groups(sets: DataFrame, likeness: Likeness) -> list[DataFrame]:
    """Return edges connecting all similar ``sets``, splitting oversized candidate groups across cells."""
    is_hub = F.col("doc_id") == F.col("hub")
    num_cells = F.col("cells")
    cell_ids = F.when(is_hub, F.sequence(F.lit(0), num_cells - 1)).otherwise(
        F.array(F.pmod(F.xxhash64("doc_id"), num_cells))
    )
    candidates_df = _candidates_by_prefix_filter(sets, likeness).withColumns(
        {"joined": is_hub, "cell": F.explode(cell_ids)}
    )
    verified_df = _verify_candidates(candidates_df, sets, likeness.percent)
    return [
        verified_df,
        _verify_candidates(
            _build_block_pair_cells(verified_df, likeness), sets, likeness.percent
        ),
    ]


@stored_step
def _find_duplicate_links(
    sketches: DataFrame, texts: DataFrame, likeness: Likeness
) -> DataFrame:
    """Return (``doc_id``, ``root``) edges with the same connected components as the full similarity graph."""
    valid_df = sketches.filter(F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0))
    sketch_aggs = (F.first(name).alias(name) for name in ("n_shingles", "buckets"))
    min_doc_id = F.min("doc_id").alias("doc_id")
    num_copies = F.count("*").alias("copies")
    deduped_df = materialize(
        valid_df.groupBy("digest").agg(min_doc_id, num_copies, *sketch_aggs)
    )
    duplicates_df = materialize(
        deduped_df.filter(F.col("copies") > 1).select(
            "digest", F.col("doc_id").alias("root"), "copies"
        )
    )
    candidates_df = _candidates_by_lsh(deduped_df, likeness).withColumns(
        {"cell": F.lit(0), "joined": F.lit(False)}
    )
    shingles_df = _compute_shingle_sets(texts, candidates_df, likeness)
    oversized_df = candidates_df.filter(F.col("cells") > 1)
    edge_dfs = [
        join_with_key_counts(
            valid_df.select("digest", "doc_id"), duplicates_df, "digest", "copies"
        ),
        _verify_candidates(
            candidates_df.filter(F.col("cells") == 1), shingles_df, likeness.percent
        ),
    ]
    if oversized_df.count():
        edge_dfs += _link_large_groups(
            materialize(shingles_df.join(oversized_df, "doc_id", "left_semi")), likeness
        )
    return union_all(df.select("doc_id", "root") for df in edge_dfs)


@stored_step
def near_duplicates(documents: DataFrame, likeness: Likeness = Likeness()) -> DataFrame:
    """Cluster near-duplicates, returning ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row.

    ``component_id`` is the minimum id in the connected component, and ``kept`` is true for the document with that id.
    Words are split on ASCII whitespace with A-Z lowercased, and shingles are compared by 64-bit hashes. Texts are not
    truncated.

    Null, empty or blank texts have no shingles and match nothing. Rows that share an id are treated as one document
    that can match through any of their texts, and each gets an output row. A row with a null id matches nothing, has a
    null component and is kept. Other columns are ignored, and empty input returns an empty result.
    """
    texts_df = select_texts(documents)
    sketches_df = materialize(_compute_sketches(texts_df, likeness))
    components_df = connected_components(
        _find_duplicate_links(sketches_df, texts_df, likeness)
    ).toDF("doc_id", "smallest")
    component = F.coalesce("smallest", "doc_id")
    return sketches_df.join(components_df, "doc_id", "left").select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        component.eqNullSafe(F.col("doc_id")).alias("kept"),
    )
