"""Batch shingling, SuperMinHash signatures, and exact Jaccard clustering within a bounded group."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa

from landfall.llm.words import (
    combine,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    sliding_reduce,
    split_words,
)

_UNFILLED = np.iinfo(np.uint64).max
# Number of low hash bits used to choose a slot. The remaining bits order elements of the same rank.
_CHOICE_BITS = 24


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct ``size``-word shingle hashes as a flat array, plus per-text offsets.

    ASCII letters are lowercased. A text with fewer than ``size`` words is a single shingle; one with no words has none.
    """
    words = split_words(texts, lower_ascii=True)
    counts = np.maximum(words.counts - size + 1, words.counts > 0)
    offsets = lengths_to_offsets(counts)
    shingles = sliding_reduce(np.pad(words.hashes, (0, size)), size)[
        concat_ranges(words.offsets[:-1], counts)
    ]
    for text_index in np.flatnonzero((words.counts > 0) & (words.counts < size)):
        word_hashes = words.hashes[words.of_text(text_index)]
        shingles[offsets[text_index]] = sliding_reduce(word_hashes, len(word_hashes))[
            0
        ] ^ np.uint64(len(word_hashes))
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    distinct_mask = shingles != np.roll(shingles, 1)
    distinct_mask[offsets[:-1][counts > 0]] = True
    return shingles[distinct_mask], np.searchsorted(
        np.flatnonzero(distinct_mask), offsets
    )


def compute_signatures(
    elements: np.ndarray, offsets: np.ndarray, n_slots: int
) -> np.ndarray:
    """Return a signature of ``n_slots`` values for each set.

    Two sets match in a slot with probability equal to their Jaccard similarity. Each element visits the slots in its
    own random permutation. Its candidate value for a slot is that slot's rank plus a random fraction, and each slot
    keeps the minimum. An element that is the minimum in one slot is thus less likely to be the minimum in another,
    which lowers the variance. Ranks are processed in ascending order, so a set is finished once all its slots are
    filled, which takes one rank for a large set. See Ertl, "SuperMinHash", 2017.
    """
    signatures = np.full((len(offsets) - 1, n_slots), _UNFILLED)
    set_ids = np.repeat(np.arange(len(signatures)), np.diff(offsets))
    unfinished = np.diff(offsets) > 0
    permutations = None
    row_offsets = None
    for rank in range(n_slots):
        elements = mix64(elements)
        choice = (elements & np.uint64((1 << _CHOICE_BITS) - 1)).view(np.int64)
        slot = rank + (choice * (n_slots - rank) >> _CHOICE_BITS)
        if rank:
            # One step of each element's Fisher-Yates shuffle.
            swap_indices = row_offsets + slot
            slot = permutations[swap_indices]
            permutations[swap_indices] = permutations[row_offsets + rank]
        candidates = elements >> np.uint64(_CHOICE_BITS) | np.uint64(
            rank << 64 - _CHOICE_BITS
        )
        np.minimum.at(signatures.reshape(-1), set_ids * n_slots + slot, candidates)
        unfinished[unfinished] = signatures[unfinished].max(axis=1) == _UNFILLED
        active = np.flatnonzero(unfinished[set_ids])
        if not len(active):
            break
        elements = elements[active]
        set_ids = set_ids[active]
        if rank:
            row_offsets = row_offsets[active]
        else:
            row_offsets = np.arange(len(active)) * n_slots
            permutations = np.tile(
                np.arange(n_slots, dtype=np.min_scalar_type(n_slots)), len(active)
            )
            permutations[row_offsets + slot[active]] = 0
    return signatures


def band_keys(signatures: np.ndarray, n_bands: int) -> np.ndarray:
    """Return one LSH key per set and band. Equal keys indicate the same band with equal values in all its slots."""
    keys = np.arange(n_bands, dtype=np.uint64)
    for values in np.hsplit(signatures, signatures.shape[1] // n_bands):
        keys = combine(keys, values)
    return keys


class UnionFind:
    """Disjoint sets over ``range(size)``. Paths are compressed eagerly, so ``roots`` is always up to date."""

    def __init__(self, size: int):
        self.roots = np.arange(size)

    def union(self, members: np.ndarray) -> None:
        """Merge the sets of all ``members`` under their smallest root."""
        if len(members) > 1:
            self.roots[self.roots[members]] = self.roots[members].min()
            self.roots = self.roots[self.roots]


def _shared_element_bits(elements: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return one bitset per set, with a bit for each element that occurs in more than one set."""
    _, inverse, counts = np.unique(elements, return_inverse=True, return_counts=True)
    is_shared = (counts > 1)[inverse]
    row = np.repeat(np.arange(len(sizes)), sizes)[is_shared]
    column = np.cumsum(counts > 1)[inverse[is_shared]]
    bits = np.zeros((len(sizes), column.max(initial=0) // 64 + 1), np.uint64)
    np.add.at(
        bits.reshape(-1),
        row * bits.shape[1] + column // 64,
        np.uint64(1) << (column % 64).view(np.uint64),
    )
    return bits


def union_similar_sets(
    elements: np.ndarray, offsets: np.ndarray, min_percent: int, groups: UnionFind
) -> None:
    """Merge sets with Jaccard similarity of at least ``min_percent``, skipping pairs already in the same group."""
    sizes = np.diff(offsets)
    bits = _shared_element_bits(elements, sizes)
    for i in range(len(sizes) - 1):
        others = i + np.flatnonzero(groups.roots[i:] != groups.roots[i])
        overlap = np.bitwise_count(bits[others] & bits[i]).sum(axis=1, dtype=np.int64)
        groups.union(
            np.append(
                others[
                    100 * overlap >= min_percent * (sizes[i] + sizes[others] - overlap)
                ],
                i,
            )
        )
