"""Vectorized tokenization and word hashing for batches of text, operating directly on Arrow buffers."""

from __future__ import annotations

import unicodedata
from dataclasses import dataclass
from functools import cache, cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_SEPARATOR, _LETTER, _IDEOGRAPH = range(3)
# Hiragana, Katakana and the CJK ideographs, which are written without spaces.
_CJK_CODE_POINTS = range(0x3040, 0xA000)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mix of unsigned 64-bit integers."""
    values = values + _GOLDEN_GAMMA
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(factor)
    values ^= values >> np.uint64(31)
    return values


def combine(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Combine two arrays of hashes element-wise. The result depends on argument order."""
    return mix64(left * _GOLDEN_GAMMA + right)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert contiguous segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def coverage_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a mask of length ``size`` marking the positions covered by any range. Ranges may overlap."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of each run of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2].copy(), edges[1::2].copy()


def sliding_reduce(values: np.ndarray, size: int, merge=combine) -> np.ndarray:
    """Reduce each sliding window of ``size`` values in log(size) passes. ``merge`` may receive overlapping halves."""
    width = 1
    while width < size:
        step = min(width, size - width)
        values = merge(values[:-step], values[step:])
        width += step
    return values


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a UTF-8 buffer of the newline-terminated texts and their offsets. Nulls are treated as empty strings."""
    terminated = pc.binary_join_element_wise(
        texts.cast(pa.binary()).fill_null(b""), b"", b"\n"
    )
    offsets = np.frombuffer(
        terminated.buffers()[1], np.int32, len(terminated) + 1
    ).astype(np.int64)
    return np.frombuffer(terminated.buffers()[2], np.uint8, offsets[-1]), offsets


def in_ascii_range(data: np.ndarray, first: str, last: str) -> np.ndarray:
    """Return a mask of the bytes between two ASCII characters, inclusive."""
    return data - np.uint8(ord(first)) <= ord(last) - ord(first)


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace: space, tab, line feed, vertical tab, form feed and carriage return."""
    return (data == ord(" ")) | in_ascii_range(data, "\t", "\r")


@cache
def _character_kinds() -> np.ndarray:
    kinds = np.array(
        [
            unicodedata.category(chr(code_point))[0] in "LMN"
            for code_point in range(1 << 16)
        ],
        np.uint8,
    )
    kinds[_CJK_CODE_POINTS.start : _CJK_CODE_POINTS.stop] *= _IDEOGRAPH
    return kinds


def _find_multibyte_characters(
    data: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the byte position, byte length and kind of each non-ASCII character.

    Characters above U+FFFF, such as emoji, are classified as ideographs, so each becomes its own token.
    """
    positions = np.flatnonzero(data >= 0xC0)
    lead, second, third = (data[positions + i].astype(np.int32) for i in range(3))
    widths = 2 + (lead >= 0xE0) + (lead >= 0xF0)
    code_points = (lead & 0x1F) << 6 | second & 0x3F
    code_points = np.where(widths == 3, code_points << 6 | third & 0x3F, code_points)
    return (
        positions,
        widths,
        np.where(widths == 4, _IDEOGRAPH, _character_kinds()[code_points]),
    )


@dataclass
class WordBatch:
    """A tokenized batch of texts. Words are byte ranges of ``data``, indexed consecutively across the batch."""

    data: np.ndarray
    text_offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @cached_property
    def offsets(self) -> np.ndarray:
        """The index of each text's first word, followed by the total word count."""
        return np.searchsorted(self.starts, self.text_offsets)

    @cached_property
    def counts(self) -> np.ndarray:
        """The word count of each text."""
        return np.diff(self.offsets)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each full word, computed in 8-byte chunks."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        lengths = self.ends - self.starts
        hashes = mix64(
            uint64_view[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        )
        long_words = np.flatnonzero(lengths > 8)
        extra_chunk_counts = (lengths[long_words] - 1) // 8
        word_idx = np.repeat(long_words, extra_chunk_counts)
        chunk_offsets = 8 * concat_ranges(1, extra_chunk_counts)
        chunks = (
            uint64_view[self.starts[word_idx] + chunk_offsets]
            & _LOW_BYTE_MASKS[np.minimum(lengths[word_idx] - chunk_offsets, 8)]
        )
        np.add.at(
            hashes, word_idx, mix64(chunks ^ mix64(chunk_offsets.view(np.uint64)))
        )
        return combine(hashes, lengths.view(np.uint64))

    def windows(self, size: int) -> np.ndarray:
        """Return the start index of every window of ``size`` words that does not cross a text boundary."""
        return concat_ranges(self.offsets[:-1], np.maximum(self.counts - size + 1, 0))

    def grams(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start indices from ``windows`` and the hash of each n-gram."""
        window_starts = self.windows(size)
        return window_starts, sliding_reduce(self.hashes, size)[window_starts]

    def of_text(self, text_idx: int) -> slice:
        """Return the slice of word indices for one text."""
        return slice(self.offsets[text_idx], self.offsets[text_idx + 1])

    def count_words(self, mask: np.ndarray) -> np.ndarray:
        """Count the words selected by ``mask`` in each text."""
        return np.diff(np.searchsorted(np.flatnonzero(mask), self.offsets))


def split_words(texts: pa.Array, lower_ascii: bool = False) -> WordBatch:
    """Tokenize on ASCII whitespace, leaving punctuation attached to words."""
    data, offsets = text_bytes(pc.ascii_lower(texts) if lower_ascii else texts)
    return WordBatch(data, offsets, *find_true_runs(~is_space(data)))


def split_terms(texts: pa.Array) -> WordBatch:
    """Tokenize into lowercased runs of Unicode letters, marks and digits. Each ideograph is a separate token."""
    data, offsets = text_bytes(pc.utf8_lower(texts))
    is_word_byte = (
        in_ascii_range(data, "a", "z") | in_ascii_range(data, "0", "9") | (data >= 0x80)
    )
    positions, widths, kinds = _find_multibyte_characters(data)
    is_word_byte[
        concat_ranges(positions[kinds != _LETTER], widths[kinds != _LETTER])
    ] = False
    starts, ends = find_true_runs(is_word_byte)
    if (is_ideograph := kinds == _IDEOGRAPH).any():
        insert_idx = np.searchsorted(starts, positions[is_ideograph])
        starts = np.insert(starts, insert_idx, positions[is_ideograph])
        ends = np.insert(ends, insert_idx, (positions + widths)[is_ideograph])
    return WordBatch(data, offsets, starts, ends)
