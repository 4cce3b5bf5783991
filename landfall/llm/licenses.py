"""License detection: winnowed fingerprints generate candidates, and banded alignment scores them.

The template fingerprints (Schleimer et al., "Winnowing", SIGMOD 2003) form a small inverted index that is broadcast,
so the corpus is scanned once and never shuffled. Each hit implies a start position for its template. Where enough hits
agree on a position, the template is aligned with the text in a narrow band around it.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from landfall.llm.batches import rows_to_columns, map_text_batches
from landfall.llm.documents import select_texts
from landfall.llm.license_templates import TEMPLATES, LicenseTemplate
from landfall.llm.words import sliding_reduce, split_terms

NGRAM_SIZE = 3
WINNOW_WINDOW_SIZE = 4
MIN_COVERAGE = 0.85
# A boolean prefilter indexed by the low bits of a hash lets nearly all n-grams skip the index lookup.
_PREFILTER_SIZE = 1 << 18
_MATCH, _MISMATCH, _GAP = 2, -1, -1
_MATCH_SCHEMA = (
    "doc_id long, license string, form string, coverage double, start long, end long"
)


class Alignment(NamedTuple):
    """The best local alignment: its ``score``, the number of ``matched`` words, and its word span in the text."""

    score: int
    matched: int
    start: int
    end: int


def winnow(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the positions of each sliding window's minimum hash, rightmost on ties. Short input is one window."""
    if not len(hashes):
        return np.arange(0)
    reversed_windows = sliding_window_view(hashes, min(window_size, len(hashes)))[
        :, ::-1
    ]
    return np.unique(
        np.arange(len(reversed_windows))
        + reversed_windows.shape[1]
        - 1
        - reversed_windows.argmin(axis=1)
    )


def align(
    template: np.ndarray, text: np.ndarray, diagonal: int, band: int
) -> Alignment:
    """Run banded Smith-Waterman, comparing template word ``i`` only to words within ``band`` of ``diagonal + i``."""
    positions = (
        diagonal
        - band
        + np.add.outer(np.arange(len(template)), np.arange(2 * band + 1))
    )
    is_match = (
        (text.take(positions, mode="clip") == template[:, None])
        & (positions >= 0)
        & (positions < len(text))
    )
    match_scores = np.where(is_match, _MATCH, _MISMATCH)
    gap_penalties = _GAP * np.arange(2 * band + 1)
    scores = np.zeros((len(template) + 1, 2 * band + 2), np.int64)
    for prev_row, row, row_match_scores in zip(scores, scores[1:], match_scores):
        best = np.maximum(
            np.maximum(prev_row[:-1] + row_match_scores, prev_row[1:] + _GAP), 0
        )
        row[:-1] = np.maximum.accumulate(best - gap_penalties) + gap_penalties
    row, column = divmod(int(scores.argmax()), scores.shape[1])
    score, matched = int(scores[row, column]), []
    while scores[row, column]:
        if (
            scores[row, column]
            == scores[row - 1, column] + match_scores[row - 1, column]
        ):
            row -= 1
            matched += [int(positions[row, column])] * int(is_match[row, column])
        elif scores[row, column] == scores[row - 1, column + 1] + _GAP:
            row, column = row - 1, column + 1
        else:
            column -= 1
    return Alignment(
        score, len(matched), min(matched, default=0), max(matched, default=-1) + 1
    )


class TemplateIndex:
    """Template word hashes, plus an inverted index from each winnowed fingerprint to its templates and positions."""

    def __init__(self, templates: Sequence[LicenseTemplate], min_coverage: float):
        words = split_terms(
            pa.array([template.text for template in templates], pa.string())
        )
        self.templates = templates
        self.min_coverage = min_coverage
        self.words = [
            words.hashes[words.of_text(template_idx)]
            for template_idx in range(len(templates))
        ]
        self._postings = defaultdict(list)
        self._least_hits = []
        for template_idx, word_hashes in enumerate(self.words):
            ngrams = sliding_reduce(word_hashes, NGRAM_SIZE)
            # Index every n-gram of a one-line notice; otherwise a single changed word could cause a missed match.
            positions = winnow(
                ngrams, min(WINNOW_WINDOW_SIZE, len(word_hashes) // 12 + 1)
            )
            for position in positions.tolist():
                self._postings[int(ngrams[position])].append((template_idx, position))
            # Require half of the fingerprints that would remain if each missing word broke every n-gram containing it.
            self._least_hits.append(
                len(positions) * (1 - NGRAM_SIZE * (1 - min_coverage)) / 2
            )
        self._screen = np.zeros(_PREFILTER_SIZE, bool)
        self._screen[
            [fingerprint % _PREFILTER_SIZE for fingerprint in self._postings]
        ] = True

    def hits(self, ngrams: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """Yield the n-gram index, template index and position in the template for each fingerprint match."""
        candidate_indices = np.flatnonzero(
            self._screen[ngrams.view(np.int64) & _PREFILTER_SIZE - 1]
        )
        for ngram_idx, ngram in zip(
            candidate_indices.tolist(), ngrams[candidate_indices].tolist()
        ):
            for template_idx, position in self._postings.get(ngram, ()):
                yield ngram_idx, template_idx, position

    def alignments(
        self, template_idx: int, text: np.ndarray, diagonals: list[int]
    ) -> Iterator[Alignment]:
        """Align a template at each candidate start with enough hits, yielding alignments that meet ``min_coverage``."""
        template = self.words[template_idx]
        diagonals = sorted(diagonals)
        band = len(template) // 5
        for diagonal in dict.fromkeys(diagonals):
            hit_count = bisect_right(diagonals, diagonal + band) - bisect_left(
                diagonals, diagonal - band
            )
            if hit_count >= self._least_hits[template_idx]:
                alignment = align(template, text, diagonal, band)
                if alignment.matched / len(template) >= self.min_coverage:
                    yield alignment

    def statements(
        self, text: np.ndarray, diagonals: dict[int, list[int]]
    ) -> Iterator[tuple[int, Alignment]]:
        """Yield non-overlapping template matches, preferring the highest score and then the shortest template."""
        matches = [
            (i, match)
            for i, starts in diagonals.items()
            for match in self.alignments(i, text, starts)
        ]
        is_covered = np.zeros(len(text), bool)
        for template_idx, match in sorted(
            matches, key=lambda pair: (-pair[1].score, len(self.words[pair[0]]), pair)
        ):
            if not is_covered[match.start : match.end].any():
                is_covered[match.start : match.end] = True
                yield template_idx, match


def find_licenses(
    documents: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """Return one row per license match: ``doc_id``, ``license``, ``form``, ``coverage``, ``start`` and ``end``.

    ``coverage`` is the fraction of the template's words matched in order, and is at least ``min_coverage``; case and
    punctuation are ignored. Spans are zero-based code point offsets with an exclusive end. Texts are not truncated.
    Overlapping matches are resolved by highest score, then shortest template, then template order.

    Null or empty texts have no matches, and templates with fewer than ``NGRAM_SIZE`` words never match. Each row is
    searched independently, including duplicates and rows with a null id. Other columns are ignored, and empty input
    returns an empty result.
    """
    broadcast_index = documents.sparkSession.sparkContext.broadcast(
        TemplateIndex(templates, min_coverage)
    )

    def scan_batch(batch: pa.RecordBatch) -> list:
        index = broadcast_index.value
        words = split_terms(batch["text"])
        rows = []
        ngram_starts, ngrams = words.grams(NGRAM_SIZE)
        candidates = defaultdict(lambda: defaultdict(list))
        for ngram_idx, template_idx, position in index.hits(ngrams):
            text_idx = int(words.owners[ngram_starts[ngram_idx]])
            candidates[text_idx][template_idx].append(
                int(ngram_starts[ngram_idx] - words.offsets[text_idx]) - position
            )
        for text_idx, diagonals in candidates.items():
            word_slice = words.of_text(text_idx)
            first_byte = words.text_offsets[text_idx]
            continuation_offsets = np.flatnonzero(
                words.data[first_byte : words.text_offsets[text_idx + 1]] & 0xC0 == 0x80
            )
            for template_idx, match in index.statements(
                words.hashes[word_slice], diagonals
            ):
                byte_span = (
                    np.array(
                        [
                            words.starts[word_slice][match.start],
                            words.ends[word_slice][match.end - 1],
                        ]
                    )
                    - first_byte
                )
                template = index.templates[template_idx]
                coverage = match.matched / len(index.words[template_idx])
                char_span = (
                    byte_span - np.searchsorted(continuation_offsets, byte_span)
                ).tolist()
                rows.append(
                    (
                        batch["doc_id"][text_idx].as_py(),
                        template.license,
                        template.form,
                        coverage,
                        *char_span,
                    )
                )
        return rows_to_columns(rows, 6)

    return map_text_batches(select_texts(documents), scan_batch, _MATCH_SCHEMA)
