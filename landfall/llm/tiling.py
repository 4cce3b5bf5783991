"""Greedy string tiling with running Karp-Rabin matching (Wise, 1993)."""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import groupby
from typing import NamedTuple

_INITIAL_SEARCH_LENGTH = 16
_BASE, _MODULUS = 1_000_003, (1 << 61) - 1

# None never matches. It marks a gap or a token already covered by a tile.
Tokens = list[int | None]


class Tile(NamedTuple):
    """A contiguous token sequence shared by the pattern and the text."""

    pattern_start: int
    text_start: int
    length: int


def _rolling_hashes(tokens: Tokens, size: int) -> Iterator[tuple[int, int]]:
    """Yield the start index and Karp-Rabin hash of every window of ``size`` unmarked tokens."""
    base_power = pow(_BASE, size, _MODULUS)
    window_hash = 0
    run_length = 0
    for i, token in enumerate(tokens):
        if token is None:
            window_hash = run_length = 0
            continue
        run_length += 1
        window_hash = (
            window_hash * _BASE
            + token
            - (tokens[i - size] * base_power if run_length > size else 0)
        ) % _MODULUS
        if run_length >= size:
            yield i - size + 1, window_hash


def _maximal_matches(pattern: Tokens, text: Tokens, min_length: int) -> Iterator[Tile]:
    """Yield all maximal matches of at least ``min_length`` unmarked tokens. Both lists must end in None."""
    starts_by_hash = defaultdict(list)
    for pattern_pos, window_hash in _rolling_hashes(pattern, min_length):
        starts_by_hash[window_hash].append(pattern_pos)
    for text_pos, window_hash in (
        _rolling_hashes(text, min_length) if starts_by_hash else ()
    ):
        for pattern_pos in starts_by_hash.get(window_hash, ()):
            if (
                pattern[pattern_pos - 1] is None
                or pattern[pattern_pos - 1] != text[text_pos - 1]
            ):
                length = 0
                while (
                    pattern[pattern_pos + length] is not None
                    and pattern[pattern_pos + length] == text[text_pos + length]
                ):
                    length += 1
                if length >= min_length:
                    yield Tile(pattern_pos, text_pos, length)


def greedy_string_tiling(
    pattern: Sequence[int | None], text: Sequence[int | None], min_match: int
) -> list[Tile]:
    """Return non-overlapping matches of at least ``min_match`` tokens, longest first and then earliest.

    The minimum search length halves after each scan, so the many short matches are searched for only among tokens
    not already covered by longer ones.
    """
    pattern, text, tiles, search_length = (
        [*pattern, None],
        [*text, None],
        [],
        max(_INITIAL_SEARCH_LENGTH, min_match),
    )
    while True:
        queue = sorted(
            (-length, pattern_pos, text_pos)
            for pattern_pos, text_pos, length in _maximal_matches(
                pattern, text, search_length
            )
        )
        while queue:
            neg_length, pattern_pos, text_pos = heapq.heappop(queue)
            length = -neg_length
            unmarked = [
                None not in pair
                for pair in zip(
                    pattern[pattern_pos : pattern_pos + length],
                    text[text_pos : text_pos + length],
                )
            ]
            if all(unmarked):
                pattern[pattern_pos : pattern_pos + length] = text[
                    text_pos : text_pos + length
                ] = [None] * length
                tiles.append(Tile(pattern_pos, text_pos, length))
                continue
            for is_unmarked, run in groupby(range(length), unmarked.__getitem__):
                if is_unmarked and len(offsets := list(run)) >= search_length:
                    heapq.heappush(
                        queue,
                        (
                            -len(offsets),
                            pattern_pos + offsets[0],
                            text_pos + offsets[0],
                        ),
                    )
        if search_length == min_match:
            return tiles
        search_length = max(search_length // 2, min_match)
