"""Discover minimal approximate keys: the smallest column sets that almost uniquely identify a row.

The result is exact, although few sets are counted in full. A superset of a key is a key and a subset of a
non-key is a non-key, so only the sets on the boundary between the two need verification. Sample estimates locate
that boundary, expanding likely non-keys level by level. A key is then confirmed by counting all rows, and a non-key
by finding more duplicates than allowed. Sets left unresolved by an inaccurate estimate require another pass.
"""

from __future__ import annotations

import json
import operator
from collections.abc import Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.operators.repeats import flag_possible_duplicates
from landfall.sources.scratch import materialize, scratch_scope
from landfall.sources.tables import local_table

_ESTIMATE_ROWS = 5_000
_HASH_RANGE = 1 << 52
_MASK_BITS = 63
# Limit each pass to a few times the table's row count, unless the table is small.
_TABLES_PER_PASS = 3
_SMALL_PASS_ROWS = 8_000_000
# Up to this many combinations, shuffling them all is cheaper than prefiltering for possible duplicates.
_MAX_UNSCREENED_ROWS = 1_000_000
_SCHEMA = (
    "column_names string, column_count int, distinct_combinations long, total_rows long"
)

# A column set is represented as a bitmask of column indices.
ColumnSet = int


class _DuplicateStats(NamedTuple):
    rows: int = 0
    repeats: int = 0

    @property
    def repeat_share(self) -> float:
        return self.repeats / max(self.rows, 1)


def _is_subset(subset: ColumnSet, superset: ColumnSet) -> bool:
    return subset & superset == subset


def _count_duplicates(
    rows: DataFrame, fractions: Mapping[ColumnSet, float], row_count: int
) -> dict[ColumnSet, _DuplicateStats]:
    """Count rows and duplicates per column set, sampling the given fraction of its value combinations by hash.

    A combination with a unique hash cannot be a duplicate. Only the rest need to be shuffled and compared by value.
    """
    column_sets = list(fractions)
    indices = range(len(rows.columns))
    mask_offsets = {
        f"_mask_{offset // _MASK_BITS}": offset for offset in indices[::_MASK_BITS]
    }
    sample_specs = [
        {"_set": set_id, "_portion": fractions[columns]}
        | {
            name: (columns >> offset) % (1 << _MASK_BITS)
            for name, offset in mask_offsets.items()
        }
        for set_id, columns in enumerate(column_sets)
    ]
    specs_schema = f"array<struct<_set int, _portion double, {', '.join(f'{name} bigint' for name in mask_offsets)}>>"
    membership = [
        F.col(f"_mask_{index // _MASK_BITS}").bitwiseAND(1 << index % _MASK_BITS) != 0
        for index in indices
    ]
    # Hash each value once, then XOR those hashes to get the hash of each combination.
    hashes = {
        f"_hash_{index}": F.xxhash64(F.lit(index), name)
        for index, name in enumerate(rows.columns)
    }
    masked_hashes = (
        F.when(is_member, F.col(name)).otherwise(0)
        for is_member, name in zip(membership, hashes)
    )
    combined_hash = reduce(lambda left, right: left.bitwiseXOR(right), masked_hashes)
    sampled_df = (
        rows.withColumns(hashes)
        .select(
            "*", F.inline(F.from_json(F.lit(json.dumps(sample_specs)), specs_schema))
        )
        .filter(
            combined_hash.bitwiseAND(_HASH_RANGE - 1) < F.col("_portion") * _HASH_RANGE
        )
    )
    if (
        expected_rows := int(
            row_count * sum(min(fraction, 1) for fraction in fractions.values())
        )
    ) > _MAX_UNSCREENED_ROWS:
        sampled_df = flag_possible_duplicates(
            sampled_df, F.xxhash64("_set", combined_hash), "_suspect", expected_rows
        )
    else:
        sampled_df = sampled_df.withColumn("_suspect", F.lit(True))
    maybe_duplicate = F.col("_suspect")
    values = (
        F.when(maybe_duplicate & is_member, F.col(name))
        for is_member, name in zip(membership, rows.columns)
    )
    counts_df = (
        sampled_df.groupBy("_set", maybe_duplicate, *values)
        .agg(F.count("*").alias("_rows"))
        .groupBy("_set")
        .agg(
            F.sum("_rows"),
            F.sum(F.when(maybe_duplicate, F.col("_rows") - 1).otherwise(0)),
        )
    )
    return dict.fromkeys(column_sets, _DuplicateStats()) | {
        column_sets[set_id]: _DuplicateStats(*counts)
        for set_id, *counts in counts_df.collect()
    }


def _estimate_repeats(
    rows: DataFrame, column_sets: set[ColumnSet], row_count: int
) -> dict[ColumnSet, float]:
    """Estimate each set's duplicate rate. A sample far smaller than expected for a key has missed frequent values."""
    stats_by_set = _count_duplicates(
        rows, dict.fromkeys(column_sets, _ESTIMATE_ROWS / row_count), row_count
    )
    expected_rows = min(_ESTIMATE_ROWS, row_count)
    return {
        columns: stats.repeat_share if 2 * stats.rows > expected_rows else 1.0
        for columns, stats in stats_by_set.items()
    }


class _KeySearch:
    """Level-wise key search that tracks confirmed keys, confirmed non-keys and estimated duplicate rates."""

    def __init__(self, rows: DataFrame, row_count: int, percent: int):
        self._rows = rows
        self._row_count = row_count
        self._percent = percent
        self._tolerance = 1 - percent / 100
        self._singles = [1 << index for index in range(len(rows.columns))]
        self._keys: dict[ColumnSet, int] = {}
        self._non_keys: set[ColumnSet] = set()
        self._estimates: dict[ColumnSet, float] = {}

    def run(self) -> dict[ColumnSet, int]:
        """Return confirmed keys with their distinct counts. The result includes all minimal keys."""
        while fractions := self._next_pass():
            self._count(fractions)
        return self._keys

    def _count(self, fractions: Mapping[ColumnSet, float]) -> None:
        for columns, stats in _count_duplicates(
            self._rows, fractions, self._row_count
        ).items():
            self._estimates[columns] = 0.0
            if stats.repeats * 100 > self._row_count * (100 - self._percent):
                self._non_keys.add(columns)
            elif stats.rows == self._row_count:
                self._keys[columns] = self._row_count - stats.repeats

    def _is_disproved(self, columns: ColumnSet) -> bool:
        return any(_is_subset(columns, non_key) for non_key in self._non_keys)

    def _seems_no_key(self, columns: ColumnSet) -> bool:
        return self._estimates[columns] > self._tolerance or self._is_disproved(columns)

    def _border(self) -> set[ColumnSet]:
        """Return the estimated minimal keys and maximal non-keys."""
        candidates, keys, non_keys = set(self._singles), set(), set()
        while candidates:
            candidate_union = reduce(operator.or_, candidates)
            if unestimated := (candidates | {candidate_union}) - set(self._estimates):
                self._estimates |= _estimate_repeats(
                    self._rows, unestimated, self._row_count
                )
            if self._seems_no_key(candidate_union):
                return (
                    keys
                    | {candidate_union}
                    | {
                        columns
                        for columns in non_keys
                        if not _is_subset(columns, candidate_union)
                    }
                )
            level_non_keys = set(filter(self._seems_no_key, candidates))
            keys |= candidates - level_non_keys
            non_keys = (
                non_keys.difference(*map(self._one_less, level_non_keys))
                | level_non_keys
            )
            supersets = {
                columns | column_bit
                for columns in level_non_keys
                for column_bit in self._singles
                if column_bit > columns
            }
            candidates = {
                columns
                for columns in supersets
                if self._one_less(columns) <= level_non_keys
            }
        return keys | non_keys

    def _one_less(self, columns: ColumnSet) -> set[ColumnSet]:
        return {
            columns ^ column_bit for column_bit in self._singles if columns & column_bit
        }

    def _next_pass(self) -> dict[ColumnSet, float]:
        """Select unverified boundary sets, each with a sampling fraction expected to confirm or reject it as a key."""
        fractions = {}
        budget = max(_TABLES_PER_PASS, _SMALL_PASS_ROWS / self._row_count)
        for columns in sorted(self._border() - set(self._keys)):
            if budget > 0 and not self._is_disproved(columns):
                required_fraction = (
                    1.5 * self._tolerance / self._estimates[columns]
                    if self._seems_no_key(columns)
                    else 1.0
                )
                fractions[columns] = min(
                    1.0, required_fraction + _ESTIMATE_ROWS / self._row_count
                )
                budget -= fractions[columns]
        return fractions


@scratch_scope()
def minimal_keys(
    table: DataFrame, columns: Sequence[str], percent: int = 99
) -> DataFrame:
    """Return the minimal column sets whose distinct count is at least ``percent`` percent of the row count."""
    rows = materialize(table.select(*columns))
    row_count = rows.count()
    keys = _KeySearch(rows, row_count, percent).run() if row_count else {}
    results = []
    for key, distinct_count in keys.items():
        if not any(other != key and _is_subset(other, key) for other in keys):
            names = sorted(
                name for index, name in enumerate(columns) if key >> index & 1
            )
            results.append((",".join(names), len(names), distinct_count, row_count))
    return local_table(table.sparkSession, results, _SCHEMA)
