"""Parquet tables with numbered commits, for merges and streaming writes.

An interrupted commit leaves the previous state readable, and retrying a commit number does not duplicate data.
Each table supports one writer at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType, StructType

from landfall.operators.frames import estimate_size_bytes
from landfall.operators.joins import (
    fits_broadcast,
    shuffle_filter_join,
    prune_keys,
    split_by_candidate_keys,
    stored_lookup_join,
    with_keys,
)
from landfall.sources.files import list_names
from landfall.sources.journal import Journal
from landfall.sources.scratch import COMPACT_WRITE_OPTIONS, materialize
from landfall.sources.tables import local_table
from landfall.sources.warehouse import MissingTableError, Warehouse

DELETED = "_deleted"
# Keys that differ only in this many trailing characters or digits form a range and share a partition.
RANGE_DIGITS = 4
# Versions kept per partition: the current one, the previous one for batch replay, and the one being written.
_RETAINED_VERSIONS = 3
# Compact partitions when their file count exceeds ``_SPARE_FILES`` per partition plus one per ``_FILE_BYTES``.
_SPARE_FILES, _FILE_BYTES = 4, 2 << 20


class AppendTable:
    """An append-only table that stores each commit in its own directory."""

    def __init__(self, warehouse: Warehouse, name: str):
        self._folder = warehouse.section(name)

    def commits(self) -> list[int]:
        """Return the completed commit numbers in ascending order."""
        names = list_names(self._folder.spark, self._folder.root)
        numbers = sorted(
            int(name.removeprefix("commit-"))
            for name in names
            if name.startswith("commit-")
        )
        # An incomplete write is retried before the next one starts, so only the latest can be incomplete.
        while numbers and not self._folder.has(f"commit-{numbers[-1]}"):
            numbers.pop()
        return numbers

    def commit(self, rows: DataFrame, number: int) -> DataFrame:
        """Write a commit under the streaming batch ID ``number`` and return the stored rows."""
        return self._folder.write(f"commit-{number}", rows)

    def read(self) -> DataFrame:
        if not (numbers := self.commits()):
            raise MissingTableError(
                f"There is no finished commit in {self._folder.root}"
            )
        schema = self._folder.read(f"commit-{numbers[-1]}").schema
        paths = (self._folder.path(f"commit-{number}") for number in numbers)
        return self._folder.spark.read.schema(schema).parquet(*paths)


class Commit(NamedTuple):
    """Keyed table state at commit ``number``: partition versions, non-empty partitions, schema and writer metadata."""

    number: int
    versions: list[int]
    filled: list[int]
    schema: dict
    remarks: dict


class Revision(NamedTuple):
    """An update to the rows of a keyed table whose ``by`` values match the materialized ``keys``.

    ``apply`` takes those rows and returns their replacements. Any other rows it receives must pass through unchanged.
    """

    keys: DataFrame
    apply: Callable[[DataFrame], DataFrame]


class KeyedTable:
    """A table that upserts committed rows by key, or deletes them if ``_deleted`` is true.

    Ranges of adjacent keys are hash-partitioned into ``parts`` directories, which defaults to the session's shuffle
    partition count at table creation. A lookup reads only the partitions for its keys, and a commit writes new versions
    of only the partitions it changes. Each overwrites the partition's oldest version, so versions do not accumulate.
    Unchanged rows of a large table are already partitioned, so they are copied to the new version without a shuffle.

    Partitioning and lookups use the ``by`` columns, which default to the full key and must never change for a key.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        key: Sequence[str],
        by: Sequence[str] | None = None,
        parts: int | None = None,
    ):
        self.key = list(key)
        self._by = list(by or key)
        self._spark = warehouse.spark
        self._root = warehouse.section(name).path("parts")
        self._journal = Journal(self._spark, warehouse.section(name).path("commit"))
        parts = parts or int(self._spark.conf.get("spark.sql.shuffle.partitions"))
        self._unwritten = Commit(-1, [0] * parts, [], {}, {})

    def last_commit(self, before: int | None = None) -> Commit | None:
        """Return the latest completed commit, if any. Use ``before`` to get the previous one for batch replay."""
        commits = (Commit(**entry) for entry in reversed(self._journal.entries()))
        return next(
            (commit for commit in commits if before is None or commit.number < before),
            None,
        )

    def read(self, before: int | None = None) -> DataFrame:
        """Read all rows."""
        commit = self._finished(before)
        return self._rows(commit, commit.filled)

    def rows_for(self, keys: DataFrame, before: int | None = None) -> DataFrame:
        """Return the rows matching ``keys``, a DataFrame of distinct values of the ``by`` columns."""
        return self.rows_for_stored(materialize(keys.select(*self._by)), before)

    def rows_for_stored(self, keys: DataFrame, before: int | None = None) -> DataFrame:
        """Like ``rows_for``, but for keys read directly from files, which do not need to be materialized."""
        commit = self._finished(before)
        keys = keys.select(*self._by)
        rows = self._rows(commit, self._touched(keys, commit))
        if self._by == self.key:
            return with_keys(rows, keys, self.key)
        return stored_lookup_join(rows, keys, self._by, "left_semi").select(
            *rows.columns
        )

    def commit(
        self,
        rows: DataFrame,
        number: int | None = None,
        replaced: DataFrame | None = None,
        revision: Revision | None = None,
        **remarks,
    ) -> DataFrame:
        """Merge ``rows`` (at most one per key) as the next commit or a streaming batch, and return a scratch copy.

        If the ``rows_for`` result for these keys is already materialized, pass it as ``replaced`` to skip a lookup.
        A ``revision`` updates additional stored rows in the same commit without looking each one up by key again.
        """
        last = self.last_commit() or self._unwritten._replace(
            schema=rows.drop(DELETED).schema.jsonValue()
        )
        number = last.number + 1 if number is None else number
        changes = materialize(rows, **COMPACT_WRITE_OPTIONS)
        if number > last.number:
            versions, nonempty_parts = self._merge(changes, last, replaced, revision)
            self._journal.add(
                Commit(
                    number,
                    versions,
                    nonempty_parts,
                    last.schema,
                    last.remarks | remarks,
                )._asdict()
            )
        return changes

    def load(self, rows: DataFrame, **remarks) -> None:
        """Write rows with unique keys as the initial commit. Unlike ``commit``, this skips the scratch copy."""
        if self.last_commit():
            raise ValueError(f"There is a finished commit in {self._root} already")
        if list_names(self._spark, self._root):
            # Use a regular commit so files left by an interrupted attempt are not mistaken for this load's partitions.
            self.commit(rows, **remarks)
            return
        initial = Commit(
            0, [1] * len(self._unwritten.versions), [], rows.schema.jsonValue(), remarks
        )
        self._write(self._dealt(rows, initial), initial.versions)
        dirs = (
            name
            for name in list_names(self._spark, self._root)
            if name.startswith("_part=")
        )
        self._journal.add(
            initial._replace(
                filled=sorted(int(name.removeprefix("_part=")) for name in dirs)
            )._asdict()
        )

    def _finished(self, before: int | None) -> Commit:
        if not (commit := self.last_commit(before)):
            raise MissingTableError(f"There is no finished commit in {self._root}")
        return commit

    def _part(self, rows: DataFrame, commit: Commit) -> Column:
        *leading_cols, last_col = map(F.col, self._by)
        match rows.schema[self._by[-1]].dataType:
            case StringType():
                last_col = F.left(last_col, F.length(last_col) - RANGE_DIGITS)
            case IntegralType():
                last_col = F.floor(last_col / 10**RANGE_DIGITS)
        return F.pmod(F.hash(*leading_cols, last_col), F.lit(len(commit.versions)))

    def _touched(self, rows: DataFrame, commit: Commit) -> set[int]:
        return set(rows.agg(F.collect_set(self._part(rows, commit))).first()[0])

    def _merge(
        self,
        changes: DataFrame,
        last: Commit,
        replaced: DataFrame | None,
        revision: Revision | None,
    ) -> tuple[list[int], list[int]]:
        """Rewrite the affected partitions. Return all partition versions and the IDs of non-empty partitions."""
        nonempty_parts = self._touched(changes, last)
        revised_parts = (
            self._touched(revision.keys, last) & set(last.filled)
            if revision and last.filled
            else set()
        )
        affected_parts = nonempty_parts | revised_parts
        shuffle_df = self._rows(last, affected_parts)
        passthrough_df = None
        stale_keys = changes if replaced is None else replaced
        if self._may_stay(shuffle_df, len(affected_parts)):
            if replaced is None:
                stale_keys = prune_keys(shuffle_df, changes, self.key)
            shuffle_df, passthrough_df = split_by_candidate_keys(
                shuffle_df, stale_keys, self.key
            )
        shuffle_df = shuffle_filter_join(shuffle_df, stale_keys, self.key, "left_anti")
        if revised_parts:
            if passthrough_df is not None:
                candidates, passthrough_df = split_by_candidate_keys(
                    passthrough_df, revision.keys, self._by
                )
                shuffle_df = shuffle_df.unionByName(candidates)
            shuffle_df = materialize(
                revision.apply(shuffle_df), **COMPACT_WRITE_OPTIONS
            )
        upserts = (
            changes.filter(~F.col(DELETED)).drop(DELETED)
            if DELETED in changes.columns
            else changes
        )
        merged_df = shuffle_df.unionByName(upserts)
        output_df = self._dealt(merged_df, last)
        if passthrough_df is not None:
            merged_df = merged_df.unionByName(passthrough_df)
            output_df = output_df.unionByName(
                passthrough_df.withColumn("_part", self._part(passthrough_df, last))
            )
        if DELETED in changes.columns or nonempty_parts != affected_parts:
            nonempty_parts = self._touched(merged_df, last)
        versions = [
            (version + (i in affected_parts)) % _RETAINED_VERSIONS
            for i, version in enumerate(last.versions)
        ]
        if affected_parts:
            self._write(output_df, versions)
        return versions, sorted((set(last.filled) - affected_parts) | nonempty_parts)

    @staticmethod
    def _may_stay(existing_df: DataFrame, parts: int) -> bool:
        """Return whether unchanged rows should skip the shuffle. Small or fragmented partitions are fully shuffled."""
        max_files = (
            _SPARE_FILES * parts + estimate_size_bytes(existing_df) // _FILE_BYTES
        )
        return (
            not fits_broadcast(existing_df)
            and 0 < len(existing_df.inputFiles()) <= max_files
        )

    def _dealt(self, rows: DataFrame, commit: Commit) -> DataFrame:
        return rows.withColumn("_part", self._part(rows, commit)).hint(
            "rebalance", "_part"
        )

    def _write(self, df: DataFrame, versions: list[int]) -> None:
        version = F.get(F.from_json(F.lit(str(versions)), "array<int>"), "_part")
        writer = df.withColumn("_version", version).write.partitionBy(
            "_part", "_version"
        )
        writer.options(partitionOverwriteMode="dynamic", **COMPACT_WRITE_OPTIONS).mode(
            "overwrite"
        ).parquet(self._root)

    def _rows(self, commit: Commit, parts: Iterable[int]) -> DataFrame:
        schema = StructType.fromJson(commit.schema)
        nonempty_parts = sorted(set(parts) & set(commit.filled))
        paths = [
            f"{self._root}/_part={part}/_version={commit.versions[part]}"
            for part in nonempty_parts
        ]
        return (
            self._spark.read.schema(schema).parquet(*paths)
            if paths
            else local_table(self._spark, [], schema)
        )
