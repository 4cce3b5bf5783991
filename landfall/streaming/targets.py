"""Incrementally maintain a target table, or its aggregates, from a stream of staged records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.functions.logic import total
from landfall.functions.text import clean_sparingly
from landfall.loading.keys import key_counts, rejected
from landfall.loading.targets import target_rows
from landfall.operators.frames import union_all
from landfall.operators.joins import fits_broadcast, flag_bitmap_matches
from landfall.session import run_concurrently
from landfall.sources.commits import AppendTable, KeyedTable
from landfall.sources.scratch import COMPACT_WRITE_OPTIONS, materialize
from landfall.sources.warehouse import Warehouse
from landfall.spec import Entity, Run
from landfall.spec.entities import LOADED_AT, POSITION
from landfall.streaming.job import StreamingJob


def _look_up(
    table: KeyedTable, batch: DataFrame, batch_id: int, entity: Entity
) -> tuple[DataFrame | None, DataFrame]:
    """Return the existing rows for the batch's keys (None for the first batch) and the duplicate keys.

    A key is a duplicate if it already exists in the table or occurs more than once in the batch.
    """
    keys = materialize(key_counts(batch, entity), **COMPACT_WRITE_OPTIONS)
    duplicate_keys = keys.filter(F.col("_record_count") > 1).select(entity.natural_key)
    if not table.last_commit(before=batch_id):
        return None, duplicate_keys
    existing = materialize(
        table.rows_for_stored(keys, before=batch_id), **COMPACT_WRITE_OPTIONS
    )
    return existing, duplicate_keys.union(existing.select(entity.natural_key))


def _merge_latest_records(
    existing: DataFrame | None,
    duplicate_keys: DataFrame,
    batch: DataFrame,
    entity: Entity,
    columns: Sequence[str],
) -> DataFrame:
    """Return each batch key's latest record so far in source order, with its load time and total ``record_count``.

    For large batches, only records whose key may be in ``duplicate_keys`` are shuffled.
    """
    key = entity.natural_key
    values = [name for name in columns if name != key]
    record_count = F.col("_record_count").alias("record_count")
    loaded_at = F.lit(Run.now().started_at).alias(LOADED_AT)

    def get_latest_records(df: DataFrame, deduplicate: bool = True) -> DataFrame:
        return target_rows(df, entity, columns, deduplicate).select(
            key, *values, *POSITION, record_count, loaded_at
        )

    inserts = []
    if not fits_broadcast(batch):
        flagged = flag_bitmap_matches(
            batch, duplicate_keys, F.xxhash64(clean_sparingly(F.col(key))), "_suspect"
        )
        batch = flagged.filter("_suspect")
        inserts = [
            get_latest_records(flagged.filter("NOT _suspect"), deduplicate=False)
        ]
    latest = get_latest_records(batch)
    if existing is None:
        return union_all([latest, *inserts])
    # The deduplicated batch is already partitioned by the join key, so only the existing rows are shuffled.
    record = F.struct(*POSITION, *values, LOADED_AT)
    previous = existing.select(
        key, record.alias("_record"), F.col("record_count").alias("_count")
    )
    total_count = (F.col("record_count") + F.coalesce("_count", F.lit(0))).alias(
        "record_count"
    )
    merged = latest.join(previous.hint("merge"), key, "left").withColumn(
        "_last", F.greatest(record, "_record")
    )
    return union_all(
        [merged.select(key, "_last.*", total_count).select(*latest.columns), *inserts]
    )


class StreamingTarget(StreamingJob):
    """Upserts each batch so that ``table`` matches a full load of all records so far, regardless of arrival order."""

    def __init__(self, warehouse: Warehouse, entity: Entity):
        super().__init__(warehouse, entity.target_table)
        self.entity = entity
        self.table = KeyedTable(self.store, "rows", [entity.natural_key])
        self.rejects = AppendTable(self.store, "rejects")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        existing, duplicate_keys = _look_up(self.table, batch, batch_id, self.entity)
        upserts = _merge_latest_records(
            existing, duplicate_keys, batch, self.entity, self.entity.columns
        )
        run_concurrently(
            batch.sparkSession,
            lambda: self.table.commit(upserts, batch_id, existing),
            lambda: self.rejects.commit(rejected(batch, self.entity), batch_id),
        )


class StreamingTotals(StreamingJob):
    """Maintains the target's ``row_count`` and amount totals, grouped by one string field.

    Each batch retracts its keys' previous contributions and adds their new ones, so the
    totals are never recomputed over the whole table.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        entity: Entity,
        field: str,
        null_label: str = "UNMAPPED",
    ):
        super().__init__(warehouse, f"{entity.name}_totals_by_{field}")
        self.entity = entity
        self.field = field
        self._group = F.coalesce(field, F.lit(null_label)).alias(field)
        self._amounts = [amount.name for amount in entity.amounts]
        self._contributions = KeyedTable(
            self.store, "contributions", [entity.natural_key]
        )
        self._totals = KeyedTable(self.store, "totals", [field], parts=1)

    def totals(self) -> DataFrame:
        """Return the totals as of the last committed batch, excluding empty groups."""
        return self._totals.read().filter(F.col("row_count") > 0)

    def _entries(self, df: DataFrame, sign: int) -> DataFrame:
        signed_amounts = ((F.col(name) * sign).alias(name) for name in self._amounts)
        return df.select(self._group, F.lit(sign).alias("row_count"), *signed_amounts)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        entries = []
        existing, duplicate_keys = _look_up(
            self._contributions, batch, batch_id, self.entity
        )
        if existing is not None:
            entries = [self._entries(existing, -1), self._totals.read(before=batch_id)]
        upserts = _merge_latest_records(
            existing, duplicate_keys, batch, self.entity, [self.field, *self._amounts]
        )
        entries.append(
            self._entries(self._contributions.commit(upserts, batch_id, existing), 1)
        )
        sums = (total(name).alias(name) for name in ("row_count", *self._amounts))
        self._totals.commit(union_all(entries).groupBy(self.field).agg(*sums), batch_id)
