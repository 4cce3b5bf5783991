"""A target table that supports incremental upserts and rollback of bad batches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.loading.keys import with_trimmed_key, natural_keys, rejected, survivors
from landfall.loading.targets import (
    assign_surrogate_keys,
    build_target,
    conform,
    target_rows,
)
from landfall.operators.joins import shuffle_filter_join, split_by_candidate_keys
from landfall.session import run_concurrently
from landfall.sources.commits import DELETED, KeyedTable
from landfall.sources.scratch import (
    COMPACT_WRITE_OPTIONS,
    materialize,
    scratch_scope,
    stored_step,
)
from landfall.sources.warehouse import Warehouse
from landfall.spec import Entity, Run
from landfall.spec.entities import FIRST_POSITION, LOADED_AT, POSITION


class IncrementalTarget:
    """An entity's incremental target table, initialized from the full load if the warehouse has one.

    Conflicts are resolved by source position, so merges are idempotent, batches may arrive out of order, and earlier
    staging data is never reread. Surrogate keys never change. The next full load replaces all incremental state.
    """

    def __init__(self, warehouse: Warehouse, entity: Entity):
        folder = warehouse.annex(entity.target_table)
        self.entity = entity
        self.table = KeyedTable(folder, "rows", [entity.natural_key])
        self.rejects = KeyedTable(folder, "rejects", POSITION)
        self.backed_out = KeyedTable(folder, "backed_out", POSITION)
        self._warehouse = warehouse
        self._lasting = [entity.surrogate_key, *FIRST_POSITION]
        self._columns = [
            entity.surrogate_key,
            *entity.columns,
            *POSITION,
            *FIRST_POSITION,
            LOADED_AT,
        ]

    def read(self) -> DataFrame:
        """Return the current rows, reading the full-load table until the first merge or rollback."""
        return (
            self.table.read()
            if self.table.last_commit()
            else self._warehouse.read(self.entity.target_table)
        )

    def _take_over(self) -> None:
        """Before the first change, copy the full-load table into the keyed table, range-partitioned by key."""
        if not self.table.last_commit() and self._warehouse.has(
            self.entity.target_table
        ):
            self.table.load(self.read())

    def _last_key(self) -> int:
        """Return the highest surrogate key ever assigned. Before the first change, this equals the row count."""
        metadata = self.table.last_commit().remarks
        return (
            metadata["last_key"]
            if "last_key" in metadata
            else self.table.read().count()
        )

    def _not_backed_out(self, records: DataFrame) -> DataFrame:
        if not self.backed_out.last_commit():
            return records
        return shuffle_filter_join(
            records, self.backed_out.rows_for(records), POSITION, "left_anti"
        )

    @scratch_scope()
    def merge(self, records: DataFrame, run: Run | None = None) -> None:
        """Upsert staged records into the target and store any rejected records.

        Upserted rows get the start time of ``run`` (default: now). Previously rolled-back records are ignored.
        """
        self._take_over()
        records, run = self._not_backed_out(records), run or Run.now()

        def write_upserts() -> None:
            if not self.table.last_commit():
                self.table.load(build_target(records, self.entity, run))
                return
            upserts, last_key = self._winners(records)
            conformed = conform(upserts, self.entity).withColumn(
                LOADED_AT, F.lit(run.started_at)
            )
            self.table.commit(conformed.select(*self._columns), last_key=last_key)

        run_concurrently(
            records.sparkSession,
            write_upserts,
            lambda: self.rejects.commit(rejected(records, self.entity)),
        )

    def _winners(self, records: DataFrame) -> tuple[DataFrame, int]:
        """Return the records to upsert, with their surrogate keys, and the highest key assigned so far."""
        entity, key = self.entity, self.entity.natural_key
        incoming = survivors(records, entity)
        existing = self.table.rows_for(natural_keys(records, entity))
        existing = existing.select(
            key,
            F.struct(*POSITION).alias("_stored"),
            F.struct(*self._lasting).alias("_lasting"),
        )
        is_new = F.col("_stored").isNull()
        last_key = self._last_key()
        is_later = F.struct(*POSITION) > F.col("_stored")
        upserts = materialize(
            incoming.join(existing.hint("merge"), key, "left").filter(
                is_new | is_later
            ),
            **COMPACT_WRITE_OPTIONS,
        )
        updates = upserts.filter(~is_new).withColumns(
            {name: F.col("_lasting")[name] for name in self._lasting}
        )
        inserts = upserts.filter(is_new)
        return (
            updates.unionByName(assign_surrogate_keys(inserts, entity, last_key + 1)),
            last_key + inserts.count(),
        )

    def roll_back(
        self, staged: DataFrame, condition: Column, run: Run | None = None
    ) -> DataFrame:
        """Permanently roll back the staged records that match ``condition``, retaining them for audit.

        Each affected target row is ``restored`` from the latest remaining record for its key, or ``deleted``
        if there is none. Returns the affected rows with their ``outcome``.
        """
        changes = stored_step(self._back_out)(staged, condition, run)
        with scratch_scope():
            self.table.commit(changes, last_key=self._last_key())
        return changes.withColumn(
            "outcome", F.when(F.col(DELETED), "deleted").otherwise("restored")
        ).drop(DELETED)

    def _back_out(
        self, staged: DataFrame, condition: Column, run: Run | None
    ) -> DataFrame:
        """Store the records that match ``condition`` and return the changes that remove them from the target."""
        entity, key = self.entity, self.entity.natural_key
        self._take_over()
        rolled_back = self.backed_out.commit(staged.filter(condition))
        existing = self.table.rows_for(natural_keys(rolled_back, entity))
        affected = materialize(
            shuffle_filter_join(existing, rolled_back, POSITION, "left_semi").select(
                key, *self._lasting
            ),
            **COMPACT_WRITE_OPTIONS,
        )
        # Most records for the affected keys are being rolled back, so filter them out before the shuffle.
        remaining = staged.filter(~condition.eqNullSafe(True))
        history, _ = split_by_candidate_keys(
            with_trimmed_key(remaining, entity), affected, [key]
        )
        restored = target_rows(
            self._not_backed_out(materialize(history, **COMPACT_WRITE_OPTIONS)), entity
        ).drop(*FIRST_POSITION)
        changes = affected.join(restored.hint("merge"), key, "left")
        changes = changes.withColumn(LOADED_AT, F.lit((run or Run.now()).started_at))
        is_deleted = F.col("_source_file").isNull().alias(DELETED)
        return changes.select(*self._columns, is_deleted)
