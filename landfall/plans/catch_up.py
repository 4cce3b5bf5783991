"""Apply incremental loads to a completed migration and rerun sign-off, without a full rebuild."""

from __future__ import annotations

from pyspark.sql import DataFrame

from landfall.incremental.staging import IncrementalStaging
from landfall.incremental.target import IncrementalTarget
from landfall.plans.migration import SIGN_OFF, Migration
from landfall.session import run_concurrently, map_concurrently
from landfall.sources.warehouse import Warehouse
from landfall.spec import Entity, Run, Tables
from landfall.streaming.job import StreamingJob


class _IncrementalLoader(StreamingJob):
    """Loads records into an entity's staging and target tables.

    Both writes are based on source position, so replaying a batch is idempotent.
    """

    def __init__(self, warehouse: Warehouse, entity: Entity, run: Run):
        super().__init__(warehouse.annex(entity.staging_table), "intake")
        self._staging = IncrementalStaging(warehouse, entity)
        self._target = IncrementalTarget(warehouse, entity)
        self._run = run

    def take(self, records: DataFrame) -> None:
        run_concurrently(
            records.sparkSession,
            lambda: self._staging.add(records),
            lambda: self._target.merge(records, self._run),
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.take(batch)


def merge_load(
    migration: Migration, records: Tables, run: Run | None = None
) -> Migration:
    """Merge staged records of some or all entities as a new run, then validate and reconcile the current tables.

    The previous verdict is invalidated first. If interrupted, retry with the same records.
    """
    warehouse, run = migration.warehouse, run or Run.now()
    with migration.later_load(run):
        map_concurrently(
            warehouse.spark,
            records,
            lambda entity: _IncrementalLoader(warehouse, entity, run).take(
                records[entity]
            ),
        )
    return migration.complete(SIGN_OFF)


def stream_load(
    migration: Migration, streams: Tables, run: Run | None = None
) -> Migration:
    """Like ``merge_load``, for all staged records that have arrived on ``streams`` since their last checkpoints."""
    warehouse, run = migration.warehouse, run or Run.now()

    def drain_stream(entity: Entity) -> None:
        _IncrementalLoader(warehouse, entity, run).start(
            streams[entity]
        ).awaitTermination()

    with migration.later_load(run):
        map_concurrently(warehouse.spark, streams, drain_stream)
    return migration.complete(SIGN_OFF)
