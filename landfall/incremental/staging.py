"""A staging table that supports incremental loads."""

from __future__ import annotations

from pyspark.sql import DataFrame

from landfall.operators.joins import without_keys
from landfall.sources.commits import KeyedTable
from landfall.sources.scratch import scratch_scope
from landfall.sources.warehouse import Warehouse
from landfall.spec import Entity
from landfall.spec.entities import POSITION


class IncrementalStaging:
    """Staged records from a full load and later incremental loads, deduplicated by source position."""

    def __init__(self, warehouse: Warehouse, entity: Entity):
        self._warehouse = warehouse
        self._entity = entity
        self._later = KeyedTable(
            warehouse.annex(entity.staging_table), "records", POSITION
        )

    @scratch_scope()
    def add(self, records: DataFrame) -> None:
        self._later.commit(records.select(*self._entity.staging_schema.names))

    def read(self) -> DataFrame:
        base_records = self._warehouse.read(self._entity.staging_table)
        if not self._later.last_commit():
            return base_records
        incremental_records = self._later.read()
        return without_keys(base_records, incremental_records, POSITION).unionByName(
            incremental_records
        )
