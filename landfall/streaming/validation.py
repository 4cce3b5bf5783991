"""Record-level streaming validation of staged data."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.loading.keys import with_trimmed_key, rejected
from landfall.loading.targets import conform
from landfall.operators.joins import with_keys, without_keys
from landfall.session import map_concurrently
from landfall.sources.commits import AppendTable
from landfall.sources.warehouse import Warehouse
from landfall.spec import ERROR, Entity
from landfall.spec.entities import POSITION
from landfall.streaming.job import StreamingJob
from landfall.validation.rules import ParentKeys, check_rows


class StreamingValidator(StreamingJob):
    """Append violations to ``exceptions``, and route records with errors to ``quarantine`` and the rest to ``passed``.

    Records are not deduplicated. A record with missing keys violates only the key rule. ``parents`` is re-read for
    every micro-batch, so it should be backed by stored tables.
    """

    def __init__(
        self, warehouse: Warehouse, entity: Entity, parents: ParentKeys, today: date
    ):
        super().__init__(warehouse, f"{entity.name}_check")
        self.entity = entity
        self.parents = parents
        self.today = today
        self.exceptions = AppendTable(self.store, "exceptions")
        self.quarantine = AppendTable(self.store, "quarantine")
        self.passed = AppendTable(self.store, "passed")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        entity = self.entity
        checked = check_rows(
            conform(with_trimmed_key(batch, entity), entity),
            entity,
            self.parents,
            self.today,
        )
        exceptions = rejected(batch, entity).unionByName(
            checked.violations(*POSITION).drop("_rule_no")
        )
        error_positions = (
            self.exceptions.commit(exceptions, batch_id)
            .filter(F.col("severity") == ERROR)
            .select(*POSITION)
        )
        outputs = {
            self.quarantine: with_keys(batch, error_positions, POSITION),
            self.passed: without_keys(batch, error_positions, POSITION),
        }
        map_concurrently(
            batch.sparkSession,
            outputs,
            lambda table: table.commit(outputs[table].select(*batch.columns), batch_id),
        )
