"""Ingest CSV extracts as they arrive in a drop folder."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from landfall.loading.landing import Extracts
from landfall.session import map_concurrently
from landfall.sources.commits import AppendTable
from landfall.sources.csv_records import read_lines
from landfall.sources.tables import local_table
from landfall.sources.warehouse import Warehouse
from landfall.spec import Entity, Run
from landfall.streaming.job import StreamingJob, file_stream

_FILE_SCHEMA = "path string, modificationTime timestamp, length long, content binary"
_GLOB_CHARACTER = r"[\\*?\[\]{}]"


class ContinuousLanding(StreamingJob):
    """Appends each new file's records to its entity's ``staging`` table. Files must be delivered atomically.

    The stream contains only the paths of new files, so each is read and parsed the same way as in a full load.
    """

    def __init__(self, warehouse: Warehouse, entities: Sequence[Entity]):
        super().__init__(warehouse, "landing")
        self.staging = {
            entity: AppendTable(self.store, entity.staging_table) for entity in entities
        }

    def watch(
        self, folder: str, interval: str | None = None, **options: str | int
    ) -> StreamingQuery:
        """Start streaming from a drop folder. Options such as ``maxBytesPerTrigger`` limit the batch size."""
        files = (
            file_stream(self.store.spark, **options)
            .format("binaryFile")
            .schema(_FILE_SCHEMA)
            .load(folder)
        )
        return self.start(files.select("path"), interval)

    def landed(self) -> dict[Entity, DataFrame]:
        """Return the current staging tables, which are empty until the first file is ingested."""
        return {
            entity: (
                table.read()
                if table.commits()
                else local_table(self.store.spark, [], entity.staging_schema)
            )
            for entity, table in self.staging.items()
        }

    def process(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if paths := [
            re.sub(_GLOB_CHARACTER, r"\\\g<0>", path) for (path,) in batch.collect()
        ]:
            staged = Extracts(read_lines(spark, *paths), list(self.staging)).staging(
                Run.now().started_at
            )
            map_concurrently(
                spark,
                staged,
                lambda entity: self.staging[entity].commit(staged[entity], batch_id),
            )
