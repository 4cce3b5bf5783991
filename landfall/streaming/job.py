"""Shared checkpointing and idempotent batch replay for streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from landfall.session import apply_task_size_defaults
from landfall.sources.scratch import scratch_scope
from landfall.sources.warehouse import Warehouse
from landfall.spec import Entity

# By default Spark silently skips files over a week older than the latest one, and moving a file preserves its mtime.
_UNLIMITED_FILE_AGE = "365000d"


def file_stream(spark: SparkSession, **options: str | int) -> DataStreamReader:
    """Create a file stream reader with no file age limit. Accepts reader options such as ``maxBytesPerTrigger``."""
    return spark.readStream.option("maxFileAge", _UNLIMITED_FILE_AGE).options(**options)


def staged_stream(
    spark: SparkSession, folder: str, entity: Entity, **options: str | int
) -> DataFrame:
    """Stream an entity's staged records from a Parquet folder, passing ``options`` to ``file_stream``."""
    return (
        file_stream(apply_task_size_defaults(spark), **options)
        .schema(entity.staging_schema)
        .parquet(folder)
    )


class StreamingJob(ABC):
    """Base class for streaming jobs that store their tables and checkpoint in one warehouse section.

    Micro-batch ``n`` reads the table snapshots from before commit ``n`` and writes commit ``n``. A batch
    replayed after a restart produces the same commit, which gives exactly-once semantics. No
    watermark is set, because a migration must never drop late-arriving records.
    """

    output_mode = "append"

    def __init__(self, warehouse: Warehouse, name: str):
        self.store = warehouse.section("streams").section(name)

    @abstractmethod
    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the job's tables."""

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start or resume from the checkpoint. Trigger every ``interval``, or use ``availableNow`` if it is unset."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            stream.writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", self.store.path("progress"))
            .foreachBatch(scratch_scope()(self.process))
            .trigger(**trigger)
            .start()
        )
