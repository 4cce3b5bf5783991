"""Monitor hourly load volume, rejects and completeness."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from landfall.functions.dates import utc_hour
from landfall.functions.logic import count_true
from landfall.functions.text import cleaned
from landfall.loading.keys import has_keys
from landfall.operators.frames import union_all
from landfall.sources.commits import KeyedTable
from landfall.sources.warehouse import Warehouse
from landfall.spec import Tables
from landfall.spec.entities import LOADED_AT
from landfall.streaming.job import StreamingJob

WINDOW_KEY = ["entity", "window_start"]
METRIC_COLUMNS = ("record_count", "rejected_rows", "blank_values")


class LoadMonitor(StreamingJob):
    """Maintains metrics per entity and UTC hour in ``hours``, with an ``alert`` when the reject rate is too high.

    The streaming state has one row per entity, hour and file, giving an exact file count without a set of file names.
    """

    output_mode = "update"

    def __init__(self, warehouse: Warehouse, alert_percent: int = 2):
        super().__init__(warehouse, "load_monitor")
        self.alert_percent = alert_percent
        self.files = KeyedTable(
            self.store, "files", [*WINDOW_KEY, "_source_file"], by=WINDOW_KEY
        )
        self.hours = KeyedTable(self.store, "hours", WINDOW_KEY)

    def watch(self, streams: Tables, interval: str | None = None) -> StreamingQuery:
        """Start the query on one stream of staged records per entity."""
        records = union_all(
            stream.select(
                F.lit(entity.name).alias("entity"),
                utc_hour(F.col(LOADED_AT)).alias("window_start"),
                "_source_file",
                F.lit(1).alias("record_count"),
                count_true([~has_keys(entity)]).alias("rejected_rows"),
                count_true(cleaned(name).isNull() for name in entity.field_names).alias(
                    "blank_values"
                ),
            )
            for entity, stream in streams.items()
        )
        file_metrics = records.groupBy(*self.files.key).agg(
            *(F.sum(name).alias(name) for name in METRIC_COLUMNS)
        )
        return self.start(file_metrics, interval)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        updated_windows = (
            self.files.commit(batch, batch_id).select(*WINDOW_KEY).distinct()
        )
        hourly_metrics = (
            self.files.rows_for(updated_windows)
            .groupBy(*WINDOW_KEY)
            .agg(
                *(F.sum(name).alias(name) for name in METRIC_COLUMNS),
                F.count("*").alias("file_count"),
            )
        )
        exceeds_threshold = (
            F.col("rejected_rows") * 100 > F.col("record_count") * self.alert_percent
        )
        self.hours.commit(
            hourly_metrics.withColumn("alert", exceeds_threshold), batch_id
        )
