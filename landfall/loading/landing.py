"""Land CSV extracts as raw strings with lineage columns."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import cached_property
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.functions.logic import total
from landfall.operators.frames import union_all
from landfall.operators.joins import lookup_join
from landfall.sources.csv_records import HEADER_ROW, read_lines, to_records
from landfall.sources.scratch import materialize
from landfall.spec import Entity, Tables
from landfall.spec.entities import LOADED_AT, POSITION


class Extracts:
    """A batch of CSV files named ``<entity>_<anything>`` or ``<entity>.csv``. Other files are ignored.

    Each file has its own header. The files are read once, on first use.
    """

    def __init__(self, lines: DataFrame, entities: Sequence[Entity]):
        self._lines = lines
        self._reading = Lock()
        self.entities = entities

    @classmethod
    def in_folder(
        cls, spark: SparkSession, folder: str, entities: Sequence[Entity]
    ) -> Extracts:
        return cls(read_lines(spark, folder), entities)

    def _entity_of_file(self) -> Column:
        """Resolve a file's entity by longest name match, so ``order_lines_1`` is not assigned to ``order``."""
        file_name = F.col("file_name")
        names = sorted((entity.name for entity in self.entities), key=len, reverse=True)
        return F.coalesce(
            *(
                F.when(
                    file_name.startswith(f"{name}_") | (file_name == f"{name}.csv"),
                    name,
                )
                for name in names
            )
        )

    @cached_property
    def _headers_and_records(self) -> tuple[DataFrame, DataFrame]:
        entity = self._entity_of_file()
        is_header = F.col("record_no") == HEADER_ROW
        records = to_records(self._lines.filter(entity.isNotNull())).withColumn(
            "entity", entity
        )
        headers = records.filter(is_header).select(
            "file_name", "entity", F.col("fields").alias("header")
        )
        return materialize(headers), records.filter(~is_header)

    @property
    def headers(self) -> DataFrame:
        """One row per file: ``file_name``, ``entity`` and the column names in its ``header``."""
        with self._reading:
            return self._headers_and_records[0]

    @property
    def records(self) -> DataFrame:
        """One row per data record: ``file_name``, ``entity``, ``record_no`` (starting at 2) and ``fields``."""
        with self._reading:
            return self._headers_and_records[1]

    def staged(self, entity: Entity, loaded_at: datetime) -> DataFrame:
        """Return an entity's records in its staging schema.

        Fields are matched by exact header name. Unknown columns and extra fields are dropped, empty fields
        remain empty strings, and fields missing from the header or from a short record are null.
        """
        entity_filter = F.col("file_name").startswith(entity.name) & (
            F.col("entity") == entity.name
        )
        field_indices = F.array(
            *(
                (F.array_position("header", name) - 1).cast("int")
                for name in entity.field_names
            )
        )
        layouts = self.headers.filter(entity_filter).select(
            "file_name", field_indices.alias("places")
        )
        return lookup_join(
            self.records.filter(entity_filter), layouts, "file_name", "inner"
        ).select(
            *(
                F.get("fields", F.col("places")[index]).alias(name)
                for index, name in enumerate(entity.field_names)
            ),
            F.col("file_name").alias("_source_file"),
            F.col("record_no").alias("_source_row"),
            F.lit(loaded_at).alias(LOADED_AT),
        )

    def staging(self, loaded_at: datetime) -> dict[Entity, DataFrame]:
        return {entity: self.staged(entity, loaded_at) for entity in self.entities}

    def check_structure(self) -> DataFrame:
        """Report, per file, the schema drift and ragged records that landing silently tolerates."""
        widths = self.records.groupBy(
            "file_name", F.size("fields").alias("width")
        ).count()
        header, width = F.col("header"), F.col("width")
        file_stats = (
            self.headers.join(widths, "file_name", "left")
            .groupBy("file_name", "entity", "header")
            .agg(
                total("count").alias("record_count"),
                total("count", where=width < F.size(header)).alias("short_records"),
                total("count", where=width > F.size(header)).alias("long_records"),
            )
        )
        expected = F.coalesce(
            *(
                F.when(F.col("entity") == entity.name, F.lit(entity.field_names))
                for entity in self.entities
            )
        )
        return file_stats.select(
            "file_name",
            "entity",
            F.array_join(F.array_except(expected, header), ",").alias(
                "missing_columns"
            ),
            F.array_join(F.array_except(header, expected), ",").alias(
                "unknown_columns"
            ),
            (
                F.array_intersect(header, expected)
                != F.array_intersect(expected, header)
            ).alias("reordered"),
            "record_count",
            "short_records",
            "long_records",
        )


def stack_staging(staging: Tables) -> DataFrame:
    """Union all staging tables, with columns ordered as ``entity``, lineage, key fields, other fields and load time."""
    keys = (name for entity in reversed(list(staging)) for name in entity.key_fields)
    fields = dict.fromkeys(
        [*keys, *(name for entity in staging for name in entity.field_names)]
    )
    combined = union_all(
        staged.withColumn("entity", F.lit(entity.name))
        for entity, staged in staging.items()
    )
    return combined.select("entity", *POSITION, *fields, LOADED_AT)
