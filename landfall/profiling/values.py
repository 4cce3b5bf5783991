"""Staged fields unpivoted to long format, the input to most profiles.

Fields are identified by a compact ``field_no`` during shuffles, and their names are joined back at the end.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.functions.logic import total
from landfall.functions.text import clean_sparingly
from landfall.operators.frames import repartition_if_small, union_all
from landfall.operators.joins import fits_broadcast
from landfall.sources.shipping import ship_library
from landfall.sources.tables import local_table
from landfall.spec import Entity, Tables
from landfall.spec.entities import POSITION

FIELD_KEY = ("entity", "column_name")

# Per-task sizing: bytes buffered for each pre-aggregation before the shuffle, and values aggregated after it.
_MAX_BUFFERED_BYTES = 32 << 20
_VALUES_PER_TASK = 1 << 21


def first_field_numbers(staging: Tables) -> dict[Entity, int]:
    """Return the ``field_no`` of each entity's first field. Its remaining fields are numbered consecutively."""
    return dict(
        zip(staging, accumulate((len(entity.fields) for entity in staging), initial=0))
    )


def field_list(staging: Tables) -> DataFrame:
    """Return one row per field: ``field_no``, ``entity``, ``column_name`` and its 1-based ``ordinal`` in the entity."""
    rows = [
        (offset + index, entity.name, name, index + 1)
        for entity, offset in first_field_numbers(staging).items()
        for index, name in enumerate(entity.field_names)
    ]
    spark = next(iter(staging.values())).sparkSession
    return local_table(
        spark, rows, "field_no int, entity string, column_name string, ordinal int"
    )


def unpivot_fields(staging: Tables, *id_cols: Column | str) -> DataFrame:
    """Unpivot to one row per staged record and field: ``field_no``, the trimmed ``value`` or null, and ``id_cols``."""
    return union_all(
        repartition_if_small(staging[entity], *POSITION)
        .select(
            F.posexplode(F.array(*entity.field_names)).alias("field_no", "value"),
            *id_cols,
        )
        .withColumns(
            {
                "field_no": F.col("field_no") + offset,
                "value": clean_sparingly(F.col("value")),
            }
        )
        for entity, offset in first_field_numbers(staging).items()
    )


class Frequencies(NamedTuple):
    """The ``field_list`` and the ``records`` count per ``field_no`` and ``value``. Blanks are grouped as null."""

    fields: DataFrame
    counts: DataFrame
    staging: Tables | None = None


def _count_buffered_values(
    batches: list[pa.RecordBatch], first: int
) -> Iterator[pa.RecordBatch]:
    for field_no, column in enumerate(
        pa.Table.from_batches(batches).columns, start=first
    ):
        values, counts = column.value_counts().flatten()
        schema = pa.schema(
            [
                pa.field("field_no", pa.int32(), False),
                ("value", values.type),
                ("records", counts.type),
            ]
        )
        yield pa.record_batch(
            [pa.repeat(pa.scalar(field_no, pa.int32()), len(values)), values, counts],
            schema=schema,
        )


def _count_partition_values(
    batches: Iterator[pa.RecordBatch], first: int
) -> Iterator[pa.RecordBatch]:
    """Yield partial ``records`` counts per field and untrimmed value, one buffer of batches at a time."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= _MAX_BUFFERED_BYTES:
            yield from _count_buffered_values(buffer, first)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield from _count_buffered_values(buffer, first)


def _count_in_buckets(staging: Tables) -> DataFrame:
    """Compute exact value counts with bounded memory per task.

    A plain ``groupBy`` holds all distinct values of an input split, then of one of a fixed number of shuffle
    partitions. Here the partition count scales with table size, and pre-aggregation ensures that a frequent
    value is still shuffled only once per buffer.
    """
    spark = next(iter(staging.values())).sparkSession
    ship_library(spark)
    partial_counts = union_all(
        staging[entity]
        .select(*(F.col(name).cast("string") for name in entity.field_names))
        .mapInArrow(
            partial(_count_partition_values, first=offset),
            "field_no int not null, value string, records long",
        )
        for entity, offset in first_field_numbers(staging).items()
    )
    value_count = sum(
        staged.count() * len(entity.fields) for entity, staged in staging.items()
    )
    num_partitions = max(
        spark.sparkContext.defaultParallelism, value_count // _VALUES_PER_TASK + 1
    )
    repartitioned = partial_counts.withColumn(
        "value", clean_sparingly(F.col("value"))
    ).repartition(num_partitions, "field_no", "value")
    return repartitioned.groupBy("field_no", "value").agg(
        total("records").alias("records")
    )


def count_values(staging: Tables) -> Frequencies:
    if all(map(fits_broadcast, staging.values())):
        counts = (
            unpivot_fields(staging)
            .groupBy("field_no", "value")
            .agg(F.count("*").alias("records"))
        )
    else:
        counts = _count_in_buckets(staging)
    return Frequencies(field_list(staging), counts, staging)
