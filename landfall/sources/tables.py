"""Helpers for input tables and small job configuration tables."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from landfall.session import Item, map_concurrently

# Maximum number of rule catalog or mapping rows per query plan. Larger configurations are applied in batches.
SETTINGS_PER_PLAN = 200


def read_table(
    spark: SparkSession, data_dir: str, name: str, schema: StructType | None = None
) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``. An explicit schema avoids a schema inference job."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(f"{data_dir}/{name}.parquet")


def read_tables(
    spark: SparkSession, data_dir: str, names: Iterable[str]
) -> dict[str, DataFrame]:
    """Read several tables concurrently and return them keyed by name."""
    return map_concurrently(
        spark, names, lambda name: read_table(spark, data_dir, name)
    )


def local_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from literal rows. It has size statistics and needs no Python worker."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def in_batches(items: Iterable[Item], batch_size: int) -> Iterator[list[Item]]:
    """Yield lists of at most ``batch_size`` items. Empty input yields one empty batch."""
    items = iter(items)
    yield list(islice(items, batch_size))
    while batch := list(islice(items, batch_size)):
        yield batch
