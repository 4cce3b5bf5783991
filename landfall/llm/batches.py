"""Run NumPy code over a DataFrame's text column in size-bounded Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from landfall.operators.frames import repartition_if_small
from landfall.sources.shipping import ship_library

# Small enough for the working arrays to stay in the CPU cache.
BATCH_BYTES = 1 << 19
# Each Arrow batch sent to Python has several copies in off-heap memory, and Spark's default batch size is 64 MB.
_TRANSFER_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_TRANSFER_BYTES = 4 << 20


def split_batch(
    batch: pa.RecordBatch, max_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split a batch into slices with under ``max_bytes`` of ``text``, not counting each slice's last row."""
    sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
    slice_ids = (np.cumsum(sizes) - sizes) // max_bytes
    for start, end in pairwise(
        [*np.flatnonzero(np.diff(slice_ids, prepend=-1)), len(sizes)]
    ):
        yield batch.slice(start, end - start)


def map_text_batches(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Sequence],
    schema: str,
    max_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Apply ``func`` to size-bounded batches of a DataFrame with a ``text`` column.

    ``func`` must return the columns of ``schema``, in order. Sets a small Arrow batch size on the session if none is
    configured.
    """
    ship_library(spark := df.sparkSession)
    if spark.conf.get(_TRANSFER_SETTING, None) is None:
        spark.conf.set(_TRANSFER_SETTING, _TRANSFER_BYTES)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for batch_slice in split_batch(batch, max_bytes):
                yield pa.record_batch(list(func(batch_slice)), schema=arrow_schema)
        # The worker is reused after the task and would otherwise retain its peak memory allocation.
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()

    return repartition_if_small(df).mapInArrow(process_partition, spark_schema)


def rows_to_columns(rows: Sequence[tuple], num_columns: int) -> list[list]:
    """Transpose rows into ``num_columns`` lists, even if there are no rows."""
    return [[row[index] for row in rows] for index in range(num_columns)]


def binary_column(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build a binary column whose rows are the byte ranges of ``data`` between consecutive offsets."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def list_column(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an array column whose rows are the slices of ``values`` between consecutive offsets."""
    if isinstance(values, np.ndarray) and values.dtype == np.uint64:
        values = values.view(np.int64)
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def unpack_list_column(column: pa.ListArray) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened values and offsets of an array column, treating null rows as empty."""
    lengths = column.value_lengths().fill_null(0).to_numpy()
    return column.flatten(), np.concatenate([[0], np.cumsum(lengths)])
