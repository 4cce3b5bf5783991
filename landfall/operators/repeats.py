"""Hash-based detection of possible duplicates, without shuffling full rows."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.operators.joins import flag_bitmap_matches
from landfall.sources.scratch import materialize
from landfall.sources.shipping import ship_library

# Approximate number of hashes a task buffers at a time, on either side of the shuffle.
_MAX_BUFFERED_HASHES = 1 << 21


def _bucket_hashes(buffer: list[np.ndarray], buckets: int) -> pa.RecordBatch:
    """Bucket hashes by their high 32 bits and pack the low 32 bits into one row per bucket, each at most twice."""
    hashes = np.concatenate(buffer).view(np.uint64)
    shift = np.uint64(32)
    bucketed = np.sort(
        (hashes >> shift) % np.uint64(buckets) << shift | hashes.astype(np.uint32)
    )
    bucketed = np.concatenate(
        [bucketed[:2], bucketed[2:][bucketed[2:] != bucketed[:-2]]]
    )
    bucket_ids = (bucketed >> shift).astype(np.int32)
    starts = np.flatnonzero(np.diff(bucket_ids, prepend=-1))
    low_bits = [
        chunk.tobytes() for chunk in np.split(bucketed.astype(np.uint32), starts[1:])
    ]
    return pa.record_batch(
        {"bucket": bucket_ids[starts], "halves": pa.array(low_bits, pa.binary())}
    )


def _pack_hash_batches(
    batches: Iterator[pa.RecordBatch], buckets: int
) -> Iterator[pa.RecordBatch]:
    buffer, size = [], 0
    for batch in batches:
        buffer.append(batch.column(0).to_numpy())
        size += batch.num_rows
        if size >= _MAX_BUFFERED_HASHES:
            yield _bucket_hashes(buffer, buckets)
            buffer, size = [], 0
    if size:
        yield _bucket_hashes(buffer, buckets)


def _find_duplicate_hashes(parcels: pa.Table) -> pa.Table:
    low_bits = np.sort(
        np.frombuffer(b"".join(parcels["halves"].to_pylist()), np.uint32)
    )
    return pa.table(
        {
            "_hash": np.unique(low_bits[1:][low_bits[1:] == low_bits[:-1]]).astype(
                np.int64
            )
        }
    )


def flag_possible_duplicates(
    rows: DataFrame, row_hash: Column, flag: str, row_count: int
) -> DataFrame:
    """Add a ``flag`` column that is false only if the row's 64-bit ``row_hash``, which must be non-null, is unique.

    ``rows`` is read twice, and four bytes per row are shuffled. False positives are possible, so compare the actual
    values of flagged rows. ``row_count`` may be an estimate: it affects only task size.
    """
    spark = rows.sparkSession
    ship_library(spark)
    buckets = max(
        spark.sparkContext.defaultParallelism, row_count // _MAX_BUFFERED_HASHES
    )
    rows = rows.withColumn("_hash", row_hash)
    packed = rows.select("_hash").mapInArrow(
        partial(_pack_hash_batches, buckets=buckets), "bucket int, halves binary"
    )
    duplicate_hashes = materialize(
        packed.groupBy("bucket").applyInArrow(_find_duplicate_hashes, "_hash long")
    )
    # The bitmap has fewer than 2**32 bits, so the low 32 bits of a hash map to the same bit as the full hash.
    return flag_bitmap_matches(rows, duplicate_hashes, F.col("_hash"), flag).drop(
        "_hash"
    )
