"""Sequence packing: combine tokenized documents into fixed-length training sequences with little padding.

A document is split only if it is longer than a sequence. The chunks are assigned to random groups of bounded size, and
each group is bin-packed by first-fit decreasing. A random group has the same length distribution as the corpus, so it
packs almost as tightly as the whole corpus would, and neither a large source nor duplicates can skew group sizes.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from landfall.llm.batches import rows_to_columns, map_text_batches
from landfall.llm.documents import select_texts
from landfall.llm.tokens import ID_TYPE, encoder_for
from landfall.sources.scratch import materialize
from landfall.sources.shipping import ship_library

PIECES_PER_GROUP = 4_096
_PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"
# Larger batches have a lower proportion of distinct words.
_BATCH_BYTES = 4 << 20


def tokenize_and_chunk(
    documents: DataFrame, tokenizer_path: str, max_seq_len: int, eos_id: int
) -> DataFrame:
    """Tokenize each text, append ``eos_id``, and split the token ids into chunks of ``max_seq_len`` plus a remainder.

    Each chunk has ``doc_id``, ``start`` (token offset in the document), ``length``, ``doc_tokens`` and ``ids`` (binary,
    little-endian unsigned 32-bit). ``tokenizer_path`` is a ``tokenizers`` JSON file; only the driver needs to read it.

    A null or empty text produces one chunk containing only ``eos_id``. Every row is processed, including duplicates
    and rows with a null id. Other columns are ignored, and empty input returns an empty result.
    """
    broadcast_tokenizer = documents.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )
    eos_bytes = np.array([eos_id], ID_TYPE).tobytes()
    bytes_per_id = ID_TYPE.itemsize

    def chunk_batch(batch: pa.RecordBatch) -> list:
        encoded = encoder_for(broadcast_tokenizer.value).encode(batch["text"])
        chunks = []
        for doc_id, ids in zip(batch["doc_id"].to_pylist(), encoded.to_pylist()):
            ids += eos_bytes
            for start in range(0, len(ids) // bytes_per_id, max_seq_len):
                chunk = ids[start * bytes_per_id : (start + max_seq_len) * bytes_per_id]
                chunks.append(
                    (
                        doc_id,
                        start,
                        len(chunk) // bytes_per_id,
                        len(ids) // bytes_per_id,
                        chunk,
                    )
                )
        return rows_to_columns(chunks, 5)

    return map_text_batches(
        select_texts(documents), chunk_batch, _PIECE_SCHEMA, _BATCH_BYTES
    )


def first_fit(
    lengths: Iterable[int], num_bins: int, capacity: int
) -> Iterator[tuple[int, int]]:
    """Assign each length to the first of ``num_bins`` bins that fits it, yielding the bin index and the offset in it.

    Uses a tournament tree whose leaves store each bin's free space and whose internal nodes store the maximum of their
    children, so finding the first bin and updating it each take O(log num_bins).
    """
    num_leaves = 1 << (num_bins - 1).bit_length()
    free_space = [capacity] * (2 * num_leaves)
    for length in lengths:
        if length > free_space[1]:
            raise ValueError(f"No bin of {capacity} has room for a piece of {length}")
        node = 1
        while node < num_leaves:
            node = 2 * node + (free_space[2 * node] < length)
        yield node - num_leaves, capacity - free_space[node]
        free_space[node] -= length
        while node := node // 2:
            free_space[node] = max(free_space[2 * node], free_space[2 * node + 1])


def assign_to_sequences(
    chunks_df: DataFrame,
    max_seq_len: int,
    pieces_per_group: int = PIECES_PER_GROUP,
    seed: int = 0,
) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and an ``offset`` in that sequence. Sequences fill from 0 without gaps.

    ``chunks_df`` requires ``doc_id``, ``start`` and ``length``; other columns pass through the single shuffle. Chunks
    are hashed into groups of about ``pieces_per_group`` using ``seed`` and their physical row position, so even
    duplicate rows are spread out. Ties on length are broken by ``doc_id`` and ``start``. Sequence ids are unique but
    not consecutive.
    """
    ship_library(chunks_df.sparkSession)
    chunks_df = chunks_df.drop("sequence_id", "offset")
    schema = StructType(
        [
            *chunks_df.schema.toNullable(),
            *StructType.fromDDL("sequence_id long, offset long"),
        ]
    )
    row_hash = F.xxhash64(F.lit(seed), "doc_id", F.monotonically_increasing_id())
    hashed_df = materialize(chunks_df.withColumn("sequence_id", row_hash))
    num_groups = max(math.ceil(hashed_df.count() / pieces_per_group), 1)

    def pack_group(key: tuple, group: pa.Table) -> pa.Table:
        group = group.sort_by(
            [("length", "descending"), ("doc_id", "ascending"), ("start", "ascending")]
        )
        bin_ids, offsets = np.array(
            list(first_fit(group["length"].to_pylist(), len(group), max_seq_len))
        ).T
        sequence_ids = pa.array(bin_ids * num_groups + key[0].as_py())
        assigned = group.drop_columns("sequence_id").append_column(
            "sequence_id", sequence_ids
        )
        return assigned.append_column("offset", pa.array(offsets))

    grouped = hashed_df.withColumn(
        "sequence_id", F.pmod("sequence_id", F.lit(num_groups))
    ).groupBy("sequence_id")
    return grouped.applyInArrow(pack_group, schema)


def assemble_sequences(
    assigned_df: DataFrame, max_seq_len: int, pad_id: int = 0
) -> DataFrame:
    """Concatenate chunks into sequences: ``sequence_id``, ``length`` before padding, ``piece_offsets`` and ``ids``.

    A sequence is padded to ``max_seq_len`` unless its length is a power of two, which a trainer can batch as is.
    """
    sorted_chunks = F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias(
        "parts"
    )
    sequences_df = assigned_df.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), sorted_chunks
    )
    length = F.col("length")
    padded_length = (
        F.when(F.bit_count(length) == 1, length).otherwise(max_seq_len).cast("int")
        * ID_TYPE.itemsize
    )
    concatenated = F.aggregate(
        "parts", F.lit(b""), lambda acc, chunk: F.concat(acc, chunk["ids"])
    )
    padded = F.call_function(
        "rpad",
        concatenated,
        padded_length,
        F.lit(np.array([pad_id], ID_TYPE).tobytes()),
    )
    return sequences_df.select(
        "sequence_id",
        length,
        F.col("parts.offset").alias("piece_offsets"),
        padded.alias("ids"),
    )
