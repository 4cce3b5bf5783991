"""Detect documents that contain a benchmark item, even if its parts are reordered or separated by other words.

A *seed* is an n-gram of ``min_match`` words, so every tile consists of seeds shared by the item and the document. A
single scan records the positions of document seeds that may occur in the benchmark. A join on seeds selects candidate
pairs that could reach the threshold, and a second join attaches only the positions of each pair's shared seeds. Greedy
string tiling then computes item coverage from those positions. No text is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from landfall.functions.logic import bit_mask
from landfall.llm.batches import list_column, map_text_batches
from landfall.llm.documents import select_texts
from landfall.llm.tiling import greedy_string_tiling
from landfall.llm.words import split_terms
from landfall.operators.joins import stored_lookup_join, with_group_totals
from landfall.sources.scratch import materialize, stored_step

MIN_MATCH = 4
MIN_PERCENT = 50
# The Bloom filter has a 64-bit word per seed, up to 32 MB. Overfilling only adds false positives, which the join drops.
_MAX_BLOOM_WORDS = 1 << 22
# Offsets into a seed's hash that select its Bloom filter bits.
_BLOOM_SHIFTS = (40, 46, 52, 58)


def _prepare_benchmark_items(
    benchmark: DataFrame, min_match: int, min_percent: int
) -> DataFrame:
    """Deduplicate and tokenize items, adding an ``item`` key, ``words``, ``seeds`` and the ``needed`` word count."""

    def tokenize(batch: pa.RecordBatch) -> list:
        words = split_terms(batch["text"])
        starts, seeds = words.grams(min_match)
        seeds = list_column(seeds, np.searchsorted(starts, words.offsets))
        return [batch["item_id"], list_column(words.hashes, words.offsets), seeds]

    deduplicated = benchmark.select(
        F.col("item_id").cast("long"), F.col("text").cast("string")
    ).distinct()
    items = map_text_batches(
        deduplicated, tokenize, "item_id long, words array<bigint>, seeds array<bigint>"
    )
    min_words = F.ceil(F.size("words").cast("long") * min_percent / 100)
    return materialize(
        items.withColumns(
            {"item": F.monotonically_increasing_id(), "needed": min_words}
        )
    )


@stored_step
def _select_join_seeds(items: DataFrame, min_match: int) -> DataFrame:
    """Select each item's seeds to use as join keys, along with the number of words they must cover (``owed``).

    A phrase shared by many items, such as an instruction, would pair all of them with every document containing it.
    To avoid this fan-out, an item's most frequent seeds are dropped as long as they cover too few words to reach the
    threshold, and their words are assumed to match. No pair that could reach the threshold is lost.
    """
    seeds = items.select("item", "needed", F.posexplode("seeds").alias("start", "seed"))
    seeds = materialize(with_group_totals(seeds, "seed", "uses"))
    words = seeds.withColumn(
        "word", F.explode(F.sequence("start", F.col("start") + min_match - 1))
    )
    words = words.groupBy("item", "needed", "word").agg(F.max("uses").alias("uses"))
    num_more_frequent = (
        F.rank().over(Window.partitionBy("item").orderBy(F.desc("uses"))) - 1
    )
    cutoffs = words.withColumn("owed", F.col("needed") - num_more_frequent).where(
        F.col("owed") > 0
    )
    limits = cutoffs.groupBy("item").agg(
        F.min("uses").alias("limit"), F.min("owed").alias("owed")
    )
    return (
        seeds.join(limits, "item")
        .where(F.col("uses") <= F.col("limit"))
        .select("seed", "item", "owed")
    )


def _build_bloom_filter(items: DataFrame) -> np.ndarray:
    """Build a size-capped, blocked Bloom filter of all seeds, with each seed's bits in a single 64-bit word."""
    seeds = items.select(F.explode("seeds").alias("seed"))
    bloom = np.zeros(min(1 << seeds.count().bit_length(), _MAX_BLOOM_WORDS), np.int64)
    bit = F.explode(
        F.array(*(bit_mask(F.shiftright("seed", shift)) for shift in _BLOOM_SHIFTS))
    )
    bits = seeds.select(
        F.col("seed").bitwiseAND(len(bloom) - 1).alias("word"), bit.alias("bit")
    )
    word_indices, values = bits.groupBy("word").agg(F.bit_or("bit")).toArrow().columns
    bloom[word_indices.to_numpy()] = values.to_numpy()
    return bloom


def _find_candidate_seeds(
    texts: DataFrame, items: DataFrame, min_match: int
) -> DataFrame:
    """Return the ``seeds`` that pass the Bloom filter and their positions (``places``) for each ``row`` with a hit."""
    bloom = texts.sparkSession.sparkContext.broadcast(_build_bloom_filter(items))

    def filter_seeds(batch: pa.RecordBatch) -> list:
        words = split_terms(batch["text"])
        starts, seeds = words.grams(min_match)
        seeds = seeds.view(np.int64)
        for shift in _BLOOM_SHIFTS:
            hits = np.flatnonzero(
                bloom.value[seeds & len(bloom.value) - 1] >> (seeds >> shift & 63) & 1
            )
            starts, seeds = starts[hits], seeds[hits]
        offsets = np.searchsorted(starts, words.offsets)
        positions = starts - np.repeat(words.offsets[:-1], np.diff(offsets))
        columns = [
            batch["doc_id"],
            list_column(seeds, offsets),
            list_column(positions, offsets),
        ]
        return [column.filter(np.diff(offsets) > 0) for column in columns]

    candidates = map_text_batches(
        texts, filter_seeds, "doc_id long, seeds array<bigint>, places array<bigint>"
    )
    return materialize(candidates.withColumn("row", F.monotonically_increasing_id()))


def _find_candidate_pairs(
    candidates: DataFrame, items: DataFrame, min_match: int
) -> DataFrame:
    """Find document-item pairs that could reach the threshold, with all their ``shared`` seeds and positions."""

    def explode_seeds(df: DataFrame, *key_columns: str) -> DataFrame:
        return df.select(
            *key_columns, F.explode(F.array_distinct("seeds")).alias("seed")
        )

    hits = stored_lookup_join(
        explode_seeds(candidates, "row"),
        _select_join_seeds(items, min_match),
        "seed",
        "inner",
    )
    has_enough_hits = F.col("count") * min_match >= F.col("owed")
    pairs = materialize(
        hits.groupBy("row", "item", "owed")
        .count()
        .where(has_enough_hits)
        .select("row", "item")
    )
    item_seeds = explode_seeds(
        stored_lookup_join(pairs, items.select("item", "seeds"), "item", "inner"),
        "row",
        "item",
    )
    doc_seeds = candidates.select(
        "row",
        "doc_id",
        F.inline(F.arrays_zip("seeds", "places")).alias("seed", "place"),
    )
    shared = F.collect_list(F.array("seed", "place")).alias("shared")
    # Force a sort-merge join: Spark's size estimate ignores that both sides were exploded, so a broadcast is unsafe.
    pair_seeds = (
        item_seeds.hint("merge")
        .join(doc_seeds, ["row", "seed"])
        .groupBy("row", "doc_id", "item")
        .agg(shared)
    )
    return stored_lookup_join(pair_seeds, items, "item", "inner", census=pairs)


def _tile_pair(pair: dict, min_match: int) -> list[tuple[int, int, int]]:
    """Run greedy string tiling on an item and the document spans reconstructed from their shared seeds."""
    item_words = pair["words"]
    starts = {seed: start for start, seed in enumerate(pair["seeds"])}
    doc_words = {
        pos + i: item_words[starts[seed] + i]
        for seed, pos in pair["shared"]
        for i in range(min_match)
    }
    positions = sorted({pos + i for pos in doc_words for i in (0, 1)})
    tiles = greedy_string_tiling(
        item_words, list(map(doc_words.get, positions)), min_match
    )
    return sorted(
        (item_start, positions[doc_index], length)
        for item_start, doc_index, length in tiles
    )


def _tile_pairs(pairs: DataFrame, min_match: int) -> DataFrame:
    tile_type = "struct<item_start: bigint, doc_start: bigint, length: bigint>"
    schema = StructType.fromDDL(
        f"doc_id long, item_id long, item_words long, tiles array<{tile_type}>"
    )
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tiles = [
                _tile_pair(pair.as_py(), min_match) for pair in batch.to_struct_array()
            ]
            columns = [
                batch["doc_id"],
                batch["item_id"],
                batch["words"].value_lengths(),
                tiles,
            ]
            yield pa.record_batch(columns, schema=arrow_schema)

    return pairs.select("doc_id", "item_id", "words", "seeds", "shared").mapInArrow(
        process_partition, schema
    )


@stored_step
def benchmark_overlaps(
    documents: DataFrame,
    benchmark: DataFrame,
    min_match: int = MIN_MATCH,
    min_percent: int = MIN_PERCENT,
) -> DataFrame:
    """Find document-item pairs where tiles of at least ``min_match`` words cover at least ``min_percent`` of the item.

    Returns ``doc_id``, ``item_id``, ``item_words``, ``coverage`` (0 to 1) and ``tiles`` (``item_start``, ``doc_start``
    and ``length``, in words). Case and punctuation are ignored, and texts are not truncated. Ties between matches of
    equal length go to the earliest position in the item, then in the document.

    Null or empty texts and items shorter than ``min_match`` words never match. Items are deduplicated, but each
    document row is matched independently, including duplicates. Null ids are preserved and other input columns are
    ignored. The result is empty if either input is empty.
    """
    items = _prepare_benchmark_items(benchmark, min_match, min_percent)
    pairs = _find_candidate_pairs(
        _find_candidate_seeds(select_texts(documents), items, min_match),
        items,
        min_match,
    )
    covered_words = F.aggregate(
        "tiles.length", F.lit(0).cast("long"), lambda acc, length: acc + length
    )
    overlaps = _tile_pairs(pairs, min_match).where(
        100 * covered_words >= min_percent * F.col("item_words")
    )
    return overlaps.select(
        "doc_id",
        "item_id",
        "item_words",
        (covered_words / F.col("item_words")).alias("coverage"),
        "tiles",
    )


def flag_contamination(documents: DataFrame, overlaps: DataFrame) -> DataFrame:
    """Return each row's ``doc_id``, ``contaminated`` flag, and the ``coverage`` and ``item_id`` of its largest overlap.

    Ties in coverage go to the smaller item id. Clean documents have coverage 0 and a null ``item_id``. Rows with the
    same id, including null, get the same result.
    """
    top_item = F.min_by("item_id", F.struct(-F.col("coverage"), "item_id")).alias(
        "item_id"
    )
    max_overlaps = overlaps.groupBy(F.col("doc_id").alias("found")).agg(
        F.max("coverage").alias("coverage"), top_item
    )
    joined = select_texts(documents).join(
        max_overlaps, F.col("doc_id").eqNullSafe(F.col("found")), "left"
    )
    is_contaminated = F.col("coverage").isNotNull().alias("contaminated")
    return joined.select(
        "doc_id",
        is_contaminated,
        F.coalesce("coverage", F.lit(0.0)).alias("coverage"),
        "item_id",
    )
