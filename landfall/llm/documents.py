"""Look up and sample documents without shuffling the whole corpus."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.operators.joins import fits_broadcast, flag_bitmap_matches
from landfall.sources.scratch import materialize, stored_step
from landfall.sources.tables import local_table

# Maximum fraction of the sample's byte budget that a single text may use.
_MAX_SAMPLE_FRACTION = 1 / 16
_SAMPLE_HASH_BITS = 62


def select_texts(documents: DataFrame) -> DataFrame:
    """Select only ``doc_id`` (as a long) and ``text`` (nulls as empty strings) to avoid column name collisions."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return documents.select(
        F.col("doc_id").cast("long").alias("doc_id"), text.alias("text")
    )


def split_by_ids(documents: DataFrame, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split documents into those whose ``doc_id`` may be in ``ids`` and those whose id definitely is not.

    No text is shuffled. Distant ids can collide in the bitmap, so the first result may include false positives.
    """
    flagged = flag_bitmap_matches(documents, ids, F.col("doc_id"), "_possible")
    is_candidate = F.col("_possible")
    return flagged.filter(is_candidate).drop(is_candidate), flagged.filter(
        ~is_candidate
    ).drop(is_candidate)


def join_to_documents(
    documents: DataFrame, findings: DataFrame, on: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Left-join materialized ``findings`` to documents.

    If ``findings`` is too large to broadcast, only the documents that may match are shuffled.
    """
    if fits_broadcast(findings):
        return documents.join(F.broadcast(findings), list(on), "left")
    candidates, unmatched = split_by_ids(documents, findings)
    return candidates.join(findings, list(on), "left").unionByName(
        unmatched, allowMissingColumns=True
    )


def _sample_hash() -> Column:
    return F.shiftrightunsigned(
        F.xxhash64(F.lit("sample"), "doc_id"), 64 - _SAMPLE_HASH_BITS
    )


def sample_by_id_hash(df: DataFrame, max_ids: int) -> DataFrame:
    """Return the rows for up to ``max_ids`` values of ``doc_id`` with the smallest hashes, adding the hash as ``draw``.

    Only about ``2 * max_ids`` hashes are sorted, regardless of table size.
    """
    id_hash = _sample_hash()
    candidates = df.withColumn("draw", id_hash).filter(
        id_hash <= (2 * max_ids << _SAMPLE_HASH_BITS) // max(df.count(), 2 * max_ids)
    )
    cutoff = (
        candidates.select("draw")
        .distinct()
        .orderBy("draw")
        .limit(max_ids)
        .agg(F.max("draw"))
        .first()[0]
    )
    return candidates.filter(id_hash <= F.lit(cutoff))


@stored_step
def bounded_sample(documents: DataFrame, max_rows: int, max_bytes: int) -> DataFrame:
    """Return a reproducible random sample of whole documents, limited to ``max_rows`` rows and ``max_bytes`` of text.

    Uses ``sample_by_id_hash`` and keeps one row per id, including null. Texts larger than 1/16 of ``max_bytes`` are
    skipped.
    """
    eligible = sample_by_id_hash(documents, max_rows).filter(
        F.octet_length("text") <= max_bytes * _MAX_SAMPLE_FRACTION
    )
    deduplicated = eligible.groupBy("draw").agg(
        F.max(F.struct(*documents.columns)).alias("row")
    )
    sample = materialize(deduplicated.select("row.*", "draw"))
    remaining_bytes = max_bytes
    for id_hash, size in sorted(
        sample.select("draw", F.octet_length("text")).collect()
    ):
        if (remaining_bytes := remaining_bytes - size) < 0:
            return sample.filter(F.col("draw") < id_hash)
    return sample


def _compute_sample_cutoffs(
    candidates: Iterable[tuple[str, int, int]], max_rows: int, max_bytes: int
) -> dict[str, int]:
    """Compute each group's hash cutoff by repeatedly taking the next document from the least represented group."""
    row_counts = Counter()
    byte_counts = Counter()
    queue = []
    for group, id_hash, size in sorted(candidates):
        queue.append(
            (
                max(row_counts[group] / max_rows, byte_counts[group] / max_bytes),
                id_hash,
                group,
                size,
            )
        )
        row_counts[group] += 1
        byte_counts[group] += size
    cutoffs, remaining_bytes = {}, max_bytes
    for num_selected, (group_share, id_hash, group, size) in enumerate(sorted(queue)):
        remaining_bytes -= size
        if group_share and (num_selected >= max_rows or remaining_bytes < 0):
            break
        cutoffs[group] = id_hash
    return cutoffs


@stored_step
def stratified_sample(
    documents: DataFrame, by: str, max_rows: int, max_bytes: int, min_rows: int
) -> DataFrame:
    """Sample like ``bounded_sample``, splitting the budget evenly across groups with at least ``min_rows`` texts.

    Groups are the non-null values of the string column ``by``. A small group's unused quota is redistributed to the
    others, and each group gets at least one document even if that exceeds the limits. Empty and oversized texts are
    excluded and do not count towards ``min_rows``.
    """
    size = F.octet_length("text")
    eligible = documents.dropna(subset=by).filter(
        size.between(1, max_bytes * _MAX_SAMPLE_FRACTION)
    )
    eligible = eligible.withColumn("draw", _sample_hash())
    hashes = materialize(eligible.select(by, "draw", size.alias("size")))

    def apply_cutoffs(df: DataFrame, group_cutoffs: dict[str, int]) -> DataFrame:
        cutoffs_df = local_table(
            df.sparkSession,
            list(group_cutoffs.items()),
            f"{by} string, _last_draw long",
        )
        return df.join(F.broadcast(cutoffs_df), by).filter(
            F.col("draw") <= F.col("_last_draw")
        )

    stats = (
        hashes.groupBy(by)
        .agg(F.count("*").alias("texts"), F.min("draw"))
        .filter(F.col("texts") >= min_rows)
    )
    groups = sorted(
        (count, group, min_hash) for group, count, min_hash in stats.collect()
    )
    cutoffs = {}
    remaining_rows = max_rows
    for index, (count, group, min_hash) in enumerate(groups):
        quota = min(count, remaining_rows // (len(groups) - index))
        remaining_rows -= quota
        # Only about twice a group's quota is sorted, regardless of group size.
        cutoffs[group] = max(
            min_hash, (min(2 * quota, count) << _SAMPLE_HASH_BITS) // count
        )
    candidates = (
        apply_cutoffs(hashes, cutoffs).groupBy(by, "draw").agg(F.max("size")).collect()
    )
    sample = apply_cutoffs(
        eligible, _compute_sample_cutoffs(candidates, max_rows, max_bytes)
    )
    return (
        sample.groupBy(by, "draw")
        .agg(F.max(F.struct(*documents.columns)).alias("row"))
        .select("row.*")
    )
