"""Edit-distance joins that avoid comparing every pair of strings.

Uses the symmetric delete algorithm: two strings within ``k`` edits become equal after deleting up to ``k`` code
points from each, so an equi-join on these deletion variants finds every pair. An edit is the insertion, deletion
or substitution of one code point.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.operators.frames import repartition_if_small
from landfall.operators.joins import (
    lookup_join,
    split_by_candidate_keys,
    stored_lookup_join,
    with_group_totals,
)
from landfall.sources.scratch import materialize

# Bounds the number of deletion variants of a long string. Does not affect results.
_PREFIX_LENGTH = 40
# Up to this scope size, comparing all pairs is cheaper than generating deletion variants. Does not affect results.
_SMALL_SCOPE = 500


def _delete_char_at(text: Column, place: Column) -> Column:
    """Delete the code point at the 1-based position ``place``. Position 0 leaves the text unchanged."""
    return F.concat(F.left(text, place - 1), F.substr(text, place + 1))


def generate_deletion_variants(texts: DataFrame) -> DataFrame:
    """Return one row per distinct variant (``form``) of each ``text``: the original, or with one code point deleted.

    Strings that differ by one edit or one adjacent transposition share a variant.
    """
    text = F.col("text")
    pos = F.col("place")
    one = F.lit(1)
    is_run_start = (pos < 2) | (
        F.substr(text, pos, one) != F.substr(text, pos - 1, one)
    )
    exploded = texts.withColumn("place", _explode_positions(text)).filter(is_run_start)
    return exploded.withColumn("form", _delete_char_at(text, pos)).drop("place")


def _explode_positions(text: Column) -> Column:
    return F.explode(F.sequence(F.lit(0), F.length(text)))


def _build_signatures(texts: DataFrame, side: str) -> DataFrame:
    text, pos = F.col("text"), F.col("place")
    exploded = (
        repartition_if_small(texts, "text")
        .withColumn("id", F.xxhash64("scope", text))
        .withColumn("place", _explode_positions(text))
    )
    signatures = exploded.select(
        F.xxhash64("scope", _delete_char_at(text, pos)), "id", pos
    )
    return signatures.toDF("signature", f"{side}_id", f"{side}_place")


def _with_text_ids(texts: DataFrame, side: str) -> DataFrame:
    return texts.select(
        F.xxhash64("scope", "text").alias(f"{side}_id"),
        F.struct("scope", "text").alias(side),
    )


def find_pairs_within_one_edit(
    left: DataFrame, right: DataFrame | None = None
) -> DataFrame:
    """Return ``scope``, ``left_text``, ``right_text`` and ``distance`` for all pairs within edit distance 1.

    Inputs contain distinct (``scope``, ``text``) rows, and strings match only within a scope. If ``right`` is
    omitted, ``left`` is self-joined and each pair of different strings is returned once, in ascending order.

    Candidate generation shuffles only hashes, and the strings are compared at the end. Two strings that become equal
    after a deletion at the same position always match, so the cost scales with the size of the result.
    """
    left = materialize(left)
    other = left if right is None else materialize(right)
    pos_l = F.col("left_place")
    pos_r = F.col("right_place")
    aligned = (pos_l == pos_r) | (pos_l == 0) | (pos_r == 0)
    if right is None:
        aligned &= (F.col("left_id") < F.col("right_id")) | (
            (F.col("left_id") == F.col("right_id")) & (pos_l != pos_r)
        )
    left_sigs = _build_signatures(left, "left")
    right_sigs = _build_signatures(other, "right")
    if right is not None:
        right_sigs, _ = split_by_candidate_keys(right_sigs, left_sigs, ["signature"])
    # Force a sort-merge join, since Spark's size estimate ignores that each string explodes into many signatures.
    matches = left_sigs.repartition("signature").join(
        right_sigs.repartition("signature").hint("merge"), "signature"
    )
    candidates = matches.filter(aligned).select("left_id", "right_id").distinct()
    texts = candidates.join(_with_text_ids(left, "left"), "left_id").join(
        _with_text_ids(other, "right"), "right_id"
    )
    left_text = F.col("left.text")
    right_text = F.col("right.text")
    if right is None:
        left_text, right_text = F.least(left_text, right_text), F.greatest(
            left_text, right_text
        )
    pairs = texts.filter(F.col("left.scope") == F.col("right.scope")).select(
        "left.scope", left_text.alias("left_text"), right_text.alias("right_text")
    )
    return pairs.withColumn(
        "distance", F.levenshtein("left_text", "right_text", 1)
    ).filter(F.col("distance") >= 0)


def _expand_deletions(texts: DataFrame, max_edits: int, name: str) -> DataFrame:
    variant = F.col("form")
    variants = repartition_if_small(texts, "text").select(
        "scope", F.col("text").alias(name), F.col("text").alias("form")
    )
    # Delete from right to left so that each combination of positions is generated once.
    variants = variants.withColumn("place", F.length(variant) + 1)
    for _ in range(max_edits):
        earlier_pos = F.explode(
            F.sequence(F.lit(0), F.greatest(F.col("place") - 1, F.lit(0)))
        )
        variants = variants.withColumn("place", earlier_pos).withColumn(
            "form", _delete_char_at(variant, F.col("place"))
        )
    return variants.drop("place")


def _find_prefix_candidates(rows: DataFrame, max_edits: int) -> DataFrame:
    """Return the row pairs (``a``, ``b``) within a scope whose text prefixes share a deletion variant.

    If two strings share a variant then so do their prefixes, so only distinct prefixes are expanded.
    """
    prefix = F.left("text", F.lit(_PREFIX_LENGTH))
    keyed = rows.withColumn("key", F.xxhash64("scope", prefix))
    variants = _expand_deletions(
        materialize(keyed.select("scope", prefix.alias("text")).distinct()),
        max_edits,
        "stem",
    )
    sigs = variants.select(
        F.xxhash64("scope", "form").alias("signature"),
        F.xxhash64("scope", "stem").alias("key"),
    )
    sigs = sigs.repartition("signature").distinct()
    matches = sigs.toDF("signature", "key_a").join(
        sigs.toDF("signature", "key_b").hint("merge"), "signature"
    )
    pairs = materialize(
        matches.filter("key_a <= key_b").select("key_a", "key_b").distinct()
    )
    for side in ("a", "b"):
        rows_by_key = keyed.select(
            F.col("key").alias(f"key_{side}"), F.struct(*rows.columns).alias(side)
        )
        pairs = stored_lookup_join(pairs, rows_by_key, f"key_{side}", "inner")
    return pairs.filter("a.scope = b.scope AND (key_a < key_b OR a.id < b.id)").select(
        "a", "b"
    )


def fuzzy_self_join(rows: DataFrame, max_edits: int) -> DataFrame:
    """Return each pair of rows in a ``scope`` whose ``text`` is within ``max_edits``, once, as structs ``a`` and ``b``.

    Each row must have an ``id`` that is unique within its scope. Small scopes compare all pairs, while large scopes
    compare only pairs that share a deletion variant.
    """
    sized = materialize(with_group_totals(materialize(rows), "scope", "_size"))
    is_small = F.col("_size") <= _SMALL_SCOPE
    left, right = (
        sized.filter(is_small).select("scope", F.struct(*rows.columns).alias(side))
        for side in "ab"
    )
    pairs = (
        left.join(right.hint("merge"), "scope").filter("a.id < b.id").select("a", "b")
    )
    if not (
        large_scope_rows := sized.filter(~is_small).select(*rows.columns)
    ).isEmpty():
        pairs = pairs.union(_find_prefix_candidates(large_scope_rows, max_edits))
    return pairs.filter(F.levenshtein("a.text", "b.text", max_edits) >= 0)


def find_dictionary_matches(
    texts: DataFrame, dictionary: DataFrame, max_edits: int
) -> DataFrame:
    """Return ``scope``, ``text``, ``word`` and ``distance`` for every dictionary match within ``max_edits``.

    Both inputs have ``scope`` and ``text`` columns. Strings with no dictionary word of similar length are skipped,
    so that a long value, such as a pasted paragraph, does not generate millions of deletion variants.
    """
    length = F.length("text")
    lengths = dictionary.select(
        "scope",
        F.explode(F.sequence(length - max_edits, length + max_edits)).alias("length"),
    )
    candidates = lookup_join(
        texts.withColumn("length", length),
        lengths.distinct(),
        ["scope", "length"],
        "left_semi",
    )
    word_variants = materialize(
        _expand_deletions(dictionary, max_edits, "word").distinct()
    )
    return (
        lookup_join(
            _expand_deletions(candidates, max_edits, "text"),
            word_variants,
            ["scope", "form"],
            "inner",
        )
        .select(
            "scope",
            "text",
            "word",
            F.levenshtein("text", "word", max_edits).alias("distance"),
        )
        .filter(F.col("distance") >= 0)
        .distinct()
    )
