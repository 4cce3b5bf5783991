"""Row-level diffs and checksum comparisons between two copies of a table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.functions.text import concat_matching_names

_DIGEST_SEEDS = (1, 2)


def diff_rows(
    before: DataFrame, after: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Return ``added``, ``removed`` and ``changed`` keys with their ``changed_columns``. Comparison is null-safe."""
    value_cols = [name for name in columns if name != key]
    old, new = F.col("_before"), F.col("_after")
    joined = before.select(key, F.struct(*value_cols).alias("_before")).join(
        after.select(key, F.struct(*value_cols).alias("_after")), key, "full"
    )
    outcome = (
        F.when(old.isNull(), "added").when(new.isNull(), "removed").otherwise("changed")
    )
    changed_cols = concat_matching_names(
        {name: ~old[name].eqNullSafe(new[name]) for name in value_cols}
    )
    return joined.filter(~old.eqNullSafe(new)).select(
        key,
        outcome.alias("outcome"),
        F.when(outcome == "changed", changed_cols)
        .otherwise("")
        .alias("changed_columns"),
    )


def compute_range_checksums(
    df: DataFrame, key_range: Column, columns: Sequence[str]
) -> DataFrame:
    """Compute the row count and an order-independent 128-bit ``checksum`` for each key range.

    Each row is hashed as a whole, so moving values between columns or rows changes the checksum. Spark's hash
    skips nulls, so every value is preceded by a null indicator.
    """
    hash_inputs = [
        expr for name in columns for expr in (F.col(name).isNull(), F.col(name))
    ]
    hash_sums = (
        F.sum(F.xxhash64(F.lit(seed), *hash_inputs).cast("decimal(28,0)"))
        for seed in _DIGEST_SEEDS
    )
    return df.groupBy(key_range.alias("key_range")).agg(
        F.count("*").alias("rows"),
        F.md5(F.concat_ws("/", *hash_sums)).alias("checksum"),
    )


def compare_checksums(checksums_by_copy: dict[str, DataFrame]) -> DataFrame:
    """Compare the ``compute_range_checksums`` output of two named copies without joining the underlying rows."""
    (left_name, left), (right_name, right) = (
        (name, checksums.toDF("key_range", f"{name}_rows", f"{name}_checksum"))
        for name, checksums in checksums_by_copy.items()
    )
    return left.join(right, "key_range", "full").select(
        "key_range",
        *(
            F.coalesce(f"{name}_rows", F.lit(0)).alias(f"{name}_rows")
            for name in checksums_by_copy
        ),
        *(f"{name}_checksum" for name in checksums_by_copy),
        F.col(f"{left_name}_checksum")
        .eqNullSafe(F.col(f"{right_name}_checksum"))
        .alias("identical"),
    )
