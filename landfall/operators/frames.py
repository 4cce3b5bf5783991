"""Helpers for combining, reshaping, sizing and repartitioning DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Spark's minimum split size when reading files.
_MIN_SPLIT_BYTES = 4 << 20


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def merge_metrics(
    metric_dfs: Iterable[DataFrame], keys: Sequence[str] = ()
) -> DataFrame:
    """Merge DataFrames of different metrics without a join. Each must have at most one row per ``keys`` group."""
    unioned_df = union_all(metric_dfs)
    return unioned_df.groupBy(*keys).agg(
        *(F.max(name).alias(name) for name in unioned_df.columns if name not in keys)
    )


def explode_cases(
    df: DataFrame,
    keep_cols: Sequence[Column | str],
    cases: Iterable[Column],
    schema: str | None = None,
) -> DataFrame:
    """Emit one row per non-null struct in ``cases``, with its fields flattened alongside ``keep_cols``.

    Equivalent to a union of filtered selects, but scans the input once. Pass the struct ``schema`` if ``cases``
    may be empty.
    """
    cases = list(cases) or [F.lit(None).cast(f"struct<{schema}>")]
    exploded_df = df.select(*keep_cols, F.explode(F.array(*cases)).alias("_case"))
    return (
        exploded_df.filter(F.col("_case").isNotNull())
        .select("*", "_case.*")
        .drop("_case")
    )


def filter_without_pushdown(df: DataFrame, condition: Column) -> DataFrame:
    """Filter on expensive computed columns while preventing predicate pushdown.

    Spark would push a regular filter below the projections and duplicate their expressions in the predicate.
    """
    return (
        df.withColumn("_keep", F.explode(F.array(condition)))
        .filter("_keep")
        .drop("_keep")
    )


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which is based on source file sizes and ignores filter selectivity."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def repartition_if_small(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition ``df`` across all cores if it is too small to use them. Call before operations that multiply rows."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism, *keys)
        if estimate_size_bytes(df) < parallelism * _MIN_SPLIT_BYTES // 2
        else df
    )
