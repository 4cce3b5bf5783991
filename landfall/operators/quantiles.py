"""Exact per-group quantiles for groups of any size."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landfall.functions.logic import any_of
from landfall.sources.scratch import materialize


def exact_quantiles(
    value_counts: DataFrame, by: Sequence[str], quantiles: Mapping[str, Fraction]
) -> DataFrame:
    """Return one row per group with ``value_count`` and, for each named quantile q, the value at rank ceil(q * n).

    ``value_counts`` has the ``by`` columns, a non-null ``value`` and its frequency in ``records``.
    Range partitioning splits up large groups. The partition sizes determine which partitions contain a target
    rank, and only those are ranked, so no task processes more than one partition of a group.
    """
    partitioned = materialize(
        value_counts.select(*by, "value", "records")
        .repartitionByRange(*by, "value")
        .withColumn("_slice", F.spark_partition_id())
    )

    def contains_quantile(quantile: Fraction) -> Column:
        """Check whether the quantile's rank is in the interval (``_before``, ``_before`` + ``records``]."""
        scaled_rank = F.col("value_count") * quantile.numerator
        scaled_offset = F.col("_before") * quantile.denominator
        return (scaled_offset < scaled_rank) & (
            scaled_rank <= scaled_offset + F.col("records") * quantile.denominator
        )

    group_window = Window.partitionBy(*by)
    target_partitions = (
        partitioned.groupBy(*by, "_slice")
        .agg(F.sum("records").alias("records"))
        .withColumn("value_count", F.sum("records").over(group_window))
        .withColumn(
            "_before",
            F.sum("records").over(group_window.orderBy("_slice")) - F.col("records"),
        )
        .filter(any_of(map(contains_quantile, quantiles.values())))
    )
    # Wrap the join key in a struct so that null group columns also match.
    join_key = F.struct(*by, "_slice").alias("_key")
    cumulative_window = (
        Window.partitionBy("_key")
        .orderBy("value")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    ranked = (
        partitioned.select(join_key, "value", "records")
        .join(target_partitions.select(join_key, "value_count", "_before"), "_key")
        .withColumn(
            "_before",
            F.col("_before")
            + F.sum("records").over(cumulative_window)
            - F.col("records"),
        )
    )
    aggregates = (
        F.max(F.when(contains_quantile(q), F.col("value"))).alias(name)
        for name, q in quantiles.items()
    )
    return ranked.groupBy(
        *(F.col("_key")[name].alias(name) for name in by), "value_count"
    ).agg(*aggregates)
