"""Gap-free row numbers over a whole table."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from landfall.functions.arrays import prefix_scan

_RANGES_PER_PARTITION = 8


def _with_range_id(
    rows: DataFrame, sort_key: Column, sample_source: DataFrame
) -> DataFrame:
    """Add the ``_range`` ID of each row's sort key. Boundaries are sampled to give a few ranges per shuffle partition.

    Each level of the binary search is a projection with only that level's boundaries, so it all stays in codegen.
    """
    num_ranges = _RANGES_PER_PARTITION * int(
        sample_source.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    sample = sample_source.select(sort_key.alias("place")).sample(
        num_ranges / max(sample_source.count(), num_ranges), seed=0
    )
    bounds = sample.agg(
        F.transform(
            F.sort_array(F.collect_set("place")), lambda bound: F.to_json(bound)
        )
    ).first()[0]
    # With no boundaries the range ID would be a constant, and joining on it would become a nested loop join.
    bounds = bounds or ["{}"]
    bounds_type = ArrayType(sample.schema["place"].dataType)
    node = F.col("_range")
    rows = rows.withColumn("_range", F.lit(0))
    for step in (1 << level for level in reversed(range(len(bounds).bit_length()))):
        pivots = F.from_json(
            F.lit(f"[{','.join(bounds[step - 1 :: 2 * step])}]"), bounds_type
        )
        rows = rows.withColumn(
            "_range",
            node + node + F.when(F.get(pivots, node) <= sort_key, 1).otherwise(0),
        )
    return rows


@cache
def _range_offsets() -> Column:
    """Expand the sorted ``sizes`` array into one row per ``_range``, with its row offset in ``_before``."""
    ends = prefix_scan(
        F.col("sizes.count").cast("array<bigint>"), lambda x, acc: x + acc
    )
    offsets = F.zip_with(
        "sizes", ends, lambda size, end: F.struct(size["_range"], end - size["count"])
    )
    return F.inline(offsets).alias("_range", "_before")


def number_rows(
    rows: DataFrame,
    order_by: Sequence[Column | str],
    name: str,
    start: int = 1,
    sample_source: DataFrame | None = None,
) -> DataFrame:
    """Add consecutive row numbers from ``start``, sorted ascending by ``order_by``, which must have no ties.

    An unpartitioned window would run in a single task. Instead, rows are split into ranges, ranked within each, and
    offset by the row counts of the preceding ranges. Ranks and counts reuse one shuffle, and nothing is materialized.

    If ``rows`` is expensive to compute, pass a table with a similar distribution of the sort columns as
    ``sample_source`` to choose the range boundaries. It affects only partition balance, never the result.
    """
    ranged = _with_range_id(
        rows, F.struct(*order_by), rows if sample_source is None else sample_source
    ).repartition("_range")
    # Count whole rows, or column pruning would give this branch its own shuffle and compute the input twice.
    whole_row = F.when(F.col("_range") >= 0, F.struct("*"))
    sizes = F.sort_array(F.collect_list(F.struct("_range", "count"))).alias("sizes")
    offsets = (
        ranged.groupBy("_range")
        .agg(F.count(whole_row).alias("count"))
        .agg(sizes)
        .select(_range_offsets())
    )
    ranked = ranged.withColumn(
        name, F.row_number().over(Window.partitionBy("_range").orderBy(*order_by))
    )
    row_number = F.col("_before") + F.col(name) + (start - 1)
    return (
        ranked.join(F.broadcast(offsets), "_range", "left")
        .withColumn(name, row_number)
        .drop("_range", "_before")
    )
