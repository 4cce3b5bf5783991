"""Approximate profiling with bounded-size sketches, for tables with too many values to shuffle."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from landfall.functions.dates import utc_date
from landfall.functions.logic import total
from landfall.loading.targets import trim_fields
from landfall.operators.frames import explode_cases, repartition_if_small
from landfall.profiling.values import FIELD_KEY
from landfall.spec import Entity
from landfall.spec.entities import LOADED_AT, POSITION

# 2**14 HyperLogLog buckets: a standard error of 0.8% in about 8 KB.
HLL_BUCKET_BITS = 14
# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 5_000
# Partial sketches are first merged into this many groups, so that no single task receives them all.
_MERGE_GROUPS = 100


def build_daily_sketches(staged: DataFrame, entity: Entity) -> DataFrame:
    """Count non-blank values and build a HyperLogLog ``sketch`` of them per field and UTC load date."""
    agg_exprs = (
        F.struct(
            F.lit(name).alias("column_name"),
            F.count(name).alias("populated"),
            F.hll_sketch_agg(name, HLL_BUCKET_BITS).alias("sketch"),
        ).alias(name)
        for name in entity.field_names
    )
    trimmed = trim_fields(repartition_if_small(staged, *POSITION), entity)
    daily_sketches = trimmed.groupBy(utc_date(F.col(LOADED_AT)).alias("_day")).agg(
        *agg_exprs
    )
    id_cols = [F.lit(entity.name).alias("entity"), F.col("_day").alias("load_date")]
    return explode_cases(daily_sketches, id_cols, map(F.col, entity.field_names))


def estimate_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Estimate daily and cumulative distinct counts using only the output of ``build_daily_sketches``.

    Later loads may append sketch rows for any date.
    """
    daily_sketches = sketches.groupBy(*FIELD_KEY, "load_date").agg(
        F.sum("populated").alias("populated"), F.hll_union_agg("sketch").alias("sketch")
    )
    cumulative_window = (
        Window.partitionBy(*FIELD_KEY)
        .orderBy("load_date")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return daily_sketches.select(
        *FIELD_KEY,
        "load_date",
        "populated",
        F.hll_sketch_estimate("sketch").alias("day_distinct"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch").over(cumulative_window)).alias(
            "running_distinct"
        ),
    )


def find_heavy_hitters(
    staged: DataFrame, entity: Entity, support: float = 0.01
) -> DataFrame:
    """Find all values that make up at least a ``support`` fraction of their field's non-blank values.

    Values below half of ``support`` are never returned. Each group of partitions produces a top-k list from a
    frequent-items sketch, and the counts are summed. Sketch error and top-k truncation each contribute at most
    a tenth of ``support``, so a threshold of ``0.75 * support`` guarantees both bounds.
    """
    top_k_args = F.lit(math.ceil(10 / support) + 1), F.lit(math.ceil(40 / support))
    agg_exprs = (
        F.struct(
            F.lit(name).alias("column_name"),
            F.count(name).alias("populated"),
            F.call_function("approx_top_k", F.col(name), *top_k_args).alias("top"),
        ).alias(name)
        for name in entity.field_names
    )
    trimmed = trim_fields(repartition_if_small(staged, *POSITION), entity)
    groups = trimmed.withColumn(
        "_group", F.spark_partition_id() % _MERGE_GROUPS
    ).groupBy("_group")
    top_k_lists = explode_cases(
        groups.agg(*agg_exprs),
        [F.lit(entity.name).alias("entity")],
        map(F.col, entity.field_names),
    )
    # A group with no frequent values has an empty list (null position) but must still count toward the total.
    is_first_entry = F.coalesce("place", F.lit(0)) == 0
    return (
        top_k_lists.select("*", F.posexplode_outer("top").alias("place", "entry"))
        .groupBy(*FIELD_KEY, F.col("entry.item").alias("field_value"))
        .agg(
            F.sum("entry.count").alias("estimated_count"),
            total("populated", is_first_entry).alias("populated"),
        )
        .withColumn(
            "populated", F.sum("populated").over(Window.partitionBy("column_name"))
        )
        .filter(
            F.col("field_value").isNotNull()
            & (F.col("estimated_count") >= 0.75 * support * F.col("populated"))
        )
    )


def approximate_quantiles(
    df: DataFrame, group_col: str, measures: Sequence[str], percentiles: Sequence[int]
) -> DataFrame:
    """Compute approximate percentiles and the exact value count per group and measure, without interpolation."""
    fractions = [percentile / 100 for percentile in percentiles]
    agg_exprs = (
        F.struct(
            F.lit(name).alias("measure"),
            F.count(name).alias("value_count"),
            F.percentile_approx(
                F.col(name).cast("double"), fractions, QUANTILE_ACCURACY
            ).alias("estimates"),
        ).alias(name)
        for name in measures
    )
    estimates = F.explode(
        F.map_from_arrays(F.lit(list(percentiles)), "estimates")
    ).alias("percentile", "estimate")
    return (
        explode_cases(
            df.groupBy(group_col).agg(*agg_exprs), [group_col], map(F.col, measures)
        )
        .select("*", estimates)
        .select(group_col, "measure", "percentile", "value_count", "estimate")
    )
