"""Financial control totals. Amounts are decimals, so sums do not depend on partitioning."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.functions.logic import total
from landfall.loading.keys import has_keys
from landfall.loading.targets import conform, target_rows
from landfall.operators.frames import explode_cases, merge_metrics, union_all
from landfall.sources.tables import local_table
from landfall.spec import ERROR, WARN, ControlTotal, Tables
from landfall.validation.rules import check_staged_entity

BRIDGE_COMPONENTS = ("rejected", "superseded", "error", "warning", "clean")


def compute_control_totals(
    df: DataFrame, control: ControlTotal, side: str
) -> DataFrame:
    """Return one row with the count (``<side>_rows``) and sum (``<side>_total``) of in-scope conformed rows."""
    return df.agg(
        F.count_if(control.covers).alias(f"{side}_rows"),
        control.sum.alias(f"{side}_total"),
    )


def compute_source_totals(staged: DataFrame, control: ControlTotal) -> DataFrame:
    """Recompute the control totals from staging, without reading any target table."""
    return compute_control_totals(
        target_rows(staged, control.entity, control.columns), control, "source"
    )


def compare_totals(
    source_totals: DataFrame, target_df: DataFrame, control: ControlTotal
) -> DataFrame:
    """Compare the output of ``compute_source_totals`` with the same totals for a stored fact table."""
    metrics = merge_metrics(
        [source_totals, compute_control_totals(target_df, control, "target")]
    )
    difference = F.col("source_total") - F.col("target_total")
    return metrics.select(
        "source_rows",
        "target_rows",
        "source_total",
        "target_total",
        difference.alias("difference"),
        (difference == 0).alias("totals_match"),
    )


def build_total_bridge(
    staging: Tables, control: ControlTotal, today: date
) -> DataFrame:
    """Break down the total of all staged records by ``BRIDGE_COMPONENTS``; the last three sum to the target total.

    Every accepted record is first counted as superseded. Records retained by deduplication are then subtracted
    and added to their own component, which avoids a join between the staged and deduplicated records.
    """
    entity, amount = control.entity, control.amount
    aggs = [F.count_if(control.covers).alias("record_count"), control.sum.alias(amount)]
    initial_status = F.when(has_keys(entity), "superseded").otherwise("rejected")
    baseline = (
        conform(staging[entity].withColumn("component", initial_status), entity)
        .groupBy("component")
        .agg(*aggs)
    )

    checked = check_staged_entity(staging, entity, today, control.columns)
    status = (
        F.when(checked.breaks(ERROR), "error")
        .when(checked.breaks(WARN), "warning")
        .otherwise("clean")
    )
    addition = F.struct("component", "record_count", amount)
    reversal = F.struct(
        F.lit("superseded").alias("component"),
        *((-F.col(name)).alias(name) for name in ("record_count", amount)),
    )
    adjustments = explode_cases(
        checked.rows.groupBy(status.alias("component")).agg(*aggs),
        [],
        [addition, reversal],
    )

    components = local_table(
        baseline.sparkSession,
        [(name,) for name in BRIDGE_COMPONENTS],
        "component string",
    )
    entries = union_all([components, baseline, adjustments])
    return entries.groupBy("component").agg(
        total("record_count").alias("record_count"), total(amount).alias(amount)
    )


def roll_up(
    df: DataFrame, levels: Sequence[str], amount_cols: Sequence[str]
) -> DataFrame:
    """Compute ``row_count`` and exact sums for every prefix of ``levels``, with the prefix length as ``depth``.

    Nulls form their own group, and the grand total is returned even for empty input. Rows are pre-aggregated
    at the finest grain, so only the aggregates are replicated for each depth.
    """
    aggregated = df.groupBy(*levels).agg(
        F.count("*").alias("row_count"), *(F.sum(c).alias(c) for c in amount_cols)
    )
    sum_cols = ["row_count", *amount_cols]
    expanded = aggregated.withColumn(
        "depth", F.explode(F.lit(list(range(len(levels) + 1))))
    ).select(
        "depth",
        *(
            F.when(F.col("depth") > index, F.col(c)).alias(c)
            for index, c in enumerate(levels)
        ),
        *sum_cols,
    )
    grand_total = local_table(df.sparkSession, [(0,)], "depth int")
    return (
        union_all([expanded, grand_total])
        .groupBy("depth", *levels)
        .agg(*(total(c).alias(c) for c in sum_cols))
    )
