"""Exact statistics for numeric staging fields."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.functions.logic import total
from landfall.functions.numbers import parse_number
from landfall.loading.previews import fields_converted_by, staged_cells
from landfall.operators.frames import merge_metrics
from landfall.operators.quantiles import exact_quantiles
from landfall.profiling.values import FIELD_KEY
from landfall.sources.scratch import materialize
from landfall.sources.tables import local_table
from landfall.spec import Integer, Number, Tables

QUARTILES = {"p25": Fraction(1, 4), "p50": Fraction(1, 2), "p75": Fraction(3, 4)}


def _compute_moments(counts: DataFrame) -> DataFrame:
    """Compute counts, range, mean and population standard deviation per field.

    Deviations are computed in a second pass, after the mean, and scaled by the largest absolute value.
    This avoids catastrophic cancellation and overflow when a field contains a value such as 1e300.
    """
    group_cols = list(FIELD_KEY)
    value = F.col("value")
    records = F.col("records")
    ranges = counts.groupBy(*group_cols).agg(
        F.sum(records).alias("value_count"),
        total(records, where=value < 0).alias("negative_values"),
        total(records, where=value == 0).alias("zero_values"),
        F.min(value).alias("min_value"),
        F.max(value).alias("max_value"),
    )
    weight = records / F.col("value_count")
    scale = F.greatest(F.abs("min_value"), F.abs("max_value"))
    # Both broadcast tables have only one row per declared field.
    means = (
        counts.join(F.broadcast(ranges), group_cols)
        .groupBy(*ranges.columns)
        .agg(F.sum(value * weight).alias("mean_value"))
    )
    deviation = F.try_divide(value, scale) - F.try_divide("mean_value", scale)
    std_dev = F.sqrt(total(weight * deviation * deviation)) * scale
    return (
        counts.join(F.broadcast(means), group_cols)
        .groupBy(*means.columns)
        .agg(std_dev.alias("std_dev"))
    )


def numeric_stats(staging: Tables) -> DataFrame:
    """Compute sign counts, range, mean, standard deviation and exact quartiles for each numeric field.

    Values are profiled before truncation and defaults are applied.
    """
    numeric_fields = fields_converted_by(staging, Number, Integer)
    text_counts = (
        staged_cells(staging, numeric_fields)
        .groupBy("entity", F.col("field").alias("column_name"), "text")
        .count()
    )
    counts = materialize(
        text_counts.groupBy(*FIELD_KEY, parse_number(F.col("text")).alias("value")).agg(
            F.sum("count").alias("records")
        )
    ).dropna()
    field_keys = [
        (entity.name, field.name)
        for entity in staging
        for field in entity.fields
        if field in numeric_fields
    ]
    metrics = [
        local_table(
            counts.sparkSession, field_keys, "entity string, column_name string"
        ),
        _compute_moments(counts),
        exact_quantiles(counts, FIELD_KEY, QUARTILES).drop("value_count"),
    ]
    return merge_metrics(metrics, FIELD_KEY).fillna(
        0, ["value_count", "negative_values", "zero_values"]
    )
