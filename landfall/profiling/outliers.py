"""Detection of high outliers within peer groups, such as a quantity entered with an extra digit."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.operators.frames import explode_cases
from landfall.operators.joins import lookup_join
from landfall.operators.quantiles import exact_quantiles
from landfall.sources.scratch import materialize


def find_high_outliers(
    df: DataFrame,
    key: str,
    peer_group: str,
    fields: Sequence[str],
    factor: float = 50,
    min_peers: int = 5,
) -> DataFrame:
    """Return values that are at least ``factor`` times the exact median of their group's positive values."""
    field_structs = (
        F.struct(F.lit(name).alias("field"), F.col(name).cast("double").alias("value"))
        for name in fields
    )
    projected = materialize(df.select(key, peer_group, *fields))
    positive_values = explode_cases(projected, [key, peer_group], field_structs).filter(
        F.col("value") > 0
    )
    group_cols = [peer_group, "field"]
    counts = positive_values.groupBy(*group_cols, "value").agg(
        F.count("*").alias("records")
    )
    medians = exact_quantiles(
        counts, group_cols, {"median_value": Fraction(1, 2)}
    ).filter(F.col("value_count") >= min_peers)
    return (
        lookup_join(positive_values, medians, group_cols, "inner")
        .filter(F.col("value") >= factor * F.col("median_value"))
        .select(
            key,
            "field",
            peer_group,
            F.col("value").alias("observed_value"),
            "median_value",
            F.col("value_count").alias("peer_count"),
        )
    )
