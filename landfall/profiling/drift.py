"""Data drift detection between earlier and later loads."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.functions.logic import total
from landfall.loading.keys import loaded_between
from landfall.operators.frames import union_all
from landfall.profiling.values import FIELD_KEY, field_list, unpivot_fields
from landfall.spec import Tables


def compute_drift(staging: Tables, cutoff: datetime) -> DataFrame:
    """Compare each field's value distribution between records loaded before ``cutoff`` and those loaded since.

    ``drift`` is the total variation distance between the two distributions, treating all blanks as a single value:
    0 if they are identical, 1 if they are disjoint, and null if either side has no records.
    """
    is_early = loaded_between(None, cutoff)
    row_counts_df = union_all(
        staged_df.agg(
            F.lit(entity.name).alias("entity"),
            F.count_if(is_early).alias("early_rows"),
            F.count_if(~is_early).alias("late_rows"),
        )
        for entity, staged_df in staging.items()
    )
    fields_df = field_list(staging).join(row_counts_df, "entity")
    value_counts_df = (
        unpivot_fields(staging, is_early.alias("is_early"))
        .groupBy("field_no", "value")
        .agg(
            F.count_if("is_early").alias("early"),
            F.count_if(~F.col("is_early")).alias("late"),
        )
    )
    early_count = F.col("early")
    late_count = F.col("late")
    is_blank = F.col("value").isNull()
    frequency_diff = F.abs(
        F.try_divide(early_count, "early_rows") - F.try_divide(late_count, "late_rows")
    )
    # Placeholder rows keep the fields of empty tables in the output. The broadcast has only one row per declared field.
    return (
        union_all([value_counts_df, field_list(staging).select("field_no")])
        .join(F.broadcast(fields_df), "field_no")
        .groupBy(*FIELD_KEY, "early_rows", "late_rows")
        .agg(
            total(early_count, where=is_blank).alias("early_blank"),
            total(late_count, where=is_blank).alias("late_blank"),
            F.count_if(~is_blank & (early_count == 0)).alias("new_values"),
            F.count_if(~is_blank & (late_count == 0)).alias("vanished_values"),
            F.when(F.sum(frequency_diff) > 2, 1.0)
            .otherwise(F.sum(frequency_diff) / 2)
            .alias("drift"),
        )
    )
