"""Summary metrics and the cutover verdict for a completed load."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.functions.logic import total, verdict
from landfall.operators.frames import merge_metrics
from landfall.operators.joins import lookup_join
from landfall.spec import Model, Run, Tables
from landfall.validation.exceptions import severity_counts


def find_orphans(child_df: DataFrame, fk_col: str, parent_keys: DataFrame) -> DataFrame:
    """Return rows whose non-null foreign key is missing from the single-column ``parent_keys`` DataFrame."""
    non_null_df = child_df.dropna(subset=[fk_col])
    return lookup_join(
        non_null_df, parent_keys.toDF(fk_col), fk_col, "left_anti"
    ).select(*child_df.columns)


def count_orphans(
    child_df: DataFrame, fk_col: str, parent_keys: DataFrame, output_col: str
) -> DataFrame:
    """Return the ``find_orphans`` row count as a single row. Pre-aggregates so only one row per key is joined."""
    key_counts = child_df.groupBy(fk_col).agg(F.count("*").alias("_rows")).dropna()
    return key_counts.join(parent_keys.toDF(fk_col), fk_col, "left_anti").agg(
        total("_rows").alias(output_col)
    )


def compute_verdict(exceptions: DataFrame) -> DataFrame:
    """Return one row with the verdict and the error and warning counts. Only errors affect the verdict."""
    return severity_counts(exceptions).select(
        verdict(F.col("errors")).alias("verdict"), "errors", "warnings"
    )


def headline(
    model: Model, targets: Tables, exceptions: DataFrame, run: Run
) -> DataFrame:
    """Return one summary row: run ID, verdict, error and warning counts, control total and orphaned fact count."""
    control = model.control_total
    facts = targets[model.facts]
    parent = model.orphan_parent
    parent_keys = targets[parent].select(parent.natural_key)
    metrics = [
        compute_verdict(exceptions),
        facts.agg(control.sum.alias(control.name)),
        count_orphans(
            facts, model.orphan_field, parent_keys, f"orphan_{model.facts.name}"
        ),
    ]
    return merge_metrics(metrics).select(F.lit(run.run_id).alias("run_id"), "*")
