"""Row count reconciliation between staging and target."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.functions.logic import total
from landfall.functions.text import cleaned
from landfall.loading.keys import has_keys
from landfall.operators.frames import merge_metrics, union_all
from landfall.spec import Entity, Tables


def count_rows(tables: Tables, count_col: str) -> DataFrame:
    """Return the row count of each entity's table, including empty tables."""
    return union_all(
        df.agg(F.lit(entity.name).alias("entity"), F.count("*").alias(count_col))
        for entity, df in tables.items()
    )


def compare_counts(staging: Tables, targets: Tables) -> DataFrame:
    """Return the staging and target row counts and their difference per entity."""
    counts = merge_metrics(
        [count_rows(staging, "staging_rows"), count_rows(targets, "target_rows")],
        ["entity"],
    )
    delta = F.col("staging_rows") - F.col("target_rows")
    note = F.when(delta == 0, "balanced").otherwise("dedup + rejected records")
    return counts.withColumns({"delta": delta, "note": note})


def _count_entity_outcomes(staged: DataFrame, entity: Entity) -> DataFrame:
    key, record_count = F.col("key"), F.col("count")
    key_counts = staged.groupBy(
        F.when(has_keys(entity), cleaned(entity.natural_key)).alias("key")
    ).count()
    return key_counts.agg(
        F.lit(entity.name).alias("entity"),
        total(record_count).alias("staging_rows"),
        total(record_count, where=key.isNull()).alias("rejected_rows"),
        total(record_count - 1, where=key.isNotNull()).alias("superseded_rows"),
    )


def count_staging_outcomes(staging: Tables) -> DataFrame:
    """Count total, rejected (missing key) and superseded records per entity, using only staging data."""
    return union_all(
        _count_entity_outcomes(staged, entity) for entity, staged in staging.items()
    )


def explain_delta(staging_outcomes: DataFrame, targets: Tables) -> DataFrame:
    """Reconcile ``count_staging_outcomes`` with stored targets, reporting any remainder as ``unexplained_rows``."""
    counts = merge_metrics(
        [staging_outcomes, count_rows(targets, "target_rows")], ["entity"]
    )
    unexplained = (
        F.col("staging_rows")
        - F.col("rejected_rows")
        - F.col("superseded_rows")
        - F.col("target_rows")
    )
    return counts.withColumns(
        {"unexplained_rows": unexplained, "balanced": unexplained == 0}
    )
