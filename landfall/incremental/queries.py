"""Incremental jobs for the retail migration. Each reads a directory of Parquet tables."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.incremental.target import IncrementalTarget
from landfall.loading.keys import loaded_between
from landfall.operators.frames import union_all
from landfall.retail import (
    CATCH_UP_CUTOFF,
    CUSTOMERS,
    CUTOVER_RUN,
    ORDERS,
    REHEARSAL_CUTOFF,
    read_staged,
    read_staging,
)
from landfall.session import map_concurrently
from landfall.sources.scratch import materialize
from landfall.sources.warehouse import Warehouse
from landfall.spec import Entity, Run
from landfall.spec.entities import LOADED_AT, POSITION

REHEARSAL_RUN = Run(CUTOVER_RUN.started_at - timedelta(hours=1))


def _create_rehearsal_target(staged: DataFrame, entity: Entity) -> IncrementalTarget:
    """Create a target populated with the rehearsal load."""
    target = IncrementalTarget(Warehouse.scratch(staged.sparkSession), entity)
    target.merge(staged.filter(loaded_between(None, REHEARSAL_CUTOFF)), REHEARSAL_RUN)
    return target


def fact_orders_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the rehearsal orders, upsert the two later batches, then replay the catch-up batch.

    The outcome is derived from each row: inserts have higher surrogate keys, and updates the later run's timestamp.
    """
    catch_up_filter = loaded_between(REHEARSAL_CUTOFF, CATCH_UP_CUTOFF)
    final_filter = loaded_between(CATCH_UP_CUTOFF, None)
    staged = read_staged(spark, data_dir, ORDERS)
    target = _create_rehearsal_target(staged, ORDERS)
    is_new = F.col(ORDERS.surrogate_key) > target.read().count()
    for batch_filter in (catch_up_filter, final_filter, catch_up_filter):
        target.merge(staged.filter(batch_filter), CUTOVER_RUN)
    is_unchanged = F.col(LOADED_AT) == F.lit(REHEARSAL_RUN.started_at)
    outcome = (
        F.when(is_new, "inserted").when(is_unchanged, "kept").otherwise("replaced")
    )
    return target.read().select(
        *ORDERS.columns, *POSITION, outcome.alias("merge_outcome")
    )


def dim_customers_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the rehearsal customers and upsert all later records, preserving existing surrogate keys."""
    staged = read_staged(spark, data_dir, CUSTOMERS)
    key = CUSTOMERS.natural_key
    target = _create_rehearsal_target(staged, CUSTOMERS)
    current_attrs = F.struct(*CUSTOMERS.attribute_names)
    previous_attrs = F.col("_then")
    rehearsal_snapshot = materialize(
        target.read().select(key, current_attrs.alias("_then"))
    )
    target.merge(staged.filter(loaded_between(REHEARSAL_CUTOFF, None)), CUTOVER_RUN)
    outcome = (
        F.when(previous_attrs.isNull(), "inserted")
        .when(previous_attrs == current_attrs, "unchanged")
        .otherwise("updated")
    )
    merged = target.read().join(rehearsal_snapshot, key, "left")
    return merged.select(
        CUSTOMERS.surrogate_key, *CUSTOMERS.columns, outcome.alias("merge_outcome")
    )


def load_rollback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all targets, roll back the catch-up batch, and return the rows that were restored or deleted."""
    staging = read_staging(spark, data_dir)
    warehouse = Warehouse.scratch(spark)

    def load_and_roll_back(entity: Entity) -> DataFrame:
        target = IncrementalTarget(warehouse, entity)
        target.merge(staging[entity], CUTOVER_RUN)
        changes = target.roll_back(
            staging[entity],
            loaded_between(REHEARSAL_CUTOFF, CATCH_UP_CUTOFF),
            CUTOVER_RUN,
        )
        surrogate_key = F.col(entity.surrogate_key).alias("surrogate_key")
        return changes.select(*entity.identity, surrogate_key, "outcome", *POSITION)

    return union_all(map_concurrently(spark, staging, load_and_roll_back).values())
