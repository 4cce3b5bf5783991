"""Defect tracker jobs for the retail migration. Each reads a directory of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.defects.tracker import (
    DEFECT_KEY_COLUMNS,
    compute_burndown,
    evaluate_defect_gate,
    sync_tracker,
)
from landfall.functions.text import cleaned
from landfall.retail import CUTOVER_RUN, FIRST_LOAD_DAY, read_staging
from landfall.sources.commits import KeyedTable
from landfall.sources.tables import read_table
from landfall.sources.warehouse import Warehouse
from landfall.validation.exceptions import find_exceptions


def defect_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check, per rule, that every error has a ticket and every blocking ticket is closed."""
    exceptions = find_exceptions(read_staging(spark, data_dir), CUTOVER_RUN.today)
    return evaluate_defect_gate(
        exceptions, read_table(spark, data_dir, "defect_tracker")
    )


def defect_tracker_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync a stored copy of the tracker with the run's exceptions and return every ticket with its merge outcome."""
    tracker = KeyedTable(Warehouse.scratch(spark), "defect_tracker", ["defect_id"])
    tracker.commit(read_table(spark, data_dir, "defect_tracker").distinct())
    changes = sync_tracker(
        tracker,
        find_exceptions(read_staging(spark, data_dir), CUTOVER_RUN.today),
        CUTOVER_RUN,
    )
    outcome = F.coalesce("merge_outcome", F.lit("kept"))
    return (
        tracker.read()
        .join(changes, "defect_id", "left")
        .select(
            "defect_id",
            F.when(outcome != "raised", F.col("defect_id")).alias("prior_id"),
            *(cleaned(name).alias(name) for name in (*DEFECT_KEY_COLUMNS, "status")),
            "date_raised",
            "date_resolved",
            outcome.alias("merge_outcome"),
        )
    )


def defect_burndown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's daily backlog of blocking defects from the first load to the cutover."""
    return compute_burndown(
        read_table(spark, data_dir, "defect_tracker"), FIRST_LOAD_DAY, CUTOVER_RUN.today
    )
