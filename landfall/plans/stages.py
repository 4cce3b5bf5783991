"""The five migration stages. Each overwrites its own output tables and its own partition of the control tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.loading.targets import store_targets
from landfall.operators.frames import repartition_if_small
from landfall.plans.run_log import RUN_LOG, write_metrics
from landfall.profiling.columns import find_incomplete_columns
from landfall.reconciliation.counts import compare_counts, count_rows
from landfall.reconciliation.summary import headline
from landfall.session import run_concurrently, map_concurrently
from landfall.sources.scratch import scratch_scope
from landfall.sources.warehouse import Warehouse
from landfall.spec import Entity, Model, Run, Tables
from landfall.spec.entities import POSITION
from landfall.validation.exceptions import (
    EXCEPTION_REPORT,
    EXCEPTIONS,
    count_by_rule,
    gather_exceptions,
    number_exceptions,
    write_exception_report,
)
from landfall.validation.rules import CheckedRows

PROFILE = "profile"
INCOMPLETE_COLUMNS = "incomplete_columns"
RECON_SUMMARY = "recon_summary"
ROW_COUNTS = "recon_row_counts"
RULE_COUNTS = "exceptions_by_rule"


def profile(
    warehouse: Warehouse, profile_df: DataFrame, entities: Sequence[Entity], run: Run
) -> DataFrame:
    """Write a staging or file profile, export the profile and incomplete-column reports, and log source row counts."""
    stored_df = warehouse.write(PROFILE, profile_df)
    load_order = F.array_position(
        F.lit([entity.name for entity in entities]), F.col("entity")
    )
    sorted_df = stored_df.orderBy(
        load_order,
        *(name for name in ("file_name", "ordinal") if name in stored_df.columns),
    )
    source_counts_df = stored_df.filter(F.col("ordinal") == 1).select(
        "entity", "total_rows"
    )
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.write_report(PROFILE, sorted_df),
        lambda: warehouse.write_report(
            INCOMPLETE_COLUMNS, find_incomplete_columns(sorted_df)
        ),
        lambda: write_metrics(
            warehouse, run, "profile", entities, {"source_rows": source_counts_df}
        ),
    )
    return stored_df


def _log_staging(warehouse: Warehouse, staging: Tables, run: Run) -> None:
    write_metrics(
        warehouse,
        run,
        "load_staging",
        list(staging),
        {"rows_loaded": count_rows(staging, "rows")},
    )


def load_staging(
    warehouse: Warehouse, staging: Tables, run: Run
) -> dict[Entity, DataFrame]:
    """Write the records unchanged to one staging table per entity, and log the row counts."""

    def write_staging_table(entity: Entity) -> DataFrame:
        return warehouse.write(
            entity.staging_table, repartition_if_small(staging[entity], *POSITION)
        )

    stored_tables = map_concurrently(warehouse.spark, staging, write_staging_table)
    _log_staging(warehouse, stored_tables, run)
    return stored_tables


def _store_rejects(warehouse: Warehouse, staging: Tables, run: Run) -> DataFrame:
    return warehouse.write(
        EXCEPTIONS, number_exceptions(gather_exceptions(staging, []), run), "transform"
    )


def _log_transform(
    warehouse: Warehouse, targets: Tables, rejects_df: DataFrame, run: Run
) -> None:
    metrics = {
        "target_rows": count_rows(targets, "rows"),
        "skipped_rows": rejects_df.groupBy("entity").count(),
    }
    write_metrics(warehouse, run, "transform", list(targets), metrics)


@scratch_scope()
def transform(
    warehouse: Warehouse, staging: Tables, run: Run
) -> dict[Entity, DataFrame]:
    """Write the target tables and the key rejects, and log the row counts of both."""
    targets, rejects_df = run_concurrently(
        warehouse.spark,
        lambda: store_targets(warehouse, staging, run),
        lambda: _store_rejects(warehouse, staging, run),
    )
    _log_transform(warehouse, targets, rejects_df, run)
    return targets


@scratch_scope()
def recount(warehouse: Warehouse, staging: Tables, targets: Tables, run: Run) -> None:
    """Refresh the key rejects and logged row counts after incremental loads have been merged."""
    _log_staging(warehouse, staging, run)
    _log_transform(warehouse, targets, _store_rejects(warehouse, staging, run), run)


@scratch_scope()
def validate(
    warehouse: Warehouse, checked: Sequence[CheckedRows], run: Run, first_id: int = 1
) -> DataFrame:
    """Write violations as exceptions numbered from ``first_id``, and log their counts. Targets are not modified."""
    exceptions_df = warehouse.write(
        EXCEPTIONS,
        number_exceptions(gather_exceptions({}, checked), run, first_id),
        "validate",
    )
    entities = [result.entity for result in checked]
    write_metrics(
        warehouse,
        run,
        "validate",
        entities,
        {"exceptions": exceptions_df.groupBy("entity").count()},
    )
    return exceptions_df


def reconcile(
    warehouse: Warehouse,
    model: Model,
    staging: Tables,
    targets: Tables,
    exceptions_df: DataFrame,
    run: Run,
) -> None:
    """Write the summary, row counts and exception counts by rule as tables and CSV, plus the exception report."""
    reports = {
        RECON_SUMMARY: headline(model, targets, exceptions_df, run),
        ROW_COUNTS: compare_counts(staging, targets),
        RULE_COUNTS: count_by_rule(exceptions_df),
    }

    def publish_report(name: str) -> None:
        report_df = (
            reports[name].drop("run_id").select(F.lit(run.run_id).alias("run_id"), "*")
        )
        warehouse.write_report(name, warehouse.write(name, report_df))

    run_concurrently(
        warehouse.spark,
        lambda: map_concurrently(warehouse.spark, reports, publish_report),
        lambda: write_exception_report(warehouse, exceptions_df),
    )


def clear_stage_outputs(
    warehouse: Warehouse, stage: str, entities: Sequence[Entity]
) -> None:
    """Truncate a stage's reports and tables, starting with the cutover decision."""
    recon_tables = [RECON_SUMMARY, ROW_COUNTS, RULE_COUNTS]
    reports_by_stage = {
        "profile": [PROFILE, INCOMPLETE_COLUMNS],
        "reconcile": [*recon_tables, EXCEPTION_REPORT],
    }
    tables_by_stage = {
        "profile": [PROFILE],
        "load_staging": [entity.staging_table for entity in entities],
        "transform": [entity.target_table for entity in entities],
        "reconcile": recon_tables,
    }
    for name in reports_by_stage.get(stage, ()):
        warehouse.empty_report(name)
    for name in tables_by_stage.get(stage, ()):
        warehouse.empty(name)
    for name in (EXCEPTIONS, RUN_LOG):
        warehouse.empty(name, stage)
