"""Automated cutover sign-off gates for one or more candidate versions of the targets."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from landfall.defects.tracker import evaluate_defect_gate
from landfall.functions.logic import total, verdict
from landfall.loading.targets import store_targets
from landfall.operators.frames import union_all
from landfall.reconciliation.counts import count_staging_outcomes, explain_delta
from landfall.reconciliation.deliveries import check_manifest
from landfall.reconciliation.totals import compare_totals, compute_source_totals
from landfall.session import map_concurrently
from landfall.sources.scratch import COMPACT_WRITE_OPTIONS, scratch_scope
from landfall.sources.warehouse import Warehouse
from landfall.spec import ControlTotal, Run, Tables
from landfall.validation.exceptions import find_exceptions

# Gate numbers on the sign-off checklist. The gates in between are manual reviews.
EXTRACT_COMPLETE = 1
DEFECTS_CLOSED = 5
ROWS_BALANCED = 6
TOTALS_MATCHED = 7

# Stored target tables, keyed by version name.
Versions = Mapping[str, Tables]


def store_versions(
    warehouse: Warehouse, snapshots: Mapping[str, Tables], run: Run
) -> Versions:
    """Build and write one version of the targets for each named staging snapshot."""
    sections = {
        name: warehouse.section(name, **COMPACT_WRITE_OPTIONS) for name in snapshots
    }
    return map_concurrently(
        warehouse.spark,
        snapshots,
        lambda name: store_targets(sections[name], snapshots[name], run),
    )


def _union_version_metrics(
    versions: Versions, compute_metrics: Callable[[Tables], DataFrame]
) -> DataFrame:
    return union_all(
        compute_metrics(targets).select(F.lit(name).alias("target_version"), "*")
        for name, targets in versions.items()
    )


def reconcile_row_counts(staging: Tables, versions: Versions) -> DataFrame:
    """Check that each version's row counts, plus rejected and superseded records, equal the staging row counts."""
    outcome_counts_df = count_staging_outcomes(staging)
    return _union_version_metrics(
        versions, lambda targets: explain_delta(outcome_counts_df, targets)
    )


def reconcile_control_totals(
    staging: Tables, versions: Versions, control: ControlTotal
) -> DataFrame:
    """Check that each version's control total matches the total recomputed from staging."""
    source_totals_df = compute_source_totals(staging[control.entity], control)
    return _union_version_metrics(
        versions,
        lambda targets: compare_totals(
            source_totals_df, targets[control.entity], control
        ),
    )


@scratch_scope()
def evaluate_gates(
    evidence_store: Warehouse,
    staging: Tables,
    versions: Versions,
    control: ControlTotal,
    manifest: DataFrame,
    tracker: DataFrame,
    today: date,
    loaded: Tables | None = None,
) -> DataFrame:
    """Write each gate's evidence table and count its findings. A version is GO only if all of its gates pass.

    ``loaded`` is passed to ``find_exceptions``. The reconciliations always compute source metrics from staging alone.
    """
    evidence = evidence_store.write_all(
        {
            "extract_complete": check_manifest(staging, manifest),
            "defects_closed": evaluate_defect_gate(
                find_exceptions(staging, today, loaded), tracker
            ),
            "rows_balanced": reconcile_row_counts(staging, versions),
            "totals_matched": reconcile_control_totals(staging, versions, control),
        }
    )
    gate_specs = (
        (
            EXTRACT_COMPLETE,
            "extract_complete",
            F.count_if(F.col("outcome") != "complete"),
        ),
        (
            DEFECTS_CLOSED,
            "defects_closed",
            total(F.col("open_error_defects") + F.col("untracked_errors")),
        ),
        (ROWS_BALANCED, "rows_balanced", F.count_if(~F.col("balanced"))),
        (TOTALS_MATCHED, "totals_matched", F.count_if(~F.col("totals_match"))),
    )
    gate_dfs = []
    for gate_no, name, finding_count in gate_specs:
        agg_exprs = [F.lit(gate_no).alias("gate_no"), finding_count.alias("findings")]
        if "target_version" in evidence[name].columns:
            gate_dfs.append(evidence[name].groupBy("target_version").agg(*agg_exprs))
        else:
            gate_dfs.append(
                evidence[name]
                .agg(*agg_exprs)
                .withColumn("target_version", F.explode(F.lit(list(versions))))
            )
    return union_all(gate_dfs).select(
        "target_version",
        "gate_no",
        "findings",
        verdict(F.col("findings")).alias("gate_status"),
        verdict(F.sum("findings").over(Window.partitionBy("target_version"))).alias(
            "decision"
        ),
    )
