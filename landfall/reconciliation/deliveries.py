"""Reconciliation by extract file and by cutover wave."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.functions.logic import total, verdict
from landfall.loading.keys import has_keys
from landfall.operators.frames import merge_metrics, union_all
from landfall.spec import ERROR, WARN, ControlTotal, Entity, Rule, Tables
from landfall.validation.rules import check_staged_entity

FILE_KEY = ["entity", "file_name"]
UNASSIGNED_WAVE = "unassigned"


def get_latest_manifest_entries(manifest: DataFrame) -> DataFrame:
    """Return ``wave`` and ``declared_rows`` from the latest manifest entry for each entity and file."""
    latest = F.max_by(F.struct("wave", "declared_rows"), "manifest_id")
    return (
        manifest.groupBy(*FILE_KEY)
        .agg(latest.alias("latest"))
        .select(*FILE_KEY, "latest.*")
    )


def check_manifest(staging: Tables, manifest: DataFrame) -> DataFrame:
    """Compare declared and landed row counts for every file in either the manifest or staging."""
    landed_counts = union_all(
        staged.groupBy(
            F.lit(entity.name).alias("entity"), F.col("_source_file").alias("file_name")
        ).count()
        for entity, staged in staging.items()
    )
    files = (
        get_latest_manifest_entries(manifest)
        .withColumn("declared", F.lit(True))
        .join(landed_counts, FILE_KEY, "full")
    )
    landed_rows = F.coalesce("count", F.lit(0))
    declared_rows = F.col("declared_rows")
    outcome = (
        F.when(F.col("declared").isNull(), "undeclared")
        .when(landed_rows == declared_rows, "complete")
        .when(landed_rows == 0, "missing")
        .when(declared_rows.isNull(), "uncounted")
        .when(landed_rows < declared_rows, "short")
        .otherwise("over")
    )
    return files.select(
        *FILE_KEY,
        "wave",
        declared_rows,
        landed_rows.alias("landed_rows"),
        outcome.alias("outcome"),
    )


def _exception_metrics(
    entity: Entity, rule_count_cols: Mapping[Rule, str]
) -> dict[str, Column]:
    """Derive a file's ``errors``, ``warnings`` and ``top_rule`` from ``rejected_rows`` and the per-rule counts."""
    violations = [(entity.key_rule_id, ERROR, F.col("rejected_rows"))]
    violations += [
        (rule.rule_id, rule.severity, F.col(name))
        for rule, name in rule_count_cols.items()
    ]

    def count_violations(target_severity: str) -> Column:
        return sum(
            (count for _, severity, count in violations if severity == target_severity),
            F.lit(0),
        )

    sort_keys = (
        F.when(
            count > 0,
            F.struct((-count).alias("order"), F.lit(rule_id).alias("rule_id")),
        )
        for rule_id, _, count in violations
    )
    top_rule = F.array_min(F.array(*sort_keys))["rule_id"]
    return {
        "errors": count_violations(ERROR),
        "warnings": count_violations(WARN),
        "top_rule": top_rule,
    }


def _compute_entity_file_outcomes(
    staging: Tables, entity: Entity, today: date, control: ControlTotal | None
) -> DataFrame:
    validated = check_staged_entity(
        staging, entity, today, control.columns if control else ()
    )
    has_error = validated.breaks(ERROR)
    rule_count_cols = {
        rule: f"_broke_{index}" for index, rule in enumerate(entity.rules)
    }
    staging_metrics = (
        staging[entity]
        .groupBy("_source_file")
        .agg(
            F.count("*").alias("staging_rows"),
            F.count_if(~has_keys(entity)).alias("rejected_rows"),
        )
    )
    target_metrics = validated.rows.groupBy("_source_file").agg(
        F.count("*").alias("target_rows"),
        F.count_if(has_error).alias("error_rows"),
        F.count_if(~has_error & validated.breaks(WARN)).alias("warning_rows"),
        *(
            F.count_if(validated.broken[rule]).alias(name)
            for rule, name in rule_count_cols.items()
        ),
        *([control.sum.alias(control.name)] if control else []),
    )
    derived_cols = {
        "entity": F.lit(entity.name),
        "superseded_rows": F.col("staging_rows")
        - F.col("rejected_rows")
        - F.col("target_rows"),
        **_exception_metrics(entity, rule_count_cols),
    }
    return (
        merge_metrics([staging_metrics, target_metrics], ["_source_file"])
        .fillna(0)
        .withColumns(derived_cols)
        .drop(*rule_count_cols.values())
    )


def compute_file_outcomes(
    staging: Tables, today: date, control: ControlTotal | None = None
) -> DataFrame:
    """Count each file's records by outcome.

    A loaded row and its violations are attributed to the source file of the record that survived deduplication.
    """
    return union_all(
        _compute_entity_file_outcomes(
            staging,
            entity,
            today,
            control if control and control.entity is entity else None,
        )
        for entity in staging
    )


def score_files(staging: Tables, today: date) -> DataFrame:
    """Return each file's row counts by outcome, failure rate (rejected or error rows) and most violated rule."""
    return compute_file_outcomes(staging, today).select(
        "entity",
        "_source_file",
        "staging_rows",
        "rejected_rows",
        "superseded_rows",
        "error_rows",
        "warning_rows",
        (F.col("target_rows") - F.col("error_rows") - F.col("warning_rows")).alias(
            "clean_rows"
        ),
        ((F.col("rejected_rows") + F.col("error_rows")) / F.col("staging_rows")).alias(
            "failure_rate"
        ),
        "top_rule",
    )


def reconcile_waves(
    staging: Tables, manifest: DataFrame, control: ControlTotal, today: date
) -> DataFrame:
    """Return each wave's row counts, exception counts, control total and verdict. Deduplication spans all waves."""
    file_outcomes = compute_file_outcomes(staging, today, control).withColumnRenamed(
        "_source_file", "file_name"
    )
    metric_cols = (
        "staging_rows",
        "rejected_rows",
        "superseded_rows",
        "target_rows",
        "errors",
        "warnings",
        control.name,
    )
    return (
        file_outcomes.join(get_latest_manifest_entries(manifest), FILE_KEY, "left")
        .groupBy(F.coalesce("wave", F.lit(UNASSIGNED_WAVE)).alias("wave"))
        .agg(*(total(name).alias(name) for name in metric_cols))
        .withColumn("verdict", verdict(F.col("errors")))
    )
