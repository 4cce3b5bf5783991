"""Repair unknown codes and mistyped foreign keys in a copy of the targets, then validate that copy."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.functions.text import clean_text, cleaned
from landfall.loading.keys import survivors
from landfall.loading.mapping import code_lookup
from landfall.loading.targets import conform, trim_fields
from landfall.matching.suggestions import suggest_keys
from landfall.operators.frames import explode_cases, merge_metrics, union_all
from landfall.operators.joins import lookup_join, sparse_join, split_by_candidate_keys
from landfall.plans.migration import Migration
from landfall.reconciliation.summary import headline
from landfall.session import map_concurrently
from landfall.sources.scratch import COMPACT_WRITE_OPTIONS, materialize, scratch_scope
from landfall.spec import Entity, Tables
from landfall.spec.entities import LOADED_AT, POSITION
from landfall.validation.exceptions import (
    EXCEPTIONS,
    gather_exceptions,
    number_exceptions,
)
from landfall.validation.rules import check_targets, get_target_keys

REPAIRED = "repaired"
CELL_KEY = ["entity", "natural_key", "field"]


def _with_foreign_key_fixes(
    staged_df: DataFrame, entity: Entity, targets: Tables
) -> DataFrame:
    """Add the suggested parent key for orphan keys as ``_fix_<field>``. Records with known parents are not shuffled."""
    if not entity.parents:
        return staged_df
    suggestions_df = materialize(
        suggest_keys(targets[entity], entity, get_target_keys(targets)).filter(
            "unambiguous"
        )
    )
    lookups = [
        suggestions_df.filter(F.col("entity") == parent)
        .select("orphan_key", "row_count", "candidate_key")
        .toDF(f"_key_{name}", f"_uses_{name}", f"_fix_{name}")
        for name, parent in entity.parents.items()
    ]
    join_keys = {f"_key_{name}": cleaned(name) for name in entity.parents}
    return sparse_join(staged_df.withColumns(join_keys), lookups, POSITION)


def _with_fixes(
    migration: Migration,
    entity: Entity,
    codes_df: DataFrame,
    code_fields: Collection[str],
) -> DataFrame:
    """Return deduplicated, trimmed records with their surrogate key and any replacement values in ``_fix_<field>``."""
    staged_df = migration.staging()[entity]
    targets = migration.targets()
    key = entity.natural_key
    target_keys_df = targets[entity].select(key, entity.surrogate_key, LOADED_AT)
    columns = [*entity.field_names, *(f"_fix_{name}" for name in entity.parents)]
    df = survivors(
        _with_foreign_key_fixes(staged_df, entity, targets), entity, columns
    ).join(target_keys_df.hint("merge"), key)
    df = trim_fields(df, entity)
    trimmed_staged_df = trim_fields(staged_df, entity)
    for field in (field for field in entity.fields if field.name in code_fields):
        fix_col = f"_fix_{field.name}"
        join_keys = {"_spelling": F.lower(field.name)}
        lookup_df = (
            codes_df.filter(F.col("code_set") == field.name)
            .drop("code_set")
            .toDF(*join_keys, fix_col)
        )
        df = lookup_join(
            df.withColumns(join_keys),
            lookup_df,
            list(join_keys),
            census=trimmed_staged_df.withColumns(join_keys),
        )
        df = df.withColumn(
            fix_col,
            F.when(~field.conversion.recognizes(F.col(field.name)), F.col(fix_col)),
        )
    return materialize(df, **COMPACT_WRITE_OPTIONS)


def _build_repaired_target(df: DataFrame, entity: Entity) -> DataFrame:
    fixes = {
        name: F.coalesce(f"_fix_{name}", name)
        for name in entity.field_names
        if f"_fix_{name}" in df.columns
    }
    return conform(df.withColumns(fixes), entity)


def _find_effective_repairs(df: DataFrame, entity: Entity) -> DataFrame:
    """Return one row per fix that changes a target value, with the record's key and source position."""
    cases = []
    for field in (
        field for field in entity.fields if f"_fix_{field.name}" in df.columns
    ):
        fix_col = F.col(f"_fix_{field.name}")
        new_value = field.conversion.apply(clean_text(fix_col))
        source_cols = F.lit(field.name).alias("field"), F.col(field.name).alias(
            "source_value"
        )
        is_changed = fix_col.isNotNull() & ~new_value.eqNullSafe(field.converted)
        cases.append(
            F.when(
                is_changed,
                F.struct(*source_cols, new_value.cast("string").alias("new_value")),
            )
        )
    return explode_cases(
        df,
        [*entity.identity, *POSITION],
        cases,
        "field string, source_value string, new_value string",
    )


def _get_original_violations(
    df: DataFrame, entity: Entity, violations_df: DataFrame
) -> DataFrame:
    values_by_field = F.create_map(
        *(expr for name in entity.field_names for expr in (F.lit(name), F.col(name)))
    )
    entity_violations_df = violations_df.filter(F.col("entity") == entity.name)
    candidates_df, _ = split_by_candidate_keys(
        df,
        entity_violations_df.select("natural_key").toDF(entity.natural_key),
        [entity.natural_key],
    )
    joined_df = entity_violations_df.join(
        candidates_df.select(*entity.identity, values_by_field.alias("texts")),
        CELL_KEY[:2],
    )
    source_value = F.try_element_at("texts", "field").alias("source_value")
    return joined_df.select(
        *CELL_KEY, source_value, F.col("rule_id").alias("rule_before")
    )


@scratch_scope()
def remediate(
    migration: Migration, synonyms: DataFrame, code_fields: Collection[str]
) -> DataFrame:
    """Repair a validated run and return each changed or invalid field, with the rule it violated before and after.

    Unknown values in ``code_fields`` are mapped to their canonical form using the code set named after the field.
    Orphan foreign keys are replaced with the closest parent key within edit distance 1, if that match is unambiguous.
    The run's original tables are not modified. The ``repaired`` section receives the targets with the same surrogate
    keys, the ``repairs`` table with lineage, the remaining exceptions, and a report of summary metrics before and after.
    """
    model = migration.model
    run = migration.run
    repair_store = migration.warehouse.section(REPAIRED)
    spark = repair_store.spark
    targets = migration.targets()
    exceptions_df = migration.exceptions()
    codes_df = code_lookup(synonyms)
    records = map_concurrently(
        spark,
        targets,
        lambda entity: _with_fixes(migration, entity, codes_df, code_fields),
    )

    def write_repaired_target(entity: Entity) -> DataFrame:
        return repair_store.write(
            entity.target_table,
            _build_repaired_target(records[entity], entity)[targets[entity].columns],
        )

    repaired_targets = map_concurrently(spark, targets, write_repaired_target)
    repairs_df = repair_store.write(
        "repairs",
        union_all(
            _find_effective_repairs(df, entity) for entity, df in records.items()
        ),
    )
    raw_exceptions_df = gather_exceptions(
        migration.staging(), check_targets(repaired_targets, run.today).values()
    )
    remaining_df = repair_store.write(
        EXCEPTIONS, number_exceptions(raw_exceptions_df, run)
    )
    versions = {
        "before": (targets, exceptions_df),
        "after": (repaired_targets, remaining_df),
    }
    summaries = (
        headline(model, *versions[name], run).select(F.lit(name).alias("repair"), "*")
        for name in versions
    )
    repair_store.write_report("repair_summary", union_all(summaries).coalesce(1))

    is_violation = F.col("source_row").isNull()
    cell_dfs = [
        *(
            _get_original_violations(df, entity, exceptions_df.filter(is_violation))
            for entity, df in records.items()
        ),
        repairs_df.drop(*POSITION).withColumn("repaired", F.lit(True)),
        remaining_df.filter(is_violation).select(
            *CELL_KEY, F.col("rule_id").alias("rule_after")
        ),
    ]
    outcomes_df = (
        merge_metrics(cell_dfs, CELL_KEY)
        .fillna(False, "repaired")
        .filter("repaired OR rule_before IS NOT NULL")
    )
    output_cols = [
        *CELL_KEY,
        "source_value",
        "repaired",
        "new_value",
        "rule_before",
        "rule_after",
    ]
    return repair_store.write("outcomes", outcomes_df.select(*output_cols))
