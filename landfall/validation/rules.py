"""Single-pass evaluation of an entity's validation rules."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import date
from functools import lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.functions.logic import any_of
from landfall.functions.numbers import double_text
from landfall.loading.keys import NULL_TEXT, with_trimmed_key, natural_keys
from landfall.loading.targets import conform, target_rows
from landfall.operators.frames import filter_without_pushdown, union_all
from landfall.operators.joins import fits_broadcast, sparse_join
from landfall.sources.scratch import materialize
from landfall.spec import Check, Entity, Reference, Rule, Tables
from landfall.spec.entities import POSITION

VIOLATION_COLUMNS = (
    "entity",
    "natural_key",
    "rule_id",
    "severity",
    "field",
    "bad_value",
    "message",
)

# Lookup tables for reference checks: maps each parent name to a single-column DataFrame of distinct keys.
ParentKeys = Mapping[str, DataFrame]


@lru_cache
def _violation_condition(
    check: Check, field: str, today: date, unknown: str | None
) -> Column:
    """Build a check's failure condition. For reference checks, ``unknown`` names a column that is null if the parent exists."""
    value = F.col(field)
    fails = (
        F.col(unknown).isNotNull()
        if isinstance(check, Reference)
        else check.fails(value, today)
    )
    return F.when(value.isNull(), check.null_fails).otherwise(fails)


@lru_cache
def _build_violation_columns(
    rules: tuple[Rule, ...], doubles: frozenset[str]
) -> dict[str, Column]:
    """Build the columns that describe a violation of the rule at index ``_rule_no``."""
    rule_metadata = {
        name: F.get(
            F.lit([getattr(rule, name) for rule in rules]).cast("array<string>"),
            "_rule_no",
        )
        for name in ("rule_id", "severity", "field", "message")
    }
    string_values = (
        F.when(
            rule_metadata["field"] == name,
            double_text(F.col(name)) if name in doubles else F.col(name).cast("string"),
        )
        for name in dict.fromkeys(rule.field for rule in rules)
    )
    return {**rule_metadata, "bad_value": F.coalesce(*string_values, F.lit(NULL_TEXT))}


@dataclass(frozen=True)
class CheckedRows:
    """Conformed rows with one non-null condition per rule that is true where the rule is violated.

    If the rows are ``stored``, filters can be pushed down to the scan without re-evaluating any conversions.
    """

    entity: Entity
    rows: DataFrame
    broken: Mapping[Rule, Column]
    stored: bool = False

    def breaks(self, severity: str) -> Column:
        """Return a condition that is true for rows violating any rule of the given severity."""
        return any_of(
            condition
            for rule, condition in self.broken.items()
            if rule.severity == severity
        )

    def passing(self) -> DataFrame:
        """Return the rows that pass every rule."""
        return filter_without_pushdown(self.rows, ~any_of(self.broken.values()))

    def violations(self, *extra_columns: str) -> DataFrame:
        """Return one row per violation, with ``VIOLATION_COLUMNS``, the rule index ``_rule_no`` and ``extra_columns``."""
        flags = F.array(*self.broken.values()).cast("array<boolean>")
        df = (
            self.rows.filter(any_of(self.broken.values())) if self.stored else self.rows
        )
        violations_df = df.select(
            "*", F.posexplode(flags).alias("_rule_no", "_broken")
        ).filter("_broken")
        details = _build_violation_columns(
            tuple(self.broken),
            frozenset(name for name, dtype in self.rows.dtypes if dtype == "double"),
        )
        detail_columns = (
            details[name].alias(name) for name in VIOLATION_COLUMNS if name in details
        )
        return violations_df.select(
            *self.entity.identity, *detail_columns, "_rule_no", *extra_columns
        )


def check_rows(
    df: DataFrame,
    entity: Entity,
    parents: ParentKeys,
    today: date,
    rules: Sequence[Rule] | None = None,
    staged: DataFrame | None = None,
) -> CheckedRows:
    """Validate conformed rows against ``rules`` (by default the entity's) without dropping or duplicating rows.

    Each field is looked up once per parent, even if several rules need it. A parent too large to broadcast is
    anti-joined with the field's distinct values, and only the orphan keys are joined back to ``df``. If ``df`` is not
    materialized, pass its source records as ``staged``, where the distinct values are cheaper to compute.
    """
    rules = entity.rules if rules is None else rules
    key_source_df = (
        df if staged is None else conform(with_trimmed_key(staged, entity), entity)
    )
    references = {
        rule: (rule.field, rule.check.parent)
        for rule in rules
        if isinstance(rule.check, Reference)
    }
    marker_columns = {
        reference: f"_unknown_{index}"
        for index, reference in enumerate(references.values())
    }
    orphans = []
    for (field, parent), marker_column in marker_columns.items():
        if fits_broadcast(parent_keys := parents[parent].toDF(field)):
            joined_df = df.join(
                F.broadcast(parent_keys.withColumn(marker_column, F.lit(True))),
                field,
                "left",
            )
            df = joined_df.withColumn(
                marker_column, F.when(F.col(marker_column).isNull(), True)
            )
        else:
            key_counts = (
                key_source_df.groupBy(field)
                .agg(F.count("*").alias(marker_column))
                .dropna()
            )
            orphans.append(
                materialize(key_counts.join(parent_keys, field, "left_anti"))
            )
    conditions = {
        rule: _violation_condition(
            rule.check, rule.field, today, marker_columns.get(references.get(rule))
        )
        for rule in rules
    }
    id_columns = [
        name for name in (entity.natural_key, *POSITION) if name in df.columns
    ]
    return CheckedRows(entity, sparse_join(df, orphans, id_columns), conditions)


def get_target_keys(targets: Tables) -> dict[str, DataFrame]:
    """Return the natural keys of each target table, for reference checks."""
    return {
        entity.name: df.select(entity.natural_key) for entity, df in targets.items()
    }


def get_staged_keys(staging: Tables) -> dict[str, DataFrame]:
    """Return the natural keys that ``staging`` will load into each target, for reference checks."""
    return {
        entity.name: natural_keys(staged, entity) for entity, staged in staging.items()
    }


def check_targets(targets: Tables, today: date) -> dict[Entity, CheckedRows]:
    """Validate stored target tables. A parent row with its own errors still satisfies reference checks."""
    parents = get_target_keys(targets)
    return {
        entity: replace(check_rows(df, entity, parents, today), stored=True)
        for entity, df in targets.items()
    }


def check_staged_entity(
    staging: Tables,
    entity: Entity,
    today: date,
    extra_columns: Iterable[str] = (),
    rules: Sequence[Rule] | None = None,
) -> CheckedRows:
    """Validate the rows an entity would load from staging, reading only the rule fields and ``extra_columns``."""
    rules = entity.rules if rules is None else rules
    target_df = target_rows(
        staging[entity], entity, [*(rule.field for rule in rules), *extra_columns]
    )
    parent_names = {
        rule.check.parent for rule in rules if isinstance(rule.check, Reference)
    }
    parents = get_staged_keys(
        {
            parent: staged
            for parent, staged in staging.items()
            if parent.name in parent_names
        }
    )
    return check_rows(target_df, entity, parents, today, rules, staging[entity])


def check_staged_entities(staging: Tables, today: date) -> dict[Entity, CheckedRows]:
    """Run ``check_staged_entity`` for every entity."""
    return {entity: check_staged_entity(staging, entity, today) for entity in staging}


def union_violations(results: Iterable[CheckedRows]) -> DataFrame:
    """Union the violations of several entities into one DataFrame."""
    return union_all(checked.violations() for checked in results)
