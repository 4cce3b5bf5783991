"""Validation of target tables against a table-driven rule catalog."""

from __future__ import annotations

import math
from collections.abc import Collection, Iterator
from dataclasses import dataclass

from pyspark.errors import IllegalArgumentException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, LongType, NumericType, StringType

from landfall.loading.targets import assign_surrogate_keys, target_rows
from landfall.operators.frames import union_all
from landfall.sources.scratch import materialize, scratch_scope
from landfall.sources.tables import SETTINGS_PER_PLAN, in_batches, local_table
from landfall.sources.warehouse import Warehouse
from landfall.spec import (
    Check,
    Entity,
    NotFuture,
    Pattern,
    Range,
    Reference,
    Required,
    Rule,
    Run,
    Tables,
)
from landfall.validation.exceptions import (
    EXCEPTIONS,
    gather_exceptions,
    number_stored_exceptions,
)
from landfall.validation.rules import CheckedRows, check_rows, get_staged_keys

# Column types supported by each check type.
_COMPATIBLE_TYPES = {
    "required": DataType,
    "pattern": StringType,
    "code_set": StringType,
    "reference": StringType,
    "range": NumericType,
    "not_future": DateType,
}


class InvalidRuleError(ValueError):
    """Raised when a catalog row cannot be applied. The message gives the reason."""


@dataclass(frozen=True)
class Catalog:
    """A parsed catalog batch: valid rules per entity, the code sets they reference, and invalid rules with reasons."""

    rules: dict[Entity, list[Rule]]
    code_sets: dict[str, DataFrame]
    unusable: DataFrame


def _code_set_key(name: str | None) -> str:
    return f"code set {name!r}"


def _is_valid_regex(spark: SparkSession, regex: str) -> bool:
    try:
        spark._jvm.java.util.regex.Pattern.compile(regex)
    except IllegalArgumentException:
        return False
    return True


def _terminate_regex(spark: SparkSession, regex: str) -> str:
    """Close any trailing quote or comment in a valid regex so that it can be wrapped in a group."""
    return next(
        regex + suffix
        for suffix in ("", r"\E", "\n", "\\E\n")
        if _is_valid_regex(spark, f"(?:{regex}{suffix})")
    )


def _normalize_bound(value: float | None) -> float | None:
    return None if value is None or math.isnan(value) else value


def _to_check(spark: SparkSession, row: Row, entity_names: Collection[str]) -> Check:
    null_fails = bool(row.null_fails)
    match row.check_type:
        case "required":
            return Required()
        case "not_future":
            return NotFuture(null_fails=null_fails)
        case "range":
            return Range(
                _normalize_bound(row.min_value),
                _normalize_bound(row.max_value),
                bool(row.min_strict),
                null_fails=null_fails,
            )
        case "pattern" if row.argument is not None and _is_valid_regex(
            spark, row.argument
        ):
            return Pattern(_terminate_regex(spark, row.argument), null_fails=null_fails)
        case "code_set" if row.names_code_set:
            return Reference(_code_set_key(row.argument), null_fails=null_fails)
        case "reference" if row.argument in entity_names:
            return Reference(row.argument, null_fails=null_fails)
    raise InvalidRuleError("argument is missing, malformed or names nothing")


def _require_applicable(row: Row, column_types: dict[str, DataType] | None) -> None:
    if column_types is None:
        raise InvalidRuleError("unknown entity")
    if row.field not in column_types:
        raise InvalidRuleError("unknown field")
    if row.check_type not in _COMPATIBLE_TYPES:
        raise InvalidRuleError("unknown check type")
    if not isinstance(column_types[row.field], _COMPATIBLE_TYPES[row.check_type]):
        raise InvalidRuleError("check does not suit the field's type")


def _column_types(staged: DataFrame, entity: Entity) -> dict[str, DataType]:
    schema = target_rows(staged, entity).schema
    return {
        entity.surrogate_key: LongType(),
        **{name: schema[name].dataType for name in entity.columns},
    }


def _parse_catalog_rows(
    rows: list[Row],
    synonyms: DataFrame,
    types_by_entity: dict[Entity, dict[str, DataType]],
) -> Catalog:
    spark = synonyms.sparkSession
    entities_by_name = {entity.name: entity for entity in types_by_entity}
    rules = {entity: [] for entity in types_by_entity}
    invalid_rules = []
    for row in rows:
        try:
            _require_applicable(
                row, types_by_entity.get(entities_by_name.get(row.entity))
            )
            check = _to_check(spark, row, entities_by_name)
        except InvalidRuleError as error:
            invalid_rules.append(
                (row.rule_id, row.entity, row.field, row.check_type, str(error))
            )
        else:
            message = f"Fails the catalog's {row.check_type} check"
            rules[entities_by_name[row.entity]].append(
                Rule(row.rule_id, row.severity, row.field, check, message)
            )
    code_sets = {
        _code_set_key(name): synonyms.filter(F.col("code_set") == name)
        .select("canonical")
        .distinct()
        for name in {row.argument for row in rows if row.names_code_set}
    }
    schema = (
        "rule_id string, entity string, field string, check_type string, reason string"
    )
    return Catalog(rules, code_sets, local_table(spark, invalid_rules, schema))


def read_catalog(
    catalog: DataFrame,
    synonyms: DataFrame,
    staging: Tables,
    batch_size: int = SETTINGS_PER_PLAN,
) -> Iterator[Catalog]:
    """Parse catalog rows into rules in batches. Code sets become reference checks, so they can be of any size."""
    code_set_names = synonyms.select(
        F.col("code_set").alias("argument"), F.lit(True).alias("names_code_set")
    ).distinct()
    rows = (
        catalog.join(code_set_names, "argument", "left")
        .orderBy("rule_id")
        .toLocalIterator()
    )
    types_by_entity = {
        entity: _column_types(staged, entity) for entity, staged in staging.items()
    }
    return (
        _parse_catalog_rows(batch, synonyms, types_by_entity)
        for batch in in_batches(rows, batch_size)
    )


def check_catalog(staging: Tables, catalog: Catalog, run: Run) -> list[CheckedRows]:
    """Validate each entity's target rows against its rules from one catalog batch in a single pass."""
    parents = {**get_staged_keys(staging), **catalog.code_sets}
    results = []
    for entity, rules in catalog.rules.items():
        fields = [rule.field for rule in rules]
        staged = staging[entity].filter(F.lit(bool(rules)))
        target_df = target_rows(staged, entity, fields)
        if entity.surrogate_key in fields:
            target_df = assign_surrogate_keys(target_df, entity, staged=staged)
        results.append(check_rows(target_df, entity, parents, run.today, rules, staged))
    return results


@scratch_scope()
def apply_catalog(
    warehouse: Warehouse,
    staging: Tables,
    rules: DataFrame,
    synonyms: DataFrame,
    run: Run,
    batch_size: int = SETTINGS_PER_PLAN,
) -> DataFrame:
    """Write catalog rule violations as exceptions and return them. Invalid rules are reported in ``unusable_rules``."""
    violations, invalid_rules = [], []
    for batch_index, batch in enumerate(
        read_catalog(rules, synonyms, staging, batch_size)
    ):
        invalid_rules.append(batch.unusable)
        if not violations or any(batch.rules.values()):
            batch_violations = gather_exceptions({}, check_catalog(staging, batch, run))
            violations.append(
                materialize(
                    batch_violations.withColumn(
                        "_rule_no", F.col("_rule_no") + batch_index * batch_size
                    )
                )
            )
    warehouse.write_report("unusable_rules", union_all(invalid_rules).coalesce(1))
    return warehouse.section("catalog").write(
        EXCEPTIONS, number_stored_exceptions(union_all(violations), run)
    )
