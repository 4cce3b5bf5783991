"""Violation triage: source lineage, coercion losses, run comparison and impact analysis."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.functions.logic import any_of
from landfall.functions.text import cleaned
from landfall.loading.keys import survivors
from landfall.loading.targets import conform, target_rows
from landfall.operators.frames import explode_cases, union_all
from landfall.operators.numbering import number_rows
from landfall.session import map_concurrently
from landfall.sources.scratch import materialize
from landfall.spec import ERROR, Entity, Model, Tables
from landfall.spec.entities import POSITION
from landfall.validation.rules import (
    CheckedRows,
    check_rows,
    check_staged_entity,
    get_staged_keys,
)


def trace_violations(staging: Tables, entity: Entity, today: date) -> DataFrame:
    """Return each violation with its source file, record and raw value."""
    fields = entity.fields_behind(rule.field for rule in entity.rules)
    raw_map = F.create_map(
        *(expr for name in fields for expr in (F.lit(name), F.col(name)))
    ).cast("map<string,string>")
    conformed_df = conform(
        survivors(staging[entity], entity, fields).withColumn("_raw", raw_map), entity
    )
    checked = check_rows(
        conformed_df, entity, get_staged_keys(staging), today, staged=staging[entity]
    )
    violations = checked.violations(*POSITION, "_raw")
    raw_value = F.try_element_at("_raw", "field").alias("raw_value")
    return violations.select(
        "entity", "natural_key", "rule_id", "field", *POSITION, raw_value
    )


def find_coercion_losses(staging: Tables, entity: Entity, today: date) -> DataFrame:
    """Return values that were ``nulled``, ``defaulted`` or ``truncated`` on load, flagging those reported by a rule."""
    losses = {
        field.name: field.conversion.loss(F.col(f"_text_{field.name}"))
        for field in entity.fields
    }
    losses = {name: loss for name, loss in losses.items() if loss is not None}
    rules = [rule for rule in entity.rules if rule.field in losses]
    source_df = survivors(staging[entity], entity, losses).withColumns(
        {f"_text_{name}": cleaned(name) for name in losses}
    )
    checked = check_rows(
        conform(source_df, entity), entity, get_staged_keys(staging), today, rules
    )
    cases = (
        F.struct(
            F.lit(name).alias("field"),
            loss.alias("loss"),
            F.col(f"_text_{name}").alias("source_value"),
            any_of(checked.broken[rule] for rule in rules if rule.field == name).alias(
                "reported"
            ),
        )
        for name, loss in losses.items()
    )
    schema = "field string, loss string, source_value string, reported boolean"
    return explode_cases(checked.rows, entity.identity, cases, schema).dropna(
        subset=["loss", "source_value"]
    )


def compare_violations(previous: CheckedRows, current: CheckedRows) -> DataFrame:
    """Compare two validation runs of an entity, returning an outcome for each key and rule violated in either.

    The outcome is ``persisting``, ``fixed``, ``regressed`` (the row previously passed) or ``new`` (the row is new).
    """
    entity = current.entity
    rules = list(current.broken)

    def select_flags(checked: CheckedRows, alias: str) -> DataFrame:
        return checked.rows.select(
            entity.natural_key,
            F.array(*(checked.broken[rule] for rule in rules)).alias(alias),
        )

    joined_df = select_flags(previous, "_earlier").join(
        select_flags(current, "_later"), entity.natural_key, "full"
    )
    cases = []
    for index, rule in enumerate(rules):
        failed_before = F.col("_earlier")[index]
        fails_now = F.col("_later")[index]
        outcome = (
            F.when(failed_before & fails_now, "persisting")
            .when(failed_before, "fixed")
            .when(~failed_before, "regressed")
            .otherwise("new")
        )
        rule_metadata = (
            F.lit(rule.rule_id).alias("rule_id"),
            F.lit(rule.severity).alias("severity"),
        )
        cases.append(
            F.when(
                failed_before | fails_now,
                F.struct(*rule_metadata, outcome.alias("outcome")),
            )
        )
    return explode_cases(
        joined_df,
        entity.identity,
        cases,
        "rule_id string, severity string, outcome string",
    )


def compute_parent_impact(
    staging: Tables, model: Model, date_field: str, today: date
) -> DataFrame:
    """Rank ``missing`` and ``invalid`` parents within each entity by the count and control total of their fact rows.

    The result includes ``fact_count``, the control total, ``last_date`` and ``repair_rank``. Facts are aggregated to
    one row per parent key before any join, so skewed keys add no join cost.
    """
    fact_entity = model.facts
    control_total = model.control_total
    facts_df = target_rows(
        staging[fact_entity],
        fact_entity,
        [*fact_entity.parents, *control_total.columns, date_field],
    )
    references = (
        F.struct(F.lit(parent).alias("entity"), F.col(field).alias("natural_key"))
        for field, parent in fact_entity.parents.items()
    )
    parent_stats = materialize(
        explode_cases(facts_df, [*control_total.columns, date_field], references)
        .groupBy("entity", "natural_key")
        .agg(
            F.count("*").alias("fact_count"),
            control_total.sum.alias(control_total.name),
            F.max(date_field).alias("last_date"),
        )
    )

    def rank_defects(parent_name: str) -> DataFrame:
        parent = model[parent_name]
        checked = check_staged_entity(
            staging,
            parent,
            today,
            rules=[rule for rule in parent.rules if rule.severity == ERROR],
        )
        error_flags = checked.rows.select(
            F.col(parent.natural_key).alias("natural_key"),
            checked.breaks(ERROR).alias("bad"),
        )
        defects = (
            parent_stats.filter(F.col("entity") == parent_name)
            .join(error_flags, "natural_key", "left")
            .withColumn(
                "problem",
                F.when(F.col("bad").isNull(), "missing").when(F.col("bad"), "invalid"),
            )
            .dropna(subset=["natural_key", "problem"])
            .select(
                "entity",
                "natural_key",
                "problem",
                "fact_count",
                control_total.name,
                "last_date",
            )
        )
        sort_keys = [-F.col("fact_count"), -F.col(control_total.name), "natural_key"]
        return number_rows(materialize(defects), sort_keys, "repair_rank")

    return union_all(
        map_concurrently(
            parent_stats.sparkSession,
            dict.fromkeys(fact_entity.parents.values()),
            rank_defects,
        ).values()
    )
