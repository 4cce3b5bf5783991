"""Validation jobs for the retail migration. Each job reads a directory of Parquet tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from landfall.loading.keys import with_trimmed_key, staged_before
from landfall.operators.frames import union_all
from landfall.plans import stages
from landfall.retail import (
    CUSTOMERS,
    CUTOVER_RUN,
    ORDERS,
    PRODUCTS,
    REHEARSAL_CUTOFF,
    RETAIL,
    read_staging,
)
from landfall.session import map_concurrently
from landfall.sources.scratch import materialize
from landfall.sources.tables import read_table
from landfall.sources.warehouse import Warehouse
from landfall.spec import (
    Check,
    CodeSet,
    Entity,
    NotFuture,
    Pattern,
    Range,
    Reference,
    Required,
)
from landfall.validation import exceptions, triage
from landfall.validation.catalog import apply_catalog
from landfall.validation.rules import (
    VIOLATION_COLUMNS,
    union_violations,
    check_staged_entity,
    check_staged_entities,
)
from landfall.validation.screening import find_unknown_keys, build_bloom_filter

TODAY = CUTOVER_RUN.today


def _validate(spark: SparkSession, data_dir: str, entity: Entity) -> DataFrame:
    checked = check_staged_entity(read_staging(spark, data_dir), entity, TODAY)
    return stages.validate(Warehouse.scratch(spark), [checked], CUTOVER_RUN).select(
        *VIOLATION_COLUMNS
    )


def validate_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate customers against their six rules, then store and count the violations."""
    return _validate(spark, data_dir, CUSTOMERS)


def validate_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate products against their three rules, then store and count the violations."""
    return _validate(spark, data_dir, PRODUCTS)


def validate_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate orders against their six value rules and both dimensions, then store and count the violations."""
    return _validate(spark, data_dir, ORDERS)


def _find_violations(
    spark: SparkSession, data_dir: str, predicate: Callable[[Check], bool]
) -> DataFrame:
    staging = read_staging(spark, data_dir)
    rules_by_entity = {
        entity: [rule for rule in entity.rules if predicate(rule.check)]
        for entity in staging
    }
    results = (
        check_staged_entity(staging, entity, TODAY, rules=rules)
        for entity, rules in rules_by_entity.items()
        if rules
    )
    return union_violations(results).select(*VIOLATION_COLUMNS).drop("message")


def check_required(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return violations for loaded rows that are missing a required value."""
    return _find_violations(spark, data_dir, lambda check: isinstance(check, Required))


def check_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return violations for loaded rows with a string that does not match its required pattern."""
    return _find_violations(spark, data_dir, lambda check: isinstance(check, Pattern))


def check_code_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return violations for loaded rows with a missing or unknown code."""
    return _find_violations(spark, data_dir, lambda check: isinstance(check, CodeSet))


def check_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return violations for loaded rows with an out-of-range numeric value."""
    return _find_violations(spark, data_dir, lambda check: isinstance(check, Range))


def check_not_future(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return violations for loaded rows dated after the run date in a field that disallows future dates."""
    return _find_violations(spark, data_dir, lambda check: isinstance(check, NotFuture))


def check_fk_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return foreign key violations for orders whose customer was not loaded."""
    return _find_violations(
        spark, data_dir, lambda check: check == Reference(CUSTOMERS.name)
    )


def check_fk_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return foreign key violations for orders whose product was not loaded."""
    return _find_violations(
        spark, data_dir, lambda check: check == Reference(PRODUCTS.name)
    )


def _load_exceptions(spark: SparkSession, data_dir: str) -> DataFrame:
    return exceptions.find_exceptions(read_staging(spark, data_dir), TODAY)


def exception_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all key rejects and rule violations to a single table with consecutive IDs."""
    log_df = exceptions.number_exceptions(
        _load_exceptions(spark, data_dir), CUTOVER_RUN
    )
    return Warehouse.scratch(spark).write(exceptions.EXCEPTIONS, log_df)


def exception_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the exception log as sorted CSV, then read it back and return it."""
    log_df = exceptions.with_run_metadata(
        materialize(_load_exceptions(spark, data_dir)), CUTOVER_RUN
    )
    report_dir = exceptions.write_exception_report(
        Warehouse.scratch(spark), log_df, exceptions.LOG_ORDER
    )
    return exceptions.read_exception_report(spark, report_dir)


def exceptions_by_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank rules by exception count."""
    return exceptions.count_by_rule(_load_exceptions(spark, data_dir))


def exceptions_by_entity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations and key rejects per entity, with a grand total."""
    return exceptions.count_by_entity(
        _load_exceptions(spark, data_dir), RETAIL.entities
    )


def exceptions_by_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count exceptions for each severity present in the data."""
    return (
        _load_exceptions(spark, data_dir)
        .groupBy("severity")
        .count()
        .withColumnRenamed("count", "exception_count")
    )


def exception_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each violation back to its source file, record and raw value."""
    staging = read_staging(spark, data_dir)
    return union_all(
        triage.trace_violations(staging, entity, TODAY) for entity in staging
    )


def coercion_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return source values that were nulled, defaulted or truncated during the load."""
    staging = read_staging(spark, data_dir)
    return union_all(
        triage.find_coercion_losses(staging, entity, TODAY) for entity in staging
    )


def diff_rehearsal_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the rehearsal with the final run, classifying violations as fixed, persisting, regressed or new."""
    staging = read_staging(spark, data_dir)
    rehearsal = check_staged_entities(staged_before(staging, REHEARSAL_CUTOFF), TODAY)
    final = check_staged_entities(staging, TODAY)
    return union_all(
        triage.compare_violations(rehearsal[entity], final[entity])
        for entity in staging
    )


def rank_parent_defects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank missing and invalid customers and products by their impact on orders, to prioritize fixes."""
    impact = triage.compute_parent_impact(
        read_staging(spark, data_dir), RETAIL, "order_date", TODAY
    )
    return impact.withColumnsRenamed(
        {"fact_count": "order_count", "last_date": "last_order_date"}
    )


def catalog_driven_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate target rows against ``rule_catalog`` and return the violations."""
    rules = read_table(spark, data_dir, "rule_catalog")
    synonyms = read_table(spark, data_dir, "code_synonyms")
    violations = apply_catalog(
        Warehouse.scratch(spark),
        read_staging(spark, data_dir),
        rules,
        synonyms,
        CUTOVER_RUN,
    )
    return violations.select("rule_id", "natural_key", "entity", "field", "severity")


def orphan_screen_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a Bloom filter of each parent's keys, then find orphan keys in staged orders using only those filters."""
    staging = read_staging(spark, data_dir)
    warehouse = Warehouse.scratch(spark).section("key_summaries")

    def find_orphans(field: str) -> DataFrame:
        parent = RETAIL[ORDERS.parents[field]]
        parent_keys = with_trimmed_key(staging[parent], parent).select(
            parent.natural_key
        )
        return find_unknown_keys(
            staging[ORDERS],
            field,
            warehouse.write(parent.name, build_bloom_filter(parent_keys)),
        )

    return union_all(map_concurrently(spark, ORDERS.parents, find_orphans).values())
