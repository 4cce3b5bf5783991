"""Rule boundary values, the rule catalog, and Bloom filter screening."""

from __future__ import annotations

import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import functions as F

from landfall.loading.targets import target_rows
from landfall.operators.frames import union_all
from landfall.retail import (
    CUSTOMERS,
    CUTOVER_RUN,
    ORDERS,
    PRODUCTS,
    RETAIL,
    read_staging,
)
from landfall.sources.tables import local_table, read_table
from landfall.spec import WARN, Predicate, Rule
from landfall.validation import queries
from landfall.validation.catalog import apply_catalog, read_catalog
from landfall.validation.rules import check_rows, check_staged_entity
from landfall.validation.screening import find_unknown_keys, build_bloom_filter
from tests.support import assert_rows_equal, read_report_rows, staged

TODAY = CUTOVER_RUN.today


def test_order_rules_at_boundary_values(spark):
    defaults = {
        "customer_id": "C",
        "product_id": "P",
        "order_date": "2999-1-1",
        "quantity": "1",
        "unit_price": "1",
    }
    cases = {
        "half a piece": {"quantity": "0.5"},
        "most usual": {"quantity": "10000", "discount_pct": "100"},
        "too many": {"quantity": "10001"},
        "free": {"unit_price": "0"},
        "overdone": {"discount_pct": "100.01"},
        "lost": {"status": "lost", "customer_id": "c"},
    }
    orders = [
        {"order_id": name, "status": "shipped", **defaults, **overrides}
        for name, overrides in cases.items()
    ]
    staging = {
        CUSTOMERS: staged(spark, CUSTOMERS, [{"customer_id": "C"}]),
        PRODUCTS: staged(spark, PRODUCTS, [{"product_id": "P"}]),
        ORDERS: staged(spark, ORDERS, orders),
    }
    assert_rows_equal(
        check_staged_entity(staging, ORDERS, TODAY)
        .violations()
        .select("natural_key", "rule_id", "bad_value"),
        [
            ("half a piece", "O-QTY-01", "0"),
            ("too many", "O-QTY-02", "10001"),
            ("free", "O-PRICE-01", "0.0"),
            ("overdone", "O-DISC-01", "100.01"),
            ("lost", "O-STATUS-01", "None"),
            ("lost", "O-FK-01", "c"),
        ],
    )


def test_null_predicate_result_counts_as_violation(spark):
    products = [{"product_id": name, "category": name} for name in ("7", "0", "x")] + [
        {"product_id": "none"}
    ]
    rule = Rule(
        "OWN",
        WARN,
        "category",
        Predicate(lambda col: col.try_cast("int") > 0),
        "Not a positive number",
    )
    checked = check_rows(
        target_rows(staged(spark, PRODUCTS, products), PRODUCTS),
        PRODUCTS,
        {},
        TODAY,
        [rule],
    )
    assert_rows_equal(checked.violations().select("natural_key"), [("0",), ("x",)])


def _build_violation_predicate(
    rule: dict,
    data_type: pa.DataType,
    entity_keys: dict[str, set],
    code_sets: dict[str, set],
):
    """Return a predicate that is true for non-null values violating a catalog rule, or None if the rule is unusable."""
    argument = rule["argument"]
    min_value = rule["min_value"]
    max_value = rule["max_value"]
    type_family = (
        "text"
        if pa.types.is_string(data_type)
        else "date" if pa.types.is_date(data_type) else "number"
    )
    match rule["check_type"], type_family:
        case "required", _:
            return lambda value: False
        case "pattern", "text" if argument is not None:
            try:
                pattern = re.compile(argument)
            except re.error:
                return None
            return lambda value: not pattern.fullmatch(value)
        case "code_set", "text" if argument in code_sets:
            return lambda value: value not in code_sets[argument]
        case "reference", "text" if argument in entity_keys:
            return lambda value: value not in entity_keys[argument]
        case "not_future", "date":
            return lambda value: value > TODAY
        case "range", "number":
            return lambda value: (
                (
                    min_value is not None
                    and (
                        value < min_value or (value == min_value and rule["min_strict"])
                    )
                )
                or (max_value is not None and value > max_value)
            )


def test_catalog_validation_matches_brute_force(dataset):
    targets = {
        entity.name: dataset.expected(entity.target_table) for entity in RETAIL.entities
    }
    entity_keys = {
        name: set(table.column(1).to_pylist()) for name, table in targets.items()
    }
    code_sets = {}
    for row in dataset.rows("code_synonyms"):
        code_sets.setdefault(row["code_set"], set()).add(row["canonical"])
    expected = []
    for rule in dataset.rows("rule_catalog"):
        table, field = targets.get(rule["entity"]), rule["field"]
        if table is None or field not in table.column_names:
            continue
        if is_violation := _build_violation_predicate(
            rule, table.schema.field(field).type, entity_keys, code_sets
        ):
            null_fails = rule["null_fails"] or rule["check_type"] == "required"
            expected += [
                (rule["rule_id"], key, rule["entity"], field, rule["severity"])
                for key, value in zip(
                    table.column(1).to_pylist(), table[field].to_pylist()
                )
                if (null_fails if value is None else is_violation(value))
            ]
    assert_rows_equal(dataset.run(queries.catalog_driven_validate), expected)


def test_unusable_rules_are_listed_with_their_reason(awkward):
    rules = read_table(*awkward, "rule_catalog")
    synonyms = read_table(*awkward, "code_synonyms")
    (catalog,) = read_catalog(rules, synonyms, read_staging(*awkward))
    reasons = dict(catalog.unusable.select("rule_id", "reason").collect())
    assert {rule_id for rule_id in reasons if rule_id.startswith("X.")} == {
        f"X.{n}" for n in (0, 1, 3, 5, 7, 9, 11, 13, 14)
    }
    assert (reasons["X.7"], reasons["X.11"]) == ("unknown field", "unknown check type")


def get_pattern_violations(
    sample, warehouse, patterns: list[str | None], categories: list[str]
):
    """Apply one rule per pattern to one product per category and return the violations.

    Rule IDs are numbered from 0, and each product's ID is its category.
    """
    rules = local_table(
        sample.spark, enumerate(patterns), "rule_id int, argument string"
    ).withColumns(
        {
            "entity": F.lit("products"),
            "field": F.lit("category"),
            "check_type": F.lit("pattern"),
        }
    )
    catalog = union_all(
        [
            read_table(*sample, "rule_catalog").limit(0),
            rules.withColumn("rule_id", F.hex("rule_id")),
        ]
    )
    products = staged(
        sample.spark,
        PRODUCTS,
        [{"product_id": name, "category": name} for name in categories],
    )
    violations = apply_catalog(
        warehouse,
        {PRODUCTS: products},
        catalog,
        read_table(*sample, "code_synonyms"),
        CUTOVER_RUN,
    )
    return violations.select(
        "exception_id", F.conv("rule_id", 16, 10).cast("int"), "natural_key"
    )


def test_patterns_ending_in_open_quote_or_comment_are_applied(sample, warehouse):
    violations = get_pattern_violations(
        sample, warehouse, [r"\Qa.b", "(?x) [A-Z]+ # letters"], ["a.b", "AB"]
    )
    assert_rows_equal(violations, [(1, 1, "a.b"), (2, 0, "AB")])


def test_large_catalog_is_applied_in_batches(sample, warehouse):
    violations = get_pattern_violations(
        sample, warehouse, ["a", *[None] * 10_000, "b"], ["a", "b", "c"]
    )
    assert_rows_equal(
        violations, [(1, 10_001, "a"), (2, 0, "b"), (3, 0, "c"), (4, 10_001, "c")]
    )
    assert len(read_report_rows(warehouse, "unusable_rules")) == 10_000


def test_bloom_filter_screening_reports_no_known_keys_and_misses_few_orphans(spark):
    ids = spark.range(40_000).select(F.concat(F.lit("K"), "id").alias("key"), "id")
    bloom_df = build_bloom_filter(ids.filter("id < 20000").select("key"))
    reported_ids = {
        int(row.orphan_key[1:])
        for row in find_unknown_keys(ids, "key", bloom_df).collect()
    }
    assert min(reported_ids) >= 20_000 and len(reported_ids) > 19_960
    assert bloom_df.count() * 64 < 3 * 20_000


def test_screening_finds_orphan_foreign_keys_in_orders(dataset):
    parent_keys = {
        (row["entity"][:-1] + "_id", row["natural_key"])
        for row in dataset.rows("dedupe_keep_last")
    }
    foreign_key_counts = Counter(
        (cell["field"], cell["value"])
        for cell in dataset.rows("staged_cells")
        if cell["entity"] == "orders"
        and cell["field"] in ORDERS.parents
        and cell["value"]
    )
    expected_orphans = {
        (*key, count)
        for key, count in foreign_key_counts.items()
        if key not in parent_keys
    }
    reported_orphans = set(
        map(tuple, dataset.run(queries.orphan_screen_approx).collect())
    )
    assert (
        reported_orphans <= expected_orphans
        and len(expected_orphans - reported_orphans) <= 2
    )
