"""Tests that reconciliation detects corrupted target data and samples preserve referential integrity."""

from __future__ import annotations

import math
from collections import defaultdict
from decimal import Decimal

from pyspark.sql import functions as F

from landfall.loading.targets import store_targets, target_rows
from landfall.plans.publishing import split_for_cutover
from landfall.plans.queries import rehearsal_subset
from landfall.reconciliation.counts import count_staging_outcomes, explain_delta
from landfall.reconciliation.differences import (
    compare_checksums,
    diff_rows,
    compute_range_checksums,
)
from landfall.reconciliation.queries import recon_bucket_checksums
from landfall.reconciliation.totals import compare_totals, compute_source_totals
from landfall.retail import COMPLETED_NET, CUTOVER_RUN, ORDERS, RETAIL, read_staging
from landfall.sources.tables import local_table
from landfall.validation.rules import union_violations, check_targets
from tests.support import assert_rows_equal, assert_table_equal, staged


def test_detects_missing_row_and_control_total_mismatch(spark):
    order = {
        "customer_id": "C",
        "product_id": "P",
        "quantity": "1",
        "unit_price": "10",
        "status": "completed",
    }
    orders = staged(
        spark, ORDERS, [{"order_id": key, **order} for key in ("A", "B", "B", " ")]
    )
    corrupted = (
        target_rows(orders, ORDERS)
        .filter("order_id = 'A'")
        .withColumn("net_amount", F.lit(Decimal("19.99")))
    )
    count_breakdown = explain_delta(
        count_staging_outcomes({ORDERS: orders}), {ORDERS: corrupted}
    )
    assert_rows_equal(count_breakdown, [("orders", 4, 1, 1, 1, 1, False)])
    totals = compare_totals(
        compute_source_totals(orders, COMPLETED_NET), corrupted, COMPLETED_NET
    )
    assert_rows_equal(
        totals.select("difference", "totals_match"), [(Decimal("0.01"), False)]
    )


def test_checksums_and_row_diffs_detect_each_change_type(spark):
    cases = {
        "same": ([(1, "a", "b", 0.0)], [(1, "a", "b", -0.0)]),
        "columns swapped": ([(2, "a", "b", 1.0)], [(2, "b", "a", 1.0)]),
        "null moved": ([(3, "a", None, 1.0)], [(3, None, "a", 1.0)]),
        "null emptied": ([(4, None, "b", 1.0)], [(4, "", "b", 1.0)]),
        "rows swapped": (
            [(5, "a", "b", 1.0), (6, "a", "b", 2.0)],
            [(5, "a", "b", 2.0), (6, "a", "b", 1.0)],
        ),
        "removed": ([(7, "a", "b", 1.0)], []),
    }
    schema = "name string, id int, x string, y string, z double"
    snapshots = {
        version: local_table(
            spark,
            [(name, *row) for name, sides in cases.items() for row in sides[side]],
            schema,
        )
        for side, version in enumerate(("old", "new"))
    }
    checksums = {
        version: compute_range_checksums(df, F.col("name"), df.columns)
        for version, df in snapshots.items()
    }
    assert_rows_equal(
        compare_checksums(checksums).select("key_range", "identical"),
        [(name, name == "same") for name in cases],
    )
    changed = [(2, "x,y"), (3, "x,y"), (4, "x"), (5, "z"), (6, "z")]
    expected = [
        *((key, "changed", columns) for key, columns in changed),
        (7, "removed", ""),
    ]
    assert_rows_equal(diff_rows(*snapshots.values(), "id", ["x", "y", "z"]), expected)


def test_range_checksums_match_exactly_when_rows_match(dataset):
    result = dataset.run(recon_bucket_checksums).drop(
        "rehearsal_checksum", "final_checksum"
    )
    assert_table_equal(result, dataset.expected("key_range_agreement"))


def test_released_tables_pass_validation_and_preserve_surrogate_keys(sample, warehouse):
    split_for_cutover(
        warehouse,
        store_targets(warehouse, read_staging(*sample), CUTOVER_RUN),
        CUTOVER_RUN.today,
    )
    released = {
        entity: warehouse.section("released").read(entity.target_table)
        for entity in RETAIL.entities
    }
    assert (
        union_violations(check_targets(released, CUTOVER_RUN.today).values())
        .filter("severity = 'ERROR'")
        .isEmpty()
    )
    withheld = warehouse.section("withheld").read("fact_orders")
    assert withheld.filter("error_rules = '' AND blocked_parents = ''").isEmpty()
    all_orders = (
        released[ORDERS]
        .unionByName(withheld, allowMissingColumns=True)
        .select("order_key", *ORDERS.columns)
    )
    assert_table_equal(all_orders, sample.expected("fact_orders"))


def test_rehearsal_subset_samples_ten_percent_and_preserves_referential_integrity(
    dataset,
):
    sample = {entity.name: set() for entity in RETAIL.entities}
    for entity, key in dataset.run(rehearsal_subset).collect():
        sample[entity].add(key)
    customer_ids = {row["customer_id"] for row in dataset.rows("dim_customers")}
    product_ids = {row["product_id"] for row in dataset.rows("dim_products")}
    orders = [
        row
        for row in dataset.rows("fact_orders")
        if row["customer_id"] in sample["customers"]
    ]
    assert sample["customers"] <= customer_ids
    segments = defaultdict(set)
    for row in dataset.rows("dim_customers"):
        segments[row["segment"]].add(row["customer_id"])
    for group in (customer_ids, *segments.values()):
        assert (
            abs(len(sample["customers"] & group) - len(group) / 10)
            <= 1.5 * math.sqrt(len(group)) + 1
        )
    assert sample["orders"] == {row["order_id"] for row in orders}
    assert sample["products"] == {row["product_id"] for row in orders} & product_ids
