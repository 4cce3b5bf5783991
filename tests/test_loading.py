"""Tests for record rejection, deduplication, surrogate key assignment and field mapping."""

from __future__ import annotations

from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest

from landfall.loading.keys import accepted, rejected
from landfall.loading.mapping import apply_mappings, code_lookup, map_table, plan_tables
from landfall.loading.previews import clean_table, find_text_changes
from landfall.loading.targets import build_target
from landfall.retail import CUSTOMERS, CUTOVER_RUN, ORDERS, read_staged, read_staging
from landfall.sources.tables import read_table
from landfall.sources.warehouse import Warehouse
from landfall.spec import ERROR, Entity, Field, Required, Rule
from landfall.spec.entities import POSITION
from tests.support import assert_rows_equal, read_report_rows, staged


def test_deduplication_keeps_latest_record_with_first_surrogate_key(spark):
    records = [
        {"customer_id": "A", "first_name": "first", "country": "us"},
        {"customer_id": "B", "signup_date": "3/4/2019"},
        {"customer_id": " A\t", "first_name": "last"},
        {"customer_id": "a"},
    ]
    target = build_target(staged(spark, CUSTOMERS, records), CUSTOMERS, CUTOVER_RUN)
    assert_rows_equal(
        target.select(
            "customer_key", "customer_id", "first_name", "country", "signup_date"
        ),
        [
            (1, "A", "last", None, None),
            (2, "B", None, None, date(2019, 3, 4)),
            (3, "a", None, None, None),
        ],
    )


def test_rejected_record_does_not_overwrite_valid_record(spark):
    valid = {
        "order_id": "O1",
        "customer_id": "C",
        "product_id": "P",
        "quantity": "2.7",
        "discount_pct": "abc",
    }
    orders = staged(
        spark,
        ORDERS,
        [
            valid,
            {"order_id": "O1", "customer_id": "C", "product_id": " ", "quantity": "9"},
        ],
    )
    target = build_target(orders, ORDERS, CUTOVER_RUN)
    assert_rows_equal(
        target.select("quantity", "unit_price", "discount_pct", "net_amount"),
        [(2, None, 0.0, Decimal(0))],
    )
    assert_rows_equal(
        rejected(orders, ORDERS).select("_source_row", "natural_key", "bad_value"),
        [(3, "O1", "O1/C/None")],
    )


def test_union_of_accepted_and_rejected_records_equals_input(awkward):
    orders = read_staged(*awkward, ORDERS)
    accepted_df, rejected_df = (
        split(orders, ORDERS).select(*POSITION) for split in (accepted, rejected)
    )
    assert_rows_equal(accepted_df.union(rejected_df), orders.select(*POSITION))


def test_cleaning_is_idempotent(awkward):
    assert find_text_changes(
        clean_table(read_staged(*awkward, CUSTOMERS), CUSTOMERS), CUSTOMERS
    ).isEmpty()


def test_mapped_tables_are_typed_and_written_under_warehouse_root(
    spark, awkward, warehouse
):
    mappings, synonyms = (
        read_table(spark, awkward.folder, name)
        for name in ("field_mappings", "code_synonyms")
    )
    apply_mappings(warehouse, read_staging(spark, awkward.folder), mappings, synonyms)
    table_names = {path.name for path in Path(warehouse.path("mapped")).iterdir()}
    assert table_names == {
        "crm_contacts",
        "price_book",
        "order_ledger",
        "outside",
        "shared",
        "Shared_",
    }
    ledger_types = dict(
        Warehouse(spark, warehouse.path("mapped")).read("order_ledger").dtypes
    )
    assert (
        ledger_types["booked_on"],
        ledger_types["pieces"],
        ledger_types["rebate_pct"],
    ) == ("date", "bigint", "double")
    reasons = {
        row["reason"] for row in read_report_rows(warehouse, "unusable_mappings")
    }
    assert reasons == {"unknown entity", "unknown source field", "unknown conversion"}


def test_wide_mapping_is_split_into_tables_at_column_limit(sample):
    literals = (
        "'orders' entity",
        "'status' source_field",
        "'wide' target_table",
        "'text' conversion",
    )
    df = sample.spark.range(10_001).selectExpr(
        "id mapping_id", "concat('f', id) target_field", *literals
    )
    mappings = (
        read_table(*sample, "field_mappings")
        .limit(0)
        .unionByName(df, allowMissingColumns=True)
    )
    codes = code_lookup(read_table(*sample, "code_synonyms"))
    tables = list(plan_tables(mappings, codes, [ORDERS]))
    assert [
        row.mapping_id for table in tables for row in table.mappings.values()
    ] == list(range(10_001))
    assert (tables[0].name, tables[-1].name, len(tables[0].mappings)) == (
        "wide",
        "wide_51",
        200,
    )
    orders = staged(sample.spark, ORDERS, [dict.fromkeys(ORDERS.field_names, "x")])
    (mapped,) = map_table(orders, tables[-1], codes).collect()
    assert mapped.asDict() == dict(natural_key="x", f10000="x")


def test_entity_rejects_rule_on_unknown_field():
    rule = Rule("R", ERROR, "size", Required(), "No size")
    with pytest.raises(ValueError, match="no field size"):
        Entity("parts", "dim_parts", "key", ("id",), "K", (Field("id"),), rules=(rule,))
