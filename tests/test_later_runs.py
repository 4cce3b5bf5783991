"""Tests for incremental loads and remediation after a completed migration. All records are synthetic."""

from __future__ import annotations

from collections import defaultdict
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from landfall.matching.queries import CODE_FIELDS
from landfall.plans.ad_hoc import run_sql
from landfall.plans.catch_up import merge_load, stream_load
from landfall.plans.migration import LOAD_CHAIN, Migration, MissingInputError
from landfall.plans.remediation import REPAIRED, remediate
from landfall.retail import (
    CUSTOMERS,
    CUTOVER_RUN,
    ORDERS,
    PRODUCTS,
    RETAIL,
    read_staging,
)
from landfall.sources.tables import read_table
from landfall.sources.warehouse import Warehouse
from landfall.spec import Run
from landfall.streaming.job import staged_stream
from tests.made_up_data import write_tables
from tests.support import (
    Dataset,
    assert_rows_equal,
    assert_table_equal,
    read_report_rows,
    staged,
)

ORDER = dict(
    customer_id="C1",
    product_id="P1",
    order_date="2024-1-2",
    quantity="1",
    unit_price="2",
    status="shipped",
)
CUSTOMER = dict(
    customer_id="C1",
    email="a@shop.example",
    signup_date="2020-1-2",
    segment="SMB",
    credit_limit="9",
)


def test_incremental_loads_are_reconciled_against_current_tables(
    spark, warehouse, tmp_path
):
    initial_load = {
        CUSTOMERS: staged(spark, CUSTOMERS, []),
        PRODUCTS: staged(
            spark, PRODUCTS, [dict(product_id="P1", unit_price="2", currency="USD")]
        ),
        ORDERS: staged(
            spark, ORDERS, [dict(ORDER, order_id="O2"), dict(ORDER, order_id="O1")]
        ),
    }
    migration = Migration(warehouse, RETAIL, CUTOVER_RUN, initial_load).complete(
        LOAD_CHAIN
    )
    assert migration.headline().first().verdict == "NO-GO"

    late_parent = staged(spark, CUSTOMERS, [CUSTOMER])
    second_run = Run(datetime(2026, 6, 21, 12))
    with pytest.raises(Exception, match="lost"):
        merge_load(
            migration,
            {
                CUSTOMERS: late_parent.withColumn(
                    "email", F.upper(F.raise_error("lost"))
                )
            },
            second_run,
        )
    assert read_report_rows(warehouse, "recon_summary") == []
    with pytest.raises(MissingInputError, match="deliver that load again"):
        Migration.resume(warehouse, RETAIL).complete(LOAD_CHAIN)
    migration = merge_load(
        Migration.resume(warehouse, RETAIL), {CUSTOMERS: late_parent}, second_run
    )
    (summary,) = read_report_rows(warehouse, "recon_summary")
    assert (summary["run_id"], summary["verdict"]) == (second_run.run_id, "GO")

    incremental_orders = staged(
        spark, ORDERS, [dict(ORDER, order_id=key) for key in ("O3", "O1", " ")], "b.csv"
    )
    incremental_orders.union(initial_load[ORDERS]).write.parquet(
        landing_dir := str(tmp_path / "drop")
    )
    stream_load(
        migration,
        {ORDERS: staged_stream(spark, landing_dir, ORDERS)},
        Run(datetime(2026, 6, 22, 12)),
    )
    resumed = Migration.resume(Warehouse(spark, warehouse.root), RETAIL)
    facts = run_sql(
        resumed, "SELECT order_key, order_id, day(_loaded_at) FROM fact_orders"
    )
    assert_rows_equal(facts, [(1, "O2", 20), (2, "O1", 22), (3, "O3", 22)])
    assert_rows_equal(
        run_sql(resumed, "row_counts"),
        [("customers", 1, 1), ("products", 1, 1), ("orders", 5, 3)],
    )
    assert_rows_equal(
        resumed.exceptions().select("exception_id", "rule_id"), [(1, "O-PK-01")]
    )


def index_by_cell(rows: list[dict], column: str) -> dict[tuple, str]:
    return {
        (row["entity"], row["natural_key"], row["field"]): row[column]
        for row in rows
        if row.get("survives", True)
    }


def build_repaired_dataset(source: Dataset, output_dir: Path) -> tuple[Dataset, dict]:
    """Repair the records that survive deduplication; return the new dataset and their original trimmed cell values."""
    canonical_codes = {
        (row["code_set"], row["spelling"]): row["canonical"]
        for row in source.rows("code_spellings")
    }
    suggestions = (
        row for row in source.rows("orphan_key_suggestions") if row["unambiguous"]
    )
    key_fixes = {
        ("orders", row["entity"][:-1] + "_id", row["orphan_key"]): row["candidate_key"]
        for row in suggestions
    }
    survivors = {
        (row["entity"], row["_source_file"], row["_source_row"]): row
        for row in source.rows("dedupe_keep_last")
    }
    fixes, source_values = defaultdict(dict), {}
    for cell in source.rows("read_cells"):
        entity, field, text = cell["entity"], cell["field"], cell["value"]
        if survivor := survivors.get(
            record_id := (entity, cell["_source_file"], cell["_source_row"])
        ):
            source_values[entity, survivor["natural_key"], field] = text
            is_unknown_code = text and field in CODE_FIELDS and not cell["known_code"]
            if fix := (
                canonical_codes.get((field, text.lower()))
                if is_unknown_code
                else key_fixes.get((entity, field, text))
            ):
                fixes[record_id][field] = fix
    tables = {
        entity.staging_table: [
            row | fixes[entity.name, row["_source_file"], row["_source_row"]]
            for row in source.rows(entity.staging_table)
        ]
        for entity in RETAIL.entities
    }
    write_tables(output_dir, Path(source.folder), tables)
    return Dataset(source.spark, str(output_dir)), source_values


def test_remediation_matches_migration_of_manually_repaired_records(dataset, tmp_path):
    repaired, source_values = build_repaired_dataset(dataset, tmp_path)
    old_values, new_values = (
        index_by_cell(tables.rows("conformed_cells"), "conformed")
        for tables in (dataset, repaired)
    )
    old_violations, new_violations = (
        index_by_cell(tables.rows("target_violations"), "rule_id")
        for tables in (dataset, repaired)
    )
    changed = {
        cell: value for cell, value in new_values.items() if value != old_values[cell]
    }
    expected = [
        (
            *cell,
            source_values[cell],
            cell in changed,
            changed.get(cell),
            old_violations.get(cell),
            new_violations.get(cell),
        )
        for cell in changed | old_violations
    ]
    migration = Migration(
        Warehouse.scratch(dataset.spark), RETAIL, CUTOVER_RUN, read_staging(*dataset)
    )
    migration.complete(LOAD_CHAIN[:-1])
    assert_rows_equal(
        remediate(migration, read_table(*dataset, "code_synonyms"), CODE_FIELDS),
        expected,
    )

    repaired_warehouse = migration.warehouse.section(REPAIRED)
    assert_table_equal(
        repaired_warehouse.read("fact_orders").select("order_key", *ORDERS.columns),
        repaired.expected("fact_orders"),
    )
    error_counts = {
        row["repair"]: int(row["errors"])
        for row in read_report_rows(repaired_warehouse, "repair_summary")
    }
    for name, tables in dict(before=dataset, after=repaired).items():
        assert error_counts[name] == tables.rows("cutover_verdict")[0]["errors"]
