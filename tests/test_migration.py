"""Tests for the end-to-end migration, resuming runs and the CLI. All extracts are synthetic."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pytest

from landfall import cli
from landfall.loading.landing import Extracts
from landfall.plans import queries
from landfall.plans.ad_hoc import run_sql
from landfall.plans.migration import Migration, MissingInputError, migrate
from landfall.retail import CUTOVER_RUN, RETAIL
from landfall.sources.warehouse import Warehouse
from landfall.spec import Run
from landfall.validation.exceptions import REPORT_COLUMNS
from tests.support import (
    assert_rows_equal,
    assert_table_equal,
    read_report_rows,
    to_sorted_rows,
    write_files,
)

CLEAN_EXTRACTS = {
    "customers.csv": "customer_id,email,signup_date,segment,credit_limit\nC1,a@shop.example,2020-01-02,smb,10\n",
    "products.csv": "product_id,unit_price,currency\nP1,2.50,usd\n",
    "orders.csv": (
        "order_id,customer_id,product_id,order_date,quantity,unit_price,status\nO1,C1,P1,1/2/2024,3,2.5,completed\n"
    ),
}
DIRTY_EXTRACTS = {
    **CLEAN_EXTRACTS,
    "customers_late.csv": "customer_id,email\n ,b@shop.example\n",
    "orders_late.csv": (
        "order_id,customer_id,product_id,quantity,unit_price,status\nO2,C9,P1,9,9,x\nO2,C9,P1,1,4,Completed\n"
    ),
}


@pytest.fixture(scope="module")
def extract_dir(tmp_path_factory):
    return write_files(tmp_path_factory.mktemp("dirty"), DIRTY_EXTRACTS)


@pytest.fixture(scope="module")
def finished(spark, extract_dir, tmp_path_factory):
    return migrate(
        spark, extract_dir, str(tmp_path_factory.mktemp("output")), RETAIL, CUTOVER_RUN
    )


def snapshot_tables(migration: Migration) -> dict[str, list]:
    return {
        name: to_sorted_rows(table.drop("logged_at"))
        for name, table in migration.tables().items()
    }


def test_dirty_extracts_produce_no_go_verdict(finished):
    run_summary = ("RUN-20260620-120000", Decimal("11.50"), 1, "NO-GO")
    counts = [
        ("customers", 2, 1, 1, 1, 0),
        ("products", 1, 1, 0, 0, 0),
        ("orders", 3, 2, 0, 1, 1),
    ]
    assert_rows_equal(finished.outcome(), [(*row, *run_summary) for row in counts])


def test_reports_are_written(finished):
    exceptions = read_report_rows(finished.warehouse, "exception_report")
    assert [
        (row["rule_id"], row["source_row"], row["bad_value"]) for row in exceptions
    ] == [
        ("C-PK-01", "2", " "),
        ("O-FK-01", "", "C9"),
        ("O-DATE-01", "", "None"),
    ]
    assert {row["detected_at"] for row in exceptions} == {"2026-06-20 12:00:00"}
    assert [row["entity"] for row in read_report_rows(finished.warehouse, "profile")][
        6:11:2
    ] == [
        "customers",
        "products",
        "orders",
    ]
    assert [
        row["file_name"]
        for row in read_report_rows(finished.warehouse, "incomplete_columns")
    ] == ["customers_late.csv"]
    assert (
        read_report_rows(finished.warehouse, "recon_summary")[0]["verdict"] == "NO-GO"
    )


def test_run_sql_executes_named_and_ad_hoc_queries(finished):
    assert_rows_equal(
        run_sql(finished, "row_counts"),
        [("customers", 2, 1), ("products", 1, 1), ("orders", 3, 2)],
    )
    assert_rows_equal(run_sql(finished, "control_total"), [(Decimal("11.50"),)])
    assert_rows_equal(run_sql(finished, "orphans"), [("O2", "C9")])
    assert_rows_equal(run_sql(finished, "SELECT count(*) FROM run_log"), [(15,)])


def test_resumed_run_produces_same_tables_and_new_run_overwrites_them(
    spark, extract_dir, finished, tmp_path
):
    class FailingWarehouse(Warehouse):
        def write(self, name, rows, step=None):
            if name == "fact_orders":
                raise OSError("disk full")
            return super().write(name, rows, step)

    output = str(tmp_path / "output")
    with pytest.raises(OSError):
        Migration(
            FailingWarehouse(spark, output), RETAIL, CUTOVER_RUN, finished.source
        ).complete()
    staging_files = sorted(Path(output, "stg_orders").iterdir())

    resumed = Migration.resume(Warehouse(spark, output), RETAIL)
    assert set(resumed.finished) == {"profile", "load_staging"}
    with pytest.raises(MissingInputError, match="transform"):
        resumed.run_stage("validate")
    resumed.complete().run_stage("validate")
    assert snapshot_tables(resumed) == snapshot_tables(finished)
    assert sorted(Path(output, "stg_orders").iterdir()) == staging_files
    assert "reconcile" not in resumed.finished

    clean = migrate(
        spark,
        write_files(tmp_path / "clean", CLEAN_EXTRACTS),
        output,
        RETAIL,
        Run(datetime(2026, 7, 1)),
    )
    assert_rows_equal(
        clean.headline(), [("RUN-20260701-000000", "GO", 0, 0, Decimal("7.50"), 0)]
    )
    assert_rows_equal(
        spark.read.parquet(f"{output}/run_log").groupBy("run_id").count(),
        [("RUN-20260701-000000", 15)],
    )
    assert spark.read.parquet(f"{output}/exceptions").isEmpty()
    headers = [
        path.read_text()
        for path in Path(output, "reports", "exception_report").glob("*.csv")
    ]
    assert headers == [",".join(REPORT_COLUMNS) + "\n"]

    Migration(clean.warehouse, RETAIL, CUTOVER_RUN, finished.source).run_stage(
        "load_staging"
    )
    assert (
        read_report_rows(clean.warehouse, "recon_summary")
        == read_report_rows(clean.warehouse, "profile")
        == []
    )
    assert all(
        spark.read.parquet(f"{output}/{name}").isEmpty()
        for name in ("recon_summary", "fact_orders")
    )


def test_interrupted_progress_write_loses_only_last_stage(spark, finished, warehouse):
    Migration(warehouse, RETAIL, CUTOVER_RUN, finished.source).complete(
        ["load_staging"]
    ).run_stage("profile")
    max(
        Path(warehouse.root).glob("progress-*.json"),
        key=lambda path: path.stat().st_mtime_ns,
    ).write_text("")
    assert Migration.resume(warehouse, RETAIL).finished == ("load_staging",)


def test_new_run_does_not_reuse_tables_from_previous_run(finished):
    with pytest.raises(MissingInputError, match="load_staging"):
        Migration(finished.warehouse, RETAIL, Run.now()).run_stage("transform")


def test_resume_fails_on_empty_warehouse(warehouse):
    with pytest.raises(MissingInputError):
        Migration.resume(warehouse, RETAIL)


def test_profile_stage_has_no_upstream_dependencies(spark, extract_dir, warehouse):
    extracts = Extracts.in_folder(spark, extract_dir, RETAIL.entities)
    Migration(warehouse, RETAIL, CUTOVER_RUN, extracts).run_stage("profile")
    run_log = spark.read.parquet(warehouse.path("run_log")).select(
        "step", "entity", "metric_value"
    )
    assert_rows_equal(
        run_log,
        [
            ("profile", "customers", 2.0),
            ("profile", "products", 1.0),
            ("profile", "orders", 3.0),
        ],
    )


def test_run_metrics_from_staging_tables(sample):
    run_log = sample.run(queries.run_metrics).toArrow()
    assert run_log["logged_at"].null_count == 0
    assert_table_equal(
        run_log.drop_columns("logged_at"), sample.expected("logged_figures")
    )


def test_cli_prints_results_and_optionally_fails_on_no_go(spark, finished, capsys):
    output_args = ["--output", finished.warehouse.root]
    assert cli.main(["resume", *output_args], spark) == 0
    assert (
        cli.main(["resume", *output_args, "--fail-on-no-go"], spark)
        == cli.NO_GO_EXIT_CODE
    )
    assert "NO-GO" in capsys.readouterr().out
    assert cli.main(["sql", *output_args, "orphans"], spark) == 0
    assert "C9" in capsys.readouterr().out
