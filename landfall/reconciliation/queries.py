"""Reconciliation jobs for the retail migration. Each job reads a directory of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.loading.keys import natural_keys, staged_before
from landfall.loading.targets import store_targets, target_rows, join_parent
from landfall.operators.frames import union_all
from landfall.reconciliation import counts, deliveries, differences, summary, totals
from landfall.reconciliation.integrity import ForeignKey, audit_foreign_keys
from landfall.retail import (
    COMPLETED_NET,
    CUSTOMERS,
    CUTOVER_RUN,
    ORDERS,
    REHEARSAL_CUTOFF,
    read_staged,
    read_staging,
)
from landfall.sources.tables import read_table, read_tables
from landfall.sources.warehouse import Warehouse
from landfall.validation.exceptions import find_exceptions

WAREHOUSE_FOREIGN_KEYS = (
    ForeignKey("nation", "n_regionkey", "region", "r_regionkey"),
    ForeignKey("customer", "c_nationkey", "nation", "n_nationkey"),
    ForeignKey("supplier", "s_nationkey", "nation", "n_nationkey"),
    ForeignKey("orders", "o_custkey", "customer", "c_custkey"),
    ForeignKey("lineitem", "l_orderkey", "orders", "o_orderkey"),
    ForeignKey("lineitem", "l_partkey", "part", "p_partkey"),
    ForeignKey("lineitem", "l_suppkey", "supplier", "s_suppkey"),
)


def recon_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the target tables and compare their row counts with staging."""
    staging = read_staging(spark, data_dir)
    return counts.compare_counts(
        staging, store_targets(Warehouse.scratch(spark), staging, CUTOVER_RUN)
    )


def _orders_and_customer_ids(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    orders = target_rows(read_staged(spark, data_dir, ORDERS), ORDERS, ["customer_id"])
    return orders.select("order_id", "customer_id"), natural_keys(
        read_staged(spark, data_dir, CUSTOMERS), CUSTOMERS
    )


def orphan_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return loaded orders whose customer was not loaded."""
    orders, customer_ids = _orders_and_customer_ids(spark, data_dir)
    return summary.find_orphans(orders, "customer_id", customer_ids)


def orphan_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count loaded orders whose customer was not loaded."""
    orders, customer_ids = _orders_and_customer_ids(spark, data_dir)
    return summary.count_orphans(orders, "customer_id", customer_ids, "orphan_orders")


def recon_control_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and net total of completed orders."""
    source_totals = totals.compute_source_totals(
        read_staged(spark, data_dir, ORDERS), COMPLETED_NET
    )
    return source_totals.toDF("completed_orders", COMPLETED_NET.name)


def cutover_verdict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the GO/NO-GO verdict directly from staging, without writing any tables."""
    return summary.compute_verdict(
        find_exceptions(read_staging(spark, data_dir), CUTOVER_RUN.today)
    )


def control_total_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the reconciliation bridge from the raw total of completed orders to the total with no exceptions."""
    return totals.build_total_bridge(
        read_staging(spark, data_dir), COMPLETED_NET, CUTOVER_RUN.today
    )


def control_totals_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up order totals by currency, month and status, with subtotals and a grand total."""
    staging = read_staging(spark, data_dir)
    amount_cols = ["gross_amount", "net_amount"]
    orders = target_rows(
        staging[ORDERS], ORDERS, ["product_id", "order_date", "status", *amount_cols]
    )
    with_currency = join_parent(orders, ORDERS, staging, "product_id", ["currency"])
    with_month = with_currency.withColumn("order_month", F.trunc("order_date", "month"))
    rollup_df = totals.roll_up(
        with_month, ["currency", "order_month", "status"], amount_cols
    )
    return rollup_df.withColumnRenamed("row_count", "order_count")


def recon_row_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return target rows added or changed since the rehearsal, with the columns that differ."""
    staging = read_staging(spark, data_dir)
    rehearsal = staged_before(staging, REHEARSAL_CUTOFF)
    return union_all(
        differences.diff_rows(
            target_rows(rehearsal[entity], entity),
            target_rows(staged, entity),
            entity.natural_key,
            entity.columns,
        ).select(*entity.identity, "outcome", "changed_columns")
        for entity, staged in staging.items()
    )


def recon_bucket_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare checksums of rehearsal and final orders, bucketed by order ID without its last two characters."""
    staging = read_staging(spark, data_dir)
    key_range = F.left("order_id", F.length("order_id") - 2)
    snapshots = {
        "rehearsal": staged_before(staging, REHEARSAL_CUTOFF)[ORDERS],
        "final": staging[ORDERS],
    }
    return differences.compare_checksums(
        {
            name: differences.compute_range_checksums(
                target_rows(staged, ORDERS), key_range, ORDERS.columns
            )
            for name, staged in snapshots.items()
        }
    )


def extract_manifest_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each file's staged record count against the count declared in the manifest."""
    return deliveries.check_manifest(
        read_staging(spark, data_dir), read_table(spark, data_dir, "extract_manifest")
    )


def source_file_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each extract file by the load outcomes of its records."""
    return deliveries.score_files(read_staging(spark, data_dir), CUTOVER_RUN.today)


def wave_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count reconciliation, control total and verdict for each wave of a phased cutover."""
    manifest = read_table(spark, data_dir, "extract_manifest")
    return deliveries.reconcile_waves(
        read_staging(spark, data_dir), manifest, COMPLETED_NET, CUTOVER_RUN.today
    )


def key_audit_typed_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the referential integrity of the typed warehouse tables, returning one row per foreign key."""
    table_names = {
        name
        for fk in WAREHOUSE_FOREIGN_KEYS
        for name in (fk.child_table, fk.parent_table)
    }
    return audit_foreign_keys(
        read_tables(spark, data_dir, table_names), WAREHOUSE_FOREIGN_KEYS
    )
