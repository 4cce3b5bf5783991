"""End-to-end jobs for the retail migration. Each job reads a directory of Parquet tables."""

from __future__ import annotations

from contextlib import suppress
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.loading.keys import staged_before
from landfall.loading.targets import build_target, store_targets
from landfall.matching.queries import CODE_FIELDS
from landfall.operators.frames import merge_metrics, union_all
from landfall.plans import publishing, signoff
from landfall.plans.ad_hoc import run_sql
from landfall.plans.migration import LOAD_CHAIN, Migration
from landfall.plans.remediation import remediate
from landfall.plans.run_log import LOGGED_STEPS
from landfall.reconciliation.counts import count_rows
from landfall.retail import (
    COMPLETED_NET,
    CUTOVER_RUN,
    ORDERS,
    PRODUCTS,
    REHEARSAL_CUTOFF,
    RETAIL,
    read_staged,
    read_staging,
)
from landfall.session import map_concurrently
from landfall.sources.scratch import materialize
from landfall.sources.tables import read_table
from landfall.sources.warehouse import Warehouse
from landfall.spec import Run, Tables
from landfall.validation.exceptions import EXCEPTIONS, count_by_entity

# Pre-aggregate orders by customer before joining to customers, so high-volume customers do not skew the join.
# Salt the hottest product keys: split their orders into slices and replicate the product row for each slice.
REVENUE_BY_SEGMENT_AND_CATEGORY = """
WITH failing AS (
    SELECT DISTINCT natural_key AS order_id, true AS failed
    FROM exceptions
    WHERE entity = 'orders' AND severity = 'ERROR' AND rule_id <> 'O-PK-01'
), completed AS (
    SELECT * FROM fact_orders WHERE status = 'COMPLETED'
), hot AS (
    SELECT product_id, least(ceil(count(*) / 10000), 10000) AS slices
    FROM completed GROUP BY product_id HAVING slices > 1 ORDER BY slices DESC, product_id LIMIT 10000
), sliced_orders AS (
    SELECT /*+ BROADCAST(hot) */ *, pmod(xxhash64(order_id), coalesce(slices, 1)) AS slice
    FROM completed LEFT JOIN failing USING (order_id) LEFT JOIN hot USING (product_id)
), sliced_products AS (
    SELECT /*+ BROADCAST(hot) */ product_id, category, currency, explode(sequence(0, coalesce(slices, 1) - 1)) AS slice
    FROM dim_products LEFT JOIN hot USING (product_id)
), per_customer AS (
    SELECT customer_id, category, currency, count(*) AS orders, count(failed) AS failed, sum(net_amount) AS net
    FROM sliced_orders LEFT JOIN sliced_products USING (product_id, slice)
    GROUP BY customer_id, category, currency
)
SELECT segment, category, currency,
       sum(orders) AS order_count,
       count(*) AS customer_count,
       sum(failed) AS error_orders,
       coalesce(sum(net), 0) AS net_amount
FROM per_customer
LEFT JOIN dim_customers USING (customer_id)
GROUP BY segment, category, currency
"""


def _build_migration(spark: SparkSession, data_dir: str) -> Migration:
    return Migration(
        Warehouse.scratch(spark), RETAIL, CUTOVER_RUN, read_staging(spark, data_dir)
    )


def recon_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load, validate and reconcile the staged records, and return the summary with the cutover decision."""
    return _build_migration(spark, data_dir).complete(LOAD_CHAIN).headline()


def run_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the logged stages and return their audit log."""
    return _build_migration(spark, data_dir).complete(LOGGED_STEPS).run_log()


def sql_over_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query the output tables in SQL for completed-order revenue by customer segment, product category and currency."""
    return run_sql(
        _build_migration(spark, data_dir).complete(LOGGED_STEPS),
        REVENUE_BY_SEGMENT_AND_CATEGORY,
    )


def remediation_rerun(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair unknown codes and mistyped IDs, revalidate, and report what was fixed and what needs manual review."""
    synonyms = read_table(spark, data_dir, "code_synonyms")
    return remediate(
        _build_migration(spark, data_dir).complete(LOAD_CHAIN[:-1]),
        synonyms,
        CODE_FIELDS,
    )


def _summarize_tables(migration: Migration) -> DataFrame:
    key_cols = {
        EXCEPTIONS: "exception_id",
        **{entity.target_table: entity.surrogate_key for entity in RETAIL.entities},
    }
    return union_all(
        df.agg(
            F.lit(name).alias("table_name"),
            F.count("*").alias("row_count"),
            F.max(key_cols.get(name, F.lit(None).cast("long"))).alias("max_key"),
        )
        for name, df in migration.tables().items()
    )


def layer_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all tables for the rehearsal, fully refresh them for the cutover, and summarize them after each run."""
    warehouse = Warehouse.scratch(spark)
    staging = read_staging(spark, data_dir)
    rehearsal_run = Run(CUTOVER_RUN.started_at - timedelta(hours=1))
    runs = {
        1: (rehearsal_run, staged_before(staging, REHEARSAL_CUTOFF)),
        2: (CUTOVER_RUN, staging),
    }
    summaries = []
    for run_no, (run, run_staging) in runs.items():
        summary_df = _summarize_tables(
            Migration(warehouse, RETAIL, run, run_staging).complete(LOGGED_STEPS)
        )
        summaries.append(
            materialize(summary_df.select(F.lit(run_no).alias("run_no"), "*"))
        )
    return union_all(summaries)


class _FailingWarehouse(Warehouse):
    """Simulates an outage by failing writes to the product and order targets. The customer target still succeeds."""

    def write(self, name: str, df: DataFrame, step: str | None = None) -> DataFrame:
        if name in (PRODUCTS.target_table, ORDERS.target_table):
            raise InterruptedError(f"Restart drill: stopped before storing {name}")
        return super().write(name, df, step)


def migration_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt a run during transform, resume it from storage, revalidate, and return counts per entity."""
    failing_warehouse = _FailingWarehouse.scratch(spark)
    with suppress(InterruptedError):
        Migration(
            failing_warehouse, RETAIL, CUTOVER_RUN, read_staging(spark, data_dir)
        ).complete()
    Migration.resume(Warehouse(spark, failing_warehouse.root), RETAIL).complete()
    migration = Migration.resume(Warehouse(spark, failing_warehouse.root), RETAIL)
    migration.run_stage("validate")

    target_stats_df = union_all(
        df.agg(
            F.lit(entity.name).alias("entity"),
            F.count("*").alias("target_rows"),
            F.max(entity.surrogate_key).alias("max_key"),
        )
        for entity, df in migration.targets().items()
    )
    exception_counts_df = count_by_entity(
        migration.exceptions(), RETAIL.entities
    ).filter(F.col("entity") != "total")
    metric_dfs = [
        count_rows(migration.staging(), "staging_rows"),
        target_stats_df,
        exception_counts_df.select(
            "entity", "key_rejects", F.col("exception_count").alias("rule_exceptions")
        ),
        migration.run_log().groupBy("entity").agg(F.count("*").alias("log_rows")),
    ]
    return merge_metrics(metric_dfs, ["entity"]).fillna(0)


def _store_final_and_rehearsal(
    warehouse: Warehouse, staging: Tables
) -> signoff.Versions:
    snapshots = {
        "final": staging,
        "rehearsal": staged_before(staging, REHEARSAL_CUTOFF),
    }
    return signoff.store_versions(warehouse, snapshots, CUTOVER_RUN)


def recon_delta_explained(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile staging row counts against the final and rehearsal targets."""
    staging = read_staging(spark, data_dir)
    return signoff.reconcile_row_counts(
        staging, _store_final_and_rehearsal(Warehouse.scratch(spark), staging)
    )


def recon_totals_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the staging control total against the final and rehearsal fact tables."""
    staging = {ORDERS: read_staged(spark, data_dir, ORDERS)}
    totals_df = signoff.reconcile_control_totals(
        staging,
        _store_final_and_rehearsal(Warehouse.scratch(spark), staging),
        COMPLETED_NET,
    )
    return totals_df.toDF(
        "target_version",
        "source_orders",
        "target_orders",
        "source_net",
        "target_net",
        "difference",
        "totals_match",
    )


def cutover_signoff_gates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the four automated sign-off gates for the final and rehearsal targets."""
    warehouse = Warehouse.scratch(spark)
    staging = read_staging(spark, data_dir)
    versions = _store_final_and_rehearsal(warehouse, staging)
    return signoff.evaluate_gates(
        warehouse.section("evidence"),
        staging,
        versions,
        COMPLETED_NET,
        read_table(spark, data_dir, "extract_manifest"),
        read_table(spark, data_dir, "defect_tracker"),
        CUTOVER_RUN.today,
        loaded=versions["final"],
    )


def cutover_clean_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Release valid rows for cutover, quarantine rows with errors, and hold orders that reference quarantined rows."""
    warehouse = Warehouse.scratch(spark)
    targets = store_targets(warehouse, read_staging(spark, data_dir), CUTOVER_RUN)
    return publishing.split_for_cutover(warehouse, targets, CUTOVER_RUN.today).drop(
        "blocked_parents"
    )


def rehearsal_subset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a 10% sample of customers with their orders and the referenced products, and return the sampled keys."""
    staging = read_staging(spark, data_dir)
    targets = map_concurrently(
        spark,
        staging,
        lambda entity: build_target(staging[entity], entity, CUTOVER_RUN),
    )
    samples = publishing.sample_for_rehearsal(Warehouse.scratch(spark), targets, RETAIL)
    return union_all(df.select(*entity.identity) for entity, df in samples.items())
