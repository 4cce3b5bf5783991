"""Loading jobs for the retail migration. Each job reads a directory of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.loading import duplicates, keys, previews
from landfall.loading.mapping import apply_mappings
from landfall.loading.targets import assign_surrogate_keys, conform
from landfall.operators.frames import repartition_if_small, union_all
from landfall.plans import stages
from landfall.retail import (
    CUSTOMERS,
    CUTOVER_RUN,
    ORDERS,
    PRODUCTS,
    read_staged,
    read_staging,
)
from landfall.session import run_concurrently, map_concurrently
from landfall.sources.tables import read_table
from landfall.sources.warehouse import Warehouse
from landfall.spec import Entity, Integer
from landfall.spec.entities import LOADED_AT, POSITION
from landfall.validation.exceptions import EXCEPTIONS, with_run_metadata


def _load_entity_target(
    spark: SparkSession, data_dir: str, entity: Entity
) -> DataFrame:
    staging = {entity: read_staged(spark, data_dir, entity)}
    target_df = stages.transform(Warehouse.scratch(spark), staging, CUTOVER_RUN)[entity]
    return target_df.select(entity.surrogate_key, *entity.columns)


def dim_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the customer dimension and write its missing-key rejects and row counts."""
    return _load_entity_target(spark, data_dir, CUSTOMERS)


def dim_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the product dimension and write its missing-key rejects and row counts."""
    return _load_entity_target(spark, data_dir, PRODUCTS)


def fact_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the order fact table with derived amounts and write its missing-key rejects and row counts."""
    return _load_entity_target(spark, data_dir, ORDERS)


def conform_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a trimmed, case-normalized copy of the staging tables and return the changed values."""
    staging = read_staging(spark, data_dir)
    clean_dfs = {
        entity.staging_table: previews.clean_table(staged, entity)
        for entity, staged in staging.items()
    }
    Warehouse.scratch(spark).section("cleaned").write_all(clean_dfs)
    return union_all(
        previews.find_text_changes(staged, entity) for entity, staged in staging.items()
    )


def conform_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the email addresses and currency codes that need case normalization."""
    return previews.find_case_changes(read_staging(spark, data_dir))


def conform_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview date parsing for each record and flag ambiguous day/month order."""
    return previews.preview_date_parsing(read_staging(spark, data_dir)).drop("field")


def conform_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview how each numeric value is parsed as a double and as an integer."""
    return previews.preview_number_parsing(read_staging(spark, data_dir))


def conform_integers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each staged quantity as an integer and flag truncated values."""
    staging = read_staging(spark, data_dir)
    parsed_df = previews.preview_number_parsing(
        staging, previews.fields_converted_by(staging, Integer)
    )
    return parsed_df.withColumn(
        "truncated", ~F.rint("number_value").eqNullSafe(F.col("number_value"))
    )


def conform_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged discounts that silently default to zero."""
    return previews.find_applied_defaults(read_staging(spark, data_dir))


def standardize_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the crosswalk from source values to standard values for all codes and flags."""
    return previews.code_crosswalk(read_staging(spark, data_dir))


def standardize_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the country crosswalk. Unmapped values pass through."""
    return previews.code_crosswalk(read_staging(spark, data_dir), ["country"])


def standardize_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the customer segment crosswalk. Unmapped values pass through."""
    return previews.code_crosswalk(read_staging(spark, data_dir), ["segment"])


def standardize_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the order status crosswalk. Unmapped values become null."""
    return previews.code_crosswalk(read_staging(spark, data_dir), ["status"])


def conform_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the crosswalk from each source value of the product active flag to 1 or 0."""
    return previews.code_crosswalk(read_staging(spark, data_dir), ["active"])


def derive_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute gross and net amounts, exact to the cent, for every staged order record."""
    orders = conform(
        repartition_if_small(read_staged(spark, data_dir, ORDERS), *POSITION), ORDERS
    )
    return orders.select(
        *POSITION,
        "quantity",
        "unit_price",
        "discount_pct",
        "gross_amount",
        "net_amount",
    )


def reject_missing_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write accepted and rejected records separately, and return the rejects with their lineage."""
    staging = read_staging(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    accepted_dfs = {
        entity.staging_table: keys.accepted(staged, entity)
        for entity, staged in staging.items()
    }
    rejected_df = union_all(
        keys.rejected(staged, entity) for entity, staged in staging.items()
    )
    _, exceptions_df = run_concurrently(
        spark,
        lambda: warehouse.section("accepted").write_all(accepted_dfs),
        lambda: warehouse.write(
            EXCEPTIONS, with_run_metadata(rejected_df, CUTOVER_RUN)
        ),
    )
    return exceptions_df.select(*rejected_df.columns).drop("message")


def reject_missing_key_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order records missing any of their three required IDs."""
    return keys.rejected(read_staged(spark, data_dir, ORDERS), ORDERS).drop("message")


def dedupe_keep_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the last record per key, and return each key's record count and first and last source positions."""
    staging = read_staging(spark, data_dir)
    warehouse = Warehouse.scratch(spark).section("survivors")

    def deduplicate(entity: Entity) -> DataFrame:
        deduped_df = keys.survivors(
            staging[entity], entity, [*entity.field_names, LOADED_AT]
        )
        return warehouse.write(entity.staging_table, deduped_df).select(
            *entity.identity,
            F.col("_record_count").alias("record_count"),
            F.col("_first_file").alias("first_file"),
            F.col("_first_row").alias("first_row"),
            *POSITION,
        )

    return union_all(map_concurrently(spark, staging, deduplicate).values())


def surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the cross-reference from legacy keys to consecutive, deterministic surrogate keys."""
    staging = read_staging(spark, data_dir)

    def build_cross_reference(entity: Entity) -> DataFrame:
        first_seen_df = keys.survivors(staging[entity], entity, []).drop(
            *POSITION, "_record_count"
        )
        numbered_df = assign_surrogate_keys(
            first_seen_df, entity, staged=staging[entity]
        )
        return numbered_df.select(
            *entity.identity, F.col(entity.surrogate_key).alias("surrogate_key")
        )

    return union_all(map_concurrently(spark, staging, build_cross_reference).values())


def duplicate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report conflicts between records with the same key, and the values lost by keeping only the last record."""
    return union_all(
        duplicates.find_conflicts(staged, entity)
        for entity, staged in read_staging(spark, data_dir).items()
    )


def survivorship_by_field(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a golden record for each customer using field-level survivorship."""
    return duplicates.build_golden_records(
        read_staged(spark, data_dir, CUSTOMERS), CUSTOMERS
    )


def mapping_driven_conform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the tables defined in ``field_mappings`` and return their values."""
    mappings = read_table(spark, data_dir, "field_mappings")
    synonyms = read_table(spark, data_dir, "code_synonyms")
    return apply_mappings(
        Warehouse.scratch(spark), read_staging(spark, data_dir), mappings, synonyms
    )
