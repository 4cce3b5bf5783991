"""Profiling jobs for the retail migration. Each job reads a directory of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.loading.targets import target_rows, join_parent
from landfall.operators.frames import union_all
from landfall.plans import stages
from landfall.profiling import columns, relations, sketches
from landfall.profiling.drift import compute_drift
from landfall.profiling.keys import minimal_keys
from landfall.profiling.numeric import numeric_stats
from landfall.profiling.outliers import find_high_outliers
from landfall.profiling.typed import profile_table
from landfall.profiling.values import FIELD_KEY, Frequencies, count_values
from landfall.retail import (
    CUTOVER_RUN,
    ORDERS,
    REHEARSAL_CUTOFF,
    RETAIL,
    read_staged,
    read_staging,
)
from landfall.session import map_concurrently
from landfall.sources.tables import read_tables
from landfall.sources.warehouse import Warehouse
from landfall.spec import Entity

TYPED_TABLES = ("customer", "supplier", "part", "orders", "lineitem")
ORDER_MEASURES = ("quantity", "unit_price", "discount_pct", "net_amount")
PERCENTILES = (1, 25, 50, 75, 99)


def _load_frequencies(spark: SparkSession, data_dir: str) -> Frequencies:
    return count_values(read_staging(spark, data_dir))


def profile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every staged field and write the profile as a CSV report."""
    profile = columns.profile_fields(_load_frequencies(spark, data_dir))
    return stages.profile(
        Warehouse.scratch(spark), profile, RETAIL.entities, CUTOVER_RUN
    )


def report_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the profile as CSV and read it back with a standard CSV reader."""
    profile = columns.profile_fields(_load_frequencies(spark, data_dir))
    report_dir = Warehouse.scratch(spark).write_report("profile", profile)
    return spark.read.csv(
        report_dir,
        profile.schema,
        header=True,
        multiLine=True,
        escape='"',
        lineSep="\n",
    ).fillna("")


def profile_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the populated values in each staged field."""
    return columns.compute_completeness(read_staging(spark, data_dir))


def profile_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact distinct count of each staged field."""
    return columns.profile_fields(_load_frequencies(spark, data_dir)).select(
        *FIELD_KEY, "distinct_values"
    )


def profile_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum and maximum value length of each staged field."""
    return columns.profile_fields(_load_frequencies(spark, data_dir)).select(
        *FIELD_KEY, "min_len", "max_len"
    )


def profile_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five smallest values of each staged field."""
    return columns.profile_fields(_load_frequencies(spark, data_dir)).select(
        *FIELD_KEY, "sample_values"
    )


def profile_incomplete_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged fields that are not fully populated."""
    return columns.find_incomplete_columns(
        profile_completeness(spark, data_dir)
    ).select(*FIELD_KEY, "null_blank", "populated_pct")


def profile_top_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent values of each staged field."""
    return columns.top_values(_load_frequencies(spark, data_dir))


def profile_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the format patterns in each staged field."""
    return columns.count_value_patterns(_load_frequencies(spark, data_dir))


def profile_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer a target type for each staged field and count the values that would fail conversion."""
    return columns.infer_types(_load_frequencies(spark, data_dir))


def profile_numeric_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute range, sign counts, mean, standard deviation and exact quartiles for numeric staged fields."""
    return numeric_stats(read_staging(spark, data_dir))


def profile_dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure functional dependencies between all pairs of staged fields within each entity."""
    staging = read_staging(spark, data_dir)
    return union_all(
        map_concurrently(
            spark,
            staging,
            lambda entity: relations.find_functional_dependencies(
                staging[entity], entity
            ),
        ).values()
    )


def profile_inclusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find candidate foreign keys by measuring inclusion dependencies across entities."""
    return relations.find_inclusion_dependencies(_load_frequencies(spark, data_dir))


def profile_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift in each staged field for the loads since the rehearsal."""
    return compute_drift(read_staging(spark, data_dir), REHEARSAL_CUTOFF)


def profile_typed_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the typed warehouse tables."""
    return union_all(
        profile_table(table).select(F.lit(name).alias("table_name"), "*")
        for name, table in read_tables(spark, data_dir, TYPED_TABLES).items()
    )


def profile_minimal_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the minimal sets of conformed fields that identify 99% of each target's rows."""
    staging = read_staging(spark, data_dir)

    def find_entity_keys(entity: Entity) -> DataFrame:
        keys = minimal_keys(target_rows(staging[entity], entity), entity.field_names)
        return keys.select(F.lit(entity.name).alias("entity"), "*")

    return union_all(map_concurrently(spark, staging, find_entity_keys).values())


def profile_approx_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a sketch per field and load date, then use them to estimate daily and cumulative distinct counts."""
    daily_sketches = union_all(
        sketches.build_daily_sketches(staged, entity)
        for entity, staged in read_staging(spark, data_dir).items()
    )
    return sketches.estimate_distinct_counts(
        Warehouse.scratch(spark).write("distinct_sketches", daily_sketches)
    )


def profile_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values that make up at least 1% of a staged field, using bounded memory."""
    return union_all(
        sketches.find_heavy_hitters(staged, entity)
        for entity, staged in read_staging(spark, data_dir).items()
    )


def profile_approx_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of the order measures for each product category."""
    staging = read_staging(spark, data_dir)
    orders = target_rows(staging[ORDERS], ORDERS, ["product_id", *ORDER_MEASURES])
    orders_with_category = join_parent(
        orders, ORDERS, staging, "product_id", ["category"]
    )
    return sketches.approximate_quantiles(
        orders_with_category, "category", ORDER_MEASURES, PERCENTILES
    )


def order_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders whose quantity or unit price is at least 50 times the median for their product."""
    fields = ["quantity", "unit_price"]
    orders = target_rows(
        read_staged(spark, data_dir, ORDERS), ORDERS, ["product_id", *fields]
    )
    return find_high_outliers(orders, "order_id", "product_id", fields)
