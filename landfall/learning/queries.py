"""Machine learning jobs for the retail migration. Each reads a directory of Parquet tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from landfall.learning import features
from landfall.learning.anomalies import rank_anomalies
from landfall.learning.classifier import held_out_accuracy, predict_labels
from landfall.learning.rule_mining import suggest_rules
from landfall.loading.targets import target_rows
from landfall.retail import (
    CUSTOMERS,
    CUTOVER_RUN,
    ORDERS,
    PRODUCTS,
    REHEARSAL_CUTOFF,
    read_staging,
)
from landfall.sources.scratch import materialize
from landfall.sources.tables import read_table
from landfall.sources.warehouse import Warehouse
from landfall.validation.rules import check_staged_entity

# Customers who signed up on or after this date are held out of training.
SEGMENT_TRAINING_END = date(2022, 1, 1)


def _classify(examples: DataFrame, key_column: str, label: str) -> DataFrame:
    """Predict labels, write the predictions and a held-out accuracy report, and return the predictions."""
    warehouse = Warehouse.scratch(examples.sparkSession)
    predictions = warehouse.write(
        f"predicted_{label}", predict_labels(examples, key_column)
    )
    warehouse.write_report(f"{label}_accuracy", held_out_accuracy(predictions))
    return predictions.withColumnsRenamed(
        {"predicted": f"predicted_{label}", "actual": f"actual_{label}"}
    )


def defect_owner_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the owner of each new or unassigned ticket, training on tickets raised before the rehearsal."""
    examples = features.build_ticket_examples(
        read_table(spark, data_dir, "defect_tracker"), REHEARSAL_CUTOFF.date()
    )
    return _classify(examples, "defect_id", "owner")


def customer_segment_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the segment of each recent or unlabelled customer from credit limit, email domain and order sizes."""
    staging = read_staging(spark, data_dir)
    customers = target_rows(staging[CUSTOMERS], CUSTOMERS, features.CUSTOMER_FIELDS)
    orders = target_rows(staging[ORDERS], ORDERS, ["customer_id", "quantity"])
    return _classify(
        features.build_customer_examples(customers, orders, SEGMENT_TRAINING_END),
        "customer_id",
        "segment",
    )


def order_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank orders that pass every rule by how anomalous they are for their customer and product, for review."""
    staging = read_staging(spark, data_dir)
    validation = check_staged_entity(staging, ORDERS, CUTOVER_RUN.today, ORDERS.columns)
    orders = features.enrich_orders(
        materialize(validation.passing().select(*ORDERS.columns)),
        target_rows(staging[CUSTOMERS], CUSTOMERS, ["segment", "credit_limit"]),
        target_rows(staging[PRODUCTS], PRODUCTS, ["category", "unit_price"]),
    )
    return rank_anomalies(orders, "order_id", features.order_anomaly_features())


def rule_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest validation rules that nearly all loaded rows satisfy, in the ``rule_catalog`` format."""
    targets = {
        entity: target_rows(staged, entity)
        for entity, staged in read_staging(spark, data_dir).items()
    }
    return suggest_rules(
        targets, read_table(spark, data_dir, "rule_catalog"), CUTOVER_RUN.today
    )
