"""Matching jobs for the retail migration. Each job reads a directory of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.loading.targets import target_rows
from landfall.matching.customers import (
    identity_clusters,
    find_similar_emails,
    valid_email,
    valid_phone,
)
from landfall.matching.scoring import score_pairs
from landfall.matching.suggestions import suggest_codes, suggest_keys
from landfall.retail import CUSTOMERS, ORDERS, read_staged, read_staging
from landfall.sources.tables import read_table
from landfall.validation.rules import get_staged_keys

CODE_FIELDS = ("country", "segment", "status", "currency")


def _read_customers(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return target_rows(read_staged(spark, data_dir, CUSTOMERS), CUSTOMERS, columns)


def orphan_key_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest existing customer and product IDs within one edit of the orders' orphan foreign keys."""
    staging = read_staging(spark, data_dir)
    suggestions = suggest_keys(
        target_rows(staging[ORDERS], ORDERS, ORDERS.parents),
        ORDERS,
        get_staged_keys(staging),
    )
    return suggestions.withColumnRenamed("row_count", "order_count")


def code_value_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the closest standard value for each code value missing from ``code_synonyms``."""
    return suggest_codes(
        read_staging(spark, data_dir),
        CODE_FIELDS,
        read_table(spark, data_dir, "code_synonyms"),
    )


def email_near_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of customer email addresses that are one edit apart."""
    return find_similar_emails(_read_customers(spark, data_dir, "email", "last_name"))


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the same master ID to accounts linked transitively by shared emails or phone numbers."""
    return identity_clusters(_read_customers(spark, data_dir, "email", "phone"))


def customer_match_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the match probability of account pairs with an exact or fuzzy match on name, email or phone."""
    customers = _read_customers(
        spark, data_dir, "first_name", "last_name", "email", "phone", "country"
    ).select(
        "customer_id",
        F.lower(F.concat("first_name", F.lit(" "), "last_name")).alias("name"),
        valid_email().alias("email"),
        valid_phone().alias("phone"),
        F.lower("country").alias("country"),
    )
    return score_pairs(
        customers,
        "customer_id",
        blocking=["name", "email", "phone"],
        supporting=["country"],
    )
