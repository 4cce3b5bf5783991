"""Match customer accounts that belong to the same person using their contact details."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.functions.text import digits_only, is_full_match
from landfall.operators.components import connected_components
from landfall.operators.joins import lookup_join, with_group_totals
from landfall.operators.neighbours import find_pairs_within_one_edit
from landfall.retail import EMAIL_PATTERN
from landfall.sources.scratch import materialize

MIN_PHONE_DIGITS = 7


def valid_email() -> Column:
    """Return a conformed customer's email address if it is well formed, otherwise null."""
    return F.when(is_full_match(F.col("email"), EMAIL_PATTERN), F.col("email"))


def valid_phone() -> Column:
    """Return a phone number's digits, or null if it is too short or a placeholder of one repeated digit."""
    digits = digits_only(F.col("phone"))
    return F.when(
        is_full_match(digits, rf"(?!(.)\1*+\z).{{{MIN_PHONE_DIGITS},}}"), digits
    )


def identity_clusters(customers: DataFrame) -> DataFrame:
    """Return each customer's ``master_id`` and ``cluster_size``, matching transitively on email and phone.

    Customers that share a value are linked to the smallest of their IDs rather than pairwise, so even a placeholder
    shared by millions produces only one edge per customer.
    """
    contacts = materialize(
        customers.select(
            "customer_id", F.array(valid_email(), valid_phone()).alias("contacts")
        )
    )
    exploded_df = contacts.select(
        "customer_id", F.explode("contacts").alias("contact")
    ).dropna()
    contact_stats = exploded_df.groupBy("contact").agg(
        F.min("customer_id").alias("hub"), F.count("*").alias("holders")
    )
    edges = lookup_join(
        exploded_df,
        contact_stats.filter(F.col("holders") > 1).drop("holders"),
        "contact",
        "inner",
    )
    components = connected_components(edges.select("customer_id", "hub")).toDF(
        "customer_id", "master"
    )
    return contacts.join(
        with_group_totals(components, "master", "size"), "customer_id", "left"
    ).select(
        "customer_id",
        F.coalesce("master", "customer_id").alias("master_id"),
        F.coalesce("size", F.lit(1)).alias("cluster_size"),
    )


def find_similar_emails(customers: DataFrame) -> DataFrame:
    """Find all pairs of valid emails one edit apart, flagging those whose customers have a last name in common."""
    name_counts = materialize(
        customers.groupBy(
            valid_email().alias("email"), F.lower("last_name").alias("last_name")
        ).count()
    ).dropna(subset=["email"])
    email_counts = name_counts.groupBy("email").agg(F.sum("count").alias("customers"))
    matches = find_pairs_within_one_edit(
        email_counts.select(F.lit("email").alias("scope"), F.col("email").alias("text"))
    )
    pair_cols = ["email_a", "email_b"]
    pairs = materialize(
        matches.select("left_text", "right_text")
        .toDF(*pair_cols)
        .join(email_counts.toDF("email_a", "customers_a"), "email_a")
        .join(email_counts.toDF("email_b", "customers_b"), "email_b")
    )
    # Semi-join the rarer email's last names against the other's to avoid fan-out on a shared placeholder email.
    a_is_rarer = F.col("customers_a") <= F.col("customers_b")
    rarer, other = (
        F.when(a_is_rarer, F.col(x)).otherwise(F.col(y))
        for x, y in (pair_cols, reversed(pair_cols))
    )
    same_name_pairs = (
        lookup_join(
            name_counts,
            pairs.select(*pair_cols, rarer.alias("email"), other.alias("other")),
            "email",
            "inner",
        )
        .join(
            name_counts.select(F.col("email").alias("other"), "last_name"),
            ["other", "last_name"],
            "left_semi",
        )
        .select(*pair_cols, F.lit(True).alias("same_last_name"))
        .distinct()
    )
    return pairs.join(same_name_pairs, pair_cols, "left").fillna(
        False, ["same_last_name"]
    )
