"""Feature engineering for the retail ticket, customer and order models."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.functions.text import cleaned
from landfall.learning.anomalies import AnomalyFeature
from landfall.learning.classifier import categorical_token
from landfall.operators.joins import lookup_join
from landfall.retail import SEGMENTS

CUSTOMER_FIELDS = ("email", "country", "signup_date", "segment", "credit_limit")


def log_bin(value: Column, bins_per_doubling: int = 1) -> Column:
    """Return the logarithmic bin of a value, or null if it is not positive. Bin 0 is centred on 1."""
    return F.rint(F.log2(value) * bins_per_doubling).try_cast("int")


def build_ticket_examples(tickets: DataFrame, raised_before: date) -> DataFrame:
    """Build ticket examples labelled by owner. Assigned tickets raised before the cutoff form the training set."""
    words = F.regexp_extract_all(
        F.lower(F.coalesce("description", F.lit(""))), F.lit(r"(\p{L}+)")
    )
    metadata = F.array(
        *(
            categorical_token(name, F.lower(cleaned(name)))
            for name in ("entity", "rule_id", "severity")
        )
    )
    return tickets.select(
        "defect_id",
        F.array_union(metadata, words).alias("tokens"),
        cleaned("owner").alias("label"),
        (
            cleaned("owner").isNotNull() & (F.col("date_raised") < F.lit(raised_before))
        ).alias("training"),
    ).distinct()


def build_customer_examples(
    customers: DataFrame, orders: DataFrame, signed_up_before: date
) -> DataFrame:
    """Build customer examples labelled by segment.

    Customers with a valid segment who signed up before the cutoff form the training set.
    """
    order_stats = orders.groupBy("customer_id").agg(
        F.exp(F.avg(F.log("quantity"))).alias("usual_quantity"),
        F.count("*").alias("order_count"),
    )
    label = F.when(F.col("segment").isin(*SEGMENTS), F.col("segment"))
    tokens = F.array(
        categorical_token("limit", log_bin(F.col("credit_limit"))),
        categorical_token("fine_limit", log_bin(F.col("credit_limit"), 3)),
        categorical_token("quantity", log_bin(F.col("usual_quantity"))),
        categorical_token("fine_quantity", log_bin(F.col("usual_quantity"), 3)),
        categorical_token("orders", log_bin(F.col("order_count"))),
        categorical_token("mail_host", F.substring_index("email", "@", -1)),
        categorical_token("country", F.col("country")),
    )
    return customers.join(order_stats, "customer_id", "left").select(
        "customer_id",
        tokens.alias("tokens"),
        label.alias("label"),
        (label.isNotNull() & (F.col("signup_date") < F.lit(signed_up_before))).alias(
            "training"
        ),
    )


def enrich_orders(
    orders: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Join orders to the customer and product attributes that ``order_anomaly_features`` requires."""
    customer_dim = customers.select("customer_id", "segment", "credit_limit")
    product_dim = products.select(
        "product_id", "category", F.col("unit_price").alias("list_price")
    )
    return lookup_join(
        lookup_join(orders, customer_dim, "customer_id"),
        product_dim,
        "product_id",
        census=orders,
    )


def order_anomaly_features() -> dict[str, AnomalyFeature]:
    """Return the anomaly features for orders, each scored within its peer group."""
    segment = F.col("segment")
    category = F.col("category")
    return {
        "quantity_for_segment": AnomalyFeature(
            log_bin(F.col("quantity")), among=segment
        ),
        "price_against_list": AnomalyFeature(
            log_bin(F.try_divide("unit_price", "list_price"), 2), among=category
        ),
        "amount_against_credit": AnomalyFeature(
            log_bin(F.try_divide("net_amount", "credit_limit")), among=segment
        ),
        "discount_for_category": AnomalyFeature(
            F.ceil(F.col("discount_pct") / 10), among=category
        ),
        "year_for_status": AnomalyFeature(F.year("order_date"), among=F.col("status")),
    }
