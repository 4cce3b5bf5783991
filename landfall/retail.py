"""Retail migration model: customers, products and orders, with their code sets, validation rules and schedule.

This is one configuration of the library. Other migrations declare their own entities in the same way.
"""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.functions.text import WHITE_SPACE
from landfall.session import apply_task_size_defaults
from landfall.sources.tables import read_table
from landfall.spec import (
    ERROR,
    WARN,
    Amount,
    Code,
    CodeSet,
    ControlTotal,
    Date,
    Entity,
    Field,
    Flag,
    Integer,
    Lower,
    Model,
    NotFuture,
    Number,
    Pattern,
    Range,
    Reference,
    Required,
    Rule,
    Run,
    Upper,
)

# Canonical code values and their accepted aliases.
COUNTRIES = {
    "USA": ("US", "United States"),
    "UK": ("United Kingdom",),
    "Spain": (),
    "China": (),
    "India": (),
    "Brazil": (),
    "Mexico": (),
    "Canada": (),
}
SEGMENTS = ("Enterprise", "SMB", "Consumer")
STATUSES = ("COMPLETED", "SHIPPED", "CANCELLED", "PENDING", "RETURNED")
CURRENCIES = ("USD", "EUR", "GBP")

# Valid email format. \s is expanded to all the whitespace characters that trimming removes.
EMAIL_PATTERN = r"[^@\s]+@[^@\s]+\.[^@\s]+".replace(r"\s", WHITE_SPACE)

# Order quantities above this threshold trigger a warning.
MAX_USUAL_QUANTITY = 10_000

# Cutover schedule. The rehearsal used data staged before REHEARSAL_CUTOFF, a catch-up load
# covered data up to CATCH_UP_CUTOFF, and the rest arrived before the cutover run.
FIRST_LOAD_DAY = date(2026, 6, 1)
REHEARSAL_CUTOFF = datetime(2026, 6, 15, tzinfo=timezone.utc)
CATCH_UP_CUTOFF = datetime(2026, 6, 18, tzinfo=timezone.utc)
CUTOVER_RUN = Run(datetime(2026, 6, 20, 12, tzinfo=timezone.utc))


def _gross_amount(quantity: Column, unit_price: Column) -> Column:
    return F.coalesce(quantity.cast("double"), F.lit(0.0)) * F.coalesce(
        unit_price, F.lit(0.0)
    )


def _net_amount(quantity: Column, unit_price: Column, discount_pct: Column) -> Column:
    return _gross_amount(quantity, unit_price) * (1 - discount_pct / 100)


CUSTOMERS = Entity(
    name="customers",
    target_table="dim_customers",
    surrogate_key="customer_key",
    key_fields=("customer_id",),
    key_rule_id="C-PK-01",
    fields=(
        Field("customer_id"),
        Field("first_name"),
        Field("last_name"),
        Field("email", Lower()),
        Field("phone"),
        Field("country", Code(COUNTRIES, keep_unknown=True)),
        Field("signup_date", Date()),
        Field("segment", Code(dict.fromkeys(SEGMENTS, ()), keep_unknown=True)),
        Field("credit_limit", Number()),
    ),
    rules=(
        Rule(
            "C-EMAIL-01",
            ERROR,
            "email",
            Pattern(EMAIL_PATTERN, null_fails=True),
            "No usable email address",
        ),
        Rule(
            "C-SEG-01",
            WARN,
            "segment",
            CodeSet(SEGMENTS, null_fails=True),
            "Not one of the agreed segments",
        ),
        Rule(
            "C-CREDIT-01", WARN, "credit_limit", Required(), "No readable credit limit"
        ),
        Rule(
            "C-CREDIT-02",
            ERROR,
            "credit_limit",
            Range(minimum=0),
            "The credit limit lies below zero",
        ),
        Rule("C-DATE-01", WARN, "signup_date", Required(), "No readable signup date"),
        Rule(
            "C-DATE-02",
            ERROR,
            "signup_date",
            NotFuture(),
            "The signup comes after the day of the run",
        ),
    ),
)

PRODUCTS = Entity(
    name="products",
    target_table="dim_products",
    surrogate_key="product_key",
    key_fields=("product_id",),
    key_rule_id="P-PK-01",
    fields=(
        Field("product_id"),
        Field("product_name"),
        Field("category"),
        Field("unit_price", Number()),
        Field("currency", Upper(CURRENCIES)),
        Field("active", Flag()),
        Field("launch_date", Date()),
    ),
    rules=(
        Rule("P-PRICE-01", WARN, "unit_price", Required(), "No readable list price"),
        Rule(
            "P-PRICE-02",
            ERROR,
            "unit_price",
            Range(minimum=0),
            "The list price lies below zero",
        ),
        Rule(
            "P-CCY-01",
            ERROR,
            "currency",
            CodeSet(CURRENCIES, null_fails=True),
            "Not one of the traded currencies",
        ),
    ),
)

_ABOVE_ZERO = Range(minimum=0, min_strict=True, null_fails=True)

ORDERS = Entity(
    name="orders",
    target_table="fact_orders",
    surrogate_key="order_key",
    key_fields=("order_id", "customer_id", "product_id"),
    key_rule_id="O-PK-01",
    fields=(
        Field("order_id"),
        Field("customer_id"),
        Field("product_id"),
        Field("order_date", Date()),
        Field("quantity", Integer()),
        Field("unit_price", Number()),
        Field("discount_pct", Number(default=0.0)),
        Field("status", Code(dict.fromkeys(STATUSES, ()))),
    ),
    amounts=(
        Amount("gross_amount", ("quantity", "unit_price"), _gross_amount),
        Amount("net_amount", ("quantity", "unit_price", "discount_pct"), _net_amount),
    ),
    rules=(
        Rule(
            "O-FK-01",
            ERROR,
            "customer_id",
            Reference("customers"),
            "No such customer was loaded",
        ),
        Rule(
            "O-FK-02",
            ERROR,
            "product_id",
            Reference("products"),
            "No such product was loaded",
        ),
        Rule(
            "O-QTY-01",
            ERROR,
            "quantity",
            _ABOVE_ZERO,
            "At least one piece must be ordered",
        ),
        Rule(
            "O-QTY-02",
            WARN,
            "quantity",
            Range(maximum=MAX_USUAL_QUANTITY),
            "More pieces than is usual",
        ),
        Rule(
            "O-PRICE-01",
            ERROR,
            "unit_price",
            _ABOVE_ZERO,
            "No price above zero was charged",
        ),
        Rule(
            "O-DISC-01",
            ERROR,
            "discount_pct",
            Range(0, 100),
            "The discount is no percentage from 0 to 100",
        ),
        Rule(
            "O-STATUS-01",
            ERROR,
            "status",
            CodeSet(STATUSES, null_fails=True),
            "Not one of the order statuses",
        ),
        Rule("O-DATE-01", WARN, "order_date", Required(), "No readable order date"),
    ),
)

COMPLETED_NET = ControlTotal(
    "completed_net", ORDERS, amount="net_amount", field="status", value="COMPLETED"
)

RETAIL = Model(
    entities=(CUSTOMERS, PRODUCTS, ORDERS),
    control_total=COMPLETED_NET,
    orphan_field="customer_id",
)


def read_staged(spark: SparkSession, data_dir: str, entity: Entity) -> DataFrame:
    """Read an entity's staged records from ``<data_dir>/stg_<entity>.parquet``."""
    return read_table(
        apply_task_size_defaults(spark),
        data_dir,
        entity.staging_table,
        entity.staging_schema,
    )


def read_staging(spark: SparkSession, data_dir: str) -> dict[Entity, DataFrame]:
    """Read the staged records for all three entities."""
    return {entity: read_staged(spark, data_dir, entity) for entity in RETAIL.entities}
