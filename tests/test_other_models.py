"""Tests that jobs need only a model definition, using the README's payables model and synthetic extracts."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

import pytest

from landfall.plans.migration import migrate
from landfall.plans.publishing import split_for_cutover
from landfall.reconciliation.deliveries import score_files
from landfall.spec import (
    ERROR,
    Amount,
    ControlTotal,
    Entity,
    Field,
    Model,
    Number,
    Range,
    Reference,
    Rule,
    Run,
    Upper,
)
from landfall.validation import triage
from landfall.validation.rules import check_staged_entities
from tests.support import assert_rows_equal, write_files

VENDORS = Entity(
    name="vendors",
    target_table="dim_vendors",
    surrogate_key="vendor_key",
    key_fields=("vendor_id",),
    key_rule_id="V-KEY",
    fields=(Field("vendor_id"), Field("name")),
)
INVOICES = Entity(
    name="invoices",
    target_table="fact_invoices",
    surrogate_key="invoice_key",
    key_fields=("invoice_id",),
    key_rule_id="I-KEY",
    fields=(
        Field("invoice_id"),
        Field("vendor_id"),
        Field("net", Number()),
        Field("state", Upper()),
    ),
    amounts=(Amount("payable", ("net",), lambda net: net * 1.2),),
    rules=(
        Rule("I-VENDOR", ERROR, "vendor_id", Reference("vendors"), "Unknown vendor"),
        Rule(
            "I-NET", ERROR, "net", Range(minimum=0, null_fails=True), "No valid amount"
        ),
    ),
)
PAYABLES = Model(
    entities=(VENDORS, INVOICES),
    control_total=ControlTotal(
        "open_total", INVOICES, amount="payable", field="state", value="OPEN"
    ),
    orphan_field="vendor_id",
)

RUN = Run(datetime(2030, 1, 1))
EXTRACTS = {
    "vendors.csv": "vendor_id,name\nV1,First\n",
    "invoices.csv": "invoice_id,vendor_id,net,state\n1,V1,10,open\n2,V2,ten,open\n3,,5,paid\n",
}


@pytest.fixture(scope="module")
def payables(spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("payables")
    return migrate(
        spark,
        write_files(base_dir / "in", EXTRACTS),
        str(base_dir / "out"),
        PAYABLES,
        RUN,
    )


def test_blank_optional_foreign_key_is_not_counted_as_orphan(payables):
    assert payables.headline().columns[-2:] == ["open_total", "orphan_invoices"]
    assert_rows_equal(
        payables.headline(), [(RUN.run_id, "NO-GO", 2, 0, Decimal("12.00"), 1)]
    )


def test_cutover_split_and_file_scores(payables, warehouse):
    split = split_for_cutover(warehouse, payables.targets(), RUN.today)
    assert_rows_equal(
        split.filter("disposition != 'release'").select("natural_key", "error_rules"),
        [("2", "I-NET,I-VENDOR")],
    )
    scores = score_files(payables.staging(), RUN.today).select(
        "entity", "clean_rows", "top_rule"
    )
    assert_rows_equal(scores, [("vendors", 1, None), ("invoices", 2, "I-NET")])


@pytest.mark.parametrize(
    "name, findings", [("vendors", [0, 0, 0]), ("invoices", [2, 1, 2])]
)
def test_triage_with_and_without_rules(payables, name, findings):
    staging = payables.staging()
    entity = payables.model[name]
    checked = check_staged_entities(staging, RUN.today)[entity]
    reports = [
        triage.trace_violations(staging, entity, RUN.today),
        triage.find_coercion_losses(staging, entity, RUN.today),
        triage.compare_violations(checked, checked),
    ]
    assert [len(report.collect()) for report in reports] == findings
