"""Operations on stored targets avoid recomputation and skip rows that need no processing."""

from __future__ import annotations

import re

from landfall.loading.targets import store_targets
from landfall.plans.signoff import store_versions
from landfall.retail import CUTOVER_RUN, PRODUCTS, read_staging
from landfall.sources.warehouse import Warehouse
from landfall.validation.exceptions import find_exceptions
from landfall.validation.rules import check_targets
from tests.support import assert_rows_equal, physical_plan, staged


def test_exceptions_are_found_in_stored_targets_without_deduplicating_again(
    awkward, tmp_path
):
    staging = read_staging(*awkward)
    targets = store_targets(
        Warehouse(awkward.spark, str(tmp_path)), staging, CUTOVER_RUN
    )
    exceptions = find_exceptions(staging, CUTOVER_RUN.today, targets)
    assert "partial_max" not in physical_plan(exceptions)
    assert_rows_equal(exceptions, find_exceptions(staging, CUTOVER_RUN.today))


def test_valid_rows_are_filtered_out_before_exploding_rules(spark, warehouse):
    records = [
        {"product_id": "A", "unit_price": "1", "currency": "usd"},
        {"product_id": "B", "unit_price": "-1"},
    ]
    targets = store_targets(
        warehouse, {PRODUCTS: staged(spark, PRODUCTS, records)}, CUTOVER_RUN
    )
    violations = check_targets(targets, CUTOVER_RUN.today)[PRODUCTS].violations()
    assert re.search(
        r"Generate.*Filter [^\n]*unit_price.*FileScan", physical_plan(violations), re.S
    )
    assert_rows_equal(
        violations.select("natural_key", "rule_id"),
        [("B", "P-PRICE-02"), ("B", "P-CCY-01")],
    )


def test_candidate_versions_use_zstd_compression(spark, warehouse):
    versions = store_versions(
        warehouse,
        {"a": {PRODUCTS: staged(spark, PRODUCTS, [{"product_id": "A"}])}},
        CUTOVER_RUN,
    )
    assert {path.split(".")[-2] for path in versions["a"][PRODUCTS].inputFiles()} == {
        "zstd"
    }
