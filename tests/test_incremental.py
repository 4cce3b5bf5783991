"""Tests that merges, rollbacks and defect tracker updates are idempotent."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import functions as F

from landfall.defects.queries import defect_tracker_upsert
from landfall.defects.tracker import sync_tracker
from landfall.incremental.target import IncrementalTarget
from landfall.loading.targets import store_targets
from landfall.retail import CUTOVER_RUN, PRODUCTS, read_staging
from landfall.sources.commits import KeyedTable
from landfall.sources.tables import read_table
from landfall.sources.warehouse import Warehouse
from landfall.spec import Run
from landfall.validation.exceptions import find_exceptions
from tests.support import assert_rows_equal, assert_table_equal, measured_work, staged


def stage_products(spark, source_file: str, *keys: str):
    return staged(
        spark,
        PRODUCTS,
        [{"product_id": key, "category": source_file} for key in keys],
        source_file,
    )


def stored(target: IncrementalTarget):
    return target.table.read().select("product_key", "product_id", "category")


def test_late_and_replayed_batches_preserve_values_keys_and_rejects(spark, warehouse):
    target = IncrementalTarget(warehouse, PRODUCTS)
    store_targets(
        warehouse, {PRODUCTS: stage_products(spark, "2", "B", "A")}, CUTOVER_RUN
    )
    batch = stage_products(spark, "1", "A", "D", " ").union(
        stage_products(spark, "3", "C", "B")
    )
    for day in (21, 22):
        target.merge(batch, Run(datetime(2026, 6, day, 12)))
        assert_rows_equal(
            stored(target), [(1, "B", "3"), (2, "A", "2"), (3, "D", "1"), (4, "C", "3")]
        )
        assert_rows_equal(
            target.read().select("product_id", F.day("_loaded_at")),
            zip("ABCD", (20, 21, 21, 21)),
        )
        assert target.rejects.read().count() == 1


def test_rollback_restores_or_deletes_rows_survives_replay_and_never_reuses_keys(
    spark, warehouse
):
    records = (
        stage_products(spark, "1", "A")
        .union(stage_products(spark, "2", "A", "B"))
        .union(stage_products(spark, "3", "A"))
    )
    target = IncrementalTarget(warehouse, PRODUCTS)
    target.merge(records)

    def roll_back(source_file: str):
        return target.roll_back(records, F.col("_source_file") == source_file).select(
            "product_id", "outcome"
        )

    assert_rows_equal(roll_back("2"), [("B", "deleted")])
    assert_rows_equal(roll_back("2"), [])
    assert_rows_equal(roll_back("3"), [("A", "restored")])
    assert target.backed_out.read().count() == 3
    target.merge(records.union(stage_products(spark, "4", "C")))
    assert_rows_equal(stored(target), [(1, "A", "1"), (3, "C", "4")])


def test_tracker_upsert_has_unique_ids_and_matches_reference(dataset):
    tickets = dataset.run(defect_tracker_upsert).toArrow()
    assert len(set(tickets["defect_id"].drop_null().to_pylist())) == len(tickets)
    assert_table_equal(
        tickets.drop_columns("defect_id"), dataset.expected("tickets_after_sync")
    )


def test_tracker_sync_is_idempotent_and_preserves_other_columns(sample, warehouse):
    initial_tickets = read_table(*sample, "defect_tracker").distinct()
    tracker = KeyedTable(warehouse, "tracker", ["defect_id"])
    tracker.commit(initial_tickets)
    exceptions = warehouse.write(
        "exceptions", find_exceptions(read_staging(*sample), CUTOVER_RUN.today)
    )
    assert not sync_tracker(tracker, exceptions, CUTOVER_RUN).isEmpty()
    assert sync_tracker(tracker, exceptions, CUTOVER_RUN).isEmpty()
    preserved_df = initial_tickets.drop("status", "date_resolved")
    assert preserved_df.exceptAll(
        tracker.read().select(*preserved_df.columns)
    ).isEmpty()


def test_initial_load_writes_each_row_once(spark, warehouse):
    target = IncrementalTarget(warehouse, PRODUCTS)
    with measured_work(spark) as metrics:
        target.merge(stage_products(spark, "1", *map(str, range(500))))
    assert metrics["written"] == target.read().count() == 500


def test_rollback_shuffles_only_records_with_affected_keys(shuffling_spark, tmp_path):
    records = stage_products(shuffling_spark, "1", *map(str, range(5_000))).union(
        stage_products(shuffling_spark, "2", "7", "new")
    )
    target = IncrementalTarget(Warehouse(shuffling_spark, str(tmp_path)), PRODUCTS)
    target.merge(records)
    with measured_work(shuffling_spark) as metrics:
        changes = target.roll_back(records, F.col("_source_file") == "2")
    assert_rows_equal(
        changes.select("product_id", "outcome"), [("7", "restored"), ("new", "deleted")]
    )
    assert 0 < metrics["shuffled"] < 500
