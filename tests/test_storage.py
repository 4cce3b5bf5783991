"""Warehouses, commit tables and scratch space."""

from __future__ import annotations

from pathlib import Path

import pytest

from landfall.sources.commits import AppendTable, KeyedTable
from landfall.sources.files import exists
from landfall.sources.journal import Journal
from landfall.sources.scratch import (
    materialize,
    create_scratch_folder,
    scratch_scope,
    stored_step,
)
from landfall.sources.tables import in_batches, local_table
from landfall.sources.warehouse import MissingTableError, Warehouse
from tests.support import assert_rows_equal, measured_work


def make_changes_df(warehouse, *rows):
    return local_table(warehouse.spark, rows, "key string, value int, _deleted boolean")


@pytest.mark.parametrize("name", ["", "..", "a/b", "/etc", "_hidden", "a*"])
def test_unsafe_table_names_are_rejected(warehouse, name):
    with pytest.raises(ValueError):
        warehouse.path(name)


def test_empty_write_overwrites_table_and_keeps_schema(spark, warehouse):
    warehouse.write("numbers", spark.range(5))
    warehouse.write("numbers", spark.range(0))
    stored_df = Warehouse(spark, warehouse.root).read("numbers")
    assert (stored_df.columns, stored_df.count()) == (["id"], 0)


def test_table_without_success_marker_is_treated_as_missing(spark, warehouse):
    warehouse.write("numbers", spark.range(5))
    Path(warehouse.path("numbers"), "_SUCCESS").unlink()
    with pytest.raises(MissingTableError):
        warehouse.read("numbers")


def test_append_commits_are_idempotent(spark, warehouse):
    table = AppendTable(warehouse, "numbers")
    for commit_number in (0, 1, 1):
        table.commit(spark.range(commit_number, commit_number + 1), commit_number)
    assert_rows_equal(table.read(), [(0,), (1,)])


def test_keyed_commits_are_idempotent_and_clean_up_old_versions(warehouse):
    table, expected = KeyedTable(warehouse, "values", ["key"], parts=1), {}
    batches = [
        dict(a=0, b=0, c=0),
        dict(a=1, b=None),
        dict(a=2, d=2),
        dict(d=None),
        dict(a=None, c=None),
        dict(b=5),
    ]
    for commit_number, batch in enumerate(batches):
        rows = [(key, value, value is None) for key, value in batch.items()]
        for _ in range(2):
            assert_rows_equal(
                table.commit(make_changes_df(warehouse, *rows), commit_number), rows
            )
        if commit_number:
            assert_rows_equal(table.read(before=commit_number), expected.items())
        expected = {
            key: value for key, value in (expected | batch).items() if value is not None
        }
        assert_rows_equal(table.read(), expected.items())
    assert len(list(Path(warehouse.path("values")).glob("parts/*/*"))) == 3


def test_current_files_contain_only_current_rows(spark, warehouse):
    table = KeyedTable(warehouse, "values", ["key"], parts=1)
    table.commit(
        make_changes_df(warehouse, ("a", 0, False), ("b", 0, False), ("c", 0, False))
    )
    table.commit(make_changes_df(warehouse, ("a", 1, False), ("b", None, True)))
    assert_rows_equal(
        spark.read.parquet(*table.read().inputFiles()).select("key", "value"),
        [("a", 1), ("c", 0)],
    )


def test_small_batch_reads_and_rewrites_only_affected_partition(spark, warehouse):
    table = KeyedTable(warehouse, "values", ["key"], parts=16)
    df = spark.range(0, 400_000, 50).selectExpr("concat('K', id) AS key", "0 AS value")
    table.commit(df)
    files_before = set(table.read().inputFiles())
    batch = df.filter("key LIKE 'K123___'").selectExpr("key", "1 AS value")
    matched_df = table.rows_for(batch)
    assert (matched_df.count(), len(files_before & set(matched_df.inputFiles()))) == (
        20,
        1,
    ) and len(files_before) > 10
    table.commit(batch)
    files_after = set(table.read().inputFiles())
    assert (len(files_after - files_before), len(files_before - files_after)) == (1, 1)
    assert_rows_equal(
        KeyedTable(warehouse, "values", ["key"]).read().groupBy("value").count(),
        [(0, 7_980), (1, 20)],
    )


@pytest.mark.parametrize("written", [0, 9])
def test_truncated_journal_entry_falls_back_to_previous_entry(spark, tmp_path, written):
    journal = Journal(spark, str(tmp_path / "note"))
    for step in range(3):
        journal.add({"step": step})
    (tmp_path / "note-a.json").write_bytes(
        (tmp_path / "note-a.json").read_bytes()[:written]
    )
    assert journal.entries() == [{"step": 1}]
    journal.add({"step": 3})
    assert journal.entries() == [{"step": 1}, {"step": 3}]


def test_failed_commit_leaves_table_readable(spark, warehouse):
    table = KeyedTable(warehouse, "numbers", ["id"])
    table.commit(spark.range(2))
    with pytest.raises(Exception, match="lost"):
        table.commit(
            spark.range(9).selectExpr("if(id < 8, id, raise_error('lost')) AS id")
        )
    assert table.read().count() == 2
    table.commit(spark.range(3))
    assert (table.last_commit().number, table.read().count()) == (1, 3)


def test_scratch_scope_deletes_only_its_own_folders(spark):
    outer_folder = create_scratch_folder(spark, "test")
    with scratch_scope():
        inner_folder = create_scratch_folder(spark, "test")
        assert exists(spark, inner_folder)
    assert exists(spark, outer_folder) and not exists(spark, inner_folder)
    assert outer_folder.startswith(spark.conf.get("spark.checkpoint.dir", ""))


def test_stored_step_deletes_intermediate_files_and_preserves_spark_conf(spark):
    intermediate_files = []
    original_conf = spark.conf.getAll

    @stored_step
    def duplicate_rows(df):
        materialized_df = materialize(df)
        intermediate_files.extend(materialized_df.inputFiles())
        return materialized_df.union(materialized_df)

    assert duplicate_rows(spark.range(3)).count() == 6
    assert intermediate_files and not any(
        exists(spark, file) for file in intermediate_files
    )
    assert spark.conf.getAll == original_conf


def test_in_batches_yields_all_items_and_at_least_one_batch():
    assert list(in_batches(range(5), 2)) == [[0, 1], [2, 3], [4]]
    assert list(in_batches([], 2)) == [[]]


def test_sparse_changes_do_not_shuffle_unchanged_rows_and_file_count_stays_bounded(
    shuffling_spark, tmp_path
):
    table = KeyedTable(
        Warehouse(shuffling_spark, str(tmp_path)), "values", ["id"], parts=2
    )
    table.commit(shuffling_spark.range(50_000).selectExpr("id", "0 AS value"))
    batch = shuffling_spark.range(0, 50_000, 500)
    with measured_work(shuffling_spark) as metrics:
        assert table.rows_for(batch).count() == 100
        table.commit(batch.selectExpr("id", "1 AS value", "id % 1000 = 0 AS _deleted"))
    assert 0 < metrics["shuffled"] < 5_000
    for offset in range(1, 7):
        table.commit(batch.selectExpr(f"id + {offset} AS id", "2 AS value"))
        assert len(table.read().inputFiles()) <= 12
    assert_rows_equal(
        table.read().groupBy("value").count(), [(0, 49_300), (1, 50), (2, 600)]
    )
