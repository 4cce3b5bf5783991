"""Streaming jobs match the batch result after out-of-order deliveries, restarts and a replayed micro-batch."""

from __future__ import annotations

import os
import time
from collections import Counter, defaultdict
from collections.abc import Callable
from datetime import timedelta, timezone
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.streaming import StreamingQuery

from landfall.retail import (
    CUSTOMERS,
    CUTOVER_RUN,
    ORDERS,
    PRODUCTS,
    RETAIL,
    read_staging,
)
from landfall.sources.tables import local_table
from landfall.sources.warehouse import Warehouse
from landfall.streaming.job import StreamingJob, staged_stream
from landfall.streaming.landing import ContinuousLanding
from landfall.streaming.late_parents import LateParentTracker
from landfall.streaming.monitor import LoadMonitor
from landfall.streaming.targets import StreamingTarget, StreamingTotals
from landfall.streaming.validation import StreamingValidator
from landfall.validation.rules import get_staged_keys
from tests.support import (
    LOAD_TIME,
    assert_rows_equal,
    measured_work,
    staged,
    write_files,
)

SOURCE_POSITION_COLUMNS = ["_source_file", "_source_row"]


def simulate_crash_before_commit(job: StreamingJob) -> None:
    """Delete the latest checkpoint commit, as if the job had crashed between writing a batch and committing it."""
    commits_dir = Path(job.store.path("progress"), "commits")
    last_commit = max(commits_dir.glob("[0-9]*"), key=lambda path: int(path.name))
    last_commit.unlink()
    for checksum in commits_dir.glob(f"*{last_commit.name}.crc*"):
        checksum.unlink()


def backdate(file: Path, days: int) -> None:
    os.utime(file, (time.time() - days * 86_400,) * 2)


@pytest.fixture
def play(spark, awkward, tmp_path):
    """Return a function that streams the edge-case staging data to a job in three interleaved chunks.

    Each chunk has an older modification time than the last. The job restarts for each chunk and replays the second.
    """

    def run(job: StreamingJob, start_query: Callable[[dict], StreamingQuery]) -> None:
        for chunk in range(3):
            for entity in RETAIL.entities:
                table = pq.read_table(
                    f"{awkward.folder}/{entity.staging_table}.parquet"
                )
                (tmp_path / entity.name).mkdir(exist_ok=True)
                pq.write_table(
                    table[chunk::3], tmp_path / entity.name / f"{chunk}.parquet"
                )
                backdate(tmp_path / entity.name / f"{chunk}.parquet", days=30 * chunk)
            start_query(
                {
                    e: staged_stream(spark, str(tmp_path / e.name), e)
                    for e in RETAIL.entities
                }
            ).awaitTermination()
            if chunk == 1:
                simulate_crash_before_commit(job)

    return run


def get_orders_rows(dataset, query_name: str) -> list[dict]:
    return [row for row in dataset.rows(query_name) if row["entity"] == "orders"]


def select_columns(rows, *columns: str) -> list[tuple]:
    return [tuple(row[column] for column in columns) for row in rows]


def test_streaming_target_matches_batch(awkward, warehouse, play):
    job = StreamingTarget(warehouse, ORDERS)
    play(job, lambda streams: job.start(streams[ORDERS]))
    assert_rows_equal(
        job.table.read().select(*ORDERS.columns),
        select_columns(awkward.rows("fact_orders"), *ORDERS.columns),
    )
    lineage = select_columns(
        get_orders_rows(awkward, "dedupe_keep_last"),
        "natural_key",
        *SOURCE_POSITION_COLUMNS,
        "record_count",
    )
    assert_rows_equal(
        job.table.read().select("order_id", *SOURCE_POSITION_COLUMNS, "record_count"),
        lineage,
    )
    assert job.table.read().filter("_loaded_at IS NULL").isEmpty()
    assert_rows_equal(
        job.rejects.read().drop("message"), awkward.expected("reject_missing_key_parts")
    )


def test_streaming_totals_match_batch(awkward, warehouse, play):
    job = StreamingTotals(warehouse, ORDERS, "status")
    play(job, lambda streams: job.start(streams[ORDERS]))
    totals = defaultdict(Counter)
    for order in awkward.rows("fact_orders"):
        gross = order["gross_amount"] or 0
        net = order["net_amount"] or 0
        totals[order["status"] or "UNMAPPED"].update(rows=1, gross=gross, net=net)
    assert_rows_equal(
        job.totals(), [(status, *sums.values()) for status, sums in totals.items()]
    )


def test_streaming_validator_matches_batch(spark, awkward, warehouse, play):
    job = StreamingValidator(
        warehouse,
        ORDERS,
        get_staged_keys(read_staging(spark, awkward.folder)),
        CUTOVER_RUN.today,
    )
    play(job, lambda streams: job.start(streams[ORDERS]))
    expected = get_orders_rows(awkward, "reject_missing_key")
    expected += [
        row for row in get_orders_rows(awkward, "record_violations") if row["broken"]
    ]
    columns = [
        *SOURCE_POSITION_COLUMNS,
        "natural_key",
        "rule_id",
        "severity",
        "field",
        "bad_value",
    ]
    assert_rows_equal(
        job.exceptions.read().select(*columns), select_columns(expected, *columns)
    )
    error_positions = set(
        select_columns(
            (row for row in expected if row["severity"] == "ERROR"),
            *SOURCE_POSITION_COLUMNS,
        )
    )
    assert_rows_equal(
        job.quarantine.read().select(*SOURCE_POSITION_COLUMNS), error_positions
    )
    assert_rows_equal(
        job.passed.read().select(*SOURCE_POSITION_COLUMNS),
        set(select_columns(awkward.rows("stg_orders"), *SOURCE_POSITION_COLUMNS))
        - error_positions,
    )


def test_load_monitor_matches_batch(awkward, warehouse, play):
    job = LoadMonitor(warehouse, alert_percent=10)
    play(job, job.watch)
    blank_counts = Counter(
        select_columns(
            (cell for cell in awkward.rows("staged_cells") if not cell["value"]),
            "entity",
            *SOURCE_POSITION_COLUMNS,
        )
    )
    records_by_entity_hour = defaultdict(list)
    for record in awkward.rows("record_fates"):
        hour_start = (
            record["_loaded_at"]
            .astimezone(timezone.utc)
            .replace(minute=0, second=0, microsecond=0)
        )
        records_by_entity_hour[record["entity"], hour_start].append(record)
    expected = []
    for entity_hour, records in records_by_entity_hour.items():
        reject_count = sum(not record["accepted"] for record in records)
        blank_count = sum(
            blank_counts[position]
            for position in select_columns(records, "entity", *SOURCE_POSITION_COLUMNS)
        )
        file_count = len(set(select_columns(records, "_source_file")))
        expected.append(
            (
                *entity_hour,
                len(records),
                reject_count,
                blank_count,
                file_count,
                reject_count * 10 > len(records),
            )
        )
    assert_rows_equal(job.hours.read(), expected)


def test_late_parent_tracker_matches_batch(awkward, warehouse, play):
    job = LateParentTracker(warehouse, ORDERS, "customer_id", CUSTOMERS)
    play(job, lambda streams: job.watch(streams[ORDERS], streams[CUSTOMERS]))
    customers = (
        row for row in awkward.rows("record_fates") if row["entity"] == "customers"
    )
    first_seen_by_key = dict(
        select_columns(
            sorted(customers, key=lambda row: row["_loaded_at"], reverse=True),
            "natural_key",
            "_loaded_at",
        )
    )
    expected = []
    for order in get_orders_rows(awkward, "conformed_records"):
        first_seen_at = first_seen_by_key.get(order["customer_id"])
        if order["accepted"] and (
            first_seen_at is None or first_seen_at > order["_loaded_at"]
        ):
            record = [
                order[name]
                for name in (*SOURCE_POSITION_COLUMNS, "order_id", "customer_id")
            ]
            expected.append(
                (*record, "resolved" if first_seen_at else "orphan", first_seen_at)
            )
    assert_rows_equal(job.waiting(), expected)


def test_each_file_is_ingested_exactly_once_regardless_of_modification_time(
    warehouse, tmp_path
):
    input_dir = write_files(tmp_path / "drop", {})
    job = ContinuousLanding(warehouse, [PRODUCTS])
    job.watch(input_dir).awaitTermination()
    assert job.landed()[PRODUCTS].isEmpty()
    write_files(
        tmp_path / "drop", {"products_2.csv": 'product_id\nB\nB\n"two\nlines"\n'}
    )
    job.watch(input_dir).awaitTermination()
    simulate_crash_before_commit(job)
    write_files(
        tmp_path / "drop",
        {"products_1 [a%].csv": "category,product_id\n,A\n", "notes.txt": "ignored"},
    )
    backdate(tmp_path / "drop" / "products_1 [a%].csv", days=30)
    job.watch(input_dir).awaitTermination()
    assert_rows_equal(
        job.landed()[PRODUCTS].select(
            *SOURCE_POSITION_COLUMNS, "product_id", "category"
        ),
        [
            ("products_1 [a%].csv", 2, "A", ""),
            ("products_2.csv", 2, "B", None),
            ("products_2.csv", 3, "B", None),
            ("products_2.csv", 4, "two\nlines", None),
        ],
    )


def measure_small_batch_shuffle(job: StreamingJob) -> int:
    def make_orders_df(source_file: str, keys: list[int]):
        records = [
            {"order_id": str(key), "customer_id": "C", "product_id": "P"}
            for key in keys
        ]
        return staged(job.store.spark, ORDERS, records, source_file)

    job.process(make_orders_df("1", list(range(5_000))), 0)
    with measured_work(job.store.spark) as metrics:
        job.process(make_orders_df("2", [7, 5_000]), 1)
    return metrics["shuffled"]


def test_micro_batch_does_not_shuffle_streaming_target(shuffling_spark, tmp_path):
    job = StreamingTarget(Warehouse(shuffling_spark, str(tmp_path)), ORDERS)
    assert 0 < measure_small_batch_shuffle(job) < 500
    counts = job.table.read().groupBy("_source_file", "record_count").count()
    assert_rows_equal(counts, [("1", 1, 4_999), ("2", 1, 1), ("2", 2, 1)])


def test_micro_batch_does_not_shuffle_full_streaming_totals_state(
    shuffling_spark, tmp_path
):
    job = StreamingTotals(Warehouse(shuffling_spark, str(tmp_path)), ORDERS, "status")
    assert 0 < measure_small_batch_shuffle(job) < 500
    assert_rows_equal(job.totals().select("status", "row_count"), [("UNMAPPED", 5_001)])


def test_streaming_validator_does_not_shuffle_valid_records(shuffling_spark, tmp_path):
    records = [
        {"product_id": str(key), "unit_price": str(key - 1), "currency": "USD"}
        for key in range(5_000)
    ]
    job = StreamingValidator(
        Warehouse(shuffling_spark, str(tmp_path)), PRODUCTS, {}, CUTOVER_RUN.today
    )
    with measured_work(shuffling_spark) as metrics:
        job.process(staged(shuffling_spark, PRODUCTS, records), 0)
    assert 0 < metrics["shuffled"] < 500
    assert_rows_equal(job.quarantine.read().select("product_id"), [("0",)])
    assert_rows_equal(
        job.passed.read().select("product_id"), [(str(key),) for key in range(1, 5_000)]
    )


def test_streaming_totals_add_new_keys_with_one_lookup_and_one_row_shuffle(
    shuffling_spark, tmp_path
):
    def make_orders_df(source_file: str, status: str, keys: list):
        records = [
            {
                "order_id": str(key),
                "customer_id": "C",
                "product_id": "P",
                "status": status,
            }
            for key in keys
        ]
        return staged(shuffling_spark, ORDERS, records, source_file)

    job = StreamingTotals(Warehouse(shuffling_spark, str(tmp_path)), ORDERS, "status")
    job.process(make_orders_df("2", "Pending", [*range(5_000), " 3"]), 0)
    batch = make_orders_df("3", "", [*range(4_990, 10_000), "\t9000 "]).union(
        make_orders_df("1", "", [5])
    )
    with measured_work(shuffling_spark) as metrics:
        job.process(batch, 1)
    assert 0 < metrics["shuffled"] < 21_000
    assert_rows_equal(
        job.totals().select("status", "row_count"),
        [("PENDING", 4_990), ("UNMAPPED", 5_010)],
    )


def test_streaming_target_matches_batch_for_large_edge_case_micro_batches(
    awkward, tmp_path
):
    job = StreamingTarget(Warehouse(awkward.spark, str(tmp_path)), ORDERS)
    for batch_id in range(2):
        job.process(
            read_staging(*awkward)[ORDERS].filter(f"pmod(_source_row, 2) = {batch_id}"),
            batch_id,
        )
    assert_rows_equal(
        job.table.read().select(*ORDERS.columns),
        select_columns(awkward.rows("fact_orders"), *ORDERS.columns),
    )
    lineage = select_columns(
        get_orders_rows(awkward, "dedupe_keep_last"),
        "natural_key",
        *SOURCE_POSITION_COLUMNS,
        "record_count",
    )
    assert_rows_equal(
        job.table.read().select("order_id", *SOURCE_POSITION_COLUMNS, "record_count"),
        lineage,
    )


def test_pending_child_records_are_reevaluated_in_one_shuffle(
    shuffling_spark, tmp_path
):
    def make_events_df(children: dict[int, str], parents: dict):
        rows = [
            ("a.csv", source_row, "O", parent_key, LOAD_TIME, None)
            for source_row, parent_key in children.items()
        ]
        rows += [
            (None, None, None, parent_key, None, known_at)
            for parent_key, known_at in parents.items()
        ]
        schema = (
            "_source_file string, _source_row long, order_id string, customer_id string"
        )
        return local_table(
            shuffling_spark, rows, f"{schema}, _loaded_at timestamp, known_at timestamp"
        )

    def get_outcomes():
        return job.waiting().select("_source_row", "outcome", "resolved_at")

    late = LOAD_TIME + timedelta(hours=1)
    later = LOAD_TIME + timedelta(hours=2)
    job = LateParentTracker(
        Warehouse(shuffling_spark, str(tmp_path)), ORDERS, "customer_id", CUSTOMERS
    )
    job.process(
        make_events_df(
            dict(enumerate(["A", "B", "C", "D", *"E" * 5_000])),
            {"B": later, "C": later},
        ),
        0,
    )
    batch = make_events_df(
        {0: "A", 3: "D", 9_000: "E"}, {"B": late, "D": late, "E": LOAD_TIME}
    )
    with measured_work(shuffling_spark) as metrics:
        job.process(batch, 1)
    assert_rows_equal(
        get_outcomes(),
        [
            (0, "orphan", None),
            (1, "resolved", late),
            (2, "resolved", later),
            (3, "resolved", late),
        ],
    )
    job.process(make_events_df({}, dict.fromkeys("ABCD", LOAD_TIME)), 2)
    assert_rows_equal(get_outcomes(), [])
    assert 0 < metrics["shuffled"] < 6_000
