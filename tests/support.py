"""Test helpers for building small inputs and comparing results."""

from __future__ import annotations

import csv
import io
import math
import re
import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from datetime import datetime, timezone
from functools import cache
from pathlib import Path
from typing import NamedTuple

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.classic.dataframe import DataFrame as ClassicDataFrame

from landfall.reference_sql import reference_sql, statements
from landfall.sources.tables import local_table
from landfall.sources.warehouse import Warehouse
from landfall.spec import Entity

LOAD_TIME = datetime(2026, 6, 2, tzinfo=timezone.utc)

_plans: ContextVar[list[str] | None] = ContextVar("recorded_plans", default=None)


def staged(
    spark: SparkSession,
    entity: Entity,
    records: Iterable[dict],
    source_file: str = "a.csv",
) -> DataFrame:
    """Build a DataFrame in an entity's staging schema. Omitted fields are null, and lineage defaults to input order."""
    defaults = {"_source_file": source_file, "_loaded_at": LOAD_TIME}
    with_lineage = (
        {**defaults, "_source_row": row_number, **record}
        for row_number, record in enumerate(records, start=2)
    )
    schema = entity.staging_schema
    return local_table(
        spark,
        [[record.get(name) for name in schema.names] for record in with_lineage],
        schema,
    )


@cache
def database(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Return an in-process DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{path}')"
        )
    return connection


def run_duckdb(data_dir: str, sql: str) -> pa.Table:
    return database(data_dir).cursor().sql(sql).to_arrow_table()


@cache
def _duckdb_table(data_dir: str, name: str) -> pa.Table:
    return run_duckdb(
        data_dir,
        reference_sql(name) if name in statements() else f"SELECT * FROM {name}",
    )


class Dataset(NamedTuple):
    """A directory of input tables and the Spark session used to run jobs on it."""

    spark: SparkSession
    folder: str

    def run(self, job: Callable[[SparkSession, str], DataFrame]) -> DataFrame:
        return job(self.spark, self.folder)

    def expected(self, name: str) -> pa.Table:
        """Return the result of the named DuckDB reference query, or the input table with that name."""
        return _duckdb_table(self.folder, name)

    def rows(self, name: str) -> list[dict]:
        return self.expected(name).to_pylist()


def session_with(spark: SparkSession, settings: dict) -> SparkSession:
    session = spark.newSession()
    for name, value in settings.items():
        session.conf.set(name, value)
    return session


def write_files(output_dir: Path, files: dict[str, str]) -> str:
    output_dir.mkdir(exist_ok=True)
    for name, text in files.items():
        (output_dir / name).write_bytes(text.encode())
    return str(output_dir)


def read_report_rows(warehouse: Warehouse, name: str) -> list[dict]:
    """Read a CSV report with Python's ``csv`` module, in file name order."""
    files = sorted(Path(warehouse.root, "reports", name).glob("*.csv"))
    return [
        row
        for file in files
        for row in csv.DictReader(io.StringIO(file.read_bytes().decode(), newline=""))
    ]


def edit_distance(left: str, right: str) -> int:
    costs = list(range(len(right) + 1))
    for i, left_char in enumerate(left, start=1):
        previous, costs = costs, [i]
        for j, right_char in enumerate(right):
            costs.append(
                min(
                    previous[j] + (left_char != right_char),
                    previous[j + 1] + 1,
                    costs[-1] + 1,
                )
            )
    return costs[-1]


def clusters_of(edges: Iterable[tuple]) -> set[frozenset]:
    clusters = set()
    for edge in map(frozenset, edges):
        overlapping = {cluster for cluster in clusters if cluster & edge}
        clusters = (clusters - overlapping) | {edge.union(*overlapping)}
    return clusters


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def recorded_plans() -> Iterator[list[str]]:
    """Capture the physical plan of every write or collect in the block, including in threads that it starts."""
    plans = []
    token = _plans.set(plans)
    try:
        yield plans
    finally:
        _plans.reset(token)


def record_actions(monkeypatch: pytest.MonkeyPatch) -> None:
    """Patch write and collect actions so that ``recorded_plans`` captures their plans."""

    def wrap_action(action: Callable) -> Callable:
        def wrapper(instance, *args, **kwargs):
            if (plans := _plans.get()) is not None:
                plans.append(
                    physical_plan(
                        instance._df
                        if isinstance(instance, DataFrameWriter)
                        else instance
                    )
                )
            return action(instance, *args, **kwargs)

        return wrapper

    for cls, method_names in {
        DataFrameWriter: ("parquet", "csv"),
        ClassicDataFrame: ("collect", "toArrow"),
    }.items():
        for name in method_names:
            monkeypatch.setattr(cls, name, wrap_action(getattr(cls, name)))


def find_scalability_issues(plans: Iterable[str]) -> list[str]:
    """Find plan operators that would not scale: cross joins, row-at-a-time Python UDFs and unpartitioned windows."""
    unpartitioned_window = (
        r"Window .*\n(?:.*(?:Sort|QueryStage).*\n)*.*Exchange SinglePartition"
    )
    issue_pattern = re.compile(
        f"CartesianProduct|NestedLoopJoin|BatchEvalPython|{unpartitioned_window}"
    )
    return [issue for plan in plans for issue in issue_pattern.findall(plan)]


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(timezone.utc).replace(tzinfo=None)
    return value


def to_sorted_rows(table: DataFrame | pa.Table | Iterable[Sequence]) -> list[tuple]:
    """Return rows as tuples in a deterministic order, with timestamps normalized to UTC."""
    if isinstance(table, DataFrame):
        table = table.toArrow()
    if isinstance(table, pa.Table):
        table = zip(*(column.to_pylist() for column in table.columns))
    rows = [tuple(map(_normalize_value, row)) for row in table]

    def sort_key(row: tuple) -> tuple:
        exact_key = [
            (
                value is not None,
                0 if value is None or isinstance(value, float) else value,
            )
            for value in row
        ]
        return exact_key, [value for value in row if isinstance(value, float)]

    return sorted(rows, key=sort_key)


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-15)
    return left == right


def assert_rows_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table | Iterable[Sequence]
) -> None:
    """Assert that the rows match, ignoring order. Doubles are compared with a small tolerance."""
    actual_rows = to_sorted_rows(actual)
    expected_rows = to_sorted_rows(expected)
    for left, right in zip(actual_rows, expected_rows):
        assert len(left) == len(right) and all(
            map(_values_equal, left, right)
        ), f"got {left!r}, expected {right!r}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, expected {len(expected_rows)}"


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (field.name, re.sub(", tz=[^]]*", "", str(field.type)))
        for field in table.schema
    ]


def assert_table_equal(actual: DataFrame | pa.Table, expected: pa.Table) -> None:
    """Assert that the column names, types and rows match."""
    actual = actual.toArrow() if isinstance(actual, DataFrame) else actual
    assert _column_types(actual) == _column_types(
        expected
    ), f"{_column_types(actual)} != {_column_types(expected)}"
    assert_rows_equal(actual, expected)


@contextmanager
def measured_work(spark: SparkSession, memory: bool = False) -> Iterator[Counter]:
    """Collect the ``shuffled`` and ``written`` row counts of the block's Spark jobs, available after it exits.

    With ``memory``, also report the tasks' peak execution memory in bytes as ``held``.
    """
    sc = spark.sparkContext
    metrics = Counter()
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    stages = {
        stage
        for job in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job).stageIds
    }
    for stage in filter(tracker.getStageInfo, stages):
        stage_metrics = sc._jsc.sc().statusStore().lastStageAttempt(stage)
        metrics.update(
            shuffled=stage_metrics.shuffleWriteRecords(),
            written=stage_metrics.outputRecords(),
        )
        if memory:
            metrics.update(held=stage_metrics.peakExecutionMemory())
