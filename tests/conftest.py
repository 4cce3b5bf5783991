"""Shared Spark session and dataset fixtures for unit and end-to-end job tests."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from landfall.session import build_session
from landfall.sources.warehouse import Warehouse
from tests import made_up_data
from tests.support import Dataset, record_actions, session_with

# Test jobs are too short to benefit from the optimizing JIT compiler or a large heap.
JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC -Xmn768m"
)


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    conf = {
        "spark.sql.shuffle.partitions": "4",
        "spark.default.parallelism": "4",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": JVM_OPTIONS,
        "spark.buffer.pageSize": "1m",
        "spark.stage.maxConsecutiveAttempts": "100",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    with pytest.MonkeyPatch.context() as monkeypatch:
        record_actions(monkeypatch)
        yield session
    session.stop()


@pytest.fixture(scope="session")
def shuffling_spark(spark: SparkSession) -> SparkSession:
    """Return a session with auto-broadcast and partition coalescing disabled, and a fractional-hour UTC offset."""
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    return session_with(spark, conf)


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="session")
def sample(spark: SparkSession) -> Dataset:
    return Dataset(spark, str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001"))


@pytest.fixture(scope="session")
def larger_sample(spark: SparkSession) -> Dataset:
    return Dataset(spark, str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01"))


@pytest.fixture(scope="session")
def awkward(
    shuffling_spark: SparkSession,
    sample: Dataset,
    tmp_path_factory: pytest.TempPathFactory,
) -> Dataset:
    data_dir = tmp_path_factory.mktemp("awkward")
    made_up_data.write_tables(
        data_dir,
        Path(sample.folder),
        made_up_data.make_edge_case_tables(Path(sample.folder)),
    )
    return Dataset(shuffling_spark, str(data_dir))


@pytest.fixture(scope="session")
def empty(
    spark: SparkSession, sample: Dataset, tmp_path_factory: pytest.TempPathFactory
) -> Dataset:
    data_dir = tmp_path_factory.mktemp("empty")
    made_up_data.write_tables(data_dir, Path(sample.folder), {})
    return Dataset(spark.newSession(), str(data_dir))


@pytest.fixture(params=["sample", "awkward", "empty"])
def dataset(request: pytest.FixtureRequest) -> Dataset:
    return request.getfixturevalue(request.param)
