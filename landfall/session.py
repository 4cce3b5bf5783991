"""Spark session defaults and helpers for submitting independent jobs concurrently."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from functools import partial
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

# Staged records take about 20x their Parquet size in memory. With Spark's default splits of up to 128 MB, sort and
# aggregation tasks would spill as the table grows. Row groups match the split size so output tables are splittable too.
TASK_SIZE_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": str(16 << 20),
    "parquet.block.size": str(16 << 20),
    # Short values take 10x their shuffle size in the aggregation hash table.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(16 << 20),
    # The JVM interprets methods above this size instead of JIT-compiling them.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}

# Results do not depend on any of these settings.
DEFAULT_SETTINGS = {
    **TASK_SIZE_SETTINGS,
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Let identical codegen stages share one compiled class, regardless of their position in the plan.
    "spark.sql.codegen.useIdInClassName": "false",
    # The plan description is regenerated after every stage, so keep it cheap.
    "spark.sql.ui.explainMode": "simple",
    # Capturing a Python call site for every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the value passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("landfall").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def apply_task_size_defaults(spark: SparkSession) -> SparkSession:
    """Apply ``TASK_SIZE_SETTINGS`` to an existing session without overriding values that are already set."""
    for name, value in TASK_SIZE_SETTINGS.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run Spark actions concurrently so that a small table does not leave the cluster idle.

    Waits for all actions to finish before raising the first failure, if any.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]


def map_concurrently(
    spark: SparkSession, items: Iterable[Item], action: Callable[[Item], Result]
) -> dict[Item, Result]:
    """Apply a Spark action to each item concurrently and return the results keyed by item, in input order."""
    items = list(items)
    return dict(
        zip(items, run_concurrently(spark, *(partial(action, item) for item in items)))
    )
