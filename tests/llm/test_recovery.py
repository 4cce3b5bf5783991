"""Tests that operators return the same rows when shuffle output is lost and recomputed."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Event

import pytest
from pyspark.sql import SparkSession

from landfall.llm import queries

# Stay below the session's stage attempt limit so the job finishes even on a slow machine.
MAX_FAILURES = 40
FAILURE_INTERVAL_SECONDS = 0.15


@contextmanager
def losing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Simulate executor loss by repeatedly unregistering all shuffle output."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    stop_event = Event()

    def drop_shuffle_output() -> None:
        for _ in range(MAX_FAILURES):
            if stop_event.wait(FAILURE_INTERVAL_SECONDS):
                return
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(drop_shuffle_output)
        try:
            yield
        finally:
            stop_event.set()
    future.result()


@pytest.mark.parametrize(
    "query",
    [
        queries.packed_pieces,
        queries.benchmark_contamination,
        queries.near_duplicate_groups,
        queries.repeated_span_removal,
    ],
)
def test_lost_shuffle_output_does_not_change_results(shuffling_spark, sample, query):
    expected = Counter(query(shuffling_spark, sample.folder).collect())
    with losing_shuffles(shuffling_spark):
        assert Counter(query(shuffling_spark, sample.folder).collect()) == expected
