"""The audit log of a run: one row per step, entity and metric."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.functions.logic import total
from landfall.operators.frames import union_all
from landfall.sources.tables import local_table
from landfall.sources.warehouse import Warehouse
from landfall.spec import Entity, Run

RUN_LOG = "run_log"
LOGGED_STEPS = ("profile", "load_staging", "transform", "validate")


def write_metrics(
    warehouse: Warehouse,
    run: Run,
    step: str,
    entities: Sequence[Entity],
    metrics: Mapping[str, DataFrame],
) -> None:
    """Overwrite a step's metrics in the run log.

    Each metric is a DataFrame of (entity name, value) rows, summed per entity. Entities with no rows default to 0.
    """
    expected_keys = [(entity.name, metric) for entity in entities for metric in metrics]
    metric_dfs = (
        df.toDF("entity", "number").withColumn("metric", F.lit(name))
        for name, df in metrics.items()
    )
    log_df = (
        union_all(
            [
                local_table(
                    warehouse.spark, expected_keys, "entity string, metric string"
                ),
                *metric_dfs,
            ]
        )
        .groupBy(F.lit(run.run_id).alias("run_id"), "entity", "metric")
        .agg(
            total("number").cast("double").alias("metric_value"),
            F.current_timestamp().alias("logged_at"),
        )
    )
    warehouse.write(RUN_LOG, log_df, step)


def read_run_log(
    warehouse: Warehouse, steps: Sequence[str] = LOGGED_STEPS
) -> DataFrame:
    log_df = union_all(
        warehouse.read(RUN_LOG, step).withColumn("step", F.lit(step)) for step in steps
    )
    return log_df.select(
        "run_id", "step", "entity", "metric", "metric_value", "logged_at"
    )
