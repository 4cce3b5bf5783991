"""Ad hoc SQL queries over a migration's stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

from landfall.plans.migration import Migration
from landfall.spec import Model


def build_predefined_queries(model: Model) -> dict[str, str]:
    """Return the SQL for common checks, keyed by name: ``row_counts``, ``control_total`` and ``orphans``."""
    control = model.control_total
    facts = model.facts
    foreign_key = model.orphan_field
    parent = model.orphan_parent
    return {
        "row_counts": "\nUNION ALL\n".join(
            f"SELECT '{entity.name}' AS entity, count_if(staged) AS staging_rows, count_if(NOT staged) AS target_rows "
            f"FROM (SELECT true AS staged FROM {entity.staging_table} "
            f"UNION ALL SELECT false FROM {entity.target_table})"
            for entity in model.entities
        ),
        "control_total": (
            f"SELECT coalesce(sum({control.amount}), 0) AS {control.name} "
            f"FROM {facts.target_table} WHERE {control.field} = '{control.value}'"
        ),
        "orphans": (
            f"WITH unknown AS (SELECT * FROM (SELECT DISTINCT {foreign_key} FROM {facts.target_table}) AS used "
            f"ANTI JOIN {parent.target_table} AS parent ON used.{foreign_key} = parent.{parent.natural_key}) "
            f"SELECT {facts.natural_key}, {foreign_key} FROM {facts.target_table} SEMI JOIN unknown USING ({foreign_key})"
        ),
    }


def run_sql(migration: Migration, query: str) -> DataFrame:
    """Run a Spark SQL query, or a predefined query by name, with the run's tables registered as temporary views."""
    for name, table in migration.tables().items():
        table.createOrReplaceTempView(name)
    return migration.warehouse.spark.sql(
        build_predefined_queries(migration.model).get(query, query)
    )
