"""Build an entity's typed, deduplicated target table with surrogate keys."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.functions.text import cleaned
from landfall.loading.keys import lone_survivors, deduplicate_with_prefilter, survivors
from landfall.operators.joins import lookup_join
from landfall.operators.numbering import number_rows
from landfall.session import map_concurrently
from landfall.sources.scratch import scratch_scope
from landfall.sources.warehouse import Warehouse
from landfall.spec import Entity, Run, Tables
from landfall.spec.entities import FIRST_POSITION, LOADED_AT, POSITION


def trim_fields(staged: DataFrame, entity: Entity) -> DataFrame:
    """Trim every field and convert blanks to null, keeping all records."""
    return staged.withColumns({name: cleaned(name) for name in entity.field_names})


def conform(df: DataFrame, entity: Entity) -> DataFrame:
    """Trim and convert the entity fields present in ``df``, and derive the amounts whose inputs are available.

    The natural key is left as ``with_trimmed_key`` produced it, which preserves any partitioning on it. Each step
    is a separate projection, so the next step reuses its result instead of recomputing it.
    """
    input_columns = set(df.columns)
    fields = [
        field
        for field in entity.fields
        if field.name in input_columns - {entity.natural_key}
    ]
    amounts = [
        amount for amount in entity.amounts if input_columns.issuperset(amount.inputs)
    ]
    projections = (
        {field.name: cleaned(field.name) for field in fields},
        {field.name: field.converted for field in fields},
        {amount.name: amount.unrounded for amount in amounts},
        {amount.name: amount.rounded for amount in amounts},
    )
    for columns in filter(None, projections):
        df = df.withColumns(columns)
    return df


def target_rows(
    staged: DataFrame,
    entity: Entity,
    columns: Iterable[str] | None = None,
    deduplicate: bool = True,
) -> DataFrame:
    """Build the target rows, with lineage but no surrogate key, in a single shuffle.

    Pass ``columns`` to read only the fields they depend on. If the keys are known to be unique, set
    ``deduplicate`` to false to skip the shuffle.
    """
    fields = None if columns is None else entity.fields_behind(columns)
    return conform(
        (survivors if deduplicate else lone_survivors)(staged, entity, fields), entity
    )


def join_parent(
    df: DataFrame,
    entity: Entity,
    staging: Tables,
    foreign_key: str,
    columns: Sequence[str],
) -> DataFrame:
    """Left join the parent's conformed ``columns`` on ``foreign_key``. They are null if the parent is missing."""
    parent = next(
        candidate
        for candidate in staging
        if candidate.name == entity.parents[foreign_key]
    )
    lookup_df = target_rows(staging[parent], parent, columns).select(
        F.col(parent.natural_key).alias(foreign_key), *columns
    )
    return lookup_join(
        df, lookup_df, foreign_key, census=trim_fields(staging[entity], entity)
    )


def assign_surrogate_keys(
    df: DataFrame, entity: Entity, start: int = 1, staged: DataFrame | None = None
) -> DataFrame:
    """Assign consecutive surrogate keys to deduplicated rows, ordered by each key's first source position.

    If ``df`` is not materialized, pass its ``staged`` source records, whose positions are cheaper to sample.
    """
    positions_df = (
        None if staged is None else staged.select(*POSITION).toDF(*FIRST_POSITION)
    )
    return number_rows(df, FIRST_POSITION, entity.surrogate_key, start, positions_df)


def build_target(staged: DataFrame, entity: Entity, run: Run) -> DataFrame:
    """Build the full target table: surrogate key, conformed columns, lineage and load timestamp."""
    deduped_df = deduplicate_with_prefilter(staged, entity).drop("_record_count")
    conformed_df = conform(
        assign_surrogate_keys(deduped_df, entity, staged=staged), entity
    )
    loaded_at = F.lit(run.started_at).alias(LOADED_AT)
    return conformed_df.select(
        entity.surrogate_key, *entity.columns, *POSITION, *FIRST_POSITION, loaded_at
    )


@scratch_scope()
def store_targets(
    warehouse: Warehouse, staging: Tables, run: Run
) -> dict[Entity, DataFrame]:
    """Overwrite each entity's target table and return the written tables."""

    def write_target(entity: Entity) -> DataFrame:
        return warehouse.write(
            entity.target_table, build_target(staging[entity], entity, run)
        )

    return map_concurrently(warehouse.spark, staging, write_target)
