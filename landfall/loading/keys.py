"""Reject staged records with blank keys and deduplicate the rest, keeping the last record per natural key."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.functions.logic import all_of
from landfall.functions.text import cleaned, column, is_filled
from landfall.operators.joins import fits_broadcast
from landfall.operators.repeats import flag_possible_duplicates
from landfall.spec import ERROR, Entity, Tables
from landfall.spec.entities import FIRST_POSITION, LOADED_AT, POSITION

# String representation of a null value in exception records.
NULL_TEXT = "None"
REJECT_MESSAGE = "A key is blank, so the record was not loaded"


@cache
def has_keys(entity: Entity) -> Column:
    """Return the condition for accepting a staged record: none of its key fields is blank."""
    return all_of(is_filled(column(name)) for name in entity.key_fields)


def accepted(staged: DataFrame, entity: Entity) -> DataFrame:
    """Return the records with no blank key fields, unchanged."""
    return staged.filter(has_keys(entity))


def with_trimmed_key(staged: DataFrame, entity: Entity) -> DataFrame:
    """Return the accepted records with their natural key trimmed."""
    return accepted(staged, entity).withColumn(
        entity.natural_key, cleaned(entity.natural_key)
    )


def rejected(staged: DataFrame, entity: Entity) -> DataFrame:
    """Return one exception row, with lineage, for each rejected record.

    A single key field is reported as staged; multiple key fields are trimmed and joined with slashes.
    """
    format_key = F.col if len(entity.key_fields) == 1 else cleaned
    keys = (
        F.coalesce(format_key(name), F.lit(NULL_TEXT)) for name in entity.key_fields
    )
    return staged.filter(~has_keys(entity)).select(
        F.lit(entity.name).alias("entity"),
        *POSITION,
        cleaned(entity.natural_key).alias("natural_key"),
        F.lit(entity.key_rule_id).alias("rule_id"),
        F.lit(ERROR).alias("severity"),
        F.lit("/".join(entity.key_fields)).alias("field"),
        F.concat_ws("/", *keys).alias("bad_value"),
        F.lit(REJECT_MESSAGE).alias("message"),
    )


def natural_keys(staged: DataFrame, entity: Entity) -> DataFrame:
    """Return the distinct natural keys that the target table will contain, reading only the key fields."""
    return with_trimmed_key(staged, entity).select(entity.natural_key).distinct()


def key_counts(staged: DataFrame, entity: Entity) -> DataFrame:
    """Return the ``natural_keys``, each with its ``_record_count``."""
    return (
        with_trimmed_key(staged, entity)
        .groupBy(entity.natural_key)
        .agg(F.count("*").alias("_record_count"))
    )


def _non_key_fields(entity: Entity, fields: Iterable[str] | None) -> list[str]:
    return [
        name
        for name in (entity.field_names if fields is None else fields)
        if name != entity.natural_key
    ]


def survivors(
    staged: DataFrame, entity: Entity, fields: Iterable[str] | None = None
) -> DataFrame:
    """Deduplicate by natural key, keeping the last accepted record in source order. Only the key is trimmed.

    ``_first_file`` and ``_first_row`` locate the key's first record, and ``_record_count`` counts its records.
    Only ``fields`` (all by default) are shuffled. Map-side partial aggregation means that even a heavily
    skewed key contributes only one row per task to the shuffle.
    """
    key = entity.natural_key
    grouped = (
        with_trimmed_key(staged, entity)
        .groupBy(key)
        .agg(
            F.max(F.struct(*POSITION, *_non_key_fields(entity, fields))).alias("_last"),
            F.min(F.struct(*POSITION)).alias("_first"),
            F.count("*").alias("_record_count"),
        )
    )
    first_position = (
        F.col("_first")[source].alias(name)
        for source, name in zip(POSITION, FIRST_POSITION)
    )
    return grouped.select(key, "_last.*", *first_position, "_record_count")


def lone_survivors(
    staged: DataFrame, entity: Entity, fields: Iterable[str] | None = None
) -> DataFrame:
    """Return ``survivors`` without a shuffle, for records whose keys are known to be unique."""
    first_position = (
        F.col(source).alias(name) for source, name in zip(POSITION, FIRST_POSITION)
    )
    record_count = F.lit(1).cast("long").alias("_record_count")
    return with_trimmed_key(staged, entity).select(
        entity.natural_key,
        *POSITION,
        *_non_key_fields(entity, fields),
        *first_position,
        record_count,
    )


def deduplicate_with_prefilter(staged: DataFrame, entity: Entity) -> DataFrame:
    """Return ``survivors`` with no partitioning guarantee. For large tables, only possible duplicates are shuffled."""
    if fits_broadcast(staged):
        return survivors(staged, entity)
    flagged = flag_possible_duplicates(
        with_trimmed_key(staged, entity),
        F.xxhash64(entity.natural_key),
        "_repeated",
        staged.count(),
    )
    deduplicated = survivors(flagged.filter("_repeated"), entity)
    unique_row_metadata = {
        **dict(zip(FIRST_POSITION, map(F.col, POSITION))),
        "_record_count": F.lit(1).cast("long"),
    }
    return deduplicated.unionByName(
        flagged.filter("NOT _repeated")
        .withColumns(unique_row_metadata)
        .select(*deduplicated.columns)
    )


def loaded_between(start: datetime | None, end: datetime | None) -> Column:
    """Return a condition matching staged records loaded in ``[start, end)``; ``None`` leaves that side unbounded."""
    lower_bound = [] if start is None else [F.col(LOADED_AT) >= F.lit(start)]
    upper_bound = [] if end is None else [F.col(LOADED_AT) < F.lit(end)]
    return all_of(lower_bound + upper_bound)


def staged_before(staging: Tables, cutoff: datetime) -> dict[Entity, DataFrame]:
    """Filter each staging table to the records loaded before ``cutoff``."""
    return {
        entity: staged.filter(loaded_between(None, cutoff))
        for entity, staged in staging.items()
    }
