"""Report data lost by keep-last deduplication, and build golden records with field-level survivorship instead."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.functions.logic import count_true
from landfall.functions.text import concat_matching_names
from landfall.loading.keys import with_trimmed_key
from landfall.loading.targets import conform
from landfall.operators.joins import lookup_join
from landfall.spec import Entity
from landfall.spec.entities import POSITION


def find_conflicts(staged: DataFrame, entity: Entity) -> DataFrame:
    """Summarize conflicts between conformed values for each key with multiple accepted records.

    ``version_count`` is the number of distinct records, ``conflicting_fields`` lists fields that differ between
    any two records, ``lost_fields`` lists fields populated only in earlier records, and ``first_differs`` indicates
    whether keeping the first record would load different values.
    """
    key = entity.natural_key
    attributes = entity.attribute_names
    records = with_trimmed_key(staged, entity)
    duplicate_keys = records.groupBy(key).count().filter(F.col("count") > 1).select(key)
    versions = (
        conform(lookup_join(records, duplicate_keys, key, "left_semi"), entity)
        .groupBy(key, *attributes)
        .agg(
            F.count("*").alias("_records"),
            F.min(F.struct(*POSITION)).alias("_from"),
            F.max(F.struct(*POSITION)).alias("_until"),
        )
    )
    first = F.min_by(F.struct(*attributes), "_from")
    last = F.max_by(F.struct(*attributes), "_until")
    # Wrap each field in a struct so that null compares as a distinct value.
    has_conflict = {
        name: F.min(F.struct(name)) != F.max(F.struct(name)) for name in attributes
    }
    is_lost = {name: last[name].isNull() & (F.count(name) > 0) for name in attributes}
    return versions.groupBy(*entity.identity).agg(
        F.sum("_records").alias("record_count"),
        F.count("*").alias("version_count"),
        concat_matching_names(has_conflict).alias("conflicting_fields"),
        concat_matching_names(is_lost).alias("lost_fields"),
        (first != last).alias("first_differs"),
    )


def build_golden_records(staged: DataFrame, entity: Entity) -> DataFrame:
    """Return one row per key with the last non-null conformed value of each field.

    ``recovered_fields`` counts the values taken from records before the last one.
    """
    key = entity.natural_key
    attributes = entity.attribute_names
    position = F.struct(*POSITION).alias("_position")
    last_non_null = (
        F.max(F.when(F.col(name).isNotNull(), F.struct(position, name))).alias(name)
        for name in attributes
    )
    grouped = (
        conform(with_trimmed_key(staged, entity), entity)
        .groupBy(key)
        .agg(F.max(position).alias("_last"), *last_non_null)
    )
    is_recovered = (
        F.col(name).isNotNull() & (F.col(name)["_position"] != F.col("_last"))
        for name in attributes
    )
    values = (F.col(name)[name].alias(name) for name in attributes)
    return grouped.select(
        key, *values, count_true(is_recovered).alias("recovered_fields")
    )
