"""Conform staged data using a source-to-target mapping table."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, NumericType, StringType

from landfall.functions.logic import any_of
from landfall.functions.text import cleaned, column
from landfall.loading.keys import survivors
from landfall.operators.frames import explode_cases, union_all
from landfall.operators.joins import lookup_join
from landfall.session import map_concurrently
from landfall.sources.tables import SETTINGS_PER_PLAN, in_batches, local_table
from landfall.sources.warehouse import Warehouse
from landfall.spec import (
    Date,
    Entity,
    Flag,
    Integer,
    Lower,
    Number,
    Tables,
    Text,
    Upper,
)

CONVERSIONS = {
    "text": Text(),
    "lower": Lower(),
    "upper": Upper(),
    "number": Number(),
    "integer": Integer(),
    "flag": Flag(),
    "date": Date(),
}
CODE_CONVERSIONS = ("code_keep", "code_strict")

_VALUE_COLUMNS = (
    ("text_value", StringType, "string"),
    ("number_value", NumericType, "double"),
    ("date_value", DateType, "date"),
)
_CELL_SCHEMA = (
    "mapping_id long, natural_key string, target_table string, target_field string, "
    "text_value string, number_value double, date_value date"
)


@dataclass(frozen=True, eq=False)
class MappedTable:
    """The mappings from one entity to one target table, keyed by target column name."""

    name: str
    entity: Entity
    mappings: dict[str, Row]


def code_lookup(synonyms: DataFrame) -> DataFrame:
    """Return one ``canonical`` value per code set and trimmed, lowercased synonym, taking the minimum on conflict."""
    return (
        synonyms.groupBy("code_set", F.lower(cleaned("synonym")).alias("synonym"))
        .agg(F.min("canonical").alias("canonical"))
        .dropna()
    )


def _invalid_mapping_reason(entities: Sequence[Entity]) -> Column:
    """Return the reason a mapping row is invalid, or null if it is valid."""
    entity = F.col("entity")
    field = F.col("source_field")
    checks = {
        "unknown entity": entity.isin([spec.name for spec in entities]),
        "unknown source field": any_of(
            (entity == spec.name) & field.isin(spec.field_names) for spec in entities
        ),
        "unknown conversion": F.col("conversion").isin(*CONVERSIONS, *CODE_CONVERSIONS),
    }
    return F.coalesce(
        *(
            F.when(~is_valid.eqNullSafe(True), reason)
            for reason, is_valid in checks.items()
        )
    )


def _reserve_unique_name(base_name: str, used_names: set[str]) -> str:
    """Sanitize ``base_name``, make it unique ignoring case, and add its lowercase form to ``used_names``."""
    name = re.sub("[^A-Za-z0-9_]", "_", base_name).lstrip("_") or "unnamed"
    while name.lower() in used_names:
        name += "_"
    used_names.add(name.lower())
    return name


def plan_tables(
    mappings: DataFrame,
    codes: DataFrame,
    entities: Sequence[Entity],
    max_columns: int = SETTINGS_PER_PLAN,
) -> Iterator[MappedTable]:
    """Group valid mappings by target table. Columns beyond ``max_columns`` overflow into ``<table>_2`` and so on."""
    valid_mappings = mappings.filter(
        _invalid_mapping_reason(entities).isNull()
    ).withColumn("default_value", cleaned("default_value"))
    with_codes = valid_mappings.withColumn("synonym", F.lower("default_value")).join(
        codes, ["code_set", "synonym"], "left"
    )
    ordered = with_codes.withColumnRenamed("canonical", "default_code").orderBy(
        "entity", "target_table", "mapping_id"
    )
    entities_by_name = {entity.name: entity for entity in entities}
    table_names = set()
    for (entity, target), rows in groupby(
        ordered.toLocalIterator(), lambda row: (row.entity, row.target_table)
    ):
        for part, batch in enumerate(in_batches(rows, max_columns), start=1):
            name, column_names = _reserve_unique_name(
                target if part == 1 else f"{target}_{part}", table_names
            ), {"natural_key"}
            yield MappedTable(
                name,
                entities_by_name[entity],
                {
                    _reserve_unique_name(row.target_field, column_names): row
                    for row in batch
                },
            )


def map_table(staged: DataFrame, table: MappedTable, codes: DataFrame) -> DataFrame:
    """Return the entity's deduplicated records as ``natural_key`` plus one typed column per mapping.

    Null results fall back to the mapping's default, which is converted the same way as source values.
    """
    source_fields = sorted(
        {mapping.source_field for mapping in table.mappings.values()}
    )
    df = survivors(staged, table.entity, source_fields).withColumns(
        {name: cleaned(name) for name in source_fields}
    )
    columns = []
    for name, mapping in table.mappings.items():
        value = F.col(mapping.source_field)
        default = F.lit(mapping.default_value).cast("string")
        if mapping.conversion in CODE_CONVERSIONS:
            code = F.col(f"_code_{name}")
            default_code = F.lit(mapping.default_code)
            lookup = codes.filter(F.col("code_set") == F.lit(mapping.code_set))
            lookup = lookup.select(
                F.col("synonym").alias("_synonym"),
                F.col("canonical").alias(f"_code_{name}"),
            )
            df = lookup_join(
                df.withColumn("_synonym", F.lower(value)), lookup, "_synonym"
            )
            candidates = (
                [code, value, default_code, default]
                if mapping.conversion == "code_keep"
                else [code, default_code]
            )
        else:
            candidates = map(CONVERSIONS[mapping.conversion].apply, (value, default))
        columns.append(F.coalesce(*candidates).alias(name))
    return df.select(F.col(table.entity.natural_key).alias("natural_key"), *columns)


def _unpivot_mapped_table(df: DataFrame, table: MappedTable) -> DataFrame:
    cells = [
        F.struct(
            F.lit(mapping.mapping_id).cast("long").alias("mapping_id"),
            F.lit(mapping.target_table).alias("target_table"),
            F.lit(mapping.target_field).alias("target_field"),
            *(
                (
                    column(name)
                    if isinstance(df.schema[name].dataType, type_class)
                    else F.lit(None)
                )
                .cast(sql_type)
                .alias(value_col)
                for value_col, type_class, sql_type in _VALUE_COLUMNS
            ),
        )
        for name, mapping in table.mappings.items()
    ]
    return explode_cases(df, ["natural_key"], cells)


def apply_mappings(
    warehouse: Warehouse, staging: Tables, mappings: DataFrame, synonyms: DataFrame
) -> DataFrame:
    """Write each mapped table to the ``mapped`` section, along with the ``unusable_mappings`` report.

    Returns the written values, one row per mapping and natural key. Table and column names come from
    the data, so they are sanitized and made unique in storage. Existing tables are never overwritten,
    so use a separate warehouse section for each run.
    """
    codes = code_lookup(synonyms)
    entities = list(staging)
    reason = _invalid_mapping_reason(entities).alias("reason")
    invalid_mappings = mappings.select(
        "mapping_id", "entity", "source_field", "conversion", reason
    ).dropna(subset="reason")
    warehouse.write_report("unusable_mappings", invalid_mappings.orderBy("mapping_id"))

    def write_table(table: MappedTable) -> DataFrame:
        df = map_table(staging[table.entity], table, codes)
        return _unpivot_mapped_table(
            warehouse.section("mapped").create(table.name, df), table
        )

    results = map_concurrently(
        warehouse.spark, plan_tables(mappings, codes, entities), write_table
    ).values()
    return union_all([local_table(warehouse.spark, [], _CELL_SCHEMA), *results])
