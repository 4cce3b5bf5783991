"""Previews of how each staged value is conformed, before key rejection and deduplication."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.functions.dates import detect_date_format, parse_date
from landfall.functions.numbers import parse_number, truncate_to_long
from landfall.functions.text import cleaned
from landfall.loading.targets import trim_fields
from landfall.operators.frames import explode_cases, repartition_if_small, union_all
from landfall.spec import Date, Entity, Field, Integer, Lower, Number, Tables, Upper
from landfall.spec.entities import POSITION

RECORD_ID = ("entity", *POSITION)


def fields_converted_by(
    entities: Iterable[Entity], *conversion_types: type
) -> list[Field]:
    return [
        field
        for entity in entities
        for field in entity.fields
        if isinstance(field.conversion, conversion_types)
    ]


def staged_cells(staging: Tables, fields: Iterable[Field]) -> DataFrame:
    """Unpivot ``fields`` to one row per value, with ``RECORD_ID``, ``field``, ``raw_value`` and trimmed ``text``."""
    fields = set(fields)
    dfs = []
    for entity, staged in staging.items():
        field_names = [field.name for field in entity.fields if field in fields]
        structs = [
            F.struct(F.lit(name).alias("field"), F.col(name).alias("raw_value"))
            for name in field_names
        ]
        if structs:
            dfs.append(
                explode_cases(
                    staged, [F.lit(entity.name).alias("entity"), *POSITION], structs
                )
            )
    return union_all(dfs).withColumn("text", cleaned("raw_value"))


def clean_table(staged: DataFrame, entity: Entity) -> DataFrame:
    """Trim every field and normalize case where configured, keeping all records and leaving values as strings."""
    case_conversions = {
        field.name: field.converted
        for field in fields_converted_by([entity], Lower, Upper)
    }
    return trim_fields(staged, entity).withColumns(case_conversions)


def find_text_changes(staged: DataFrame, entity: Entity) -> DataFrame:
    """Return the raw and cleaned versions of each value that ``clean_table`` changes."""

    def build_diff(name: str) -> Column:
        raw = F.col("_raw")[name].alias("raw_value")
        clean = F.col(name).alias("clean_value")
        return F.when(
            ~raw.eqNullSafe(clean), F.struct(F.lit(name).alias("field"), raw, clean)
        )

    clean_df = clean_table(
        staged.withColumn("_raw", F.struct(*entity.field_names)), entity
    )
    return explode_cases(
        clean_df,
        [F.lit(entity.name).alias("entity"), *POSITION],
        map(build_diff, entity.field_names),
    )


def find_case_changes(staging: Tables) -> DataFrame:
    """Return each trimmed value that case normalization changes, with the resulting ``clean_value``."""
    text = F.col("text")
    return union_all(
        staged_cells(staging, [field])
        .select(
            *RECORD_ID,
            "field",
            text.alias("source_value"),
            field.conversion.apply(text).alias("clean_value"),
        )
        .filter(F.col("source_value") != F.col("clean_value"))
        for field in fields_converted_by(staging, Lower, Upper)
    )


def preview_date_parsing(staging: Tables) -> DataFrame:
    """Return the parsed date, source format and ambiguity flag for each date field of each record.

    A date is ambiguous if the year comes last and swapping day and month gives a different valid date.
    """
    text, parsed = F.col("text"), F.col("parsed_date")
    values_df = repartition_if_small(
        staged_cells(staging, fields_converted_by(staging, Date)), *POSITION
    )
    date_format = (
        F.when(text.isNull(), "blank")
        .when(parsed.isNull(), "invalid")
        .otherwise(detect_date_format(text))
    )
    is_ambiguous = (
        F.col("date_form").endswith("Y")
        & (F.day(parsed) <= 12)
        & (F.day(parsed) != F.month(parsed))
    )
    parsed_df = values_df.withColumn("parsed_date", parse_date(text)).withColumn(
        "date_form", date_format
    )
    return parsed_df.select(
        *RECORD_ID, "field", "parsed_date", "date_form", is_ambiguous.alias("ambiguous")
    )


def preview_number_parsing(
    staging: Tables, fields: Iterable[Field] | None = None
) -> DataFrame:
    """Parse each numeric value as a double and an integer, with an outcome of ``blank``, ``parsed`` or ``invalid``."""
    text = F.col("text")
    number = F.col("number_value")
    values_df = repartition_if_small(
        staged_cells(staging, fields or fields_converted_by(staging, Number, Integer)),
        *POSITION,
    )
    outcome = (
        F.when(text.isNull(), "blank")
        .when(number.isNull(), "invalid")
        .otherwise("parsed")
    )
    return values_df.withColumn("number_value", parse_number(text)).select(
        *RECORD_ID,
        "field",
        number,
        truncate_to_long(number).alias("integer_value"),
        outcome.alias("outcome"),
    )


def find_applied_defaults(staging: Tables) -> DataFrame:
    """Return the numeric values silently replaced by their field's default, with reason ``blank`` or ``invalid``."""
    text = F.col("text")
    return union_all(
        staged_cells(staging, [field])
        .filter(parse_number(text).isNull())
        .select(
            *RECORD_ID,
            "field",
            "raw_value",
            F.lit(field.conversion.default).alias("default_value"),
            F.when(text.isNull(), "blank").otherwise("invalid").alias("reason"),
        )
        for field in fields_converted_by(staging, Number)
        if field.conversion.default is not None
    )


def code_crosswalk(
    staging: Tables, field_names: Iterable[str] | None = None
) -> DataFrame:
    """Map each distinct source value of the code and flag fields to its standard value, with a record count.

    Pass ``field_names`` to restrict the fields. ``known`` is false for blanks, shown as empty strings, and for
    values missing from the field's code set.
    """
    text = F.col("text")
    fields = [
        field
        for entity in staging
        for field in entity.fields
        if (field_names is None or field.name in field_names)
        and field.conversion.recognizes(text) is not None
    ]
    return union_all(
        staged_cells(staging, [field])
        .groupBy("field", "text")
        .agg(F.count("*").alias("record_count"))
        .select(
            "field",
            F.coalesce(text, F.lit("")).alias("source_value"),
            field.conversion.apply(text).cast("string").alias("standard_value"),
            field.conversion.recognizes(text).eqNullSafe(True).alias("known"),
            "record_count",
        )
        for field in fields
    )
