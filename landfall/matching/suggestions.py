"""Suggest corrections for mistyped foreign keys and code values."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from landfall.loading.mapping import code_lookup
from landfall.loading.previews import staged_cells
from landfall.operators.frames import explode_cases, union_all
from landfall.operators.joins import lookup_join
from landfall.operators.neighbours import (
    find_dictionary_matches,
    find_pairs_within_one_edit,
)
from landfall.sources.scratch import materialize
from landfall.spec import Entity, Tables
from landfall.validation.rules import ParentKeys


def suggest_keys(df: DataFrame, entity: Entity, parent_keys: ParentKeys) -> DataFrame:
    """Return all parent keys within one edit of each orphan foreign key, ignoring case.

    A candidate is ``unambiguous`` if its edit distance is strictly smaller than that of the orphan's other candidates.
    """
    fk_structs = (
        F.struct(F.lit(parent).alias("scope"), F.col(field).alias("key"))
        for field, parent in entity.parents.items()
    )
    foreign_keys = explode_cases(
        df, [F.lit(False).alias("loaded")], fk_structs
    ).dropna()
    parent_dfs = (
        parent_keys[name]
        .toDF("key")
        .withColumns({"scope": F.lit(name), "loaded": F.lit(True)})
        for name in set(entity.parents.values())
    )
    key_stats = materialize(
        union_all([foreign_keys, *parent_dfs])
        .groupBy("scope", "key")
        .agg(
            F.bool_or("loaded").alias("loaded"),
            F.count_if(~F.col("loaded")).alias("row_count"),
        )
        .withColumn("text", F.upper("key"))
    )
    orphans = key_stats.filter(~F.col("loaded"))
    candidates = key_stats.filter("loaded")
    pairs = (
        find_pairs_within_one_edit(
            *(side.select("scope", "text").distinct() for side in (orphans, candidates))
        )
        .join(
            orphans.withColumnsRenamed({"text": "left_text", "key": "orphan_key"}),
            ["scope", "left_text"],
        )
        .join(
            candidates.selectExpr(
                "scope", "text AS right_text", "key AS candidate_key"
            ),
            ["scope", "right_text"],
        )
    )
    count_within_distance = F.count("*").over(
        Window.partitionBy("scope", "orphan_key").orderBy("distance")
    )
    return pairs.select(
        F.col("scope").alias("entity"),
        "orphan_key",
        "candidate_key",
        "distance",
        "row_count",
        (count_within_distance == 1).alias("unambiguous"),
    )


def suggest_codes(
    staging: Tables,
    field_names: Collection[str],
    synonyms: DataFrame,
    max_edits: int = 2,
) -> DataFrame:
    """Suggest corrections for the lowercased values of each field that are missing from the code set of the same name.

    The suggestion is the canonical value of the closest synonym, or null if none is within ``max_edits``.
    Ties resolve to the smallest canonical value.
    """
    fields = [
        field
        for entity in staging
        for field in entity.fields
        if field.name in field_names
    ]
    codes = code_lookup(synonyms).toDF("scope", "text", "canonical")
    unmapped_df = materialize(
        staged_cells(staging, fields)
        .groupBy(F.col("field").alias("scope"), F.lower("text").alias("text"))
        .agg(F.count("*").alias("record_count"))
        .join(codes, ["scope", "text"], "left_anti")
    ).dropna()
    matches = find_dictionary_matches(
        unmapped_df.select("scope", "text"), codes.select("scope", "text"), max_edits
    )
    best_matches = (
        lookup_join(
            matches, codes.withColumnRenamed("text", "word"), ["scope", "word"], "inner"
        )
        .groupBy("scope", "text")
        .agg(F.min(F.struct("distance", "canonical")).alias("best"))
    )
    return unmapped_df.join(best_matches, ["scope", "text"], "left").select(
        F.col("scope").alias("field"),
        F.col("text").alias("source_value"),
        "record_count",
        F.col("best.canonical").alias("suggestion"),
        "best.distance",
    )
