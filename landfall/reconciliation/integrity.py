"""Referential integrity checks for the declared foreign keys of any set of typed tables."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.functions.logic import total
from landfall.functions.text import column
from landfall.operators.frames import union_all


class ForeignKey(NamedTuple):
    child_table: str
    child_column: str
    parent_table: str
    parent_column: str


def _audit_foreign_key(tables: Mapping[str, DataFrame], fk: ForeignKey) -> DataFrame:
    child_keys = tables[fk.child_table].select(
        column(fk.child_column).alias("key"), F.lit(True).alias("is_child")
    )
    parent_keys = tables[fk.parent_table].select(
        column(fk.parent_column).alias("key"), F.lit(False).alias("is_child")
    )
    key_counts = (
        child_keys.unionByName(parent_keys)
        .groupBy("key")
        .agg(
            F.count_if("is_child").alias("children"),
            F.count_if(~F.col("is_child")).alias("parents"),
        )
    )
    is_null_key = F.col("key").isNull()
    is_orphan = ~is_null_key & (F.col("parents") == 0)
    return key_counts.agg(
        F.lit(fk.child_table).alias("child_table"),
        F.lit(fk.child_column).alias("child_column"),
        F.lit(fk.parent_table).alias("parent_table"),
        total("children").alias("child_rows"),
        total("children", where=is_null_key).alias("null_keys"),
        total("children", where=is_orphan).alias("orphan_rows"),
        F.count_if(is_orphan).alias("orphan_keys"),
        total("parents", where=is_null_key | (F.col("children") == 0)).alias(
            "unused_parents"
        ),
    )


def audit_foreign_keys(
    tables: Mapping[str, DataFrame], foreign_keys: Iterable[ForeignKey]
) -> DataFrame:
    """Count null keys, orphans and unreferenced parent rows for each foreign key.

    Both sides are counted per key in one aggregation instead of a join, which avoids skew from hot keys.
    """
    return union_all(_audit_foreign_key(tables, fk) for fk in foreign_keys)
