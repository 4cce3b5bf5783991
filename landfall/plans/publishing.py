"""Publish cutover-ready rows or a sample of the target tables, preserving referential integrity."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.functions.text import concat_matching_names
from landfall.operators.frames import union_all
from landfall.operators.joins import lookup_join
from landfall.session import run_concurrently
from landfall.sources.scratch import materialize, scratch_scope
from landfall.sources.warehouse import Warehouse
from landfall.spec import ERROR, Entity, Model, Tables
from landfall.validation.rules import CheckedRows, ParentKeys, check_targets

REASON_COLUMNS = ("disposition", "error_rules", "blocked_parents")


def _assign_disposition(
    target: DataFrame, checked: CheckedRows, withheld_keys: ParentKeys
) -> DataFrame:
    errors = {
        rule.rule_id: is_violated
        for rule, is_violated in checked.broken.items()
        if rule.severity == ERROR
    }
    rows, blocked = checked.rows, {}
    for foreign_key, parent in checked.entity.parents.items():
        keys = (
            withheld_keys[parent]
            .toDF(foreign_key)
            .withColumn(f"_blocked_{foreign_key}", F.lit(True))
        )
        rows = lookup_join(rows, keys, foreign_key, census=target)
        blocked[foreign_key] = F.col(f"_blocked_{foreign_key}")
    with_reasons = rows.withColumns(
        {
            "error_rules": concat_matching_names(errors),
            "blocked_parents": concat_matching_names(blocked),
        }
    )
    disposition = F.when(F.col("error_rules") != "", "quarantine").when(
        F.col("blocked_parents") != "", "hold"
    )
    return with_reasons.withColumn("disposition", disposition.otherwise("release"))


@scratch_scope()
def split_for_cutover(warehouse: Warehouse, targets: Tables, today: date) -> DataFrame:
    """Write each stored target as separate ``released`` and ``withheld`` tables, and return every row's disposition.

    Rows with errors are quarantined, and rows whose parent is not released are put on hold, so the
    released tables pass validation on their own. Withheld rows include the ``REASON_COLUMNS``.
    """
    withheld_keys, dispositions = {}, []
    is_released = F.col("disposition") == "release"
    for entity, checked in check_targets(targets, today).items():
        target = targets[entity]
        table_name = entity.target_table
        rows = materialize(
            _assign_disposition(target, checked, withheld_keys).select(
                *target.columns, *REASON_COLUMNS
            )
        )
        released, withheld = run_concurrently(
            warehouse.spark,
            partial(
                warehouse.section("released").write,
                table_name,
                rows.filter(is_released).drop(*REASON_COLUMNS),
            ),
            partial(
                warehouse.section("withheld").write,
                table_name,
                rows.filter(~is_released),
            ),
        )
        withheld_keys[entity.name] = withheld.select(entity.natural_key)
        dispositions += [
            withheld.select(*entity.identity, *REASON_COLUMNS),
            released.select(*entity.identity),
        ]
    return union_all(dispositions).fillna(
        dict(zip(REASON_COLUMNS, ("release", "", "")))
    )


def sample_for_rehearsal(
    warehouse: Warehouse,
    targets: Tables,
    model: Model,
    one_in_n: int = 10,
    seed: int = 0,
) -> dict[Entity, DataFrame]:
    """Write a deterministic 1-in-N sample of the root parent's rows, all their facts, and those facts' other parents.

    Rows are sampled by key hash, so the same keys are selected regardless of what else the tables contain.
    """
    root, facts = model.orphan_parent, model.facts
    root_rows = targets[root].filter(
        F.pmod(F.xxhash64(F.lit(seed), root.natural_key), F.lit(one_in_n)) == 0
    )
    sample = {root: warehouse.write(root.target_table, root_rows)}
    root_keys = sample[root].select(F.col(root.natural_key).alias(model.orphan_field))
    fact_rows = lookup_join(targets[facts], root_keys, model.orphan_field, "left_semi")
    sample[facts] = warehouse.write(
        facts.target_table, fact_rows.select(*targets[facts].columns)
    )
    for parent in {model[name] for name in facts.parents.values()} - {root}:
        foreign_keys = [
            field for field, name in facts.parents.items() if name == parent.name
        ]
        referenced_keys = (
            sample[facts]
            .select(F.explode(F.array(*foreign_keys)).alias(parent.natural_key))
            .distinct()
        )
        parent_rows = targets[parent].join(
            referenced_keys, parent.natural_key, "left_semi"
        )
        sample[parent] = warehouse.write(
            parent.target_table, parent_rows.select(*targets[parent].columns)
        )
    return sample
