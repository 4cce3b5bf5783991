"""Mine validation rules that nearly all rows already satisfy."""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, NumericType, StringType

from landfall.operators.frames import union_all
from landfall.profiling.columns import top_values, count_value_patterns
from landfall.profiling.relations import find_inclusion_dependencies
from landfall.profiling.values import FIELD_KEY, Frequencies, count_values
from landfall.session import run_concurrently, map_concurrently
from landfall.sources.scratch import materialize
from landfall.sources.tables import local_table
from landfall.spec import (
    ERROR,
    WARN,
    Check,
    CodeSet,
    Entity,
    NotFuture,
    Pattern,
    Range,
    Reference,
    Required,
    Rule,
    Tables,
)
from landfall.validation.rules import check_rows, get_target_keys

# Fraction of rows that must satisfy a rule for it to be suggested, and for it to get ERROR severity.
MIN_SUPPORT = 0.95
ERROR_SUPPORT = 0.995
# Codes and patterns below this fraction of a field's values are treated as noise.
MIN_SHARE = 0.01
# Approximate fraction of values trimmed from each tail when inferring a range.
TAIL = 0.005

_CHECK_TYPES = {
    Required: "required",
    Pattern: "pattern",
    CodeSet: "code_set",
    Range: "range",
    NotFuture: "not_future",
    Reference: "reference",
}
_LETTER_RUNS = {"A": "[A-Z]+", "a": "[a-z]+", "x": r"[^\x00-\x7f]+"}
_SCHEMA = (
    "rule_id string, entity string, field string, check_type string, argument string, min_value double, "
    "max_value double, min_strict boolean, null_fails boolean, codes array<string>"
)

RuleCandidate = tuple[str, str, Check]


def shape_regex(shape: str) -> str:
    """Convert a ``text_shape`` pattern to a regular expression."""
    return "".join(
        (
            f"[0-9]{{{len(token)}}}"
            if token.isdigit()
            else _LETTER_RUNS.get(token, re.escape(token))
        )
        for token in re.findall("9+|[^9]", shape)
    )


def _round_outward(bound: float, direction: int) -> float:
    """Round a bound to one significant digit: down if ``direction`` is -1, up if it is 1."""
    if bound == 0:
        return 0.0
    exponent = math.floor(math.log10(abs(bound)))
    return float(
        f"{direction * math.ceil(direction * bound / 10**exponent)}e{exponent}"
    )


def _infer_range(
    lower_quantile: float, support_quantile: float, upper_quantile: float
) -> Range:
    """Infer a range by rounding the tail quantiles outward.

    If ``support_quantile`` is non-negative, negative values are rare enough to be excluded as noise.
    """
    minimum = _round_outward(lower_quantile, -1)
    return Range(
        max(minimum, 0.0) if support_quantile >= 0 else minimum,
        _round_outward(upper_quantile, 1),
    )


def _find_frequent_values(rows: list[Row]) -> dict[tuple[str, str], tuple[str, ...]]:
    """Return each field's frequent values, provided their combined share reaches ``MIN_SUPPORT``.

    Input rows are ``(entity, field, value, share)``.
    """
    by_field = defaultdict(dict)
    for entity, field, value, share in rows:
        by_field[entity, field][value] = share
    return {
        field: tuple(sorted(shares))
        for field, shares in by_field.items()
        if sum(shares.values()) >= MIN_SUPPORT
    }


def _suggest_text_rules(targets: Tables) -> Iterator[RuleCandidate]:
    """Suggest code set, pattern and foreign key rules. ``MIN_SHARE`` caps collected results at 100 rows per field."""
    string_tables = {}
    for entity, df in targets.items():
        fields = tuple(
            field
            for field in entity.fields
            if df.schema[field.name].dataType == StringType()
        )
        string_tables[replace(entity, fields=fields, amounts=(), rules=())] = df
    fields, counts, _ = count_values(string_tables)
    frequencies = Frequencies(fields, materialize(counts))
    is_frequent = F.col("share") >= MIN_SHARE
    codes = top_values(frequencies, round(1 / MIN_SHARE)).filter(
        is_frequent & (F.col("record_count") > 1)
    )
    patterns = count_value_patterns(frequencies)
    totals = patterns.groupBy(*FIELD_KEY).agg(F.sum("record_count").alias("populated"))
    # Safe to broadcast: one row per declared field.
    shares = patterns.join(F.broadcast(totals), list(FIELD_KEY)).withColumn(
        "share", F.expr("record_count / populated")
    )
    code_rows, pattern_rows, dependencies = run_concurrently(
        fields.sparkSession,
        codes.select(*FIELD_KEY, "field_value", "share").collect,
        shares.filter(is_frequent).select(*FIELD_KEY, "shape", "share").collect,
        find_inclusion_dependencies(frequencies)
        .filter(F.col("record_coverage") >= MIN_SUPPORT)
        .collect,
    )
    code_sets = _find_frequent_values(code_rows)
    yield from ((*field, CodeSet(members)) for field, members in code_sets.items())
    for field, shapes in _find_frequent_values(pattern_rows).items():
        if field not in code_sets:
            yield *field, Pattern("|".join(map(shape_regex, shapes)))
    natural_keys = {(entity.name, entity.natural_key) for entity in targets}
    for dependency in dependencies:
        if (dependency.parent_entity, dependency.parent_column) in natural_keys:
            yield dependency.child_entity, dependency.child_column, Reference(
                dependency.parent_entity
            )


def _suggest_column_rules(df: DataFrame, entity: Entity) -> list[RuleCandidate]:
    """Suggest rules for non-key columns: ``Required`` for all, ``NotFuture`` for dates and ``Range`` for numbers.

    Ranges are inferred with the tails trimmed.
    """
    dtypes = {
        name: df.schema[name].dataType
        for name in entity.columns
        if name not in entity.key_fields
    }
    candidates = [(entity.name, name, Required()) for name in dtypes]
    candidates += [
        (entity.name, name, NotFuture())
        for name, dtype in dtypes.items()
        if isinstance(dtype, DateType)
    ]
    numeric_cols = [
        name for name, dtype in dtypes.items() if isinstance(dtype, NumericType)
    ]
    aggs = [
        F.percentile_approx(
            F.col(name).cast("double"), [TAIL, 1 - MIN_SUPPORT, 1 - TAIL]
        )
        for name in numeric_cols
    ]
    quantiles = zip(numeric_cols, df.agg(*aggs).first() if aggs else ())
    return candidates + [
        (entity.name, name, _infer_range(*values))
        for name, values in quantiles
        if values
    ]


def _to_catalog_row(entity: Entity, rule: Rule) -> tuple:
    argument, bounds, codes = None, (None, None), None
    match rule.check:
        case Pattern(regex=argument) | Reference(parent=argument):
            pass
        case CodeSet(codes=members):
            argument = f"{entity.name}.{rule.field}"
            codes = list(members)
        case Range(minimum=low, maximum=high):
            bounds = (low, high)
    return (
        rule.rule_id,
        entity.name,
        rule.field,
        _CHECK_TYPES[type(rule.check)],
        argument,
        *bounds,
        False,
        False,
        codes,
    )


def suggest_rules(targets: Tables, catalog: DataFrame, today: date) -> DataFrame:
    """Return candidate rules in the rule catalog schema, each evaluated on all rows, for a data steward to approve.

    ``checked_rows``, ``violating_rows`` and ``support`` hold the evaluation results, ``codes`` lists the members of
    a suggested code set as JSON, and ``existing_rule`` names a catalog rule with the same field and check type.
    """
    spark = catalog.sparkSession
    targets = map_concurrently(
        spark, targets, lambda entity: materialize(targets[entity])
    )
    text_candidates, column_candidates = run_concurrently(
        spark,
        lambda: list(_suggest_text_rules(targets)),
        lambda: map_concurrently(
            spark,
            targets,
            lambda entity: _suggest_column_rules(targets[entity], entity),
        ),
    )
    catalog_rows, rule_stats = [], []
    for entity, df in targets.items():
        rules = [
            Rule(
                f"{name}.{field}.{_CHECK_TYPES[type(check)]}",
                WARN,
                field,
                check,
                "Suggested rule",
            )
            for name, field, check in (*column_candidates[entity], *text_candidates)
            if name == entity.name
        ]
        validation = check_rows(df, entity, get_target_keys(targets), today, rules)
        violations = (
            expr
            for rule in rules
            for expr in (F.lit(rule.rule_id), F.count_if(validation.broken[rule]))
        )
        counts = validation.rows.agg(
            F.count("*").alias("checked_rows"),
            F.create_map(*violations).alias("breaches"),
        )
        rule_stats.append(
            counts.select(
                "checked_rows", F.explode("breaches").alias("rule_id", "violating_rows")
            )
        )
        catalog_rows += [_to_catalog_row(entity, rule) for rule in rules]
    join_keys = ["entity", "field", "check_type"]
    support = 1 - F.try_divide("violating_rows", "checked_rows")
    return (
        local_table(spark, catalog_rows, _SCHEMA)
        .join(union_all(rule_stats), "rule_id")
        .filter(support >= MIN_SUPPORT)
        .join(
            catalog.groupBy(*join_keys).agg(F.min("rule_id").alias("existing_rule")),
            join_keys,
            "left",
        )
        .withColumn("severity", F.when(support >= ERROR_SUPPORT, ERROR).otherwise(WARN))
        .select(
            *catalog.columns,
            F.to_json("codes").alias("codes"),
            "checked_rows",
            "violating_rows",
            support.alias("support"),
            "existing_rule",
        )
    )
