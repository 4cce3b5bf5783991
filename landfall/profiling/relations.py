"""Discovery of functional and inclusion dependencies between fields."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from landfall.loading.targets import trim_fields
from landfall.operators.frames import repartition_if_small, union_all
from landfall.profiling.values import Frequencies
from landfall.sources.shipping import ship_library
from landfall.sources.tables import local_table
from landfall.spec import Entity
from landfall.spec.entities import POSITION

# Approximate sample size for ordering fields and detecting hot values. Affects load balancing, never the result.
_SAMPLE_ROWS = 50_000
_HOT_VALUE_SAMPLE_COUNT = 50
_BUCKET_ROWS = 200_000
# For a ``value`` of field ``from``, ``records`` counts the rows where field ``to`` is populated and ``majority``
# counts those with its most frequent value. A row with a null ``value`` is pre-aggregated over ``groups`` values,
# of which ``conflicts`` map to more than one ``to`` value.
_PARTIAL_COUNTS_SCHEMA = pa.schema(
    {"from": pa.int32(), "to": pa.int32(), "value": pa.string()}
    | dict.fromkeys(["records", "majority", "groups", "conflicts"], pa.int64())
)


def _find_hot_values(
    staged: DataFrame, entity: Entity, row_count: int
) -> dict[str, list[str]]:
    """Return each field's hot values (about 0.1% of rows or more), with fields in descending cardinality order."""
    names = entity.field_names
    sample = trim_fields(
        staged.sample(_SAMPLE_ROWS / max(row_count, _SAMPLE_ROWS), seed=0), entity
    )
    counts = (
        sample.select(F.posexplode(F.array(*names)))
        .dropna()
        .groupBy("pos", "col")
        .count()
    )
    hot_values = F.collect_list(
        F.when(F.col("count") >= _HOT_VALUE_SAMPLE_COUNT, F.col("col"))
    )
    field_stats = sorted(
        counts.groupBy("pos").agg(F.count("*"), hot_values).collect(),
        key=lambda row: (-row[1], row[0]),
    )
    hot_values_by_field = {names[index]: values for index, _, values in field_stats}
    return hot_values_by_field | {
        name: [] for name in names if name not in hot_values_by_field
    }


def _sums_and_maxima(
    codes: np.ndarray, counts: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    sums, maxima = np.zeros((2, size), np.int64)
    np.add.at(sums, codes, counts)
    np.maximum.at(maxima, codes, counts)
    return sums, maxima


def _build_partial_counts(source: int, target: int, **columns: Sequence) -> pa.Table:
    num_rows = len(columns["records"])
    columns |= {
        "from": np.full(num_rows, source, np.int32),
        "to": np.full(num_rows, target, np.int32),
    }
    return pa.table(
        [
            columns.get(field.name, pa.nulls(num_rows, field.type))
            for field in _PARTIAL_COUNTS_SCHEMA
        ],
        _PARTIAL_COUNTS_SCHEMA,
    )


def _count_bucket(records: pa.Table) -> pa.Table:
    """Compute ``_PARTIAL_COUNTS_SCHEMA`` rows between the lead field and each later field, in both directions.

    The bucket must contain every record for each of its lead values.
    """
    lead_index = records["lead"][0].as_py()
    partial_counts = []
    fields = records.drop_columns(["lead", "bucket"]).columns[lead_index:]
    lead_field, *later_fields = (
        field.combine_chunks().dictionary_encode() for field in fields
    )
    lead_codes = lead_field.indices.to_numpy().astype(np.int64)
    for index, field in enumerate(later_fields, start=lead_index + 1):
        other_codes = field.indices.fill_null(-1).to_numpy()
        packed_pairs, counts = np.unique(
            (lead_codes << 32 | other_codes)[other_codes >= 0], return_counts=True
        )
        sums, maxima = _sums_and_maxima(
            packed_pairs >> 32, counts, len(lead_field.dictionary)
        )
        metrics = {
            "records": sums,
            "majority": maxima,
            "groups": sums > 0,
            "conflicts": sums > maxima,
        }
        partial_counts.append(
            _build_partial_counts(
                lead_index,
                index,
                **{name: [int(metric.sum())] for name, metric in metrics.items()},
            )
        )
        sums, maxima = _sums_and_maxima(
            packed_pairs & 0xFFFFFFFF, counts, len(field.dictionary)
        )
        partial_counts.append(
            _build_partial_counts(
                index, lead_index, value=field.dictionary, records=sums, majority=maxima
            )
        )
    return pa.concat_tables(partial_counts)


def _count_rare_value_pairs(
    lead_rows: DataFrame, fields: Sequence[str], row_count: int
) -> DataFrame:
    """Hash-bucket records by lead value, then count its pairs with all later fields within each bucket."""
    spark = lead_rows.sparkSession
    num_buckets = row_count // _BUCKET_ROWS + 1
    ship_library(spark)
    payload_cols = (
        F.when(F.col("lead") <= index, F.col(name)).alias(name)
        for index, name in enumerate(fields)
    )
    bucketed = lead_rows.select(
        "lead",
        F.pmod(F.xxhash64("value"), F.lit(num_buckets)).alias("bucket"),
        *payload_cols,
    )
    repartitioned = bucketed.repartition(
        max(2 * num_buckets, spark.sparkContext.defaultParallelism), "lead", "bucket"
    )
    return repartitioned.groupBy("lead", "bucket").applyInArrow(
        _count_bucket, from_arrow_schema(_PARTIAL_COUNTS_SCHEMA)
    )


def _count_hot_value_pairs(lead_rows: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Aggregate by value pair to avoid the skew of shuffling all records of a hot value to one task."""
    pairs = lead_rows.select(
        "lead", "value", F.posexplode(F.array(*fields)).alias("place", "other")
    ).where("place > lead")
    counts = pairs.dropna().groupBy(*pairs.columns).count()
    directions = F.array(
        F.struct(F.col("lead").alias("from"), F.col("place").alias("to"), "value"),
        F.struct(
            F.col("place").alias("from"),
            F.col("lead").alias("to"),
            F.col("other").alias("value"),
        ),
    )
    return counts.select(
        F.inline(directions),
        F.col("count").alias("records"),
        F.col("count").alias("majority"),
    )


def find_functional_dependencies(staged: DataFrame, entity: Entity) -> DataFrame:
    """Measure the functional dependency for each ordered field pair, over records where both are populated.

    ``violating_records`` is the minimum number of records to remove for the dependency to hold. Value pairs are
    counted once for both directions, keyed by the higher-cardinality (lead) field. Each record is shuffled at most
    once per field rather than once per pair.
    """
    row_count = staged.count()
    hot_values = _find_hot_values(staged, entity, row_count)
    names = list(hot_values)
    fields = [f"field_{index}" for index in range(len(hot_values))]
    trimmed = (
        trim_fields(repartition_if_small(staged, *POSITION), entity)
        .select(*names)
        .toDF(*fields)
    )

    def explode_lead_values(is_hot: bool) -> DataFrame:
        lead_values = (
            F.when(F.col(field).isin(hot_values[name]) == is_hot, F.col(field))
            for name, field in zip(names, fields)
        )
        exploded = trimmed.select(
            "*", F.posexplode(F.array(*lead_values)).alias("lead", "value")
        )
        return exploded.where(
            F.col("value").isNotNull() & (F.col("lead") < len(fields) - 1)
        )

    rare_counts = _count_rare_value_pairs(
        explode_lead_values(is_hot=False), fields, row_count
    )
    partial_counts = union_all(
        [rare_counts, _count_hot_value_pairs(explode_lead_values(is_hot=True), fields)]
    )
    record_count = F.sum("records")
    majority_count = F.when(F.col("value").isNull(), F.sum("majority")).otherwise(
        F.max("majority")
    )
    groups = partial_counts.groupBy("from", "to", "value").agg(
        record_count.alias("record_count"),
        F.coalesce(F.sum("groups"), F.lit(1)).alias("group_count"),
        F.coalesce(
            F.sum("conflicts"), (record_count > majority_count).cast("int")
        ).alias("conflicting_groups"),
        (record_count - majority_count).alias("violating_records"),
    )
    metrics = groups.groupBy("from", "to").agg(
        *(F.sum(name).alias(name) for name in groups.columns[3:])
    )
    field_pairs = local_table(
        staged.sparkSession,
        [
            (a, b, entity.name, names[a], names[b])
            for a, b in permutations(range(len(names)), 2)
        ],
        "`from` int, `to` int, entity string, determinant string, dependent string",
    )
    report = (
        field_pairs.join(metrics, ["from", "to"], "left").drop("from", "to").fillna(0)
    )
    return report.withColumn("holds", F.col("violating_records") == 0)


def find_inclusion_dependencies(frequencies: Frequencies) -> DataFrame:
    """Measure value containment between fields of different entities that share at least one value.

    Avoids pairwise joins by collecting the fields that contain each value, a list bounded by the schema size,
    and aggregating values that occur in the same set of fields.
    """
    field_counts = F.sort_array(
        F.collect_list(F.struct(F.col("field_no").alias("child"), "records"))
    )
    overlaps = (
        frequencies.counts.dropna()
        .groupBy("value")
        .agg(field_counts.alias("holders"))
        .select(F.col("holders.child").alias("fields"), F.inline("holders"))
        .groupBy("child", "fields")
        .agg(F.count("*").alias("values"), F.sum("records").alias("records"))
        .withColumn("parent", F.explode("fields"))
        .groupBy("child", "parent")
        .agg(F.sum("values").alias("shared_values"), F.sum("records").alias("records"))
    )
    # A field's largest overlap is with itself, so the window maximum gives its total.
    child_window = Window.partitionBy("child")
    metrics = overlaps.withColumn(
        "child_values", F.max("shared_values").over(child_window)
    ).withColumns(
        {
            "containment": F.col("shared_values") / F.col("child_values"),
            "record_coverage": F.col("records") / F.max("records").over(child_window),
        }
    )
    for role in ("child", "parent"):
        field_names = frequencies.fields.drop("ordinal").toDF(
            role, f"{role}_entity", f"{role}_column"
        )
        metrics = metrics.join(field_names, role)
    return metrics.where(F.col("child_entity") != F.col("parent_entity")).select(
        "child_entity",
        "child_column",
        "parent_entity",
        "parent_column",
        "child_values",
        "shared_values",
        "containment",
        "record_coverage",
    )
