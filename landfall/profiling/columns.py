"""Exact single-column profiles, all derived from one value frequency table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landfall.functions.dates import parse_date
from landfall.functions.logic import total
from landfall.functions.numbers import parse_number, round_exact, truncate_to_long
from landfall.functions.text import cleaned, text_shape
from landfall.loading.landing import Extracts
from landfall.operators.frames import union_all
from landfall.operators.joins import fits_broadcast
from landfall.profiling.values import FIELD_KEY, Frequencies, count_values
from landfall.sources.scratch import materialize
from landfall.spec import Entity, Flag, Tables

SAMPLE_SIZE = 5
TYPE_THRESHOLD_PCT = 95

_SAMPLE_FRACTION = 0.002
_COUNT_COLUMNS = ["total_rows", "populated", "distinct_values", "min_len", "max_len"]
COMPLETENESS = ("total_rows", "populated", "null_blank", "populated_pct")
MEASURES = (*COMPLETENESS, "distinct_values", "min_len", "max_len", "sample_values")


def _with_completeness(counts_df: DataFrame) -> DataFrame:
    """Derive ``null_blank`` and ``populated_pct`` (0.0 if there are no rows) from the total and populated counts."""
    populated_pct = F.coalesce(
        F.try_divide(100.0 * F.col("populated"), "total_rows"), F.lit(0.0)
    )
    unrounded_df = counts_df.withColumns(
        {
            "null_blank": F.col("total_rows") - F.col("populated"),
            "populated_pct": populated_pct,
        }
    )
    return unrounded_df.withColumn(
        "populated_pct", round_exact(F.col("populated_pct"), 1).cast("double")
    )


def _top_n_values(
    counts_df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column],
    limit: int,
) -> DataFrame:
    """Return the top ``limit`` non-blank values of each column with their ``value_rank``.

    Spark applies the limit in every task before the shuffle. Blanks are sorted last rather than filtered
    out first, so the input's shuffle can be reused by the other metrics.
    """
    window = Window.partitionBy(*group_cols).orderBy(F.col("value").isNull(), *order_by)
    ranked_df = counts_df.withColumn("value_rank", F.row_number().over(window))
    return ranked_df.filter((F.col("value_rank") <= limit) & F.col("value").isNotNull())


def _prune_sample_candidates(frequencies: Frequencies) -> DataFrame:
    """Reduce the sort input by dropping most values that cannot be among their field's smallest.

    Any ``SAMPLE_SIZE`` distinct values of a field give an upper bound on its smallest values. The bound comes from a
    random sample of records, which affects only how much is pruned, never the final result.
    """
    if not frequencies.staging or all(
        map(fits_broadcast, frequencies.staging.values())
    ):
        return frequencies.counts
    sample = count_values(
        {
            entity: df.sample(_SAMPLE_FRACTION, seed=0)
            for entity, df in frequencies.staging.items()
        }
    )
    ranked_df = _top_n_values(
        sample.counts, ["field_no"], [F.col("value")], SAMPLE_SIZE
    )
    upper_bounds_df = ranked_df.filter(F.col("value_rank") == SAMPLE_SIZE).select(
        "field_no", F.col("value").alias("_ceiling")
    )
    bounded_df = frequencies.counts.join(
        F.broadcast(materialize(upper_bounds_df)), "field_no", "left"
    )
    return bounded_df.filter(
        F.col("_ceiling").isNull() | (F.col("value") <= F.col("_ceiling"))
    ).drop("_ceiling")


def _with_measures(
    columns_df: DataFrame,
    counts_df: DataFrame,
    group_cols: Sequence[str],
    candidates_df: DataFrame | None = None,
) -> DataFrame:
    """Add the non-blank value metrics and the ``records`` count to each column listed in ``columns_df``.

    ``candidates_df`` is an optional subset of ``counts_df`` known to contain the smallest values.
    """
    value = F.col("value")
    group_cols = list(group_cols)
    stats_df = counts_df.groupBy(*group_cols).agg(
        F.sum("records").alias("records"),
        total("records", where=value.isNotNull()).alias("populated"),
        F.count(value).alias("distinct_values"),
        F.min(F.length(value)).alias("min_len"),
        F.max(F.length(value)).alias("max_len"),
    )
    samples_df = (
        _top_n_values(
            counts_df if candidates_df is None else candidates_df,
            group_cols,
            [value, F.col("records")],
            SAMPLE_SIZE,
        )
        .groupBy(*group_cols)
        .agg(
            F.array_join(F.sort_array(F.collect_list(value)), ", ").alias(
                "sample_values"
            )
        )
    )
    return (
        columns_df.join(stats_df, group_cols, "left")
        .join(samples_df, group_cols, "left")
        .fillna("", ["sample_values"])
    )


def profile_fields(frequencies: Frequencies) -> DataFrame:
    """Compute ``MEASURES`` for every staged field over all its records. Samples are the five smallest values."""
    metrics_df = _with_measures(
        frequencies.fields,
        frequencies.counts,
        ["field_no"],
        _prune_sample_candidates(frequencies),
    )
    profile_df = _with_completeness(
        metrics_df.withColumnRenamed("records", "total_rows").fillna(0, _COUNT_COLUMNS)
    )
    return profile_df.select(*FIELD_KEY, "ordinal", *MEASURES)


def profile_files(extracts: Extracts) -> DataFrame:
    """Compute ``MEASURES`` for every column in each file's header, including columns not in the entity's schema."""
    group_cols = ["file_name", "place"]
    cells_df = extracts.records.select(
        "file_name", F.posexplode("fields").alias("place", "value")
    )
    counts_df = cells_df.groupBy(*group_cols, cleaned("value").alias("value")).agg(
        F.count("*").alias("records")
    )
    columns_df = extracts.headers.select(
        "entity", "file_name", F.posexplode("header").alias("place", "column_name")
    )
    # Every record has at least one field, so the largest per-column count equals the file's row count.
    file_row_count = F.max("records").over(Window.partitionBy("file_name"))
    profile_df = _with_completeness(
        _with_measures(columns_df, counts_df, group_cols)
        .withColumn("total_rows", file_row_count)
        .fillna(0, _COUNT_COLUMNS)
    )
    return profile_df.select(
        "entity",
        "file_name",
        "column_name",
        (F.col("place") + 1).alias("ordinal"),
        *MEASURES,
    )


def _count_populated(staged_df: DataFrame, entity: Entity) -> DataFrame:
    populated_counts = (
        F.count(cleaned(name)).alias(name) for name in entity.field_names
    )
    counts_df = staged_df.agg(
        F.lit(entity.name).alias("_entity"),
        F.count("*").alias("_rows"),
        *populated_counts,
    )
    unpivoted_df = counts_df.unpivot(
        ["_entity", "_rows"], entity.field_names, "column_name", "populated"
    )
    return unpivoted_df.withColumnsRenamed({"_entity": "entity", "_rows": "total_rows"})


def compute_completeness(staging: Tables) -> DataFrame:
    """Compute only the ``COMPLETENESS`` metrics, in a single scan and without shuffling field values."""
    counts_df = union_all(
        _count_populated(staged_df, entity) for entity, staged_df in staging.items()
    )
    return _with_completeness(counts_df).select(*FIELD_KEY, *COMPLETENESS)


def find_incomplete_columns(
    profile_df: DataFrame, any_blank: bool = False
) -> DataFrame:
    """Return the profiled columns that are less than 100.0% populated.

    Rounding hides blank rates below 0.05%, which can be many rows in a large table. Set ``any_blank`` to include them.
    """
    return profile_df.filter(
        F.col("null_blank") > 0 if any_blank else F.col("populated_pct") < 100
    )


def top_values(frequencies: Frequencies, limit: int = 10) -> DataFrame:
    """Return the most frequent values of each field, with their share of its non-blank values."""
    counts_df = frequencies.counts
    populated_df = counts_df.groupBy("field_no").agg(
        total("records", where=F.col("value").isNotNull()).alias("populated")
    )
    top_df = _top_n_values(
        counts_df, ["field_no"], [F.desc("records"), F.col("value")], limit
    )
    return (
        top_df.join(populated_df, "field_no")
        .join(frequencies.fields, "field_no")
        .select(
            *FIELD_KEY,
            "value_rank",
            F.col("value").alias("field_value"),
            F.col("records").alias("record_count"),
            (F.col("records") / F.col("populated")).alias("share"),
        )
    )


def count_value_patterns(frequencies: Frequencies) -> DataFrame:
    """Return each field's format patterns, with their counts and the smallest matching value as an example."""
    patterns_df = (
        frequencies.counts.dropna()
        .groupBy("field_no", text_shape(F.col("value")).alias("shape"))
        .agg(
            F.sum("records").alias("record_count"),
            F.count("*").alias("distinct_values"),
            F.min("value").alias("example"),
        )
    )
    joined_df = patterns_df.join(frequencies.fields, "field_no")
    return joined_df.select(
        *FIELD_KEY, "shape", "record_count", "distinct_values", "example"
    )


def infer_types(frequencies: Frequencies) -> DataFrame:
    """Count each field's matches per type, and suggest the narrowest type matching at least 95% of non-blank values."""
    value = F.col("value")
    number = F.col("number")
    populated = F.col("populated")
    type_checks = {
        "flag": Flag().recognizes(value),
        "integer": truncate_to_long(number).isNotNull() & (F.rint(number) == number),
        "number": number.isNotNull(),
        "date": parse_date(value).isNotNull(),
    }
    counts_df = (
        frequencies.counts.withColumn("number", parse_number(value))
        .groupBy("field_no")
        .agg(
            total("records", where=value.isNotNull()).alias("populated"),
            *(
                total("records", where=condition).alias(f"{dtype}_values")
                for dtype, condition in type_checks.items()
            ),
        )
    )
    type_candidates = (
        F.when(
            (populated > 0)
            & (F.col(f"{dtype}_values") * 100 >= populated * TYPE_THRESHOLD_PCT),
            F.struct(
                F.lit(dtype).alias("suggested_type"),
                (populated - F.col(f"{dtype}_values")).alias("misfits"),
            ),
        )
        for dtype in type_checks
    )
    text_fallback = F.struct(
        F.lit("text").alias("suggested_type"), F.lit(0).cast("long").alias("misfits")
    )
    return (
        frequencies.fields.join(counts_df, "field_no", "left")
        .fillna(0)
        .withColumn("choice", F.coalesce(*type_candidates, text_fallback))
        .select(
            *FIELD_KEY,
            "populated",
            *(f"{dtype}_values" for dtype in type_checks),
            "choice.*",
        )
    )
