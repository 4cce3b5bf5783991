"""Build, summarize and export the exceptions table, a numbered log of key rejects and rule violations."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.functions.logic import total
from landfall.loading.keys import rejected
from landfall.operators.frames import union_all
from landfall.operators.numbering import number_rows
from landfall.sources.csv_records import HEADER_ROW, read_lines, to_records
from landfall.sources.scratch import materialize
from landfall.sources.tables import local_table
from landfall.sources.warehouse import Warehouse
from landfall.spec import ERROR, WARN, Entity, Run, Tables
from landfall.spec.entities import FIRST_POSITION, POSITION
from landfall.validation.rules import (
    VIOLATION_COLUMNS,
    CheckedRows,
    check_staged_entities,
    check_targets,
)

EXCEPTIONS = "exceptions"
EXCEPTION_REPORT = "exception_report"
REPORT_COLUMNS = (
    "entity",
    "natural_key",
    "source_row",
    "rule_id",
    "severity",
    "field",
    "bad_value",
    "message",
    "detected_at",
)

# Sort order of the log. Sorting by a key's first position matches surrogate key order without assigning surrogate keys.
LOG_ORDER = ("_section", *FIRST_POSITION, "_rule_no")


def gather_exceptions(staging: Tables, results: Iterable[CheckedRows]) -> DataFrame:
    """Union key rejects from ``staging`` with violations from ``results``. The ``LOG_ORDER`` columns sort rejects first."""
    position_columns = [
        F.col(source).alias(alias) for source, alias in zip(POSITION, FIRST_POSITION)
    ]
    rejects = [
        rejected(staged, entity).select(
            *VIOLATION_COLUMNS,
            *position_columns,
            F.lit(0).alias("_rule_no"),
            F.col("_source_row").alias("source_row"),
        )
        for entity, staged in staging.items()
    ]
    violations = [
        checked.violations(*FIRST_POSITION).withColumn(
            "source_row", F.lit(None).cast("long")
        )
        for checked in results
    ]
    return union_all(
        df.withColumn("_section", F.lit(index))
        for index, df in enumerate(rejects + violations)
    )


def find_exceptions(
    staging: Tables, today: date, targets: Tables | None = None
) -> DataFrame:
    """Return all exceptions produced by loading ``staging``, without exception IDs.

    If the target tables for this exact staging data are already stored, pass them as ``targets`` to avoid rebuilding them.
    """
    results = (
        check_staged_entities(staging, today)
        if targets is None
        else check_targets(targets, today)
    )
    return gather_exceptions(staging, results.values())


def with_run_metadata(exceptions: DataFrame, run: Run) -> DataFrame:
    return exceptions.withColumns(
        {"run_id": F.lit(run.run_id), "detected_at": F.lit(run.started_at)}
    )


def number_exceptions(exceptions: DataFrame, run: Run, start: int = 1) -> DataFrame:
    """Convert ``gather_exceptions`` output to the exceptions table schema, with consecutive IDs from ``start``."""
    return number_stored_exceptions(materialize(exceptions), run, start)


def number_stored_exceptions(
    exceptions: DataFrame, run: Run, start: int = 1
) -> DataFrame:
    """Like ``number_exceptions``, for materialized exceptions that can be re-read without rerunning validation."""
    numbered_df = number_rows(exceptions, LOG_ORDER, "exception_id", start)
    return with_run_metadata(numbered_df, run).select(
        "exception_id", "run_id", *REPORT_COLUMNS
    )


def severity_counts(exceptions: DataFrame, *group_by: str) -> DataFrame:
    """Count ``errors`` and ``warnings`` per group. Without ``group_by``, return exactly one row, even for empty input."""
    severity = F.col("severity")
    return exceptions.groupBy(*group_by).agg(
        F.count_if(severity == ERROR).alias("errors"),
        F.count_if(severity == WARN).alias("warnings"),
    )


def count_by_rule(exceptions: DataFrame) -> DataFrame:
    """Rank the violated rules by descending exception count, breaking ties by rule ID."""
    counts = exceptions.groupBy("rule_id", "severity", "entity").agg(
        F.count("*").alias("exception_count")
    )
    # There is one row per declared rule, so the ranking fits in one array.
    ranking = F.sort_array(
        F.collect_list(
            F.struct((-F.col("exception_count")).alias("order"), *counts.columns)
        )
    )
    ranked_df = counts.agg(ranking.alias("ranking")).select(
        F.posexplode("ranking").alias("place", "rule")
    )
    return ranked_df.select(
        *(f"rule.{name}" for name in counts.columns),
        (F.col("place") + 1).alias("report_rank"),
    )


def count_by_entity(exceptions: DataFrame, entities: Sequence[Entity]) -> DataFrame:
    """Count rule violations and key rejects per entity, adding a ``total`` row whose count includes the rejects."""
    is_reject = F.col("rule_id").isin(*(entity.key_rule_id for entity in entities))
    counts = exceptions.groupBy("entity").agg(
        F.count_if(~is_reject).alias("violations"),
        F.count_if(is_reject).alias("rejects"),
    )
    zero_counts = local_table(
        exceptions.sparkSession,
        [(entity.name, 0, 0) for entity in entities],
        "entity string, violations long, rejects long",
    )
    entity_row = F.struct("entity", F.col("violations").alias("counted"))
    total_row = F.struct(
        F.lit("total").alias("entity"),
        (F.col("violations") + F.col("rejects")).alias("counted"),
    )
    return (
        counts.unionByName(zero_counts)
        .select(F.inline(F.array(entity_row, total_row)), "rejects")
        .groupBy("entity")
        .agg(
            total("counted").alias("exception_count"),
            total("rejects").alias("key_rejects"),
        )
    )


def write_exception_report(
    warehouse: Warehouse,
    exceptions: DataFrame,
    log_order: Sequence[str] = ("exception_id",),
) -> str:
    """Write the exception report as CSV, sorted by severity, entity, rule and ``log_order``, and return its directory."""
    detected_at_utc = F.timestamp_add(
        "SECOND",
        F.unix_seconds("detected_at"),
        F.lit("1970-01-01").cast("timestamp_ntz"),
    )
    sorted_df = exceptions.orderBy("severity", "entity", "rule_id", *log_order)
    report = sorted_df.withColumn("detected_at", detected_at_utc.cast("string")).select(
        *REPORT_COLUMNS
    )
    return warehouse.write_report(EXCEPTION_REPORT, report)


def read_exception_report(spark: SparkSession, report_dir: str) -> DataFrame:
    """Read an exception report, adding each record's row number as ``report_row``. Empty fields are read as null."""
    records = to_records(read_lines(spark, report_dir)).filter(
        F.col("record_no") > HEADER_ROW
    )
    fields = (
        F.nullif(F.get("fields", index), F.lit("")).alias(name)
        for index, name in enumerate(REPORT_COLUMNS)
    )
    sort_keys = [F.length("file_name"), "file_name", "record_no"]
    report = number_rows(records, sort_keys, "report_row").select("report_row", *fields)
    return report.withColumn("source_row", F.col("source_row").cast("long"))
