"""Quality gate, ticket sync and burndown reporting for the defect tracker."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.functions.logic import total, verdict
from landfall.functions.text import cleaned
from landfall.operators.frames import union_all
from landfall.operators.joins import lookup_join
from landfall.sources.commits import KeyedTable
from landfall.sources.scratch import materialize
from landfall.spec import ERROR, Run

# Composite key that matches tickets to exceptions, using null-safe equality on all three columns.
DEFECT_KEY_COLUMNS = ("entity", "natural_key", "rule_id")
UNASSIGNED_OWNER = "unassigned"


def is_closed() -> Column:
    """Return whether a ticket's status is Closed (case-insensitive). Any other status, including null, is open."""
    return F.lower(cleaned("status")).eqNullSafe("closed")


def is_blocking() -> Column:
    return F.lower(cleaned("severity")).eqNullSafe(ERROR.lower())


def _cleaned_defect_key() -> list[Column]:
    return [cleaned(name).alias(name) for name in DEFECT_KEY_COLUMNS]


def evaluate_defect_gate(exceptions: DataFrame, tracker: DataFrame) -> DataFrame:
    """Count untracked errors and open blocking tickets for each entity and rule with an error or a blocking ticket.

    Tickets and errors are counted per defect key in one aggregation, so duplicates on either side cannot fan out.
    """
    status_flags = ((~is_closed()).alias("open"), is_blocking().alias("blocking"))
    tickets = tracker.select(
        "defect_id", *_cleaned_defect_key(), *status_flags
    ).distinct()
    errors = exceptions.filter(F.col("severity") == ERROR).select(
        *DEFECT_KEY_COLUMNS, F.lit(True).alias("error")
    )
    counts_by_key = (
        union_all([tickets, errors])
        .groupBy(*DEFECT_KEY_COLUMNS)
        .agg(
            F.count("error").alias("errors"),
            F.bool_or("open").alias("any_open"),
            F.count_if("blocking").alias("blocking"),
            F.count_if(F.col("blocking") & F.col("open")).alias("open_blocking"),
        )
    )
    return (
        counts_by_key.filter(F.col("errors") + F.col("blocking") > 0)
        .groupBy("entity", "rule_id")
        .agg(
            total("errors").alias("error_exceptions"),
            total("errors", where=F.col("any_open").isNull()).alias("untracked_errors"),
            total("errors", where=~F.col("any_open")).alias("closed_but_failing"),
            total("open_blocking").alias("open_error_defects"),
        )
        .withColumn(
            "gate", verdict(F.col("untracked_errors") + F.col("open_error_defects"))
        )
    )


def sync_tracker(tracker: KeyedTable, exceptions: DataFrame, run: Run) -> DataFrame:
    """Close tickets that no longer fail, reopen those that still do, and raise one per untracked error.

    Upserts only changed tickets and returns their ``defect_id`` and ``merge_outcome``. Tickets missing an entity
    or rule are left for manual review. New ids use a hash of the defect key, so they are stable across retries.
    """
    failing_keys = materialize(
        exceptions.groupBy(F.struct(*DEFECT_KEY_COLUMNS).alias("_subject")).agg(
            F.bool_or(F.col("severity") == ERROR).alias("_is_error"),
            F.min("message").alias("_message"),
        )
    )
    tickets = tracker.read().withColumn("_subject", F.struct(*_cleaned_defect_key()))
    is_failing = F.col("_is_error").isNotNull()
    matchable_tickets = tickets.filter(
        cleaned("entity").isNotNull() & cleaned("rule_id").isNotNull()
    )
    updated_tickets = (
        lookup_join(matchable_tickets, failing_keys.drop("_message"), "_subject")
        .filter(is_closed() == is_failing)
        .withColumns(
            {
                "status": F.when(is_failing, "Open").otherwise("Closed"),
                "date_resolved": F.when(~is_failing, F.lit(run.today)),
                "merge_outcome": F.when(is_failing, "reopened").otherwise("closed"),
            }
        )
        .drop("_subject", "_is_error")
    )
    new_tickets = (
        failing_keys.filter("_is_error")
        .join(tickets.select("_subject").distinct(), "_subject", "left_anti")
        .select(
            F.concat(F.lit(f"DT-{run.run_id}-"), F.md5(F.to_json("_subject"))).alias(
                "defect_id"
            ),
            F.lit(run.today).alias("date_raised"),
            "_subject.*",
            F.lit(ERROR).alias("severity"),
            F.col("_message").alias("description"),
            F.lit("Open").alias("status"),
            F.lit("raised").alias("merge_outcome"),
        )
    )
    changes = materialize(union_all([updated_tickets, new_tickets]))
    tracker.commit(changes.drop("merge_outcome"))
    return changes.select("defect_id", "merge_outcome")


def compute_burndown(tracker: DataFrame, start_date: date, end_date: date) -> DataFrame:
    """Return blocking tickets raised and closed, end-of-day backlog and oldest open ticket age, per owner and day.

    A closed ticket's close date is the later of its resolution date and the date it was raised.
    """
    date_raised = F.col("date_raised")
    date_closed = F.col("date_closed")
    report_date = F.col("report_date")
    ticket_counts = (
        tracker.filter(is_blocking() & date_raised.isNotNull())
        .select(
            "defect_id",
            F.coalesce(cleaned("owner"), F.lit(UNASSIGNED_OWNER)).alias("owner"),
            date_raised,
            F.when(is_closed(), F.greatest(date_raised, "date_resolved")).alias(
                "date_closed"
            ),
        )
        .distinct()
        .groupBy("owner", date_raised, date_closed)
        .count()
    )
    is_open = (date_raised <= report_date) & (
        date_closed.isNull() | (date_closed > report_date)
    )
    return (
        ticket_counts.withColumn(
            "report_date", F.explode(F.sequence(F.lit(start_date), F.lit(end_date)))
        )
        .groupBy("owner", report_date)
        .agg(
            total("count", where=date_raised == report_date).alias("raised"),
            total("count", where=date_closed == report_date).alias("closed"),
            total("count", where=is_open).alias("backlog"),
            F.max(F.when(is_open, F.datediff(report_date, date_raised))).alias(
                "oldest_days"
            ),
        )
    )
