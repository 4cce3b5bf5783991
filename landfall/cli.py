"""The command line: run, resume or query a migration."""

from __future__ import annotations

import argparse
import logging
import pkgutil
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import SparkSession

from landfall.loading.landing import Extracts
from landfall.plans.ad_hoc import run_sql
from landfall.plans.migration import STAGES, Migration, MissingInputError
from landfall.session import build_session
from landfall.sources.warehouse import Warehouse
from landfall.spec import Run

NO_GO_EXIT_CODE = 3


def _build_parser() -> argparse.ArgumentParser:
    warehouse_parser = argparse.ArgumentParser(add_help=False)
    warehouse_parser.add_argument(
        "--output", required=True, help="folder of the stored tables and reports"
    )
    warehouse_parser.add_argument(
        "--model",
        type=pkgutil.resolve_name,
        default="landfall.retail:RETAIL",
        help="module:name",
    )
    stage_parser = argparse.ArgumentParser(add_help=False, parents=[warehouse_parser])
    stage_parser.add_argument("--stage", choices=STAGES, help="run only this stage")
    stage_parser.add_argument(
        "--fail-on-no-go",
        action="store_true",
        help=f"exit with {NO_GO_EXIT_CODE} on a NO-GO verdict",
    )
    result_parser = argparse.ArgumentParser(add_help=False)
    result_parser.add_argument(
        "--rows", type=int, default=50, help="number of result rows to print"
    )
    result_parser.add_argument(
        "--save", help="new folder for the whole result as Parquet, instead of printing"
    )

    parser = argparse.ArgumentParser(prog="landfall", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    run_parser = subparsers.add_parser(
        "run", parents=[stage_parser], help="start a new run from CSV extracts"
    )
    run_parser.add_argument("--source", required=True, help="folder of CSV extracts")
    run_parser.add_argument(
        "--at", type=datetime.fromisoformat, help="time of the run, by default now"
    )
    resume_parser = subparsers.add_parser(
        "resume",
        parents=[stage_parser],
        help="finish the last run, or repeat one of its stages",
    )
    resume_parser.add_argument(
        "--source",
        help="folder of CSV extracts, if they are still to be profiled or landed",
    )
    sql_parser = subparsers.add_parser(
        "sql", parents=[warehouse_parser, result_parser], help="query the stored tables"
    )
    sql_parser.add_argument(
        "statement", help="Spark SQL, or one of row_counts, control_total and orphans"
    )
    job_parser = subparsers.add_parser(
        "job",
        parents=[result_parser],
        help="run one job over a folder of Parquet tables",
    )
    job_parser.add_argument(
        "name", help="package.job, such as profiling.profile_top_values"
    )
    job_parser.add_argument("--data", required=True, help="folder of the tables")
    return parser


def _run_migrate_command(spark: SparkSession, options: argparse.Namespace) -> int:
    warehouse = Warehouse(spark, options.output)
    model = options.model
    source = (
        Extracts.in_folder(spark, options.source, model.entities)
        if options.source
        else None
    )
    if options.command == "run":
        migration = Migration(
            warehouse, model, Run(options.at) if options.at else Run.now(), source
        )
    else:
        migration = Migration.resume(warehouse, model, source)
    if options.stage:
        migration.run_stage(options.stage)
    else:
        migration.complete()
    if "reconcile" not in migration.finished:
        print(f"{migration.run.run_id} has finished {', '.join(migration.finished)}")
        return 0
    migration.outcome().show(len(model.entities), truncate=False)
    return (
        NO_GO_EXIT_CODE
        if options.fail_on_no_go and migration.headline().first().verdict != "GO"
        else 0
    )


def _run_query_command(spark: SparkSession, options: argparse.Namespace) -> int:
    if options.command == "sql":
        result = run_sql(
            Migration.resume(Warehouse(spark, options.output), options.model),
            options.statement,
        )
    else:
        package, _, job_name = options.name.partition(".")
        result = pkgutil.resolve_name(f"landfall.{package}.queries:{job_name}")(
            spark, options.data
        )
    if options.save:
        result.write.parquet(options.save)
    else:
        result.show(options.rows, truncate=False)
    return 0


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a CLI command and return the exit code."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("landfall").setLevel(logging.INFO)
    handler = (
        _run_migrate_command
        if options.command in ("run", "resume")
        else _run_query_command
    )
    try:
        return handler(spark or build_session(), options)
    except MissingInputError as exc:
        parser.exit(1, f"landfall: {exc}\n")
