"""Run a migration end to end, or resume an interrupted one."""

from __future__ import annotations

import logging
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.functions.logic import total
from landfall.incremental.staging import IncrementalStaging
from landfall.incremental.target import IncrementalTarget
from landfall.loading.landing import Extracts
from landfall.plans import stages
from landfall.plans.run_log import LOGGED_STEPS, RUN_LOG, read_run_log
from landfall.profiling.columns import profile_fields, profile_files
from landfall.profiling.values import count_values
from landfall.session import map_concurrently
from landfall.sources.journal import Journal
from landfall.sources.scratch import scratch_scope
from landfall.sources.warehouse import Warehouse
from landfall.spec import ERROR, WARN, Entity, Model, Run, Tables
from landfall.validation.exceptions import EXCEPTIONS
from landfall.validation.rules import check_targets

log = logging.getLogger(__name__)

SIGN_OFF = ("validate", "reconcile")
# Each of these stages depends on the output of the preceding ones. Profiling reads only the source.
LOAD_CHAIN = ("load_staging", "transform", *SIGN_OFF)
STAGES = ("profile", *LOAD_CHAIN)
# Status of an incremental load that follows the full run.
_BEGUN, _MERGED = "begun", "merged"

# Raw CSV files, or records that have already been ingested.
Source = Extracts | Tables


class MissingInputError(RuntimeError):
    """Raised when a required input is missing or the stages that produce it have not finished."""


class Migration:
    """One run of a model in one warehouse.

    Finished stages are tracked in a progress journal in the warehouse. Before a stage starts, it and its
    downstream stages are marked unfinished, and it is marked finished only after its last write, so partial
    output from a crash is never treated as complete. Previous outputs of unfinished stages are cleared, so a
    stale verdict never appears alongside newer tables.
    """

    def __init__(
        self, warehouse: Warehouse, model: Model, run: Run, source: Source | None = None
    ):
        self.warehouse = warehouse
        self.model = model
        self.run = run
        self.source = source
        self.finished: tuple[str, ...] = ()
        self._later_load: str | None = None
        self._emptied: set[str | None] = set()
        self._progress = self._journal(warehouse)
        self._progress_lock = Lock()

    @classmethod
    def resume(
        cls, warehouse: Warehouse, model: Model, source: Source | None = None
    ) -> Migration:
        """Restore the latest run in a warehouse. Only the ``profile`` and ``load_staging`` stages need ``source``."""
        if not (entries := cls._journal(warehouse).entries()):
            raise MissingInputError(f"No run is recorded in {warehouse.root}")
        progress = entries[-1]
        migration = cls(
            warehouse,
            model,
            Run(datetime.fromisoformat(progress["started_at"])),
            source,
        )
        migration.finished, migration._later_load = (
            tuple(progress["finished"]),
            progress["later_load"],
        )
        return migration

    def complete(self, requested_stages: Sequence[str] = STAGES) -> Migration:
        """Run the requested stages that have not finished. Profiling runs concurrently with the other stages."""

        def run_sequentially(chain: Sequence[str]) -> None:
            for stage in chain:
                if stage in requested_stages and stage not in self.finished:
                    self.run_stage(stage)

        map_concurrently(
            self.warehouse.spark, [("profile",), LOAD_CHAIN], run_sequentially
        )
        return self

    def run_stage(self, stage: str) -> None:
        """Run one stage, even if it has already finished."""
        if stage not in STAGES:
            raise ValueError(
                f"Unknown stage {stage!r}; choose from {', '.join(STAGES)}"
            )
        if stage in ("profile", "load_staging") and self.source is None:
            raise MissingInputError(f"Stage {stage} needs the source")
        if stage in SIGN_OFF and self._later_load == _BEGUN:
            raise MissingInputError(
                f"{self.run.run_id} stopped within a later load; deliver that load again"
            )
        stale_stages = (stage,)
        if stage in LOAD_CHAIN:
            index = LOAD_CHAIN.index(stage)
            self._require(*LOAD_CHAIN[:index])
            stale_stages = LOAD_CHAIN[index:]
        if "transform" in stale_stages:
            self._later_load = None
        self._strike(stale_stages, replaced=stage)
        log.info("%s: %s", self.run.run_id, stage)
        try:
            self._execute(stage)
            self._record(done=stage)
        finally:
            self._emptied.discard(stage)

    @contextmanager
    def later_load(self, run: Run) -> Iterator[None]:
        """Track an incremental load into staging and targets as a new run, invalidating the ``SIGN_OFF`` stages."""
        self._require("transform")
        self.run, self._later_load = run, _BEGUN
        self._strike(SIGN_OFF)
        yield
        self._later_load = _MERGED
        self._record()

    def _execute(self, stage: str) -> None:
        warehouse = self.warehouse
        run = self.run
        source = self.source
        from_files = isinstance(source, Extracts)
        match stage:
            case "profile":
                column_profiles = (
                    profile_files(source)
                    if from_files
                    else profile_fields(count_values(source))
                )
                stages.profile(warehouse, column_profiles, self.model.entities, run)
            case "load_staging":
                stages.load_staging(
                    warehouse,
                    source.staging(run.started_at) if from_files else source,
                    run,
                )
            case "transform":
                stages.transform(warehouse, self.staging(), run)
            case "validate":
                if self._later_load:
                    stages.recount(warehouse, self.staging(), self.targets(), run)
                first_id = warehouse.read(EXCEPTIONS, "transform").count() + 1
                with scratch_scope():
                    stages.validate(
                        warehouse,
                        list(check_targets(self.targets(), run.today).values()),
                        run,
                        first_id,
                    )
            case "reconcile":
                stages.reconcile(
                    warehouse,
                    self.model,
                    self.staging(),
                    self.targets(),
                    self.exceptions(),
                    run,
                )

    @staticmethod
    def _journal(warehouse: Warehouse) -> Journal:
        return Journal(warehouse.spark, warehouse.path("progress"))

    def _record(self, done: str | None = None, without: Sequence[str] = ()) -> None:
        with self._progress_lock:
            self.finished = tuple(
                stage
                for stage in STAGES
                if stage in (*self.finished, done) and stage not in without
            )
            started_at = self.run.started_at.isoformat()
            self._progress.add(
                {
                    "started_at": started_at,
                    "finished": self.finished,
                    "later_load": self._later_load,
                }
            )

    def _strike(self, stale_stages: Sequence[str], replaced: str | None = None) -> None:
        """Mark ``stale_stages`` as unfinished and clear the outputs of all unfinished stages.

        The ``replaced`` stage is skipped, since its output is about to be overwritten. Running only the profile
        stage clears nothing but an earlier run's verdict.
        """
        self._record(without=stale_stages)
        with self._progress_lock:
            self._emptied.add(replaced)
            for stage in ("reconcile",) if replaced == "profile" else reversed(STAGES):
                if stage not in (*self.finished, *self._emptied):
                    stages.clear_stage_outputs(
                        self.warehouse, stage, self.model.entities
                    )
                    self._emptied.add(stage)

    def _require(self, *required_stages: str) -> None:
        missing = [stage for stage in required_stages if stage not in self.finished]
        if missing:
            raise MissingInputError(
                f"{self.run.run_id} has not finished {', '.join(missing)}"
            )

    def staging(self) -> dict[Entity, DataFrame]:
        self._require("load_staging")
        return {
            entity: IncrementalStaging(self.warehouse, entity).read()
            for entity in self.model.entities
        }

    def targets(self) -> dict[Entity, DataFrame]:
        self._require("transform")
        return {
            entity: IncrementalTarget(self.warehouse, entity).read()
            for entity in self.model.entities
        }

    def exceptions(self) -> DataFrame:
        self._require("validate")
        return self.warehouse.read(EXCEPTIONS, "transform").unionByName(
            self.warehouse.read(EXCEPTIONS, "validate")
        )

    def run_log(self) -> DataFrame:
        """Return the run log entries for finished stages."""
        self._require("load_staging")
        return read_run_log(
            self.warehouse, [step for step in LOGGED_STEPS if step in self.finished]
        )

    def tables(self) -> dict[str, DataFrame]:
        """Return the stored staging, target and control tables, keyed by name."""
        return {
            **{entity.staging_table: rows for entity, rows in self.staging().items()},
            **{entity.target_table: rows for entity, rows in self.targets().items()},
            EXCEPTIONS: self.exceptions(),
            RUN_LOG: self.run_log(),
        }

    def headline(self) -> DataFrame:
        """Return the stored one-row reconciliation summary, including the verdict."""
        self._require("reconcile")
        return self.warehouse.read(stages.RECON_SUMMARY)

    def outcome(self) -> DataFrame:
        """Return one row per entity with its row and exception counts, plus the run's summary metrics."""
        summary = self.headline().drop("errors", "warnings")
        is_reject = F.col("rule_id").isin(
            *(entity.key_rule_id for entity in self.model.entities)
        )
        severity = F.col("severity")
        filters = {
            "rejected_rows": is_reject,
            "errors": severity == ERROR,
            "warnings": severity == WARN,
        }
        return (
            self.warehouse.read(stages.ROW_COUNTS)
            .join(self.warehouse.read(stages.RULE_COUNTS), ["run_id", "entity"], "left")
            .groupBy("run_id", "entity", "staging_rows", "target_rows")
            .agg(
                *(
                    total("exception_count", where=condition).alias(name)
                    for name, condition in filters.items()
                )
            )
            .join(summary, "run_id")
            .select(
                "entity",
                "staging_rows",
                "target_rows",
                *filters,
                *summary.drop("verdict").columns,
                "verdict",
            )
        )


def migrate(
    spark: SparkSession,
    source_dir: str,
    output_dir: str,
    model: Model,
    run: Run | None = None,
) -> Migration:
    """Profile, stage, transform, validate and reconcile a folder of CSV extracts, replacing any earlier run's tables.

    A NO-GO verdict is a normal result and does not raise an exception.
    """
    extracts = Extracts.in_folder(spark, source_dir, model.entities)
    return Migration(
        Warehouse(spark, output_dir), model, run or Run.now(), extracts
    ).complete()
