"""Materialize intermediate results on shared storage so that they survive executor loss."""

from __future__ import annotations

import re
import tempfile
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from landfall.sources.files import TemporaryFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"
# Parquet options for full records that are rewritten frequently.
COMPACT_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
}
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def shared_root(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. It may be unset only in local mode."""
    root = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root.rstrip("/")
    if re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        return tempfile.gettempdir()
    raise RuntimeError(f"Set {CHECKPOINT_SETTING} to a folder that all executors share")


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """A new, empty folder under ``spark.checkpoint.dir`` that lasts as long as the application or scope."""
    folder = TemporaryFolder(spark, shared_root(spark), f"landfall-{purpose}")
    if scope := _scope.get():
        scope.callback(folder.release)
    return folder.path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Release the block's scratch folders on exit, so that they do not accumulate in a long-running job."""
    with ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield


def _write_and_read_back(rows: DataFrame, folder: str, **options: str) -> DataFrame:
    path = f"{folder}/rows"
    # Dictionary encoding costs more than it saves for data that is read only a few times.
    rows.write.option("parquet.enable.dictionary", "false").options(**options).parquet(
        path
    )
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame, **options: str) -> DataFrame:
    """Compute a DataFrame once by writing it to Parquet with the given ``options`` and reading it back.

    Unlike a cache or an RDD checkpoint, Parquet allows column pruning and gives Spark accurate size statistics.
    """
    return _write_and_read_back(
        rows, create_scratch_folder(rows.sparkSession, "step"), **options
    )


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup after each query, unless the session already configures it."""
    with ExitStack() as stack:
        if spark.conf.get(_SHUFFLE_CLEANUP_SETTING, None) is None:
            spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
            stack.callback(spark.conf.unset, _SHUFFLE_CLEANUP_SETTING)
        yield


def stored_step(step: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a DataFrame transformation to materialize its result and clean up its scratch and shuffle files.

    Peak disk usage of a job built from such steps is that of its largest step, not the sum of all steps.
    """

    @wraps(step)
    def wrapper(rows: DataFrame, *args, **kwargs) -> DataFrame:
        folder = create_scratch_folder(rows.sparkSession, "step")
        with scratch_scope(), _shuffle_cleanup_enabled(rows.sparkSession):
            return _write_and_read_back(step(rows, *args, **kwargs), folder)

    return wrapper
