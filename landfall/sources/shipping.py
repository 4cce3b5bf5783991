"""Distribute the library so that Python workers on the executors can import it."""

from __future__ import annotations

import io
import threading
import weakref
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from landfall.sources.files import TemporaryFolder, write_bytes
from landfall.sources.scratch import shared_root

_PACKAGE_DIR = Path(__file__).parents[1]

_shipped_to = weakref.WeakSet()
_lock = threading.Lock()


def ship_library(spark: SparkSession) -> None:
    """Zip the library's source and distribute it to the executors, once per application.

    Does nothing if the library was imported from an archive, since ``--py-files`` has already distributed it.
    """
    with _lock:
        if spark.sparkContext in _shipped_to or not _PACKAGE_DIR.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for source_path in _PACKAGE_DIR.rglob("*.py"):
                archive.writestr(
                    source_path.relative_to(_PACKAGE_DIR.parent).as_posix(),
                    source_path.read_bytes(),
                )
        folder = TemporaryFolder(spark, shared_root(spark), "landfall-source")
        spark.sparkContext.addPyFile(
            write_bytes(spark, f"{folder.path}/landfall-source.zip", buffer.getvalue())
        )
        _shipped_to.add(spark.sparkContext)
