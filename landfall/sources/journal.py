"""A small progress journal that stays readable if the job is interrupted at any point."""

from __future__ import annotations

import json

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

from landfall.sources.files import read_text_file, write_text_file


class Journal:
    """Stores the last two entries in two JSON files. Writes replace the older, so they cannot corrupt the latest."""

    def __init__(self, spark: SparkSession, path_prefix: str):
        self._spark = spark
        self._paths = [f"{path_prefix}-{suffix}.json" for suffix in "ab"]

    def _page(self, path: str) -> dict | None:
        """Read one journal file, returning None if it is missing or truncated."""
        try:
            return json.loads(read_text_file(self._spark, path))
        except json.JSONDecodeError:
            return None
        except Py4JJavaError as error:
            if error.java_exception.getClass().getSimpleName() in (
                "ChecksumException",
                "EOFException",
            ):
                return None
            raise

    def _pages(self) -> list[dict]:
        return sorted(
            filter(None, map(self._page, self._paths)), key=lambda page: page["serial"]
        )

    def entries(self) -> list[dict]:
        """Return up to two entries, oldest first."""
        return [page["entry"] for page in self._pages()]

    def add(self, entry: dict) -> None:
        serial = max((page["serial"] for page in self._pages()), default=-1) + 1
        write_text_file(
            self._spark,
            self._paths[serial % 2],
            json.dumps({"serial": serial, "entry": entry}),
        )
