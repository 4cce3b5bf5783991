"""An output folder of named Parquet tables and CSV reports."""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from landfall.session import map_concurrently
from landfall.sources.files import is_complete
from landfall.sources.scratch import create_scratch_folder
from landfall.sources.tables import local_table

_PLAIN_NAME = re.compile(r"[A-Za-z0-9][A-Za-z0-9_-]*")

# RFC 4180 quoting. Whitespace is preserved, and both nulls and empty strings are written as empty fields.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


class MissingTableError(RuntimeError):
    """Raised when a table was never written or its write did not complete."""


class Warehouse:
    """Stores each table in a subfolder that is overwritten on write.

    A table written by several stages has one ``step=`` partition per stage, each overwritten independently.
    """

    def __init__(self, spark: SparkSession, root: str, **options: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._options = options
        self._schemas: dict[str, StructType] = {}

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create a temporary warehouse that is cleaned up when the application or scratch scope ends."""
        return cls(spark, create_scratch_folder(spark, "warehouse"))

    def path(self, name: str, step: str | None = None) -> str:
        """Return the path of a table or step partition. Names are validated to prevent path traversal."""
        if not _PLAIN_NAME.fullmatch(name) or not _PLAIN_NAME.fullmatch(step or name):
            raise ValueError(f"Not a plain table name: {name!r}, step {step!r}")
        return f"{self.root}/{name}/step={step}" if step else f"{self.root}/{name}"

    def section(self, name: str, **options: str) -> Warehouse:
        """Return a nested warehouse whose tables are written with the given Parquet ``options``."""
        return Warehouse(self.spark, self.path(name), **options)

    def annex(self, name: str) -> Warehouse:
        """Return a warehouse for a table's incremental writes, ignored by normal reads and deleted on overwrite."""
        return Warehouse(self.spark, f"{self.path(name)}/_later")

    def write(self, name: str, df: DataFrame, step: str | None = None) -> DataFrame:
        """Overwrite a table or step partition and read it back. An empty DataFrame keeps its schema."""
        path = self.path(name, step)
        df.write.mode("overwrite").options(**self._options).parquet(path)
        self._schemas[path] = df.schema
        return self.read(name, step)

    def create(self, name: str, df: DataFrame) -> DataFrame:
        """Write a new table and read it back. Fails if the table already exists."""
        df.write.options(**self._options).parquet(self.path(name))
        self._schemas[self.path(name)] = df.schema
        return self.read(name)

    def write_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Overwrite several tables concurrently and read them back."""
        return map_concurrently(
            self.spark, tables, lambda name: self.write(name, tables[name])
        )

    def has(self, name: str, step: str | None = None) -> bool:
        return is_complete(self.spark, self.path(name, step))

    def read(self, name: str, step: str | None = None) -> DataFrame:
        path = self.path(name, step)
        if not self.has(name, step):
            raise MissingTableError(f"There is no finished table at {path}")
        reader = (
            self.spark.read.schema(self._schemas[path])
            if path in self._schemas
            else self.spark.read
        )
        return reader.parquet(path)

    def write_report(self, name: str, df: DataFrame) -> str:
        """Overwrite a CSV report and return its path. Sort order is preserved across part files in file name order."""
        path = self.section("reports").path(name)
        df.write.mode("overwrite").options(**_CSV_OPTIONS).csv(path)
        return path

    def empty(self, name: str, step: str | None = None) -> None:
        """Truncate a table or step partition if it exists, keeping its schema."""
        if self.has(name, step):
            self.write(
                name, local_table(self.spark, [], self.read(name, step).schema), step
            )

    def empty_report(self, name: str) -> None:
        """Truncate a CSV report if it exists, keeping its header."""
        if (reports := self.section("reports")).has(name):
            schema = (
                self.spark.read.options(**_CSV_OPTIONS).csv(reports.path(name)).schema
            )
            self.write_report(name, local_table(self.spark, [], schema))
