"""DuckDB reference queries that define each job's expected output independently of the Spark code.

Each package stores its queries in its ``sql`` directory. A query can select from another by its file name.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent
_SOURCE_TABLE = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


def statements(extra_roots: Iterable[Path] = ()) -> dict[str, str]:
    """Load the text of every SQL statement, keyed by file stem."""
    files = (
        file
        for root in (_PACKAGE_DIR, *extra_roots)
        for file in root.glob("*/sql/*.sql")
    )
    return {file.stem: file.read_text(encoding="utf-8") for file in files}


def reference_sql(name: str, sql_by_name: Mapping[str, str] | None = None) -> str:
    """Build a self-contained query over the input tables, with the named statement and its dependencies as CTEs."""
    sql_by_name = sql_by_name or statements()
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        for source in _SOURCE_TABLE.findall(sql_by_name[cte_name]):
            if source in sql_by_name and source not in ctes:
                add_cte(source)
        ctes[cte_name] = sql_by_name[cte_name]

    add_cte(name)
    return (
        "WITH "
        + ",\n".join(f"{key} AS (\n{sql})" for key, sql in ctes.items())
        + f"\nSELECT * FROM {name}"
    )
