"""Reference SQL queries for validating job and report output with DuckDB.

Each query is a file in the ``sql`` directory of the package it validates. A query can reference
another by its file name; these dependencies are prepended as common table expressions (CTEs).
"""

import re
from collections.abc import Iterable
from pathlib import Path

_SQL_DIRS = sorted(Path(__file__).parent.glob("*/sql"))


def find_sql_files(extra_dirs: Iterable[Path] = ()) -> dict[str, Path]:
    """Return a mapping of query names to SQL file paths."""
    sql_dirs = [*_SQL_DIRS, *extra_dirs]
    return {path.stem: path for sql_dir in sql_dirs for path in sql_dir.glob("*.sql")}


def load_reference_sql(name: str, extra_dirs: Iterable[Path] = ()) -> str:
    """Build a self-contained query over views named after the warehouse tables."""
    sql_files = find_sql_files(extra_dirs)
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = sql_files[cte_name].read_text(encoding="utf-8")
        for dependency in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql):
            if dependency in sql_files and dependency not in ctes:
                add_cte(dependency)
        ctes[cte_name] = sql

    add_cte(name)
    cte_definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {cte_definitions}\nSELECT * FROM {name}"
