"""Independent reference implementations of the queries in DuckDB SQL.

Each package has one file per query in its ``sql`` folder. The statements read a dataset's tables
through views of the same name. They favour obvious correctness over scalability.
"""

import re
from functools import cache
from pathlib import Path


def expected_sql(name: str) -> str:
    """Return self-contained SQL for the query ``name``; raise ``KeyError`` if it has none."""
    return expand_dependencies(_find_sql_files()[name].read_text(encoding="utf-8"))


def has_expected_sql(name: str) -> bool:
    """Return whether the query ``name`` has an exact SQL reference implementation."""
    return name in _find_sql_files()


def expand_dependencies(statement: str) -> str:
    """Prepend a CTE for each SQL file that ``statement`` references as a table."""
    table_names = dict.fromkeys(re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", statement))
    ctes = [
        f"{name} AS (\n{expected_sql(name)})"
        for name in table_names
        if has_expected_sql(name)
    ]
    return (
        f"WITH {', '.join(ctes)}\nSELECT * FROM (\n{statement})\n"
        if ctes
        else statement
    )


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}
