"""DuckDB equivalents of the queries, stored in ``.sql`` files alongside them.

A statement references tables by name and can reference other statements in the same way.
"""

import re
from functools import cache
from pathlib import Path


@cache
def statement_files() -> dict[str, Path]:
    """Map each statement name to its SQL file."""
    return {path.stem: path for path in sorted(Path(__file__).parent.glob("*/*.sql"))}


def build_duckdb_sql(name: str) -> str:
    """Build a standalone statement with its dependencies prepended as common table expressions."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{_read_statement(cte_name)})"
        for cte_name in _resolve_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _read_statement(name: str) -> str:
    return statement_files()[name].read_text(encoding="utf-8")


def _resolve_dependencies(name: str) -> list[str]:
    sources = [
        table
        for table in re.findall(r"(?:FROM|JOIN) (\w+)", _read_statement(name))
        if table in statement_files()
    ]
    return list(
        dict.fromkeys(
            [dep for source in sources for dep in _resolve_dependencies(source)]
            + [name]
        )
    )
