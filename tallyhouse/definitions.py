"""Reference implementations of the predefined queries in plain DuckDB SQL.

Each package has one ``sql/<name>.sql`` file per query. The files favour clarity over performance, such
as a day-by-day recursion for balances, and the tests validate the Spark jobs against them.
A file may select from the tables of an extract and from any other file, by name.
"""

from __future__ import annotations

import re
from pathlib import Path

LIBRARY_ROOT = Path(__file__).parent


class SqlDefinitions:
    """Registry of the ``.sql`` files in the library and in any extra directories."""

    def __init__(self, *extra_roots: Path) -> None:
        self._files = {
            path.stem: path
            for root in (LIBRARY_ROOT, *extra_roots)
            for path in root.rglob("*.sql")
        }

    def __contains__(self, name: str) -> bool:
        return name in self._files

    def sql(self, name: str) -> str:
        """Build a single statement over the base tables, with the named query and its dependencies as CTEs."""
        ctes: dict[str, str] = {}
        self._gather(name, ctes)
        cte_sql = ",\n".join(
            f"{cte_name} AS MATERIALIZED (\n{query})"
            for cte_name, query in ctes.items()
        )
        return f"WITH {cte_sql}\nSELECT * FROM {name}"

    def _gather(self, name: str, ctes: dict[str, str]) -> None:
        query = self._files[name].read_text(encoding="utf-8")
        for dependency in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", query):
            if dependency in self and dependency not in ctes:
                self._gather(dependency, ctes)
        ctes[name] = query
