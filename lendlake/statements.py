"""Reference implementations of each job in plain DuckDB SQL. The tests compare job output against these statements.

Each statement is stored in the `sql` folder of its job's package. A `-- uses: a, b` line declares other statements as
dependencies and exposes them as CTEs with those names.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def find_statement_files(*extra_folders: Path) -> dict[str, Path]:
    """Return the SQL files in this package and any extra folders, keyed by statement name."""
    return {
        path.stem: path
        for folder in (Path(__file__).parent, *extra_folders)
        for path in folder.rglob("*.sql")
    }


def build_statement(name: str, files: Mapping[str, Path] | None = None) -> str:
    """Build a self-contained query over the raw tables, with its dependencies inlined as CTEs."""
    files = files or find_statement_files()
    sql_by_name: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        if cte_name not in sql_by_name:
            sql = files[cte_name].read_text(encoding="utf-8")
            for line in _USES_PATTERN.findall(sql):
                for dependency in line.split(","):
                    add_cte(dependency.strip())
            sql_by_name[cte_name] = sql

    add_cte(name)
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in sql_by_name.items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
