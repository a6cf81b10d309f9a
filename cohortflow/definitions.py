"""Reference SQL definitions, in DuckDB's dialect, used to validate job results.

Each definition is a ``.sql`` file named after a job and stored next to it. It specifies the job's
expected output under the default settings, favouring readability over scalability. A first line
such as ``-- uses: student_roster`` declares other definitions that it queries as tables.
"""

from __future__ import annotations

import re
from pathlib import Path

_USES_PATTERN = re.compile(r"-- uses: (.+)")


def load_sql_definitions(*extra_dirs: Path) -> dict[str, str]:
    """Map each definition name to one query over the course tables, with dependencies as CTEs."""
    search_dirs = (Path(__file__).parent, *extra_dirs)
    sql_paths = [
        path for directory in search_dirs for path in sorted(directory.rglob("*.sql"))
    ]
    sql_by_name = {path.stem: path.read_text(encoding="utf-8") for path in sql_paths}

    def resolve_dependencies(name: str) -> list[str]:
        uses_match = _USES_PATTERN.match(sql_by_name[name])
        direct_deps = uses_match[1].split(", ") if uses_match else []
        return [
            *(
                resolved
                for dep in direct_deps
                for resolved in resolve_dependencies(dep)
            ),
            name,
        ]

    def build_query(name: str) -> str:
        cte_names = dict.fromkeys(resolve_dependencies(name))
        ctes = ",\n".join(
            f"{cte_name} AS (\n{sql_by_name[cte_name]})" for cte_name in cte_names
        )
        return f"WITH {ctes}\nSELECT * FROM {name}"

    return {name: build_query(name) for name in sql_by_name}
