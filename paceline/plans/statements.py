"""Reference SQL statements for validating query results with DuckDB.

The statements in the ``sql`` folder favour clarity over performance and share no code with the
Spark jobs. A statement references input tables and other statements by name. ``$name`` inlines
another statement, so its table references resolve to any CTEs that shadow them at that point.
"""

from __future__ import annotations

import re
from graphlib import TopologicalSorter
from pathlib import Path

_SQL_DIR = Path(__file__).with_name("sql")


def load_statements(*extra_dirs: Path) -> dict[str, str]:
    """Load SQL statements keyed by file stem, each with its dependencies prepended as CTEs."""
    files = (
        file
        for sql_dir in (_SQL_DIR, *extra_dirs)
        for file in sorted(sql_dir.glob("*.sql"))
    )
    sql_by_name = {file.stem: file.read_text(encoding="utf-8") for file in files}

    def build_dependency_graph(name: str) -> dict[str, list[str]]:
        deps = sorted(
            sql_by_name.keys()
            & set(re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql_by_name[name]))
        )
        return {name: deps} | {
            k: v for dep in deps for k, v in build_dependency_graph(dep).items()
        }

    def render_statement(name: str) -> str:
        cte_names = TopologicalSorter(build_dependency_graph(name)).static_order()
        ctes = ",\n".join(
            f"{cte} AS MATERIALIZED (\n{sql_by_name[cte]})" for cte in cte_names
        )
        expanded_ctes = re.sub(
            r"\$(\w+)", lambda match: render_statement(match[1]), ctes
        )
        return f"WITH {expanded_ctes}\nSELECT * FROM {name}"

    return {name: render_statement(name) for name in sql_by_name}
