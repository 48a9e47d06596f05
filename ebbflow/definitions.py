"""Reference SQL definitions of the query results.

Each query has a file in the adjacent ``sql/`` directory that defines its result in plain DuckDB SQL,
ignoring performance. Tests validate the Spark jobs against these definitions. A file declares its
dependencies in a ``-- uses:`` line. To apply a definition to other inputs, it inlines it as ``${name}``.
"""

from __future__ import annotations

import re
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)
_PLACEHOLDER_PATTERN = re.compile(r"\$\{(\w+)\}")


def find_definition_files(*extra_dirs: Path) -> dict[str, Path]:
    """Return the SQL files in the package and any extra directories, keyed by name."""
    return {
        path.stem: path
        for directory in (Path(__file__).parent, *extra_dirs)
        for path in directory.rglob("*.sql")
    }


def render_definition(name: str, *extra_dirs: Path) -> str:
    """Render a definition as a single SQL statement that depends only on the source tables."""
    files = find_definition_files(*extra_dirs)
    sql_by_name: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = files[cte_name].read_text(encoding="utf-8")
        for line in _USES_PATTERN.findall(sql):
            for dependency in line.split(", "):
                add_cte(dependency)
        sql_by_name.setdefault(
            cte_name,
            _PLACEHOLDER_PATTERN.sub(
                lambda match: render_definition(match[1], *extra_dirs), sql
            ),
        )

    add_cte(name)
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in sql_by_name.items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
