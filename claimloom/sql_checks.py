"""DuckDB reference SQL for validating query results on small datasets.

Each statement is stored in the ``sql`` directory next to its query and is written for clarity
rather than scale. It declares its dependencies with a ``-- uses: a, b`` directive. A ``${name}``
placeholder inlines another full statement so that it can run against filtered or amended tables.
"""

from __future__ import annotations

import re
from pathlib import Path

_USES_DIRECTIVE = "-- uses:"
_PLACEHOLDER_PATTERN = re.compile(r"\$\{(\w+)\}")


def _find_sql_files(extra_roots: tuple[Path, ...]) -> dict[str, Path]:
    roots = (Path(__file__).parent, *extra_roots)
    return {path.stem: path for root in roots for path in root.glob("*/sql/*.sql")}


def has_statement(name: str, *extra_roots: Path) -> bool:
    """Return whether the statement exists in this package or an extra root with the same layout."""
    return name in _find_sql_files(extra_roots)


def load_statement(name: str, *extra_roots: Path) -> str:
    """Load a statement with its dependencies as CTEs, to run against views of the stored tables."""
    files = _find_sql_files(extra_roots)
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = files[cte_name].read_text(encoding="utf-8")
        for line in sql.splitlines():
            if line.startswith(_USES_DIRECTIVE):
                for dependency in line.removeprefix(_USES_DIRECTIVE).split(","):
                    add_cte(dependency.strip())
        ctes.setdefault(
            cte_name,
            _PLACEHOLDER_PATTERN.sub(
                lambda match: load_statement(match[1], *extra_roots), sql
            ),
        )

    add_cte(name)
    definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM {name}"
