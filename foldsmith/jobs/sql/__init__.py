"""Independent DuckDB SQL implementations of the relational jobs, used as references in tests.

``<job>.sql`` reads views named after the workspace's tables. A first line of ``-- with: a, b``
includes ``common/a.sql`` and ``common/b.sql`` as CTEs named ``a`` and ``b``.
"""

from __future__ import annotations

import re
from importlib.resources import files

_DEPENDENCY_PATTERN = re.compile(r"\A-- with: (.*)\n")


def _resolve_dependencies(sql: str, ctes: dict[str, str]) -> str:
    header_match = _DEPENDENCY_PATTERN.match(sql)
    for name in header_match[1].split(", ") if header_match else ():
        if name not in ctes:
            cte_sql = (
                files(__name__).joinpath("common", f"{name}.sql").read_text("utf-8")
            )
            ctes[name] = _resolve_dependencies(cte_sql, ctes)
    return _DEPENDENCY_PATTERN.sub("", sql)


def load_statements() -> dict[str, str]:
    """Return a self-contained SQL statement for each job, keyed by job name."""
    statements = {}
    for source in sorted(files(__name__).iterdir(), key=lambda entry: entry.name):
        if source.name.endswith(".sql"):
            ctes: dict[str, str] = {}
            body = _resolve_dependencies(source.read_text("utf-8"), ctes)
            cte_list = ",\n".join(
                f"{name} AS MATERIALIZED (\n{sql})" for name, sql in ctes.items()
            )
            statement = f"WITH {cte_list}\nSELECT * FROM (\n{body})" if ctes else body
            statements[source.name.removesuffix(".sql")] = statement
    return statements
