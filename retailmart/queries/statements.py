"""Reference implementations of the queries in DuckDB SQL, used by the tests to verify results.

A file in ``sql/`` can reference another by name, as if it were a table. A ``{name}`` placeholder
expands to the full text of another statement, so a cleaning rule can be applied to a different input.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_TEMPLATES = {
    path.stem: path.read_text()
    for path in Path(__file__).with_name("sql").glob("*.sql")
}


def get_statement(name: str) -> str:
    """Return the named statement with dependencies resolved, so it reads only from the extracts."""
    return prepend_ctes(_SQL_TEMPLATES[name])


def prepend_ctes(sql: str) -> str:
    """Prepend a CTE for every statement that ``sql`` depends on."""
    ctes = [
        f"{name} AS (\n{_expand_placeholders(_SQL_TEMPLATES[name])})"
        for name in _find_dependencies(sql)
    ]
    if not ctes:
        return _expand_placeholders(sql)
    return (
        "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM (\n{_expand_placeholders(sql)})"
    )


def _find_dependencies(sql: str) -> list[str]:
    direct_deps = [
        name
        for name in re.findall(r"(?:FROM|JOIN) (\w+)", sql)
        if name in _SQL_TEMPLATES
    ]
    return list(
        dict.fromkeys(
            dep
            for name in direct_deps
            for dep in (*_find_dependencies(_SQL_TEMPLATES[name]), name)
        )
    )


def _expand_placeholders(sql: str) -> str:
    return re.sub(r"\{([a-z_]+)\}", lambda match: get_statement(match[1]), sql)
