"""DuckDB SQL equivalents of the named queries, written for readability rather than speed.

A file may select from any other by name. A ``{name}`` placeholder instead inlines the other file's
full statement, whose table references then resolve to any overrides in the enclosing WITH clause.

Exact rounding is written as ``round(100 * sum / count) / 100``: a single division of two integers
represents a halfway value exactly, whereas ``round(avg(x), 2)`` may not.
"""

from __future__ import annotations

import re
from importlib.resources import files

_SQL_BY_NAME = {
    entry.name.removesuffix(".sql"): entry.read_text(encoding="utf-8")
    for entry in files(__name__).iterdir()
    if entry.name.endswith(".sql")
}
NAMES = frozenset(_SQL_BY_NAME)

_TABLE_REFERENCE_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")
_PLACEHOLDER_PATTERN = re.compile(r"\{([a-z_]+)\}")
_TYPE_CASTS = {"decimal": "::DOUBLE", "hugeint": "::BIGINT"}


def build_statement(name: str) -> str:
    """Build a self-contained query over views named after the data folder's tables."""
    *deps, _ = _resolve_dependencies(name)
    ctes = ",\n".join(f"{dep} AS (\n{_render_sql(dep)})" for dep in deps)
    return (
        f"WITH {ctes}\nSELECT * FROM (\n{_render_sql(name)})"
        if deps
        else _render_sql(name)
    )


def normalize_result_types(connection, sql: str) -> str:
    """Wrap ``sql`` to cast DECIMAL to DOUBLE and HUGEINT to BIGINT, matching the named queries.

    ``connection`` is a DuckDB connection with the views registered. The query is not executed.
    """
    relation = connection.sql(sql)
    columns = [
        f'"{name}"{_TYPE_CASTS.get(dtype.id, "")} AS "{name}"'
        for name, dtype in zip(relation.columns, relation.types, strict=True)
    ]
    return f"SELECT {', '.join(columns)} FROM (\n{sql})"


def _render_sql(name: str) -> str:
    return _PLACEHOLDER_PATTERN.sub(
        lambda match: build_statement(match[1]), _SQL_BY_NAME[name]
    )


def _resolve_dependencies(name: str) -> list[str]:
    """Return the dependencies of ``name`` in topological order, followed by ``name`` itself."""
    sources = [
        source
        for source in _TABLE_REFERENCE_PATTERN.findall(_SQL_BY_NAME[name])
        if source in NAMES
    ]
    return list(
        dict.fromkeys(
            [
                *(dep for source in sources for dep in _resolve_dependencies(source)),
                name,
            ]
        )
    )
