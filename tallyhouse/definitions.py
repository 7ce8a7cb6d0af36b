"""DuckDB reference queries over the input tables, used by the tests to verify each Spark job's output.

Each definition is a file in the ``sql`` directory next to the job's code and can select from another definition by
name. A ``$name`` reference is inlined as a subquery instead, so it reads whichever ``raw_purchase_orders`` is in
scope in the enclosing query.
"""

import re
from functools import cache
from pathlib import Path


@cache
def _load_definitions() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.glob("*/sql/*.sql")
    }


def _resolve_dependencies(name: str) -> list[str]:
    """Return the transitive dependencies of ``name`` in topological order."""
    sources = [
        table
        for table in re.findall(r"(?:FROM|JOIN) (\w+)", _load_definitions()[name])
        if table in _load_definitions()
    ]
    return list(
        dict.fromkeys(
            dep
            for source in sources
            for dep in (*_resolve_dependencies(source), source)
        )
    )


def has_sql_definition(name: str) -> bool:
    """Return whether the job has a SQL definition. Estimates and models have no single correct result to define."""
    return name in _load_definitions()


def build_query(name: str) -> str:
    """Build a self-contained query for a definition, with its dependencies as CTEs."""
    ctes = (
        f"{cte_name} AS MATERIALIZED (\n{_load_definitions()[cte_name]})"
        for cte_name in (*_resolve_dependencies(name), name)
    )
    query = "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
    return re.sub(
        r"(?<=FROM )\$(\w+)", lambda match: f"({build_query(match[1])})", query
    )
