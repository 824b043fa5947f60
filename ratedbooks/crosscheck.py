"""Independent DuckDB SQL implementations of the queries, for cross-checking small extracts.

Each package keeps its reference queries in its ``sql`` directory, one file per result. They favor
obvious correctness over scalability, using plain joins and windows. A query can select from the
source tables and from other reference queries by name.
"""

from __future__ import annotations

import re
from functools import cache
from graphlib import TopologicalSorter
from pathlib import Path


@cache
def _statements() -> dict[str, str]:
    files = Path(__file__).parent.glob("*/sql/*.sql")
    return {path.stem: path.read_text(encoding="utf-8").strip() for path in files}


def has_sql(name: str) -> bool:
    """Return whether a reference SQL query exists for ``name``."""
    return name in _statements()


def build_sql(name: str) -> str:
    """Build a query over views named after the source tables, inlining dependencies as CTEs."""
    statements = _statements()
    dependencies: dict[str, list[str]] = {}
    pending = [name]
    while pending:
        cte_name = pending.pop()
        referenced = set(re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", statements[cte_name]))
        dependencies[cte_name] = sorted(referenced & statements.keys())
        pending.extend(dep for dep in dependencies[cte_name] if dep not in dependencies)
    order = TopologicalSorter(dependencies).static_order()
    ctes = [f"{cte_name} AS (\n{statements[cte_name]}\n)" for cte_name in order]
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
