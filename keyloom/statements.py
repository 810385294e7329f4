"""DuckDB reference queries over the input tables, used to validate job results on small datasets.

Each query is stored in ``sql/JOB.sql`` next to its job and may reference other jobs' results by job name.
"""

from __future__ import annotations

import re
from graphlib import TopologicalSorter
from pathlib import Path


def load_sql_statements() -> dict[str, str]:
    """Return the SQL statements keyed by job name, each with its transitive dependencies prepended as CTEs."""
    queries = {
        path.stem: path.read_text("utf-8")
        for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    }
    direct_deps = {
        name: queries.keys() & set(re.findall(r"(?:FROM|JOIN) (\w+)", sql))
        for name, sql in queries.items()
    }
    sorted_jobs = list(TopologicalSorter(direct_deps).static_order())
    transitive_deps = {}
    for name in sorted_jobs:
        transitive_deps[name] = {name}.union(
            *(transitive_deps[dep] for dep in direct_deps[name])
        )

    def build_statement(name: str) -> str:
        ctes = ",\n".join(
            f"{job} AS (\n{queries[job]})"
            for job in sorted_jobs
            if job in transitive_deps[name]
        )
        return f"WITH {ctes}\nSELECT * FROM {name}"

    return {name: build_statement(name) for name in queries}
