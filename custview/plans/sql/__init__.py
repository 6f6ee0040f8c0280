"""Reference implementations of most queries, in plain DuckDB SQL over the same tables.

The statements define the expected results and are not optimized. The tests compare the Spark
queries against them. A statement may reference another SQL file by name as a table.
"""

from __future__ import annotations

import re
from importlib.resources import files


def statement(name: str) -> str:
    """Return the statement in ``<name>.sql``, with its dependencies as common table expressions."""
    sql_files = [
        file for file in files(__name__).iterdir() if file.name.endswith(".sql")
    ]
    sql_by_name = {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for file in sql_files
    }
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        for dependency in re.findall(r"\b(?:FROM|JOIN) (\w+)", sql_by_name[cte_name]):
            if dependency in sql_by_name and dependency not in ctes:
                add_cte(dependency)
        ctes[cte_name] = f"{cte_name} AS (\n{sql_by_name[cte_name]})"

    add_cte(name)
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM {name}"
