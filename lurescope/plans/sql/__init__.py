"""Reference implementations of the relational queries, in DuckDB SQL over the input tables.

The statements are for documentation and tests; no job runs them. They may reference each other
by name.
"""

import re
from importlib.resources import files


def _load_statements() -> dict[str, str]:
    sql_files = (
        file for file in files(__package__).iterdir() if file.name.endswith(".sql")
    )
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for file in sql_files
    }


def names() -> list[str]:
    """Return all statement names. Most are queries; a few are CTEs shared by several queries."""
    return sorted(_load_statements())


def build_sql_query(name: str) -> str:
    """Build a runnable query from the named statement, with its dependencies as CTEs."""
    statements, ctes = _load_statements(), {}

    def add_cte(cte_name: str) -> None:
        for source in re.findall(r"(?:FROM|JOIN) (\w+)", statements[cte_name]):
            if source in statements and source not in ctes:
                add_cte(source)
        ctes[cte_name] = f"{cte_name} AS (\n{statements[cte_name]})"

    add_cte(name)
    return f"WITH {', '.join(ctes.values())}\nSELECT * FROM {name}"
