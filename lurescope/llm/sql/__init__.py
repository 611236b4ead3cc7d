"""Reference DuckDB SQL over the corpus tables for the exactly specified columns of some queries.

The statements are for documentation and tests; no job runs them.
"""

from importlib.resources import files


def load_sql(name: str) -> str:
    """Load the SQL statement from `<name>.sql`."""
    return files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
