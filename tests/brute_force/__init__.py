"""Brute-force Python reference implementations of the queries. They share no code with the library.

Each implementation is named after its query, takes `Tables` and yields rows as dictionaries.
"""

from collections import defaultdict
from functools import cache, wraps

import pyarrow.parquet as pq


@cache
class Tables:
    """The Parquet input tables in a folder, lazily loaded as lists of dictionaries."""

    def __init__(self, folder: str):
        self.folder = folder

    def __getattr__(self, name: str) -> list[dict]:
        if name.startswith("_"):
            raise AttributeError(name)
        setattr(self, name, pq.read_table(f"{self.folder}/{name}.parquet").to_pylist())
        return getattr(self, name)


def definition(rows):
    """Wrap a row generator so its output is materialized as a list and cached per folder."""
    return cache(wraps(rows)(lambda tables: list(rows(tables))))


def group_by(rows, key) -> dict:
    groups = defaultdict(list)
    for row in rows:
        groups[row[key] if isinstance(key, str) else key(row)].append(row)
    return groups


def select_columns(row: dict, columns: str) -> dict:
    return {name: row[name] for name in columns.split()}


def distinct(rows) -> list[dict]:
    return list({tuple(row.values()): row for row in rows}.values())


def non_null_values(rows, name: str) -> list:
    return [row[name] for row in rows if row[name] is not None]
