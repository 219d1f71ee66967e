"""Helpers to compare a Spark result with a DuckDB reference query.

Used by the test suite: the reference SQL kept beside each report is run in
DuckDB over the same Parquet tables, and both results are compared as
multisets of rows, floats to nine decimal places.
"""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter
from collections.abc import Iterable, Sequence

from screenlytics.catalog import ALL_TABLES


def duckdb_query(directory: str, sql: str, tables: Iterable[str] = ALL_TABLES) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` in DuckDB with each table registered as a view under its name."""
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in tables:
        path = os.path.join(directory, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()


def normalize(value):
    """A hashable, engine-independent form of one cell."""
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 9) + 0.0
    if isinstance(value, int):
        return value
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    if isinstance(value, dict):
        return tuple(normalize(v) for v in value.values())
    if hasattr(value, "asDict"):
        return tuple(normalize(v) for v in value)
    return value


def row_multiset(rows: Iterable[Sequence]) -> Counter:
    return Counter(tuple(normalize(v) for v in row) for row in rows)


def diff_rows(left: Iterable[Sequence], right: Iterable[Sequence], limit: int = 5) -> str:
    """Empty when both are equal as multisets; otherwise a short description."""
    a, b = row_multiset(left), row_multiset(right)
    if a == b:
        return ""
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    return (
        f"{sum(a.values())} vs {sum(b.values())} rows; "
        f"only in first: {only_a}; only in second: {only_b}"
    )
