"""Helpers that compare a Spark result with a DuckDB reference result as multisets."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ("entries", "entry_lines", "committees", "team_sizes", "study_groups")


def duck_connection(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def _norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return value
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{round(v, 4):.4f}"))
        else:
            out.append((2, repr(v)))
    return out


def _close(a, b, rel=1e-9, abs_tol=1e-6) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def rows_of_duck(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    return rel.columns, [tuple(_norm(v) for v in r) for r in rel.fetchall()]


def diff_multisets(left: list[tuple], right: list[tuple], limit: int = 5) -> str | None:
    """None when equal as multisets (floats within tolerance), else a short description."""
    if len(left) != len(right):
        return f"row counts differ: {len(left)} vs {len(right)}"
    ls = sorted(left, key=_sort_key)
    rs = sorted(right, key=_sort_key)
    bad = [(a, b) for a, b in zip(ls, rs) if not _close(a, b)]
    if not bad:
        return None
    # Sorting may pair rows differently when floats round alike; retry with a greedy match.
    pool = list(rs)
    missing = []
    for a in ls:
        for i, b in enumerate(pool):
            if _close(a, b):
                pool.pop(i)
                break
        else:
            missing.append(a)
    if not missing:
        return None
    return f"{len(missing)} rows differ, e.g. {missing[:limit]} vs {pool[:limit]}"
