"""Order-insensitive comparison of Spark rows with DuckDB reference rows."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

from tidewater.sources.tables import SCHEMAS

TABLES = list(SCHEMAS) + ["customer", "orders"]
EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return ("ts", round((v - EPOCH).total_seconds() * 1_000_000))
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return ("b", bytes(v))
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if isinstance(v, int) and not isinstance(v, bool):
        return ("f", float(v))
    return ("v", v)


def _shape(x):
    """A value with its floats blanked, for grouping rows before the tolerant match."""
    if x[0] in ("f", "nan"):
        return ("f",)
    if x[0] == "l":
        return ("l", len(x[1]), tuple(_shape(y) for y in x[1]))
    return x


def _floats(x):
    if x[0] == "f":
        return [x[1]]
    if x[0] == "nan":
        return [math.inf]
    if x[0] == "l":
        return [f for y in x[1] for f in _floats(y)]
    return []


def _close(a, b):
    if a[0] == "f" and b[0] == "f":
        return math.isclose(a[1], b[1], rel_tol=1e-9, abs_tol=1e-9)
    if a[0] == "l" and b[0] == "l":
        return len(a[1]) == len(b[1]) and all(_close(x, y) for x, y in zip(a[1], b[1]))
    return a == b


def duckdb_rows(data_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.execute(sql).fetchall()


def diff(spark_rows, ref_rows, limit: int = 5) -> list[str]:
    """Differences between two row multisets; empty when they match.

    Rows are grouped by their non-float values; within a group both sides are
    sorted by their floats and compared pairwise with a 1e-9 tolerance.
    """
    a = [tuple(_norm(v) for v in r) for r in spark_rows]
    b = [tuple(_norm(v) for v in r) for r in ref_rows]
    problems = []
    if len(a) != len(b):
        problems.append(f"row count {len(a)} != reference {len(b)}")
    ga, gb = {}, {}
    for rows, g in ((a, ga), (b, gb)):
        for r in rows:
            g.setdefault(tuple(_shape(x) for x in r), []).append(r)
    for k in ga.keys() | gb.keys():
        ra = sorted(ga.get(k, []), key=lambda r: [f for x in r for f in _floats(x)])
        rb = sorted(gb.get(k, []), key=lambda r: [f for x in r for f in _floats(x)])
        if len(ra) != len(rb):
            problems.append(f"group {str(k)[:200]}: {len(ra)} spark rows vs {len(rb)} reference rows")
        else:
            for x, y in zip(ra, rb):
                if not all(_close(p, q) for p, q in zip(x, y)):
                    problems.append(f"value mismatch: {x} vs {y}")
                    break
        if len(problems) >= limit:
            break
    return problems
