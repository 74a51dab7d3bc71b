"""Comparison of a Spark result with DuckDB reference SQL over the same parquet tables."""

from __future__ import annotations

import glob
import math
import os
from datetime import date, datetime

import duckdb

REL_TOL = 1e-6
ABS_TOL = 1e-6


def duck_connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for path in sorted(glob.glob(os.path.join(data_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, datetime):
        return v
    if isinstance(v, date):
        return v
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _same(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=REL_TOL, abs_tol=ABS_TOL)
    return a == b


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def compare(spark_df, con, sql: str, max_report: int = 5) -> list[str]:
    """Return a list of differences (empty when equal as multisets of rows)."""
    cols = spark_df.columns
    got = [tuple(_norm(r[c]) for c in cols) for r in spark_df.collect()]
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    missing = [c for c in cols if c not in names]
    if missing:
        return [f"columns missing from SQL: {missing}"]
    want_raw = rel.fetchall()
    idx = [names.index(c) for c in cols]
    want = [tuple(_norm(r[i]) for i in idx) for r in want_raw]
    problems = []
    if len(got) != len(want):
        problems.append(f"row count {len(got)} != {len(want)}")
    got_s, want_s = sorted(got, key=_key), sorted(want, key=_key)
    for g, w in zip(got_s, want_s):
        if not all(_same(x, y) for x, y in zip(g, w)):
            problems.append(f"spark {g} != sql {w}")
            if len(problems) >= max_report:
                break
    return problems
