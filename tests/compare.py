"""Row-set comparison of a Spark result with DuckDB reference SQL over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb

REL = 1e-7
ABS = 1e-7


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for path in sorted(glob.glob(os.path.join(tables_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        return ("nan",) if math.isnan(v) else ("f", v)
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if isinstance(v, dict):
        return ("m", tuple(sorted((k, _norm(x)) for k, x in v.items())))
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("f", float(v))
    if v is None:
        return ("null",)
    if isinstance(v, (dt.datetime, dt.date)):
        return ("t", v)
    return ("s", v)


def _key(t):
    out = []
    for x in t:
        if x[0] == "f":
            out.append(("f", round(x[1], 4)))
        elif x[0] == "l":
            out.append(("l", _key(x[1])))
        else:
            out.append((x[0], str(x[1:])))
    return tuple(out)


def _close(a, b) -> bool:
    if a[0] != b[0]:
        return False
    if a[0] == "f":
        return math.isclose(a[1], b[1], rel_tol=REL, abs_tol=ABS)
    if a[0] == "l":
        return len(a[1]) == len(b[1]) and all(_close(x, y) for x, y in zip(a[1], b[1]))
    return a == b


def assert_same_rows(spark_df, con, sql: str) -> None:
    """Same columns and the same multiset of rows, floats within 1e-7 (relative or absolute)."""
    cols = spark_df.columns
    ref = con.execute(sql)
    ref_cols = [d[0] for d in ref.description]
    assert sorted(ref_cols) == sorted(cols), (ref_cols, cols)
    idx = [ref_cols.index(c) for c in cols]
    ref_rows = [tuple(_norm(r[i]) for i in idx) for r in ref.fetchall()]
    got_rows = [tuple(_norm(r[c]) for c in cols) for r in spark_df.collect()]
    assert len(got_rows) == len(ref_rows), f"{len(got_rows)} rows, reference has {len(ref_rows)}"
    got_rows.sort(key=_key)
    ref_rows.sort(key=_key)
    for g, r in zip(got_rows, ref_rows):
        assert all(_close(x, y) for x, y in zip(g, r)), f"row differs:\n spark     {g}\n reference {r}"
