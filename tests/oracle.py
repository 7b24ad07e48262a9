"""Compare a Spark result with reference SQL run in DuckDB."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
from decimal import Decimal

import duckdb
from pyspark.sql import DataFrame


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every Parquet table of ``folder`` as a view."""
    con = duckdb.connect()
    for path in sorted(glob.glob(os.path.join(folder, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, Decimal):
        return ("n", float(v), v)
    if isinstance(v, float):
        return ("n", v, None)
    if isinstance(v, bool):
        return ("b", v, None)
    if isinstance(v, int):
        return ("n", float(v), Decimal(v))
    if isinstance(v, dt.datetime):
        return ("t", v.replace(tzinfo=None), None)
    if isinstance(v, dt.date):
        return ("d", v, None)
    return ("s", v, None)


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        else:
            kind, val, _ = _norm(v)
            out.append((1, f"{val:.6e}" if kind == "n" else str(val)))
    return out


def _same(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    ka, va, da = _norm(a)
    kb, vb, db = _norm(b)
    if ka != kb:
        return False
    if ka == "n":
        if da is not None and db is not None:
            return da == db
        if math.isnan(va) or math.isnan(vb):
            return math.isnan(va) and math.isnan(vb)
        return math.isclose(va, vb, rel_tol=rel, abs_tol=rel)
    return va == vb


def assert_matches(df: DataFrame, con: duckdb.DuckDBPyConnection, sql: str, *,
                   ordered: bool = False, rel: float = 1e-9) -> int:
    """Assert ``df`` has the rows of ``sql`` (same columns, same values).

    Decimals and integers compare exactly; doubles within ``rel``.  Returns
    the number of rows compared.
    """
    got = [tuple(r) for r in df.collect()]
    res = con.execute(sql)
    want_cols = [d[0] for d in res.description]
    want = [tuple(r) for r in res.fetchall()]
    assert df.columns == want_cols, f"columns {df.columns} != {want_cols}"
    assert len(got) == len(want), f"{len(got)} rows != {len(want)} expected"
    if not ordered:
        got = sorted(got, key=_sort_key)
        want = sorted(want, key=_sort_key)
    for i, (g, w) in enumerate(zip(got, want)):
        for c, a, b in zip(want_cols, g, w):
            assert _same(a, b, rel), f"row {i} column {c}: {a!r} != {b!r}\n got {g}\n want {w}"
    return len(got)
