"""Comparison helpers: a Spark result against DuckDB reference SQL or expected rows."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLE_NAMES = ("daily_bars", "weekly_bars", "daily_payloads", "weekly_payloads", "quote_requests",
               "forest_nodes")


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every landed table of ``base_dir`` as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLE_NAMES:
        path = os.path.join(base_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def sql_frame(base_dir: str, sql: str) -> list[tuple]:
    """Rows of ``sql`` run by DuckDB over the tables of ``base_dir``."""
    return duck(base_dir).execute(sql).fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        return tuple(_norm(x) for x in v.tolist())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple((k, _norm(x)) for k, x in sorted(v.items()))
    if hasattr(v, "asDict"):
        return _norm(v.asDict())
    if hasattr(v, "date") and type(v).__name__ == "datetime":
        return v.replace(tzinfo=None)
    return v


def _close(a, b, rel: float, abs_: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    if isinstance(a, float) or isinstance(b, float):
        try:
            fa, fb = float(a), float(b)
        except (TypeError, ValueError):
            return False
        if math.isinf(fa) or math.isinf(fb):
            return fa == fb
        return abs(fa - fb) <= max(abs_, rel * max(abs(fa), abs(fb)))
    return a == b


def rows_of(df) -> list[tuple]:
    """Rows of a Spark DataFrame or pandas frame as normalised tuples."""
    if isinstance(df, list):
        return [tuple(_norm(v) for v in r) for r in df]
    if isinstance(df, pd.DataFrame):
        recs = df.astype(object).where(df.notna(), None).itertuples(index=False, name=None)
        return [tuple(_norm(v) for v in r) for r in recs]
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def _key(row):
    return tuple((0, "") if v is None else (1, repr(v) if isinstance(v, tuple) else v) for v in row)


def assert_same_rows(actual, expected, rel: float = 1e-9, abs_: float = 1e-9, key=None):
    """Order-insensitive comparison with a numeric tolerance; ``key`` gives the
    positions of the columns that identify a row (all when None)."""
    a, e = rows_of(actual), rows_of(expected)
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}"
    if not a:
        return
    idx = key if key is not None else list(range(len(a[0])))
    sa = sorted(a, key=lambda r: _key([r[i] for i in idx]))
    se = sorted(e, key=lambda r: _key([r[i] for i in idx]))
    for ra, re_ in zip(sa, se):
        assert len(ra) == len(re_), f"width {len(ra)} != {len(re_)}"
        assert _close(ra, re_, rel, abs_), f"\n{ra}\n!=\n{re_}"
