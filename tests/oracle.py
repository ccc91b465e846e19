"""Compare a Spark job's rows with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["coin_registry", "quote_snapshots", "tick_messages", "ohlcv_responses", "ohlc_responses",
          "hourly_candles", "price_points", "scoring_log"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, bool):
        return v
    if isinstance(v, (int, float)) and not isinstance(v, bool):
        f = float(v)
        return None if math.isnan(f) else f
    if hasattr(v, "as_integer_ratio"):
        return float(v)
    return v


def _key(row):
    return tuple((x is None, repr(round(x, 4)) if isinstance(x, float) else repr(x)) for x in row)


def _close(a, b, rel=1e-6, abs_=1e-7):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def compare(spark_rows, duck_rows, columns, rel=1e-6):
    """Return a list of problems (empty when the bags agree up to float tolerance)."""
    s = sorted((tuple(_norm(r[c]) for c in columns) for r in spark_rows), key=_key)
    d = sorted((tuple(_norm(x) for x in r) for r in duck_rows), key=_key)
    problems = []
    if len(s) != len(d):
        problems.append(f"row count spark={len(s)} duckdb={len(d)}")
    for i, (a, b) in enumerate(zip(s, d)):
        if not _close(a, b, rel):
            problems.append(f"row {i}: spark={a} duckdb={b}")
            if len(problems) > 5:
                break
    return problems
