"""Comparison of Spark results with reference SQL run by DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

TABLES = ["outage_feed", "feed_pages", "weather_obs", "outage_weather", "weather_forecast"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        r = round(v, digits)
        return 0.0 if r == 0 else r
    if isinstance(v, decimal.Decimal):
        return _norm(float(v), digits)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def normalize(rows, digits=6):
    return Counter(tuple(_norm(v, digits) for v in r) for r in rows)


def _sort_key(row):
    out = []
    for v in row:
        if isinstance(v, float):
            out.append(("f", "" if v != v else f"{round(v, 3):.3f}"))
        else:
            out.append((type(v).__name__, str(v)))
    return tuple(out)


def _close(a, b, tol):
    if isinstance(a, float) and isinstance(b, float):
        if a != a or b != b:
            return a != a and b != b
        return math.isclose(a, b, rel_tol=tol, abs_tol=tol)
    return a == b


def assert_same(spark_df, con, sql, digits=9, columns=None, tol=1e-6):
    """Spark rows equal the SQL rows as multisets; floats agree within ``tol``."""
    cols = columns or spark_df.columns
    got = sorted((tuple(_norm(v, digits) for v in r) for r in spark_df.select(*cols).collect()),
                 key=_sort_key)
    want = sorted((tuple(_norm(v, digits) for v in r) for r in con.sql(sql).fetchall()),
                  key=_sort_key)
    bad = [(g, w) for g, w in zip(got, want)
           if len(g) != len(w) or not all(_close(x, y, tol) for x, y in zip(g, w))]
    if len(got) != len(want) or bad:
        g, w = Counter(got), Counter(want)
        raise AssertionError(
            f"rows differ: spark={len(got)} sql={len(want)}\n"
            f"first mismatches: {bad[:3]}\n"
            f"missing from spark: {list((w - g).elements())[:5]}\n"
            f"extra in spark: {list((g - w).elements())[:5]}")
