"""Shared helpers: run reference SQL in DuckDB over the input tables and
compare it with a Spark result, order-insensitively."""

import math

import duckdb

TABLES = ["prices", "fundamentals", "securities", "signal_requests"]


def duck_rows(data_dir, sql, columns):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    df = con.sql(sql).df()
    return [tuple(_norm(v) for v in row) for row in df[columns].itertuples(index=False)]


def spark_rows(df):
    # Null and NaN differ in Spark; DuckDB's frames show both as NaN, and only null is expected.
    return [tuple("NaN" if isinstance(v, float) and math.isnan(v) else _norm(v) for v in row)
            for row in df.collect()]


def _norm(v):
    if v is None:
        return None
    try:
        import pandas as pd
        if v is pd.NA or v is pd.NaT:
            return None
    except ImportError:
        pass
    if hasattr(v, "item") and getattr(v, "ndim", 1) == 0:
        v = v.item()
    if isinstance(v, bool):
        return v
    if isinstance(v, (int, float)):
        f = float(v)
        if math.isnan(f):
            return None
        return round(f, 9)
    if hasattr(v, "isoformat"):
        text = v.isoformat()
        return text[:10] if text[10:] in ("", "T00:00:00") else text
    return v


def same_rows(a, b):
    return sorted(map(repr, a)) == sorted(map(repr, b))
