"""Helpers to compare a Spark job with its DuckDB reference SQL."""

import datetime as dt
import math

import duckdb

TABLES = ("readings", "late_readings", "bin_widths", "channel_bounds")


def normalise(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6) if abs(v) < 1e6 else float(f"{v:.10g}")
    if isinstance(v, (list, tuple)):
        return tuple(normalise(x) for x in v)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def duckdb_rows(sql: str, data_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    res = con.execute(sql)
    cols = [c[0] for c in res.description]
    return cols, [tuple(normalise(x) for x in r) for r in res.fetchall()]


def spark_rows(df):
    return df.columns, [tuple(normalise(x) for x in r) for r in df.collect()]


def same_rows(a, b):
    return sorted(a, key=repr) == sorted(b, key=repr)
