"""Row comparison of a Spark result with a DuckDB result, as multisets."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import numpy as np
import pandas as pd

TABLES = ("flights", "airports", "flight_feed")


def duckdb_rows(sql: str, tables_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con.execute(sql).df()


def _norm(v, digits: int):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, digits) + 0.0
    if isinstance(v, (np.floating,)):
        return _norm(float(v), digits)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dt.date):
        return dt.datetime.combine(v, dt.time())
    if v is pd.NaT:
        return None
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def normalise(rows, columns, digits: int = 6):
    out = []
    for r in rows:
        out.append(tuple(_norm(r[c], digits) for c in columns))
    return sorted(out, key=lambda t: tuple((x is None, str(type(x)), x if x is not None else 0) for x in t))


def spark_rows(df) -> tuple[list, list]:
    cols = df.columns
    return [r.asDict() for r in df.collect()], cols


def compare(spark_df, sql: str, tables_dir: str, digits: int = 6) -> tuple[bool, str]:
    rows, cols = spark_rows(spark_df)
    ref = duckdb_rows(sql, tables_dir)
    if list(ref.columns) != cols:
        return False, f"columns differ: spark {cols} vs sql {list(ref.columns)}"
    ref_rows = [dict(zip(ref.columns, t)) for t in ref.itertuples(index=False, name=None)]
    a, b = normalise(rows, cols, digits), normalise(ref_rows, cols, digits)
    if len(a) != len(b):
        return False, f"row counts differ: spark {len(a)} vs sql {len(b)}"
    bad = [(x, y) for x, y in zip(a, b) if x != y]
    if bad:
        return False, f"{len(bad)} rows differ, first: spark {bad[0][0]} vs sql {bad[0][1]}"
    return True, f"{len(a)} rows match"
