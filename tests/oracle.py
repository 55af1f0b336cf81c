"""Compare a Spark result with the same question answered by DuckDB SQL."""

from __future__ import annotations

import decimal
import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = (
    "cosmetics_feed", "cosmetics_extra", "skincare_feed", "skincare_extra", "sales_feed", "sales_extra",
    "ingestion_log", "brand_patterns", "cosmetics_labels", "skincare_labels", "risk_ingredients",
)


def duckdb_rows(sql: str, tables_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    columns = [d[0] for d in cur.description]
    rows = cur.fetchall()
    con.close()
    return columns, rows


def _norm(v):
    if isinstance(v, np.generic):
        v = v.item()
    if v is None:
        return ("~null",)
    if isinstance(v, float):
        if math.isnan(v):
            return ("~null",)
        return ("n", round(v, 6))
    if isinstance(v, decimal.Decimal):
        return ("n", round(float(v), 6))
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("n", float(v))
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return ("t", v.isoformat())
    if hasattr(v, "isoformat"):
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ("t", ts.isoformat())
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if hasattr(v, "tolist"):
        return ("l", tuple(_norm(x) for x in v.tolist()))
    return ("s", str(v))


def _rows(values) -> list:
    return sorted(tuple(_norm(x) for x in row) for row in values)


def spark_values(df) -> list:
    return [tuple(r) for r in df.collect()]


def assert_same_rows(spark_df, sql: str, tables_dir: str, nan_as_null: bool = True):
    """Assert the two engines return the same multiset of rows."""
    columns, d_vals = duckdb_rows(sql, tables_dir)
    assert columns == spark_df.columns, (columns, spark_df.columns)
    s_vals = spark_values(spark_df)
    if nan_as_null:
        s_vals = [tuple(None if isinstance(x, float) and math.isnan(x) else x for x in r) for r in s_vals]
    a, b = _rows(s_vals), _rows(d_vals)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} duckdb {len(b)}"
    for x, y in zip(a, b):
        assert x == y, f"first difference:\n spark  {x}\n duckdb {y}"
