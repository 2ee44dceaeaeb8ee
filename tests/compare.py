"""Comparing a Spark result with a DuckDB reference query over the same tables."""

from __future__ import annotations

import math
import os
from decimal import Decimal

import duckdb
import numpy as np
import pandas as pd

TABLES = ["kline_feed", "topic_subscriptions", "legacy_bars"]


def duckdb_result(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in TABLES:
        path = os.path.join(data_dir, f"{table}.parquet")
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(value):
    if value is None:
        return None
    if isinstance(value, np.datetime64):
        return None if np.isnat(value) else value.astype("datetime64[us]")
    if isinstance(value, np.generic):
        value = value.item()
    if isinstance(value, float) and math.isnan(value):
        return None
    if value is pd.NaT or value is pd.NA:
        return None
    if isinstance(value, pd.Timestamp):
        if value.tzinfo is not None:
            value = value.tz_convert("UTC").tz_localize(None)
        return value.to_datetime64().astype("datetime64[us]")
    if hasattr(value, "tzinfo") and getattr(value, "tzinfo", None) is not None:
        return pd.Timestamp(value).tz_convert("UTC").tz_localize(None).to_datetime64().astype("datetime64[us]")
    if hasattr(value, "year"):
        return pd.Timestamp(value).to_datetime64().astype("datetime64[us]")
    if isinstance(value, dict):
        return tuple(_norm(v) for v in value.values())
    if isinstance(value, Decimal):
        return value.normalize() if value != 0 else Decimal(0)
    if hasattr(value, "tolist") and not isinstance(value, (str, bytes)):
        return tuple(_norm(v) for v in value.tolist())
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    return value


def _equal(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_equal(x, y, rel) for x, y in zip(a, b))
    if isinstance(a, (float, Decimal)) or isinstance(b, (float, Decimal)):
        try:
            fa, fb = float(a), float(b)
        except (TypeError, ValueError):
            return a == b
        return math.isclose(fa, fb, rel_tol=rel, abs_tol=1e-9)
    if hasattr(a, "dtype") or hasattr(b, "dtype"):
        return pd.Timestamp(a) == pd.Timestamp(b)
    return a == b


def rows_of(pdf: pd.DataFrame, columns: list[str]) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in pdf[columns].itertuples(index=False, name=None)]


def compare(spark_df, expected: pd.DataFrame, key: list[str], rel: float = 1e-9) -> list[str]:
    """Differences between the Spark result and the reference rows, keyed by ``key``."""
    got = spark_df.toPandas()
    problems = []
    if list(got.columns) != list(expected.columns):
        problems.append(f"columns differ: {list(got.columns)} vs {list(expected.columns)}")
        return problems
    cols = list(got.columns)
    idx = [cols.index(k) for k in key]
    g = {tuple(r[i] for i in idx): r for r in rows_of(got, cols)}
    e = {tuple(r[i] for i in idx): r for r in rows_of(expected, cols)}
    if len(g) != len(got):
        problems.append(f"duplicate keys in result: {len(got) - len(g)}")
    if len(e) != len(expected):
        problems.append(f"duplicate keys in reference: {len(expected) - len(e)}")
    missing = [k for k in e if k not in g]
    extra = [k for k in g if k not in e]
    if missing:
        problems.append(f"{len(missing)} reference rows missing, e.g. {missing[:3]}")
    if extra:
        problems.append(f"{len(extra)} unexpected rows, e.g. {extra[:3]}")
    bad = []
    for k, row in e.items():
        if k in g and not all(_equal(a, b, rel) for a, b in zip(g[k], row)):
            bad.append((g[k], row))
    if bad:
        problems.append(f"{len(bad)} rows differ, e.g. got {bad[0][0]} expected {bad[0][1]}")
    return problems
