"""Compare a Spark result with DuckDB SQL run over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd

TABLES = ["analyzers", "uploads", "payloads", "actions", "validity_requests", "observations",
          "run_scopes", "staged_rows", "documents"]


def duckdb_rows(sql: str, root: Path) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ts.to_datetime64().astype("datetime64[us]").astype(np.int64).item()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (float, Decimal, np.floating)):
        return round(float(v), digits)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, dict):
        return tuple((k, _norm(x, digits)) for k, x in v.items())
    if hasattr(v, "asDict"):
        return tuple((k, _norm(x, digits)) for k, x in v.asDict().items())
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x, digits) for x in v)
    return v


def _key(row):
    return tuple((x is None, repr(x)) for x in row)


def normalize(rows, digits: int = 6) -> list[tuple]:
    return sorted((tuple(_norm(v, digits) for v in r) for r in rows), key=_key)


def assert_same(spark_df, sql: str, root: Path, digits: int = 6) -> int:
    """Assert the Spark DataFrame and the SQL give the same multiset of rows, column by column."""
    cols, expected = duckdb_rows(sql, root)
    got = spark_df.select(*cols).collect()
    exp_n, got_n = normalize(expected, digits), normalize(got, digits)
    if exp_n != got_n:
        missing = [r for r in exp_n if r not in got_n][:5]
        extra = [r for r in got_n if r not in exp_n][:5]
        raise AssertionError(f"{len(got_n)} rows vs {len(exp_n)} expected; "
                             f"missing {missing}; unexpected {extra}")
    return len(exp_n)
